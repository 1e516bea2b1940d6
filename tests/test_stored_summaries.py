"""Stores that answer without the requests: users per span of days, corrected totals, keyed records."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from logcube.plans import corrections
from logcube.sinks import daily_totals, tables, user_sketches
from logcube.sources.enriched_text import parse_enriched_lines
from logcube.sources.tables import ENRICHED, ENRICHED_TEXT, read_table
from tests.helpers import bag


def test_users_of_any_span_stay_within_the_error(spark, sf001, scratch):
    rows = read_table(spark, sf001, ENRICHED)
    path, cut = f"{scratch}/users", dt.date(2024, 3, 1)
    # Later rows, and rows that come twice, add to their own days.
    for part in (rows.where(F.col("arrival_date") < F.lit(cut)), rows.where(F.col("arrival_date") >= F.lit(cut)), rows.limit(500)):
        user_sketches.add_users(part, path)
    users = collections.defaultdict(set)
    for r in rows.where("datetime is not null and trim(cs_username) != ''").select("site", "datetime", "cs_username").collect():
        users[r.site, r.datetime.date()].add(r.cs_username.strip().lower())
    found = user_sketches.distinct_users(spark, path, (1, 7, 28)).collect()
    assert {(r.site, r.day) for r in found} == set(users)
    for r in found:
        for span, estimate in ((1, r.users_1), (7, r.users_7), (28, r.users_28)):
            exact = len(set().union(*(users.get((r.site, r.day - dt.timedelta(i)), set()) for i in range(span))))
            assert abs(estimate - exact) <= max(1, 0.05 * exact)


def test_many_users_are_estimated_within_the_error(spark, scratch):
    rows = spark.range(60_000).select(F.lit("s").alias("site"), F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") % 3 * 86_400).alias("datetime"),
                                      (F.col("id") % 40_000).cast("string").alias("cs_username"))
    user_sketches.add_users(rows, scratch + "/users")
    found = user_sketches.distinct_users(spark, scratch + "/users", (1, 3)).orderBy("day").collect()
    assert [r.users_1 for r in found] == [pytest.approx(20_000, rel=0.05)] * 3 and found[-1].users_3 == pytest.approx(40_000, rel=0.05)


def test_totals_loaded_day_by_day_equal_one_run(spark, sf001, scratch):
    whole = bag(corrections.correct_daily_totals(spark, sf001, f"{scratch}/whole").collect())
    good = parse_enriched_lines(read_table(spark, sf001, ENRICHED_TEXT)).where("reason is null").select(
        "arrival_date", F.col("file_path").alias("text_path"), "line_no", *[f"row.{c}" for c in ("uuid", "insert_datetime", "datetime", "sc_bytes", "cs_bytes")])
    for last in (dt.date(2024, 2, 20), dt.date(2024, 3, 10), dt.date(2024, 3, 10), dt.date(2024, 4, 1)):
        daily_totals.add_loads(good.where(F.col("arrival_date") <= F.lit(last)), f"{scratch}/parts")
    assert bag(daily_totals.read_changes(spark, f"{scratch}/parts").collect()) == whole
    early = good.limit(1).withColumn("arrival_date", F.lit(dt.date(2020, 1, 1)))
    with pytest.raises(ValueError, match="order of arrival"):
        daily_totals.add_loads(early, f"{scratch}/parts")
    totals = {r.day: r.requests for r in daily_totals.read_totals(spark, f"{scratch}/parts").collect()}
    current = corrections.import_enriched_text(spark, sf001, f"{scratch}/bad").where("datetime is not null")
    assert totals == {r.day: r["count"] for r in current.groupBy(F.to_date("datetime").alias("day")).count().collect()}


def test_every_text_line_is_read_or_set_apart(spark, sf001, scratch):
    lines = read_table(spark, sf001, ENRICHED_TEXT)
    corrections.import_enriched_text(spark, sf001, f"{scratch}/bad")
    good = parse_enriched_lines(lines).where("reason is null").count()
    bad = spark.read.parquet(f"{scratch}/bad")
    assert good + bad.count() == lines.count() and bad.where("reason is null").count() == 0
    assert {"too few columns", "no uuid"} <= {r.reason for r in bad.select("reason").distinct().collect()}


def test_lookups_read_only_their_buckets(spark, sf001, scratch):
    rows, path = read_table(spark, sf001, ENRICHED), f"{scratch}/keyed"
    tables.bulk_upsert(tables.split_lists(rows, ["cs_categories"]), path)
    wanted = rows.select("uuid").limit(1)
    found = tables.read_keyed(spark, path, ids=wanted)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [bucket#" in plan.replace("isnotnull(", "")
    assert found.count() == 1 and isinstance(found.first().cs_categories, list | None)
