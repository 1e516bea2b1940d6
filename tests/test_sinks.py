"""Partitioned writes: text round trip, landing reruns, keyed upserts, messages."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from logcube import schemas
from logcube.sinks import tables as sinks
from logcube.sources.tables import ENRICHED, PROXY_LINES, read_table
from tests.helpers import bag


def test_enriched_text_round_trip_with_awkward_values(spark, sf001, scratch):
    rows = read_table(spark, sf001, ENRICHED).limit(20)
    # Made-up values with tabs, newlines, backslashes and the null token itself.
    awkward = rows.withColumn("cs_user_agent", F.lit("a\tb\nc\\d\r"))\
        .withColumn("cs_referer", F.lit("\\N")).withColumn("cs_uri_query", F.lit(None).cast("string"))\
        .withColumn("c0", F.lit(""))
    path = f"{scratch}/text"
    sinks.write_enriched_text(awkward, path)
    back = sinks.read_enriched_text(spark, path)
    cols = schemas.ENRICHED_COLUMNS + ["arrival_date", "date"]
    assert bag(map(tuple, back.select(*cols).collect())) == bag(map(tuple, awkward.select(*cols).collect()))


def test_enriched_rewrite_replaces_only_written_partitions(spark, sf001, scratch):
    rows = read_table(spark, sf001, ENRICHED)
    path = f"{scratch}/text"
    sinks.write_enriched_text(rows, path)
    one_day = rows.where(F.col("arrival_date") == F.lit(dt.date(2024, 3, 5))).limit(1)
    sinks.write_enriched_text(one_day, path)
    back = sinks.read_enriched_text(spark, path)
    assert back.where(F.col("arrival_date") != F.lit(dt.date(2024, 3, 5))).count() == \
        rows.where(F.col("arrival_date") != F.lit(dt.date(2024, 3, 5))).count()


def test_land_raw_rerun_replaces_one_site_day(spark, sf001, scratch):
    lines = read_table(spark, sf001, PROXY_LINES)
    path = f"{scratch}/landing"
    sinks.land_raw(lines, path, "ams1", "2024-03-05")
    sinks.land_raw(lines, path, "lon1", "2024-03-05")
    sinks.land_raw(lines, path, "ams1", "2024-03-05")
    landed = sinks.read_landing(spark, path)
    expect = lines.where((F.col("arrival_date") == F.lit(dt.date(2024, 3, 5)))
                         & F.col("site").isin("ams1", "lon1"))
    cols = ["site", "arrival_date", "file_path", "line_no", "line"]
    assert bag(map(tuple, landed.select(*cols).collect())) == bag(map(tuple, expect.select(*cols).collect()))


def test_bulk_upsert_newest_wins_and_reload_is_idempotent(spark, scratch):
    schema = "uuid string, arrival_date date, v string"
    path = f"{scratch}/keyed"
    old = spark.createDataFrame([("a", dt.date(2024, 1, 1), "old"), ("b", dt.date(2024, 1, 1), "b1")], schema)
    new = spark.createDataFrame([("a", dt.date(2024, 1, 2), "new"), ("a", dt.date(2024, 1, 2), "new")], schema)
    sinks.bulk_upsert(old, path)
    sinks.bulk_upsert(new, path)
    first = sorted(map(tuple, sinks.read_keyed(spark, path).collect()))
    stored = spark.read.parquet(path).count()
    sinks.bulk_upsert(new, path)
    assert spark.read.parquet(path).count() == stored + new.count()
    sinks.bulk_upsert(old, path)
    assert sorted(map(tuple, sinks.read_keyed(spark, path).collect())) == first
    sinks.compact_keyed(spark, path, f"{scratch}/compact")
    assert spark.read.parquet(f"{scratch}/compact").count() == 2
    assert sorted(map(tuple, sinks.read_keyed(spark, f"{scratch}/compact").collect())) == first
    assert first == [("a", dt.date(2024, 1, 2), "new"), ("b", dt.date(2024, 1, 1), "b1")]


def test_messages_decode_to_rows(spark, sf001, scratch):
    rows = read_table(spark, sf001, ENRICHED).limit(5)
    sinks.publish_records(rows, f"{scratch}/messages")
    msgs = spark.read.parquet(f"{scratch}/messages").collect()
    assert len(msgs) == 5
    for m in msgs:
        assert json.loads(m.value)["uuid"] == m.key
