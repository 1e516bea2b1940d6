"""The daily job end to end: parsed rows, enriched layout, written text and refreshed rollup."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from logcube import schemas
from logcube.operators import late, rollup
from logcube.plans import daily, raw_logs, storage
from logcube.sinks import day_loads, rollup_store
from logcube.sources.tables import DAILY_ROLLUP, ENRICHED, PROXY_LINES, SITE_CONFIG, read_table
from tests.helpers import bag


def test_daily_run_writes_every_good_line_and_refreshes_the_window(spark, sf001, scratch):
    day = dt.date(2024, 3, 20)
    enriched_out, store = f"{scratch}/enriched", f"{scratch}/rollup"
    report = daily.run_daily(spark, sf001, day.isoformat(), dt.datetime(2024, 3, 21, 8),
                             enriched_out, store)
    written = day_loads.read_rows(spark, enriched_out)

    good = raw_logs.raw_line_validation(spark, sf001, quarantine=f"{scratch}/q") \
        .where(F.col("arrival_date") == F.lit(day)).agg(F.sum("good")).first()[0]
    assert written.count() == good
    assert written.select("uuid").distinct().count() == good
    assert written.columns[:68] == schemas.ENRICHED_COLUMNS
    assert written.where("datetime is null and date != 'null'").count() == 0
    assert written.where(F.col("arrival_date") != F.lit(day)).count() == 0
    assert report.count() == read_table(spark, sf001, SITE_CONFIG).where("active").count()
    assert report.where("(files = 0) != (status = 'skipped')").count() == 0

    history = read_table(spark, sf001, ENRICHED).where(F.col("arrival_date") != F.lit(day))
    detail = history.select(*written.columns).unionByName(written)
    expected = rollup.rollup_daily(late.lookback_rows(detail, day))
    lo, hi = late.event_window(day)
    got = rollup_store.read_store(spark, store).where(F.col("day").between(F.lit(lo), F.lit(hi)))
    assert bag(map(tuple, got.select(*schemas.ROLLUP_COLUMNS).collect())) == \
        bag(map(tuple, expected.select(*schemas.ROLLUP_COLUMNS).collect()))


def test_rerun_replaces_the_arrival_day_and_keeps_late_merges(spark, sf0001, scratch):
    first, second = dt.date(2024, 3, 20), dt.date(2024, 3, 21)
    old = read_table(spark, sf0001, DAILY_ROLLUP).agg(F.min("day")).first()[0]
    out, store, changed = f"{scratch}/enriched", f"{scratch}/rollup", f"{scratch}/tables"
    run = lambda tables, day: daily.run_daily(spark, tables, day.isoformat(), dt.datetime(2024, 3, 22), out, store)
    requests = lambda day: rollup_store.read_store(spark, store).where(F.col("day") == F.lit(day)).agg(F.sum("count")).first()[0]
    run(sf0001, first)
    rows = read_table(spark, sf0001, ENRICHED).limit(5).withColumn("datetime", F.lit(f"{old} 12:00:00Z").cast("timestamp"))
    before = requests(old)
    rollup_store.merge_batch(spark, store, rows, "late")
    run(sf0001, second)
    kept = day_loads.read_rows(spark, out, second, second).count()

    # The same tables, but for half of the first day's lines.
    os.mkdir(changed)
    for name in os.listdir(sf0001):
        if name != f"{PROXY_LINES}.parquet":
            os.symlink(f"{sf0001}/{name}", f"{changed}/{name}")
    lines = read_table(spark, sf0001, PROXY_LINES).where((F.col("arrival_date") != F.lit(first)) | (F.col("line_no") % 2 == 0))
    lines.write.parquet(f"{changed}/{PROXY_LINES}.parquet")
    run(changed, first)

    counts = {r.arrival_date: r for r in raw_logs.raw_line_validation(spark, changed, f"{scratch}/q").groupBy("arrival_date").agg(
        F.sum("good").alias("good"), F.sum("malformed").alias("malformed")).collect()}
    assert day_loads.read_rows(spark, out, first, first).count() == counts[first].good
    assert day_loads.read_rows(spark, out, second, second).count() == kept == counts[second].good
    assert day_loads.read_malformed(spark, out).count() == counts[first].malformed + counts[second].malformed
    assert requests(old) == before + 5


def test_bad_and_good_folder_dates_add_up(spark, sf0001, scratch):
    bad = storage.quarantine_bad_dates(spark, sf0001, f"{scratch}/bad", f"{scratch}/good")
    good = spark.read.parquet(f"{scratch}/good")
    every = read_table(spark, sf0001, ENRICHED)
    assert bad.count() > 0
    assert bag(map(tuple, bad.select("uuid").union(good.select("uuid")).collect())) == bag(map(tuple, every.select("uuid").collect()))


def test_day_with_late_data_accounts_for_every_new_row(spark, sf001, scratch):
    day, lo = dt.date(2024, 3, 20), dt.date(2024, 3, 15)
    report = {r.day: r for r in daily.run_day_with_late_data(spark, sf001, out=scratch).collect()}
    new = day_loads.read_rows(spark, f"{scratch}/enriched")
    assert sum(r.arrived for r in report.values()) == new.count()
    stored = {r.day: r.n for r in read_table(spark, sf001, DAILY_ROLLUP).groupBy("day").agg(F.sum("count").alias("n")).collect()}
    history = read_table(spark, sf001, ENRICHED).withColumn("day", rollup.timefmt.utc_day("datetime"))
    earlier = {r.day: r["count"] for r in history.where(
        F.col("arrival_date").between(F.lit(day - dt.timedelta(6)), F.lit(day - dt.timedelta(1)))).groupBy("day").count().collect()}
    assert {"rebuilt", "merged"} <= {r.branch for r in report.values()}
    for at, r in report.items():
        assert r.before == stored.get(at, 0)
        if r.branch == "rebuilt":
            assert lo <= at <= day and r.after == r.arrived + earlier.get(at, 0)
        elif r.branch == "merged":
            assert at < lo and at in stored and r.after == r.before + r.arrived
        else:
            assert r.after == r.before and (r.branch == "undated") == (at is None)
    late_days = [d for d, r in report.items() if r.branch in ("merged", "delta")]
    assert spark.read.parquet(f"{scratch}/delta").count() == sum(report[d].arrived for d in late_days)
    again = {r.day: r for r in daily.run_day_with_late_data(spark, sf001, out=scratch).collect()}
    assert again == report
