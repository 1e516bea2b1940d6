"""The stored rollup: interval rewrites, late merges, replays and backfills."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logcube import schemas
from logcube.operators import late, rollup
from logcube.sinks import rollup_store
from logcube.sources.tables import DAILY_ROLLUP, ENRICHED, read_table
from tests.helpers import bag


def _rows(df):
    return bag(tuple(r) for r in df.select(*schemas.ROLLUP_COLUMNS).collect())


def test_write_interval_replaces_only_its_days(spark, sf001, scratch):
    stored = read_table(spark, sf001, DAILY_ROLLUP)
    path = f"{scratch}/store"
    rollup_store.init_store(stored, path)
    detail = read_table(spark, sf001, ENRICHED)
    lo, hi = dt.date(2024, 3, 1), dt.date(2024, 3, 8)
    new = rollup.rollup_daily(detail.where(F.col("arrival_date") == F.lit(dt.date(2024, 3, 5))))
    rollup_store.write_interval(spark, new, path, lo, hi)
    rollup_store.write_interval(spark, new, path, lo, hi)
    after = rollup_store.read_store(spark, path)
    outside = stored.where((F.col("day") < F.lit(lo)) | (F.col("day") >= F.lit(hi)))
    inside = new.where((F.col("day") >= F.lit(lo)) & (F.col("day") < F.lit(hi)))
    assert _rows(after) == _rows(outside.unionByName(inside.select(*schemas.ROLLUP_COLUMNS)))
    # days of the interval without new rows are emptied
    empty_days = {r.day for r in stored.where(F.col("day").between(F.lit(lo), F.lit(hi - dt.timedelta(1))))
                  .select("day").distinct().collect()} - {r.day for r in inside.select("day").distinct().collect()}
    assert after.where(F.col("day").isin(list(empty_days))).count() == 0 if empty_days else True


def test_merge_equals_aggregating_everything(spark, sf001):
    detail = read_table(spark, sf001, ENRICHED)
    a = detail.where(F.col("arrival_date") < F.lit(dt.date(2024, 3, 1)))
    b = detail.where(F.col("arrival_date") >= F.lit(dt.date(2024, 3, 1)))
    merged = rollup.merge_rollup(rollup.rollup_daily(a), b)
    full = rollup.rollup_daily(detail)
    touched = rollup.rollup_daily(b).select("day").distinct()
    assert _rows(merged) == _rows(full.join(touched, "day", "left_semi"))


def test_late_merge_is_recorded_and_not_replayed(spark, sf001, scratch):
    path = f"{scratch}/store"
    stored = read_table(spark, sf001, DAILY_ROLLUP)
    rollup_store.init_store(stored, path)
    late_rows = late.late_rows(read_table(spark, sf001, ENRICHED), "2024-03-20")
    first_days = set(rollup_store.merge_batch(spark, path, late_rows, "b1"))
    after_first = _rows(rollup_store.read_store(spark, path))
    assert rollup_store.merge_batch(spark, path, late_rows, "b1") == []
    assert _rows(rollup_store.read_store(spark, path)) == after_first
    total_late = late_rows.where(rollup.timefmt.utc_day("datetime").isin(list(first_days))).count()
    before = stored.where(F.col("day").isin(list(first_days))).agg(F.sum("count")).first()[0]
    now = rollup_store.read_store(spark, path).where(F.col("day").isin(list(first_days))) \
        .agg(F.sum("count")).first()[0]
    assert now == before + total_late


def test_backfill_equals_running_each_day(spark, sf001, scratch):
    stored = read_table(spark, sf001, DAILY_ROLLUP)
    detail = read_table(spark, sf001, ENRICHED)
    one_pass, stepwise = f"{scratch}/one", f"{scratch}/steps"
    rollup_store.init_store(stored, one_pass)
    rollup_store.init_store(stored, stepwise)
    rollup_store.backfill(spark, one_pass, detail, "2024-03-10", "2024-03-14")
    day = dt.date(2024, 3, 10)
    while day <= dt.date(2024, 3, 14):
        rollup_store.refresh_lookback(spark, stepwise, detail, day)
        day += dt.timedelta(days=1)
    assert _rows(rollup_store.read_store(spark, one_pass)) == _rows(rollup_store.read_store(spark, stepwise))


def test_rollup_counts_add_up(spark, sf001):
    detail = read_table(spark, sf001, ENRICHED)
    out = rollup.rollup_daily(detail)
    assert out.agg(F.sum("count")).first()[0] == detail.where("datetime is not null").count()


def test_shards_follow_target_rows(spark, sf001, scratch):
    path = f"{scratch}/store"
    rollup_store.init_store(read_table(spark, sf001, DAILY_ROLLUP), path, target_rows=3)
    per_file = (spark.read.parquet(f"{path}/rows").groupBy(F.input_file_name()).count()
                .agg(F.max("count")).first()[0])
    assert per_file <= 3


def test_days_list_their_batches_and_keep_them_when_summed_up(spark, sf001, scratch):
    path = f"{scratch}/store"
    rollup_store.init_store(read_table(spark, sf001, DAILY_ROLLUP), path)
    late_rows = late.late_rows(read_table(spark, sf001, ENRICHED), "2024-03-20")
    merged = rollup_store.merge_batch(spark, path, late_rows, "b1")
    assert merged == rollup_store.merge_batch(spark, path, late_rows, "b2")
    before, rows = rollup_store.stored_days(spark, path), _rows(rollup_store.read_store(spark, path))
    assert {day for day, own in before.items() if own.batches == ["b1", "b2"]} == set(merged) != set()
    rollup_store.compact_days(spark, path)
    after = rollup_store.stored_days(spark, path)
    assert all(len(own.versions) == 1 for own in after.values())
    assert {day: own.batches for day, own in after.items()} == {day: own.batches for day, own in before.items()}
    assert _rows(rollup_store.read_store(spark, path)) == rows
    assert rollup_store.merge_batch(spark, path, late_rows, "b2") == []


def test_a_write_that_stops_before_its_ledger_line_changes_nothing(spark, sf001, scratch, monkeypatch):
    path, detail = f"{scratch}/store", read_table(spark, sf001, ENRICHED)
    rollup_store.init_store(read_table(spark, sf001, DAILY_ROLLUP), path)
    before = _rows(rollup_store.read_store(spark, path))
    late_rows = late.late_rows(detail, "2024-03-20")

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as stopped:
        stopped.setattr(rollup_store, "_publish", stop)
        for write in (lambda: rollup_store.merge_batch(spark, path, late_rows, "b1"), lambda: rollup_store.refresh_lookback(spark, path, detail, "2024-03-20")):
            with pytest.raises(InterruptedError):
                write()
            assert _rows(rollup_store.read_store(spark, path)) == before
    assert rollup_store.merge_batch(spark, path, late_rows, "b1")


def test_only_folders_of_current_versions_are_read(spark, sf001, scratch):
    path, detail = f"{scratch}/store", read_table(spark, sf001, ENRICHED)
    rollup_store.init_store(read_table(spark, sf001, DAILY_ROLLUP), path)
    for _ in range(2):
        rollup_store.refresh_lookback(spark, path, detail, "2024-03-20")
    current = rollup_store.stored_days(spark, path)
    versions = {own.versions[0] for own in current.values()}
    files = {name.rsplit("version=", 1)[1].split("/", 1)[0] for name in rollup_store.read_store(spark, path).inputFiles()}
    assert len(versions) == 2 and files >= versions
    day = dt.date(2024, 3, 20)
    read = rollup_store.read_store(spark, path).where(F.col("day") == F.lit(day)).select(F.input_file_name().alias("f")).distinct().collect()
    assert {r.f.rsplit("version=", 1)[1].split("/", 1)[0] for r in read} == {current[day].versions[0]}
