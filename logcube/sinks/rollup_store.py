"""The stored daily rollup, as versions of its days.

A write adds files under a new version and then one ledger line per day, in a single file, which makes
the version count.  A line either replaces its day or adds to it, and names the batches merged.  So a
write that stops anywhere leaves every day as it was, a merge costs no more than its own rows, and a
batch that comes again is recognised.  Stored files are never changed.

Readers take each day's newest replacing version and what was added since, summed up by group.  The
refresh of a lookback replaces recent days, which clears what streams added to them;
:func:`compact_days` does the same for any others.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logcube import schemas
from logcube.functions import timefmt
from logcube.operators.late import event_window, lookback_rows
from logcube.operators.rollup import reaggregate, rollup_daily
from logcube.session import path_exists, read_parquet

TARGET_ROWS_PER_FILE = 5_000_000
LEDGER = "day date, version string, added boolean, batches array<string>"


class StoredDay(NamedTuple):
    """The versions that make up a day, oldest first, and the batches merged into it."""

    versions: list[str]
    batches: list[str]


def _as_date(v: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(v) if isinstance(v, str) else v


def _add_version(rows: DataFrame, path: str, dims: Sequence[str], target_rows: int) -> str:
    """Write rows under a new version, which nobody reads before its ledger lines are there."""
    version = str(time.time_ns())
    out = rows.select(*dims, *schemas.ROLLUP_METRICS, F.lit(version).alias("version"), "day")
    (out.hint("rebalance", "day").write.mode("append").option("maxRecordsPerFile", target_rows)
     .partitionBy("version", "day").parquet(f"{path}/rows"))
    return version


def _publish(spark: SparkSession, path: str, version: str, days: Sequence[dt.date], added: bool, batches: dict[dt.date, list[str]]) -> None:
    lines = [(day, version, added, batches.get(day, [])) for day in days]
    if lines:
        spark.createDataFrame(lines, LEDGER).coalesce(1).write.mode("append").parquet(f"{path}/ledger")


def _read_rows(spark: SparkSession, path: str, dims: Sequence[str]) -> DataFrame:
    columns = [*(f"`{d}` string" for d in dims), *(f"`{m}` long" for m in schemas.ROLLUP_METRICS), "version string", "day date"]
    return read_parquet(spark, f"{path}/rows", ", ".join(columns))


def _days_of_version(spark: SparkSession, path: str, version: str, dims: Sequence[str]) -> list[dt.date]:
    """Days that a version has rows for, from its folders."""
    return event_days(_read_rows(spark, path, dims).where(F.col("version") == version))


def store_exists(spark: SparkSession, path: str) -> bool:
    """Whether a store was ever completely written there."""
    return path_exists(spark, f"{path}/ledger")


def stored_days(spark: SparkSession, path: str) -> dict[dt.date, StoredDay]:
    """What each day of the store consists of: an entry per calendar day."""
    ledger = read_parquet(spark, f"{path}/ledger", LEDGER)
    newest = ledger.where("not added").groupBy("day").agg(F.max("version").alias("since"))
    live = ledger.join(newest, "day", "left").where("since is null or version >= since").groupBy("day").agg(
        F.array_sort(F.collect_list(F.struct("version", "batches"))).alias("parts"))
    return {r.day: StoredDay([p.version for p in r.parts], [b for p in r.parts for b in p.batches]) for r in live.collect()}


def read_store(spark: SparkSession, path: str, dims: Sequence[str] = schemas.ROLLUP_DIMENSIONS) -> DataFrame:
    """The current rollup rows; empty when the store does not exist yet.

    Only days that something was added to are summed up; folders of other versions are not read.
    """
    days = stored_days(spark, path)
    part = F.concat_ws("/", F.col("day").cast("string"), "version")
    rows = _read_rows(spark, path, dims)
    within = lambda many: rows.where(part.isin([f"{day}/{v}" for day, own in days.items() if (len(own.versions) > 1) == many for v in own.versions]))
    whole = within(False).select("day", *dims, *schemas.ROLLUP_METRICS)
    if all(len(own.versions) == 1 for own in days.values()):
        return whole
    summed = reaggregate(within(True), dims).where(F.col("count") != 0)
    return whole.unionByName(summed.select(whole.columns))


def init_store(rollup_rows: DataFrame, path: str, dims: Sequence[str] = schemas.ROLLUP_DIMENSIONS,
               target_rows: int = TARGET_ROWS_PER_FILE) -> None:
    """Create a store from a stored rollup table; rows are kept as they are."""
    spark = rollup_rows.sparkSession
    version = _add_version(rollup_rows, path, dims, target_rows)
    _publish(spark, path, version, _days_of_version(spark, path, version, dims), False, {})


def write_interval(spark: SparkSession, new_rollup: DataFrame, path: str,
                   start: str | dt.date, end: str | dt.date,
                   dims: Sequence[str] = schemas.ROLLUP_DIMENSIONS,
                   target_rows: int = TARGET_ROWS_PER_FILE) -> None:
    """Replace the days of ``[start, end)`` with ``new_rollup``; other days stay untouched.

    Interval days without new rows end up empty.  Rewriting the same interval
    with the same rows gives the same table.
    """
    lo, hi = _as_date(start), _as_date(end)
    rows = new_rollup.where((F.col("day") >= F.lit(lo)) & (F.col("day") < F.lit(hi)))
    version = _add_version(rows, path, dims, target_rows)
    _publish(spark, path, version, [lo + dt.timedelta(days=i) for i in range((hi - lo).days)], False, {})


def event_days(rollup_rows: DataFrame) -> list[dt.date]:
    """The calendar days that rollup rows touch."""
    return [r.day for r in rollup_rows.select("day").distinct().collect()]


def merge_batch(spark: SparkSession, path: str, detail_rows: DataFrame, batch_id: str,
                dims: Sequence[str] = schemas.ROLLUP_DIMENSIONS,
                only_stored_days: bool = True,
                target_rows: int = TARGET_ROWS_PER_FILE) -> list[dt.date]:
    """Add a batch of detail rows to the days they touch, once; returns the days that took them.

    Days that already list ``batch_id`` are skipped, so a replay adds nothing.
    With ``only_stored_days`` a day without stored rows is left out (its rows
    wait for a rebuild); otherwise it is created.
    """
    version = _add_version(rollup_daily(detail_rows, dims), path, dims, target_rows)
    touched, stored = _days_of_version(spark, path, version, dims), stored_days(spark, path)
    if only_stored_days:
        touched = sorted(set(touched) & set(event_days(read_store(spark, path, dims).where(F.col("day").isin(touched)))))
    taken = [day for day in touched if batch_id not in stored.get(day, StoredDay([], [])).batches]
    _publish(spark, path, version, taken, True, dict.fromkeys(taken, [batch_id]))
    return taken


def replace_part(spark: SparkSession, path: str, part: Column, new_rollup: DataFrame,
                 dims: Sequence[str] = schemas.ROLLUP_DIMENSIONS,
                 target_rows: int = TARGET_ROWS_PER_FILE) -> None:
    """Make ``new_rollup`` the content of one part of the store on all days, such as one site's rows.

    ``part`` is a condition on the dimensions that old and new rows of the part meet.  Only differences
    are written, and added to their days: other parts are neither read nor rewritten, groups that sum up
    to no requests are gone, and doing it again changes nothing.
    """
    columns = ["day", *dims, *schemas.ROLLUP_METRICS]
    old = read_store(spark, path, dims).where(part).select("day", *dims, *[(-F.col(m)).alias(m) for m in schemas.ROLLUP_METRICS])
    changes = reaggregate(old.unionByName(new_rollup.where(part).select(columns)), dims)
    version = _add_version(changes.where(" or ".join(f"{m} != 0" for m in schemas.ROLLUP_METRICS)), path, dims, target_rows)
    _publish(spark, path, version, _days_of_version(spark, path, version, dims), True, {})


def compact_days(spark: SparkSession, path: str, dims: Sequence[str] = schemas.ROLLUP_DIMENSIONS,
                 target_rows: int = TARGET_ROWS_PER_FILE) -> None:
    """Sum up, in a version of their own, the days that something was added to; they keep their batches."""
    stored = {day: own for day, own in stored_days(spark, path).items() if len(own.versions) > 1}
    if stored:
        version = _add_version(read_store(spark, path, dims).where(F.col("day").isin(list(stored))), path, dims, target_rows)
        _publish(spark, path, version, list(stored), False, {day: own.batches for day, own in stored.items()})


def rebuild_days(spark: SparkSession, path: str, detail_rows: DataFrame,
                 start: str | dt.date, end: str | dt.date,
                 dims: Sequence[str] = schemas.ROLLUP_DIMENSIONS,
                 target_rows: int = TARGET_ROWS_PER_FILE) -> None:
    """Roll up ``detail_rows`` and make them the content of days ``[start, end)``."""
    write_interval(spark, rollup_daily(detail_rows, dims), path, start, end, dims, target_rows)


def refresh_lookback(spark: SparkSession, path: str, detail_rows: DataFrame,
                     run_date: str | dt.date, lookback: int = 5,
                     dims: Sequence[str] = schemas.ROLLUP_DIMENSIONS,
                     target_rows: int = TARGET_ROWS_PER_FILE) -> None:
    """One daily run: rebuild event days ``D-L .. D`` from arrival days ``D-L-1 .. D``."""
    lo, hi = event_window(run_date, lookback)
    rows = lookback_rows(detail_rows, run_date, lookback)
    rebuild_days(spark, path, rows, lo, hi + dt.timedelta(days=1), dims, target_rows)


def backfill(spark: SparkSession, path: str, detail_rows: DataFrame,
             first_run: str | dt.date, last_run: str | dt.date, lookback: int = 5,
             dims: Sequence[str] = schemas.ROLLUP_DIMENSIONS,
             target_rows: int = TARGET_ROWS_PER_FILE) -> None:
    """The store after running :func:`refresh_lookback` for every run date in order.

    Each run replaces its whole window, so event day ``E`` ends up holding
    exactly what its *last* run ``R(E) = min(E + L, last_run)`` built: the rows
    of day ``E`` that arrived from ``R(E) - L - 1`` to ``R(E)``.  Computing
    ``R(E)`` per row gives the same store in one pass and one write instead of
    one job per run date.
    """
    first, last = _as_date(first_run), _as_date(last_run)
    if last < first:
        return
    span_lo = first - dt.timedelta(days=lookback)
    day = timefmt.utc_day("datetime")
    final_run = F.least(F.date_add(day, lookback), F.lit(last))
    arrival = F.col("arrival_date")
    t = F.col("datetime")
    rows = (detail_rows
            .where((arrival >= F.lit(span_lo - dt.timedelta(days=1))) & (arrival <= F.lit(last)))
            .where((t >= timefmt.day_start(span_lo))
                   & (t < timefmt.day_start(last + dt.timedelta(days=1))))
            .where(day.between(F.lit(span_lo), F.lit(last)))
            .where(arrival.between(F.date_sub(final_run, lookback + 1), final_run)))
    rebuild_days(spark, path, rows, span_lo, last + dt.timedelta(days=1), dims, target_rows)
