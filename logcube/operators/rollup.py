"""The daily rollup: one row per event day and dimension combination.

The rollup groups by the UTC day of ``datetime`` and the dimension columns,
null forming its own group, with an additive row count and byte sums (a
missing byte count adds 0 but its row is still counted).  Because every metric
is a sum, stored rollup rows and new detail rows merge by re-aggregating
their union, which equals aggregating all the detail at once.

Spark plans these as a partial hash aggregate before the shuffle and a final
one after it.  With 33 dimensions (including per-request ids) the rollup hardly
shrinks the data, so the shuffle is sized like a copy of the input and AQE
coalesces or splits its partitions at run time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logcube import schemas
from logcube.functions import timefmt


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast("bigint"))


def rollup_daily(df: DataFrame, dims: Sequence[str] = schemas.ROLLUP_DIMENSIONS,
                 time_col: str = "datetime") -> DataFrame:
    """Aggregate detail rows by UTC day and ``dims``: count, sc_bytes, cs_bytes.

    Rows with a null time are left out.  Output columns: day, dims..., count,
    sc_bytes, cs_bytes.
    """
    rows = df.where(F.col(time_col).isNotNull()).select(
        timefmt.utc_day(time_col).alias("day"), *dims,
        F.col("sc_bytes").cast("bigint").alias("sc_bytes"),
        F.col("cs_bytes").cast("bigint").alias("cs_bytes"))
    return (rows.groupBy("day", *dims)
            .agg(F.count(F.lit(1)).alias("count"),
                 _zero(F.sum(_zero(F.col("sc_bytes")))).alias("sc_bytes"),
                 _zero(F.sum(_zero(F.col("cs_bytes")))).alias("cs_bytes"))
            .select("day", *dims, "count", "sc_bytes", "cs_bytes"))


def reaggregate(rollup_rows: DataFrame,
                dims: Sequence[str] = schemas.ROLLUP_DIMENSIONS) -> DataFrame:
    """Merge rollup rows that share a day and group by summing their metrics."""
    return (rollup_rows.groupBy("day", *dims)
            .agg(F.sum("count").cast("bigint").alias("count"),
                 _zero(F.sum(_zero(F.col("sc_bytes")))).alias("sc_bytes"),
                 _zero(F.sum(_zero(F.col("cs_bytes")))).alias("cs_bytes"))
            .select("day", *dims, "count", "sc_bytes", "cs_bytes"))


def merge_rollup(existing: DataFrame, new_rows: DataFrame,
                 dims: Sequence[str] = schemas.ROLLUP_DIMENSIONS,
                 days: DataFrame | None = None) -> DataFrame:
    """Re-aggregate stored rollup rows with new detail rows, for touched days.

    ``days`` (a one-column ``day`` frame) limits the merge; by default the
    touched days are those of the new rows.  Stored counts are summed, so
    the result equals rolling up the stored detail and the new rows at once.
    Only the touched days are returned.
    """
    new_agg = rollup_daily(new_rows, dims)
    touched = days if days is not None else new_agg.select("day").distinct()
    stored = existing.join(touched, on="day", how="left_semi").select(
        "day", *dims, "count", "sc_bytes", "cs_bytes")
    return reaggregate(stored.unionByName(new_agg), dims)


def filter_days(rollup_rows: DataFrame, intervals: Sequence[tuple[str | dt.date, str | dt.date]],
                day_col: str = "day") -> DataFrame:
    """Rows whose day lies in any half-open ``[start, end)`` day interval."""
    cond = F.lit(False)
    for lo, hi in intervals:
        cond = cond | ((F.col(day_col) >= F.lit(_as_date(lo)))
                       & (F.col(day_col) < F.lit(_as_date(hi))))
    return rollup_rows.where(cond)


def state_changes(old: DataFrame, new: DataFrame, dims: Sequence[str] = schemas.ROLLUP_DIMENSIONS) -> DataFrame:
    """``op`` and a rollup row for each day and group in which two states of a rollup differ.

    ``op`` is ``insert``, ``update`` or ``delete``.  Metrics are the new totals, null for a delete, so
    applying a change twice does no harm.  A null dimension is a value like any other.
    """
    metrics = schemas.ROLLUP_METRICS
    states = [reaggregate(rows, dims).select("day", *dims, F.struct(*metrics).alias(name)) for name, rows in (("old", old), ("new", new))]
    both = states[0].unionByName(states[1], allowMissingColumns=True).groupBy("day", *dims).agg(
        *[F.any_value(name, True).alias(name) for name in ("old", "new")])
    op = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(op.alias("op"), "day", *dims, *[f"new.{m}" for m in metrics])


def missing_periods(stored_days: DataFrame, rows: DataFrame) -> DataFrame:
    """Runs of calendar days without stored rows: ``start``, ``end`` after the last day, ``days`` and what ``rows`` hold.

    The calendar spans all days of the stored ``day`` column and of the detail rows.  Both are reduced
    to a row per day before they meet.
    """
    detail = rows.where(F.col("datetime").isNotNull()).groupBy(timefmt.utc_day("datetime").alias("day")).agg(
        F.count("*").alias("requests"), F.coalesce(F.sum("sc_bytes"), F.lit(0)).cast("long").alias("sc_bytes"))
    stored = stored_days.where("day is not null").select("day").distinct()
    calendar = stored.union(detail.select("day")).agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    missing = calendar.join(stored, "day", "left_anti").join(detail, "day", "left")
    # Days in a row keep the same distance to their number in the calendar of missing days.
    run = F.date_sub("day", F.row_number().over(Window.orderBy("day")))
    return missing.withColumn("run", run).groupBy("run").agg(
        F.min("day").alias("start"), F.date_add(F.max("day"), 1).alias("end"), F.count("*").alias("days"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("requests", "sc_bytes")]).drop("run")


def segment_catalog(rollup_rows: DataFrame,
                    dims: Sequence[str] = schemas.ROLLUP_DIMENSIONS) -> DataFrame:
    """Per stored day: rows, requests (sum of count) and distinct groups.

    Groups are counted exactly by first collapsing rows to distinct
    (day, dims) keys, so no single task holds a day's distinct set.
    """
    per_group = (rollup_rows.groupBy("day", *dims)
                 .agg(F.count(F.lit(1)).alias("_rows"), F.sum("count").alias("_req")))
    return (per_group.groupBy("day")
            .agg(F.sum("_rows").cast("bigint").alias("rows"),
                 F.sum("_req").cast("bigint").alias("requests"),
                 F.count(F.lit(1)).cast("bigint").alias("groups")))


def covering_interval(df: DataFrame, keys: Sequence[str], date_col: str = "date",
                      default_date: str | dt.date = "2024-04-01") -> DataFrame:
    """Per key: ``[least folder date, greatest + 1)``; a default day when none is valid."""
    parsed = timefmt.parse_folder_date(date_col)
    default = F.lit(_as_date(default_date))
    agg = df.groupBy(*keys).agg(F.min(parsed).alias("_lo"), F.max(parsed).alias("_hi"))
    return agg.select(*keys,
                      F.coalesce("_lo", default).alias("start"),
                      F.date_add(F.coalesce("_hi", default), 1).alias("end"))


def _as_date(v: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(v) if isinstance(v, str) else v
