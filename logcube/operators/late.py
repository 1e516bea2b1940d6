"""Run-date windows and late data.

A daily run for run date ``D`` with lookback ``L`` reads the ``L + 2`` arrival
days ``D-L-1 .. D`` and rebuilds the ``L + 1`` event days ``D-L .. D``.  A row
is *late* when its event day falls before its arrival day minus ``L`` (a row
exactly ``L`` days old is still on time) and *future* when it is dated after
its arrival day.  Lateness is always measured from the arrival day, never from
the newest time seen, so results do not depend on arrival order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logcube.functions import timefmt

DEFAULT_LOOKBACK = 5


def as_date(v: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(v) if isinstance(v, str) else v


def arrival_window(run_date: str | dt.date, lookback: int = DEFAULT_LOOKBACK) -> tuple[dt.date, dt.date]:
    """Inclusive arrival days a run reads: ``D-L-1 .. D``."""
    d = as_date(run_date)
    return d - dt.timedelta(days=lookback + 1), d


def event_window(run_date: str | dt.date, lookback: int = DEFAULT_LOOKBACK) -> tuple[dt.date, dt.date]:
    """Inclusive event days a run rebuilds: ``D-L .. D``."""
    d = as_date(run_date)
    return d - dt.timedelta(days=lookback), d


def late_label(event_day: Column, arrival_day: Column, lookback: int = DEFAULT_LOOKBACK) -> Column:
    """'late', 'future', 'unknown' (no time) or 'on_time'."""
    return (F.when(event_day.isNull(), F.lit("unknown"))
            .when(event_day < F.date_sub(arrival_day, lookback), F.lit("late"))
            .when(event_day > arrival_day, F.lit("future"))
            .otherwise(F.lit("on_time")))


def is_late(event_day: Column, arrival_day: Column, lookback: int = DEFAULT_LOOKBACK) -> Column:
    return event_day.isNotNull() & (event_day < F.date_sub(arrival_day, lookback))


def route_late(df: DataFrame, lookback: int = DEFAULT_LOOKBACK, time_col: str = "datetime") -> DataFrame:
    """Label every row on time, late, future or unknown against its arrival day."""
    day = timefmt.utc_day(time_col)
    return (df.withColumn("event_date", day)
            .withColumn("label", late_label(F.col("event_date"), F.col("arrival_date"), lookback)))


def scan_arrivals(df: DataFrame, run_date: str | dt.date,
                  lookback: int = DEFAULT_LOOKBACK) -> DataFrame:
    """Rows whose arrival day a run reads; a partition filter Spark prunes on."""
    lo, hi = arrival_window(run_date, lookback)
    return df.where(F.col("arrival_date").between(F.lit(lo), F.lit(hi)))


def lookback_rows(df: DataFrame, run_date: str | dt.date, lookback: int = DEFAULT_LOOKBACK,
                  time_col: str = "datetime") -> DataFrame:
    """Rows a run rebuilds: arrival days ``D-L-1 .. D`` and event days ``D-L .. D``.

    A redundant range on the time column lets Parquet skip row groups.
    """
    lo, hi = event_window(run_date, lookback)
    t = F.col(time_col)
    in_time = (t >= timefmt.day_start(lo)) & (t < timefmt.day_start(hi + dt.timedelta(days=1)))
    day = timefmt.utc_day(time_col)
    return scan_arrivals(df, run_date, lookback).where(in_time & day.between(F.lit(lo), F.lit(hi)))


def late_rows(df: DataFrame, run_date: str | dt.date, lookback: int = DEFAULT_LOOKBACK,
              time_col: str = "datetime") -> DataFrame:
    """Rows of a run's arrival days that are too late for its lookback."""
    day = timefmt.utc_day(time_col)
    return scan_arrivals(df, run_date, lookback).where(is_late(day, F.col("arrival_date"), lookback))


def scan_lookback_folders(df: DataFrame, run_date: str | dt.date,
                          lookback: int = DEFAULT_LOOKBACK, date_col: str = "date") -> DataFrame:
    """Rows a run reads by folder: arrival days ``D-L-1 .. D``, event folders ``D-L .. D``.

    Folder values that are not real ``MM-dd-yyyy`` dates (such as 'null') are skipped.
    """
    lo, hi = event_window(run_date, lookback)
    folder = timefmt.parse_folder_date(date_col)
    return (scan_arrivals(df, run_date, lookback)
            .withColumn("event_date", folder)
            .where(F.col("event_date").between(F.lit(lo), F.lit(hi))))


def delta_dates(late: DataFrame, stored_days: DataFrame, time_col: str = "datetime") -> DataFrame:
    """Late event days that already have stored rollup rows, with their intervals.

    ``stored_days`` is any frame with a ``day`` column (the stored rollup).
    """
    per_day = (late.select(timefmt.utc_day(time_col).alias("day"))
               .groupBy("day").agg(F.count(F.lit(1)).alias("late_rows")))
    present = stored_days.select("day").distinct()
    return (per_day.join(present, on="day", how="left_semi")
            .select("day", timefmt.day_interval_text("day").alias("interval"), "late_rows"))
