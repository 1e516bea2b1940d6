"""The daily proxy job: raw lines of one arrival day to enriched rows and a refreshed rollup.

One lazy plan covers every active site: lines are parsed in each site's
resolved layout, timed, case-normalised, given lineage columns and row ids,
enriched from the user directory, conformed to the 68 enriched columns and
written as text partitioned by site, arrival day and event-date folder.  The
rollup window of the run date is then rebuilt from the enriched history plus
the new rows.  Sites with no input for the day are reported as skipped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logcube import schemas
from logcube.functions import timefmt
from logcube.operators import enrich, late, normalize
from logcube.operators.outcomes import line_outcomes
from logcube.operators.reports import ip_lookup
from logcube.plans.raw_logs import missing_site_report
from logcube.session import path_exists, work_dir
from logcube.sinks import day_loads, rollup_store
from logcube.sinks.tables import write_partitioned
from logcube.sources import raw
from logcube.sources.tables import (DAILY_ROLLUP, ENRICHED, ORG_SNAPSHOTS, PROXY_LINES,
                                    SITE_CONFIG, USER_DIRECTORY, read_table)

ALL_FIELDS = sorted({name for fields in schemas.LAYOUTS.values() for name in fields})


def enrich_lines(lines: DataFrame, site_config: DataFrame, users: DataFrame,
                 loaded_at: dt.datetime) -> DataFrame:
    """Parse, time, normalise, identify and enrich raw lines into the enriched layout.

    Output: the 68 enriched columns plus ``arrival_date`` and the event-date
    folder ``date`` (``null`` when the time is missing).
    """
    layouts = raw.resolve_site_layouts(site_config)
    classified = raw.classify_lines(lines, layouts)
    good = classified.where((F.col("kind") == "data") & ~F.col("malformed"))
    parsed = good.select("file_path", "line_no", "line", "site", "arrival_date", "site_source",
                         "utc_offset_minutes", *raw.extract_fields(good, ALL_FIELDS))
    timed = normalize.derive_event_time(parsed, offset_minutes_col="utc_offset_minutes")
    cased = normalize.normalize_case(timed)
    with_ids = normalize.add_lineage(cased, F.col("site_source"), loaded_at)
    enriched = enrich.enrich_users(with_ids, users)
    folder = F.coalesce(timefmt.folder_date(timefmt.utc_day("datetime")), F.lit("null"))
    return normalize.conform_schema(
        normalize.add_reserved_columns(enriched.withColumn("date", folder)),
        keep=["arrival_date", "date"])


def store_lines(lines: DataFrame, site_config: DataFrame, users: DataFrame, loaded_at: dt.datetime, path: str,
                days: Sequence[dt.date] = (), site: str | None = None) -> None:
    """Store lines as one load of enriched rows, malformed lines and figures, for whole days or one site.

    See :mod:`logcube.sinks.day_loads` for what the load replaces.
    """
    classified = raw.classify_lines(lines, raw.resolve_site_layouts(site_config))
    day_loads.add_load(enrich_lines(lines, site_config, users, loaded_at), classified.where("malformed"),
                       line_outcomes(classified, users), path, days, site)


def run_daily(spark: SparkSession, tables_dir: str, arrival_date: str, loaded_at: dt.datetime,
              enriched_out: str, rollup_path: str, lookback: int = 5) -> DataFrame:
    """Run one arrival day end to end and return the site report.

    A rerun replaces the whole arrival day, its malformed lines included (see
    :mod:`logcube.sinks.day_loads`).  It rebuilds the rollup as of that day, so
    run the later days of its lookback again after it, in order.
    """
    day = dt.date.fromisoformat(arrival_date)
    config = read_table(spark, tables_dir, SITE_CONFIG)
    lines = read_table(spark, tables_dir, PROXY_LINES).where(F.col("arrival_date") == F.lit(day))
    store_lines(lines, config, read_table(spark, tables_dir, USER_DIRECTORY), loaded_at, enriched_out, [day])

    written = day_loads.read_rows(spark, enriched_out, *late.arrival_window(day, lookback))
    history = read_table(spark, tables_dir, ENRICHED).where(day_loads.covering_load(spark, enriched_out).isNull())
    detail = history.select(*written.columns).unionByName(written)
    if not rollup_store.store_exists(spark, rollup_path):
        rollup_store.init_store(read_table(spark, tables_dir, DAILY_ROLLUP), rollup_path)
    rollup_store.refresh_lookback(spark, rollup_path, detail, day, lookback)
    return missing_site_report(spark, tables_dir, arrival_date)


def daily_proxy_ingest(spark: SparkSession, tables_dir: str, arrival_date: str = "2024-03-20",
                       snapshot_date: str | None = "2024-03-31") -> DataFrame:
    """Run the daily job for one arrival day; return the enriched rows written.

    The rows come back from the written text with the company of the given
    organisation snapshot attached for reporting.
    """
    root = work_dir(spark, "daily")
    loaded_at = dt.datetime.fromisoformat(arrival_date) + dt.timedelta(days=1, hours=8)
    run_daily(spark, tables_dir, arrival_date, loaded_at, f"{root}/enriched", f"{root}/rollup")
    written = day_loads.read_rows(spark, f"{root}/enriched")
    return enrich.enrich_org(written, read_table(spark, tables_dir, ORG_SNAPSHOTS), snapshot_date)


def kept_from_first_run(totals: DataFrame, path: str) -> DataFrame:
    """A few totals as they were at the first run, so that a rerun compares with the same state."""
    spark = totals.sparkSession
    if not path_exists(spark, f"{path}/_SUCCESS"):
        totals.coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema(totals.schema).parquet(path)


def run_day_with_late_data(spark: SparkSession, tables_dir: str, run_date: str = "2024-03-20",
                           lookback: int = 5, out: str | None = None) -> DataFrame:
    """The complete run of one arrival day, late rows included; what became of each event day.

    After :func:`run_daily` the day's client addresses go to a side table and its late rows to a delta
    table; late days that the rollup already has are merged into it, once.  Per event day: the branch it
    took, the day's new rows, and the rollup's requests before and after.
    """
    root, day = out or work_dir(spark, "day-run"), dt.date.fromisoformat(run_date)
    store, enriched_out = f"{root}/rollup", f"{root}/enriched"
    if not rollup_store.store_exists(spark, store):
        rollup_store.init_store(read_table(spark, tables_dir, DAILY_ROLLUP), store)

    totals = rollup_store.read_store(spark, store).groupBy("day").agg(F.sum("count").alias("before"))
    before = kept_from_first_run(totals, f"{root}/before/{run_date}")
    loaded_at = dt.datetime.fromisoformat(run_date) + dt.timedelta(days=1, hours=8)
    sites = run_daily(spark, tables_dir, run_date, loaded_at, enriched_out, store, lookback)
    sites.withColumn("arrival_date", F.lit(day)).write.mode("append").parquet(f"{root}/sites")

    rows = day_loads.read_rows(spark, enriched_out, day, day)
    event_day = timefmt.utc_day("datetime")
    late_rows = rows.where(late.is_late(event_day, F.col("arrival_date"), lookback))
    addresses = ip_lookup(rows).withColumn("arrival_date", F.lit(day))
    write_partitioned(addresses, f"{root}/addresses", ["site", "arrival_date"])
    write_partitioned(late_rows, f"{root}/delta", ["arrival_date"])
    rollup_store.merge_batch(spark, store, late_rows, f"late-{run_date}")
    after = rollup_store.read_store(spark, store).groupBy("day").agg(F.sum("count").alias("after"))

    first, last = late.event_window(day, lookback)
    window = spark.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"))
    arrived = rows.groupBy(event_day.alias("day")).agg(F.count("*").alias("arrived"))
    branch = (F.when(F.col("day").isNull(), "undated").when(F.col("day") > F.lit(last), "future")
              .when(F.col("day") >= F.lit(first), "rebuilt").when(F.col("before").isNotNull(), "merged")
              .otherwise("delta"))
    days = arrived.join(window, "day", "full_outer").join(before, "day", "left").join(after, "day", "left")
    return days.select("day", branch.alias("branch"), *[
        F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("arrived", "before", "after")])
