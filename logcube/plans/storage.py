"""Jobs that read, route and write the enriched table and its side tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logcube.functions import paths, timefmt
from logcube.operators import late
from logcube.operators.reports import ip_lookup
from logcube.operators.rollup import covering_interval as covering
from logcube.session import read_parquet, work_dir
from logcube.sinks import tables as sinks
from logcube.sources.tables import ENRICHED, SITE_CONFIG, read_table


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ENRICHED)


def write_enriched(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write enriched rows as tab-separated text by site, arrival day and event folder; read back.

    Returns rows and byte sums per partition as read back.
    """
    target = out or work_dir(spark, "enriched-text")
    rows = _enriched(spark, tables_dir)
    sinks.write_enriched_text(rows, target)
    back = sinks.read_enriched_text(spark, target)
    return (back.groupBy("site", "arrival_date", "date")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.coalesce(F.sum(F.coalesce("sc_bytes", F.lit(0).cast("bigint"))),
                            F.lit(0).cast("bigint")).alias("sc_bytes")))


def scan_enriched(spark: SparkSession, tables_dir: str,
                  arrival_days: Sequence[str] = ("2024-02-28", "2024-02-29", "2024-03-01")) -> DataFrame:
    """Enriched rows of a list of arrival days, with datetime as the time column."""
    days = [dt.date.fromisoformat(d) for d in arrival_days]
    rows = _enriched(spark, tables_dir).where(F.col("arrival_date").isin(days))
    return rows.select("uuid", "site", "arrival_date", "date", "datetime")


def scan_lookback(spark: SparkSession, tables_dir: str, run_date: str = "2024-03-20",
                  lookback: int = 5) -> DataFrame:
    """The rows a run's lookback reads: seven arrival days, six event-date folders."""
    rows = late.scan_lookback_folders(_enriched(spark, tables_dir), run_date, lookback)
    return rows.select("uuid", "site", "arrival_date", "event_date")


def quarantine_bad_dates(spark: SparkSession, tables_dir: str, quarantine: str | None = None,
                         passed: str | None = None) -> DataFrame:
    """Rows whose event-date folder value is not a real ``MM-dd-yyyy`` date, written apart.

    Good rows are written unchanged to ``passed`` for the next step; the
    returned frame is the quarantine as written.
    """
    target = quarantine or work_dir(spark, "bad-dates")
    bad, good = split_bad_dates(_enriched(spark, tables_dir))
    sinks.write_partitioned(good, passed or work_dir(spark, "good-dates"), ["arrival_date"])
    sinks.write_partitioned(bad, target, ["arrival_date"])
    return read_parquet(spark, target, bad.schema).select("uuid", "site", "arrival_date", "date")


def split_bad_dates(df: DataFrame, date_col: str = "date") -> tuple[DataFrame, DataFrame]:
    """(rows with a missing or invalid folder date, the remaining rows)."""
    ok = timefmt.parse_folder_date(date_col).isNotNull()
    return df.where(~ok), df.where(ok)


def filter_intervals(spark: SparkSession, tables_dir: str,
                     intervals: Sequence[tuple[str, str]] = (
                         ("2024-02-10 00:00:00", "2024-02-12 00:00:00"),
                         ("2024-03-01 06:00:00", "2024-03-01 18:00:00"),
                         ("2024-03-31 00:00:00", "2024-04-02 00:00:00"))) -> DataFrame:
    """Rows whose time falls in any of several half-open UTC intervals."""
    t = F.col("datetime")
    cond = F.lit(False)
    for lo, hi in intervals:
        cond = cond | ((t >= timefmt.utc_instant(lo)) & (t < timefmt.utc_instant(hi)))
    return _enriched(spark, tables_dir).where(cond).select("uuid", "datetime")


def partition_paths(spark: SparkSession, tables_dir: str, clock_date: str = "2024-03-21",
                    override: str | None = "2024-03-05") -> DataFrame:
    """Each site's batch date and folders, once with the override date and once without."""
    sites = read_table(spark, tables_dir, SITE_CONFIG).select(F.trim("site").alias("site"))

    def run(over: str | None) -> DataFrame:
        run_date = paths.batch_date(clock_date, over)
        rows = sites.select("site", F.lit(over is not None).alias("overridden"),
                            run_date.alias("run_date"))
        dirs = paths.site_dirs(F.col("site"), F.col("run_date"))
        return rows.select("*", *[c.alias(k) for k, c in dirs.items()]).withColumn(
            "parsed_date", paths.date_from_path(F.col("raw_dir")))

    return run(override).unionByName(run(None))


def day_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid event-date folder value with its one-day interval."""
    folders = _enriched(spark, tables_dir).select("date").distinct()
    start = timefmt.parse_folder_date("date")
    return (folders.withColumn("start", start).where(F.col("start").isNotNull())
            .select("date", "start", F.date_add("start", 1).alias("end"),
                    timefmt.day_interval_text("start").alias("interval")))


def covering_interval(spark: SparkSession, tables_dir: str,
                      default_date: str = "2024-04-01") -> DataFrame:
    """Per site and arrival day, the interval covering its event-date folders."""
    return covering(_enriched(spark, tables_dir), ["site", "arrival_date"], "date", default_date)


def route_late(spark: SparkSession, tables_dir: str, lookback: int = 5,
               delta: str | None = None) -> DataFrame:
    """Label rows on time, late, future or unknown; late rows go to the delta table by arrival day."""
    labelled = late.route_late(_enriched(spark, tables_dir), lookback)
    target = delta or work_dir(spark, "delta")
    sinks.write_partitioned(labelled.where(F.col("label") == "late").drop("label"),
                            target, ["arrival_date"])
    return labelled.select("uuid", "arrival_date", "event_date", "label")


def ip_lookup_daily(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The per-site, per-day client address side table, written and read back."""
    target = out or work_dir(spark, "ip-lookup")
    side = ip_lookup(_enriched(spark, tables_dir))
    sinks.write_partitioned(side, target, ["site", "day"])
    return read_parquet(spark, target, side.schema).select(
        "site", "day", "c_ip", "user", "first_seen", "last_seen", "hits")


def keyed_bulk_load(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Load enriched rows into a table keyed by request id; the newest arrival day survives.

    All arrival-day batches load at once, which equals loading them oldest first.
    """
    target = table or work_dir(spark, "keyed")
    sinks.bulk_upsert(_enriched(spark, tables_dir), target)
    return sinks.read_keyed(spark, target).select(
        "uuid", "arrival_date", "site", "datetime", "cs_username", "cs_host", "sc_bytes", "cs_bytes")


def lookup_requests(spark: SparkSession, tables_dir: str, ids: DataFrame | None = None, table: str | None = None) -> DataFrame:
    """Records of a list of request ids (``uuid``), fetched from the keyed table with categories as a list.

    Without ``ids`` the requests of the highest threat risk are looked up.
    """
    target, rows = table or work_dir(spark, "keyed-lists"), _enriched(spark, tables_dir)
    if table is None:
        sinks.bulk_upsert(sinks.split_lists(rows, ["cs_categories"]), target)
    if ids is None:
        ids = rows.where("cs_threat_risk = '10'").select("uuid").union(spark.range(1).select(F.lit("no-such-request")))
    return sinks.read_keyed(spark, target, ids=ids).select(
        "uuid", "datetime", "site", "cs_username", "cs_host", F.col("cs_categories").alias("categories"))


def publish_records(spark: SparkSession, tables_dir: str, sink: str | None = None) -> DataFrame:
    """Each enriched row as a keyed JSON message, written to a file sink and read back."""
    target = sink or work_dir(spark, "messages")
    rows = _enriched(spark, tables_dir)
    sinks.publish_records(rows, target, key="uuid")
    return read_parquet(spark, target, sinks.to_messages(rows).schema).select("key", "value")


# --- DuckDB statements of the same jobs, used by the tests as oracles --------------------------
# They assume the session time zone is UTC and the tables are registered as views.

_FOLDER_DATE = (r"(CASE WHEN regexp_matches(date, '^[0-9]{2}-[0-9]{2}-[0-9]{4}$') "
                r"THEN try_strptime(date, '%m-%d-%Y')::DATE END)")

WRITE_ENRICHED_SQL = r"""
SELECT site, arrival_date, date, count(*) AS rows, sum(coalesce(sc_bytes, 0)) AS sc_bytes
FROM enriched_requests GROUP BY 1, 2, 3
"""

SCAN_ENRICHED_SQL = r"""
SELECT uuid, site, arrival_date, date, datetime FROM enriched_requests
WHERE arrival_date IN (DATE '2024-02-28', DATE '2024-02-29', DATE '2024-03-01')
"""

SCAN_LOOKBACK_SQL = f"""
SELECT uuid, site, arrival_date, {_FOLDER_DATE} AS event_date FROM enriched_requests
WHERE arrival_date BETWEEN DATE '2024-03-14' AND DATE '2024-03-20'
  AND {_FOLDER_DATE} BETWEEN DATE '2024-03-15' AND DATE '2024-03-20'
"""

QUARANTINE_BAD_DATES_SQL = f"""
SELECT uuid, site, arrival_date, date FROM enriched_requests WHERE {_FOLDER_DATE} IS NULL
"""

FILTER_INTERVALS_SQL = r"""
SELECT uuid, datetime FROM enriched_requests
WHERE (datetime >= TIMESTAMPTZ '2024-02-10 00:00:00+00' AND datetime < TIMESTAMPTZ '2024-02-12 00:00:00+00')
   OR (datetime >= TIMESTAMPTZ '2024-03-01 06:00:00+00' AND datetime < TIMESTAMPTZ '2024-03-01 18:00:00+00')
   OR (datetime >= TIMESTAMPTZ '2024-03-31 00:00:00+00' AND datetime < TIMESTAMPTZ '2024-04-02 00:00:00+00')
"""

PARTITION_PATHS_SQL = r"""
WITH runs AS (
  SELECT trim(site) AS site, o AS overridden,
         CASE WHEN o THEN DATE '2024-03-05' ELSE DATE '2024-03-21' - 1 END AS run_date
  FROM site_config, (VALUES (true), (false)) v(o)),
d AS (
  SELECT *, site || '/rawdata/' || strftime(run_date, '%Y/%m/%d') AS raw_dir FROM runs)
SELECT site, overridden, run_date, raw_dir,
       site || '/rawdata/' || strftime(run_date, '%Y/%m') AS month_dir,
       site || '/enriched/' || strftime(run_date, '%Y/%m/%d') AS enriched_dir,
       site || '/enriched/phoenix/' || strftime(run_date, '%Y/%m/%d') AS keyed_dir,
       site || '/enriched/ip/' || strftime(run_date, '%Y/%m/%d') AS ip_dir,
       try_strptime(right(raw_dir, 10), '%Y/%m/%d')::DATE AS parsed_date
FROM d
"""

DAY_INTERVAL_SQL = f"""
SELECT date, start, start + 1 AS "end",
       strftime(start, '%Y-%m-%d') || '_' || strftime(start + 1, '%Y-%m-%d') AS interval
FROM (SELECT DISTINCT date, {_FOLDER_DATE} AS start FROM enriched_requests)
WHERE start IS NOT NULL
"""

COVERING_INTERVAL_SQL = f"""
SELECT site, arrival_date, coalesce(min({_FOLDER_DATE}), DATE '2024-04-01') AS start,
       coalesce(max({_FOLDER_DATE}), DATE '2024-04-01') + 1 AS "end"
FROM enriched_requests GROUP BY 1, 2
"""

ROUTE_LATE_SQL = r"""
SELECT uuid, arrival_date, CAST(datetime AS DATE) AS event_date,
       CASE WHEN datetime IS NULL THEN 'unknown'
            WHEN CAST(datetime AS DATE) < arrival_date - 5 THEN 'late'
            WHEN CAST(datetime AS DATE) > arrival_date THEN 'future'
            ELSE 'on_time' END AS label
FROM enriched_requests
"""

IP_LOOKUP_DAILY_SQL = r"""
SELECT site, CAST(datetime AS DATE) AS day, c_ip,
       lower(regexp_replace(cs_username, '^\s+|\s+$', '', 'g')) AS "user",
       min(datetime) AS first_seen, max(datetime) AS last_seen, count(*) AS hits
FROM enriched_requests WHERE datetime IS NOT NULL GROUP BY 1, 2, 3, 4
"""

KEYED_BULK_LOAD_SQL = r"""
SELECT DISTINCT ON (uuid) uuid, arrival_date, site, datetime, cs_username, cs_host, sc_bytes, cs_bytes
FROM enriched_requests ORDER BY uuid, arrival_date DESC
"""

LOOKUP_REQUESTS_SQL = r"""
SELECT DISTINCT ON (uuid) uuid, datetime, site, cs_username, cs_host, string_split(cs_categories, ';') AS categories
FROM enriched_requests WHERE uuid IN (SELECT uuid FROM enriched_requests WHERE cs_threat_risk = '10')
"""
