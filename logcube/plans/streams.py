"""Streaming jobs run to completion over the stored tables.

Each job streams a stored table with an ``availableNow`` trigger (every file
currently present, then stop), checkpoints below the checkpoint root, and
returns the final output read back as a batch DataFrame.  Rerunning with the
same checkpoint resumes without reprocessing files already taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logcube import schemas
from logcube.session import read_parquet, table_path, work_dir
from logcube.sinks import rollup_store
from logcube.sources.tables import ENRICHED, PROXY_LINES, SITE_CONFIG, read_table
from logcube.streaming import jobs


def stream_ingest_raw(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Per raw file: data, malformed and comment line counts, files taken as they arrive."""
    root = run or work_dir(spark, "stream-ingest")
    lines = jobs.table_stream(spark, table_path(tables_dir, PROXY_LINES))
    jobs.stream_ingest_raw(spark, lines, read_table(spark, tables_dir, SITE_CONFIG),
                           f"{root}/counts", f"{root}/quarantine", f"{root}/checkpoint")
    return jobs.read_ingest_counts(spark, f"{root}/counts").select(
        "file_path", "site", "arrival_date", "data_lines", "malformed", "comment_lines")


def stream_rollup(spark: SparkSession, tables_dir: str, run: str | None = None,
                  lookback: int = 5) -> DataFrame:
    """The full daily rollup kept current as enriched rows stream in, too-late rows left out."""
    root = run or work_dir(spark, "stream-rollup")
    rows = jobs.table_stream(spark, table_path(tables_dir, ENRICHED))
    jobs.stream_rollup(spark, rows, f"{root}/store", f"{root}/checkpoint", lookback)
    return rollup_store.read_store(spark, f"{root}/store").select(*schemas.ROLLUP_COLUMNS)


def stream_site_traffic(spark: SparkSession, tables_dir: str, run: str | None = None, lookback: int = 5) -> DataFrame:
    """Live requests and bytes per site and day, kept as rows stream in; too-late rows counted apart."""
    root = run or work_dir(spark, "stream-traffic")
    jobs.stream_site_traffic(jobs.table_stream(spark, table_path(tables_dir, ENRICHED)), f"{root}/totals", f"{root}/checkpoint", lookback)
    return jobs.read_site_traffic(spark, f"{root}/totals")


def stream_route_late(spark: SparkSession, tables_dir: str, run: str | None = None,
                      lookback: int = 5) -> DataFrame:
    """The delta table of too-late rows, partitioned by arrival day, filled from a stream."""
    root = run or work_dir(spark, "stream-late")
    rows = jobs.table_stream(spark, table_path(tables_dir, ENRICHED))
    jobs.stream_route_late(rows, f"{root}/delta", f"{root}/checkpoint", lookback)
    schema = jobs.late_rows_schema(rows)
    return read_parquet(spark, f"{root}/delta", schema).select("uuid", "arrival_date", "event_date")


def stream_ip_lookup(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """The client-address side table kept current as enriched rows stream in."""
    root = run or work_dir(spark, "stream-ip")
    rows = jobs.table_stream(spark, table_path(tables_dir, ENRICHED))
    jobs.stream_ip_lookup(spark, rows, f"{root}/partials", f"{root}/checkpoint")
    return jobs.read_ip_lookup(spark, f"{root}/partials").select(
        "site", "day", "c_ip", "user", "first_seen", "last_seen", "hits")


# --- DuckDB statements of the final stream outputs, used by the tests as oracles ---------------
# They assume the session time zone is UTC and the tables are registered as views.

STREAM_ROLLUP_SQL = (
    f"SELECT CAST(datetime AS DATE) AS day, {', '.join(schemas.ROLLUP_DIMENSIONS)}, count(*) AS count, "
    "sum(coalesce(sc_bytes, 0)) AS sc_bytes, sum(coalesce(cs_bytes, 0)) AS cs_bytes "
    "FROM enriched_requests WHERE datetime IS NOT NULL "
    "AND CAST(datetime AS DATE) >= arrival_date - 5 GROUP BY ALL")

STREAM_ROUTE_LATE_SQL = r"""
SELECT uuid, arrival_date, CAST(datetime AS DATE) AS event_date FROM enriched_requests
WHERE datetime IS NOT NULL AND CAST(datetime AS DATE) < arrival_date - 5
"""

STREAM_IP_LOOKUP_SQL = r"""
SELECT site, CAST(datetime AS DATE) AS day, c_ip,
       lower(regexp_replace(cs_username, '^\s+|\s+$', '', 'g')) AS "user",
       min(datetime) AS first_seen, max(datetime) AS last_seen, count(*) AS hits
FROM enriched_requests WHERE datetime IS NOT NULL GROUP BY 1, 2, 3, 4
"""

STREAM_SITE_TRAFFIC_SQL = r"""
SELECT site, CAST(datetime AS DATE) AS day, count(*) FILTER (NOT late) AS requests,
       coalesce(sum(sc_bytes) FILTER (NOT late), 0) AS sc_bytes, coalesce(sum(cs_bytes) FILTER (NOT late), 0) AS cs_bytes,
       count(*) FILTER (late) AS late
FROM (SELECT *, CAST(datetime AS DATE) < arrival_date - 5 AS late FROM enriched_requests WHERE datetime IS NOT NULL)
GROUP BY 1, 2
"""
