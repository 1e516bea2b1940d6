"""Jobs over file listings of the landing areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logcube.operators import files
from logcube.session import path_exists, work_dir
from logcube.sinks import intake
from logcube.sinks import tables as sinks
from logcube.sources.tables import FILE_LISTING, PROXY_LINES, read_table


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FILE_LISTING)


def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct files below the spool and landed roots, with base names and sizes."""
    return files.file_manifest(_listing(spark, tables_dir), ("local", "raw"))


def new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files present in the spool but not yet landed, by base name per site."""
    return files.new_files(_listing(spark, tables_dir), "local", "raw")


def mark_processed(spark: SparkSession, tables_dir: str, folder: str = "rawdata/2024/03/05",
                   ledger: str | None = None) -> DataFrame:
    """Record a landed batch's files as consumed; return the files marked by this run.

    The marks are appended to a ledger of consumed files, which is what
    releases the landed copies: later scans and reruns skip every path in
    it, so running again yields no rows.
    """
    target = ledger or work_dir(spark, "ledger")
    batch = files.batch_files(_listing(spark, tables_dir), "raw", folder)
    known = spark.read.parquet(target) if path_exists(spark, target) else None
    marks = files.to_mark(batch, known).select("path", "site", "file_name", "marked_name")
    staging = work_dir(spark, "ledger-stage")
    marks.write.parquet(staging)
    staged = spark.read.parquet(staging)
    sinks.append_table(staged.withColumn("consumed_at", F.current_timestamp()), target)
    return staged


def consume_landed_files(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Take in every landed file once; return what became of each file."""
    target = out or work_dir(spark, "intake")
    intake.take_in(read_table(spark, tables_dir, PROXY_LINES), target)
    return intake.read_ledger(spark, target).select(*intake.FILE, "outcome", "lines")


def stage_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, bytes and lines per site and processing stage."""
    return files.stage_metrics(_listing(spark, tables_dir), read_table(spark, tables_dir, PROXY_LINES))


# --- DuckDB statements of the same jobs, used by the tests as oracles --------------------------

FILE_MANIFEST_SQL = r"""
SELECT path, min(zone) AS zone, regexp_extract(path, '([^/]*)$', 1) AS file_name,
       max(size_bytes) AS size_bytes, max(modified_at) AS modified_at
FROM file_listing WHERE zone IN ('local', 'raw') GROUP BY path
"""

NEW_FILES_SQL = r"""
SELECT DISTINCT site, file_name FROM file_listing s WHERE zone = 'local'
AND NOT EXISTS (SELECT 1 FROM file_listing t WHERE t.zone = 'raw' AND t.site = s.site
                AND t.file_name = s.file_name)
"""

MARK_PROCESSED_SQL = r"""
SELECT DISTINCT path, site, regexp_extract(path, '([^/]*)$', 1) AS file_name,
       regexp_extract(path, '([^/]*)$', 1) || '.processed' AS marked_name
FROM file_listing WHERE zone = 'raw' AND contains(path, '/rawdata/2024/03/05/')
  AND NOT ends_with(regexp_extract(path, '([^/]*)$', 1), '.processed')
"""

CONSUME_LANDED_FILES_SQL = r"""
WITH f AS (SELECT site, arrival_date, file_path, regexp_extract(file_path, '([^/]*)$', 1) AS name, count(*) AS n
           FROM proxy_lines GROUP BY 1, 2, 3),
o AS (SELECT *, CASE WHEN ends_with(name, '.processed') THEN 'marked'
                     WHEN arrival_date > min(arrival_date) OVER (PARTITION BY site, regexp_replace(name, '\.processed$', ''))
                     THEN 'repeat' ELSE 'consumed' END AS outcome FROM f)
SELECT site, arrival_date, file_path, outcome, CASE WHEN outcome = 'consumed' THEN n ELSE 0 END AS lines FROM o
"""

STAGE_METRICS_SQL = r"""
WITH p AS (SELECT site, zone, path, max(size_bytes) AS size_bytes FROM file_listing GROUP BY 1, 2, 3),
z AS (SELECT site, zone, count(*) AS files, sum(size_bytes) AS bytes FROM p GROUP BY 1, 2),
l AS (SELECT l.site, count(*) AS n FROM proxy_lines l
      WHERE EXISTS (SELECT 1 FROM p WHERE p.zone = 'raw' AND p.site = l.site AND p.path = l.file_path)
      GROUP BY 1)
SELECT z.site, z.zone, z.files, z.bytes,
       CASE WHEN z.zone = 'raw' THEN coalesce(l.n, 0) END AS lines
FROM z LEFT JOIN l ON l.site = z.site
"""
