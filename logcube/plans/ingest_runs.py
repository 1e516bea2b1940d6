"""Ingest runs over many arrival days: their figures, and a site's lines loaded anew in a corrected layout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logcube.operators.rollup import rollup_daily
from logcube.plans.daily import kept_from_first_run, store_lines
from logcube.session import work_dir
from logcube.sinks import day_loads, rollup_store
from logcube.sources.tables import DAILY_ROLLUP, PROXY_LINES, SITE_CONFIG, USER_DIRECTORY, read_table


def observed_run_metrics(spark: SparkSession, tables_dir: str, loaded_at: str = "2024-04-01 06:00:00",
                         out: str | None = None) -> DataFrame:
    """Ingest every arrival day; what each active site delivered and what became of it.

    All days go into the store in one pass, each as a run of its own that a later one can replace.
    """
    path = out or work_dir(spark, "ingest-runs")
    lines = read_table(spark, tables_dir, PROXY_LINES)
    days = [r.arrival_date for r in lines.select("arrival_date").distinct().collect()]
    store_lines(lines, read_table(spark, tables_dir, SITE_CONFIG), read_table(spark, tables_dir, USER_DIRECTORY),
                dt.datetime.fromisoformat(loaded_at), path, days)
    return day_loads.read_figures(spark, path)


def reingest_site(spark: SparkSession, tables_dir: str, site: str = "sao1", layout: str = "BASIC_B_V2", padded: bool = True,
                  loaded_at: str = "2024-04-01 06:00:00", out: str | None = None) -> DataFrame:
    """Load all lines of a site anew in its corrected layout, and replace its part of the stored data.

    Its enriched rows, malformed lines and rollup rows are replaced on all days, however late the lines
    arrived; those of other sites stay.  Per day and site of the rollup: requests before and after.  A
    rerun of the same correction compares with the state before its first run.
    """
    root = out or work_dir(spark, "reingest")
    store, enriched = f"{root}/rollup", f"{root}/enriched"
    if not rollup_store.store_exists(spark, store):
        rollup_store.init_store(read_table(spark, tables_dir, DAILY_ROLLUP), store)

    def totals(name: str) -> DataFrame:
        return rollup_store.read_store(spark, store).groupBy("day", "site").agg(F.sum("count").alias(name))

    before = kept_from_first_run(totals("before"), f"{root}/before/{site}-{layout}{'-padded' if padded else ''}")
    known = read_table(spark, tables_dir, SITE_CONFIG).select(F.trim("site").alias("site"), "source", "utc_offset_minutes")
    corrected = spark.createDataFrame([(site, layout, padded, False, True)], "site string, layout string, magic_space boolean, new_schema boolean, active boolean")
    lines = read_table(spark, tables_dir, PROXY_LINES).where(F.col("site") == site)
    store_lines(lines, corrected.join(known, "site", "left"), read_table(spark, tables_dir, USER_DIRECTORY),
                dt.datetime.fromisoformat(loaded_at), enriched, site=site)

    ours = F.col("site") == site
    rollup_store.replace_part(spark, store, ours, rollup_daily(day_loads.read_rows(spark, enriched).where(ours)))
    both = before.join(totals("after"), ["day", "site"], "full_outer")
    return both.select("day", "site", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("before", "after")])


# --- DuckDB statements of the same jobs, used by the tests ---------------------------------------

# Data lines as fields: quotes stay on, and a line that ends in a space has an empty last field.
_DATA = r"""
SELECT *, len(v) - (CASE WHEN line LIKE '% ' THEN 0 ELSE 1 END) AS n FROM (
  SELECT *, regexp_extract_all(line, '("[^"]*"|\[[^\]]*\]|[^ ]*)( |$)', 1) AS v FROM proxy_lines WHERE line != '' AND line NOT LIKE '#%')
"""
_DAY_TIME = "try_strptime(trim(v[1], '\"') || ' ' || trim(v[2], '\"'), '%Y-%m-%d %H:%M:%S')"

OBSERVED_RUN_METRICS_SQL = rf"""
WITH sites AS (SELECT trim(site) AS site, CASE WHEN new_schema THEN 'BASIC_B_V3' ELSE trim(layout) END AS layout,
                      CASE WHEN magic_space AND NOT new_schema THEN 1 ELSE 0 END AS pad FROM site_config WHERE active),
widths(layout, width) AS (VALUES ('BASIC_B', 25), ('BASIC_B_V0', 28), ('BASIC_B_V1', 30), ('BASIC_B_V2', 35), ('BASIC_B_V3', 37), ('BASIC_V', 19)),
data AS (SELECT arrival_date, site, n = width + pad AS good,
                CASE layout WHEN 'BASIC_B_V3' THEN try_strptime(trim(v[1], '"'), '[%d/%b/%Y:%H:%M:%S %z]')::TIMESTAMP ELSE {_DAY_TIME} END AS happened,
                lower(trim(trim(CASE layout WHEN 'BASIC_B_V3' THEN v[4] ELSE v[5] END, '"'))) AS name
         FROM ({_DATA}) JOIN sites USING (site) JOIN widths USING (layout)),
found AS (SELECT arrival_date, site, count(*) FILTER (NOT good) AS malformed, count(*) FILTER (good) AS written,
                 count(*) FILTER (good AND happened IS NULL) AS undated,
                 count(*) FILTER (good AND (name IN ('', '-') OR name NOT IN (SELECT lower(trim(username)) FROM user_directory))) AS unknown_users
          FROM data GROUP BY ALL)
SELECT arrival_date, site, files, lines, bytes, coalesce(malformed, 0) AS malformed, coalesce(written, 0) AS written,
       coalesce(undated, 0) AS undated, coalesce(unknown_users, 0) AS unknown_users
FROM (SELECT arrival_date, site, count(DISTINCT file_path) AS files, count(*) AS lines, sum(strlen(line)) AS bytes
      FROM proxy_lines WHERE site IN (SELECT site FROM sites) GROUP BY ALL) LEFT JOIN found USING (arrival_date, site)
"""

REINGEST_SITE_SQL = rf"""
WITH old AS (SELECT day, site, sum(count) AS before FROM daily_rollup GROUP BY ALL),
new AS (SELECT {_DAY_TIME}::DATE AS day, site, count(*) AS after FROM ({_DATA}) WHERE site = 'sao1' AND n = 36 AND day IS NOT NULL GROUP BY ALL)
SELECT day, site, coalesce(before, 0) AS before, CASE WHEN site = 'sao1' THEN coalesce(after, 0) ELSE before END AS after
FROM old FULL JOIN new USING (day, site)
"""
