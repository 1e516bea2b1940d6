"""Jobs over raw proxy and access log lines.

Each job takes a Spark session and the folder holding the stored tables and
returns a lazy DataFrame; the parameters the daily flow uses are defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logcube import schemas
from logcube.functions.fields import is_data_line
from logcube.functions.text import base_name
from logcube.functions.url import split_url as url_parts
from logcube.operators import layouts, normalize
from logcube.operators.files import changed_redeliveries as compared_deliveries
from logcube.sinks import tables as sinks
from logcube.session import work_dir
from logcube.sources import access, raw
from logcube.sources.tables import (ACCESS_LINES, ENRICHED, LAYOUT_RULES, MIXED_LINES, PROXY_LINES,
                                    SITE_CONFIG, read_table)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PROXY_LINES)


def _config(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SITE_CONFIG)


def scan_logs(spark: SparkSession, tables_dir: str, site: str = "tor1",
              layout: str = "BASIC_B") -> DataFrame:
    """One site's data lines in a given layout, malformed lines flagged with null fields."""
    lines = _lines(spark, tables_dir).where(F.col("site") == site)
    return raw.scan_logs(lines, layout)


def scan_padded_logs(spark: SparkSession, tables_dir: str, site: str = "sao1",
                     layout: str = "BASIC_B_V2") -> DataFrame:
    """A padded site's lines: the blank field before sc_status is skipped, later fields aligned."""
    lines = _lines(spark, tables_dir).where(F.col("site") == site)
    parsed = raw.scan_logs(lines, layout, pad=True)
    return parsed.select("file_path", "line_no", "malformed", "sc_status", "s_action",
                         "cs_method", "cs_host", "sc_bytes", "cs_bytes", "cs_threat_risk")


def scan_versioned_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All active sites' data lines, each in its resolved layout, as common fields."""
    parsed = raw.scan_versioned_logs(_lines(spark, tables_dir), _config(spark, tables_dir),
                                     ["cs_username", "cs_host", "sc_status", "sc_bytes"])
    return parsed.select("file_path", "line_no", "site", "layout", "malformed",
                         "cs_username", "cs_host", "sc_status", "sc_bytes")


def ingest_mixed_layouts(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Data lines of sites whose files mix layouts; malformed ones also go to a quarantine table."""
    lines = raw.route_by_patterns(read_table(spark, tables_dir, MIXED_LINES), read_table(spark, tables_dir, LAYOUT_RULES))
    data = lines.where(F.col("kind") == "data")
    sinks.write_partitioned(data.where("malformed").select("file_path", "line_no", "line", "site", "arrival_date"),
                            quarantine or work_dir(spark, "quarantine"), ["site", "arrival_date"])
    common = ["cs_username", "cs_host", "sc_status", "sc_bytes", "r_ip"]
    fields = data.select("file_path", "line_no", "site", "layout", "padded", "malformed",
                         *raw.extract_fields(data, ["date", "time", "localtime", *common]))
    return normalize.derive_event_time(fields).select(
        "file_path", "line_no", "site", "layout", "padded", "malformed", "datetime", *common)


def _well_formed(spark: SparkSession, tables_dir: str, names: list[str]) -> DataFrame:
    classified = raw.classify_lines(_lines(spark, tables_dir),
                                    raw.resolve_site_layouts(_config(spark, tables_dir)))
    good = classified.where((F.col("kind") == "data") & ~F.col("malformed"))
    return good.select("file_path", "line_no", "site", "arrival_date", "utc_offset_minutes",
                       *raw.extract_fields(good, names))


def derive_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC request time and event day of every well-formed line of the active sites."""
    fields = _well_formed(spark, tables_dir, ["date", "time", "localtime", "timestamp"])
    timed = normalize.derive_event_time(fields)
    return timed.select("file_path", "line_no", "site", "datetime", "event_date")


def normalize_case(spark: SparkSession, tables_dir: str, site: str = "ams1",
                   layout: str = "BASIC_B_V3") -> DataFrame:
    """One site's well-formed lines with the main flow's case rules applied."""
    lines = _lines(spark, tables_dir).where(F.col("site") == site)
    parsed = raw.scan_logs(lines, layout).where(~F.col("malformed"))
    cased = normalize.normalize_case(parsed)
    return cased.select("file_path", "line_no", "cs_username",
                        *schemas.LOWER_CASE_COLUMNS[1:-1], *schemas.UPPER_CASE_COLUMNS)


def map_fields(spark: SparkSession, tables_dir: str, site: str = "vnd1") -> DataFrame:
    """The second log format's well-formed lines, renamed to the common field names."""
    lines = _lines(spark, tables_dir).where(F.col("site") == site)
    parsed = raw.scan_logs(lines, "BASIC_V").where(~F.col("malformed"))
    timed = normalize.derive_event_time(parsed)
    mapped = normalize.map_fields(timed)
    return mapped.select("file_path", "line_no", "datetime", "action", "sc_status", "bytes_in",
                         "cs_method", "src_user", "src_ip", "dst_host", "content_type",
                         "bytes_out", "dst_ip", "dst_port", "auth_group", "category",
                         "cs_user_agent", "cs_url", "cs_uri_path")


def split_url(spark: SparkSession, tables_dir: str, site: str = "vnd1") -> DataFrame:
    """Whole request URLs of the second format split into their parts."""
    lines = _lines(spark, tables_dir).where(F.col("site") == site)
    parsed = raw.scan_logs(lines, "BASIC_V").where(~F.col("malformed"))
    parts = url_parts("cs_url")
    return parsed.select("file_path", "line_no", "cs_url",
                         *[parts[k].alias(k) for k in
                           ("scheme", "host", "port", "path", "query", "extension")])


def line_counts(classified: DataFrame) -> DataFrame:
    """Comment, empty, good and malformed line counts per site and arrival day."""
    def n(cond):
        return F.count(F.when(cond, 1)).cast("bigint")
    kind = F.col("kind")
    return (classified.groupBy("site", "arrival_date")
            .agg(n(kind == "comment").alias("comments"), n(kind == "empty").alias("empty"),
                 n((kind == "data") & ~F.col("malformed")).alias("good"),
                 n(F.col("malformed")).alias("malformed"),
                 F.count(F.lit(1)).cast("bigint").alias("total")))


def raw_line_validation(spark: SparkSession, tables_dir: str,
                        quarantine: str | None = None) -> DataFrame:
    """Line counts per site and arrival day; malformed lines written to a quarantine table."""
    classified = raw.classify_lines(_lines(spark, tables_dir),
                                    raw.resolve_site_layouts(_config(spark, tables_dir)))
    target = quarantine or work_dir(spark, "quarantine")
    bad = classified.where(F.col("malformed")).select(
        "file_path", "line_no", "line", "site", "arrival_date")
    sinks.write_partitioned(bad, target, ["site", "arrival_date"])
    return line_counts(classified)


def raw_enriched_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed raw lines against enriched rows per site and arrival day."""
    classified = raw.classify_lines(_lines(spark, tables_dir),
                                    raw.resolve_site_layouts(_config(spark, tables_dir)))
    good = (classified.where((F.col("kind") == "data") & ~F.col("malformed"))
            .groupBy("site", "arrival_date").agg(F.count(F.lit(1)).cast("bigint").alias("raw_good")))
    enriched = (read_table(spark, tables_dir, ENRICHED).groupBy("site", "arrival_date")
                .agg(F.count(F.lit(1)).cast("bigint").alias("enriched")))
    both = good.join(enriched, ["site", "arrival_date"], "full_outer")
    zero = F.lit(0).cast("bigint")
    return both.select("site", "arrival_date",
                       F.coalesce("raw_good", zero).alias("raw_good"),
                       F.coalesce("enriched", zero).alias("enriched")).withColumn(
        "difference", F.col("raw_good") - F.col("enriched"))


def union_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every active site's data lines in one table, duplicates kept."""
    active = _config(spark, tables_dir).where(F.col("active")).select(F.trim("site").alias("site"))
    lines = _lines(spark, tables_dir).where(is_data_line("line"))
    return lines.join(active, "site", "left_semi").select("site", "file_path", "line_no", "line")


def add_lineage(spark: SparkSession, tables_dir: str, source: str = "proxy",
                loaded_at: str = "2024-04-01 06:00:00") -> DataFrame:
    """Data lines with file name, load time, source, site and a deterministic row id."""
    lines = _lines(spark, tables_dir).where(is_data_line("line"))
    out = normalize.add_lineage(lines, source, dt.datetime.fromisoformat(loaded_at))
    return out.select("file_path", "line_no", "file_name", "insert_datetime", "source", "site",
                      "uuid")


def missing_site_report(spark: SparkSession, tables_dir: str,
                        arrival_date: str = "2024-03-05") -> DataFrame:
    """Each active site's raw input for one arrival day; sites without any are 'skipped'."""
    day = dt.date.fromisoformat(arrival_date)
    active = _config(spark, tables_dir).where(F.col("active")).select(F.trim("site").alias("site"))
    lines = _lines(spark, tables_dir).where(F.col("arrival_date") == F.lit(day))
    per_site = lines.groupBy("site").agg(
        F.count_distinct("file_path").cast("bigint").alias("files"),
        F.count(F.when(is_data_line("line"), 1)).cast("bigint").alias("lines"))
    zero = F.lit(0).cast("bigint")
    report = active.join(per_site, "site", "left").select(
        "site", F.coalesce("files", zero).alias("files"), F.coalesce("lines", zero).alias("lines"))
    return report.withColumn("status", F.when(F.col("files") == 0, "skipped").otherwise("ok"))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw files delivered again under the same name in another arrival folder."""
    lines = _lines(spark, tables_dir).withColumn("file_name", base_name("file_path"))
    per_day = (lines.groupBy("site", "file_name", "arrival_date")
               .agg(F.count(F.lit(1)).alias("_lines")))
    agg = per_day.groupBy("site", "file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("folders"),
        F.min("arrival_date").alias("first_arrival"), F.max("arrival_date").alias("last_arrival"),
        F.sum("_lines").cast("bigint").alias("lines"))
    return agg.where(F.col("folders") > 1)


def scan_unprocessed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line except those of files already marked consumed by a '.processed' suffix."""
    lines = _lines(spark, tables_dir)
    return lines.where(~F.col("file_path").endswith(".processed")).select(
        "file_path", "line_no", "line")


def land_raw(spark: SparkSession, tables_dir: str, site: str = "ams1",
             arrival_date: str = "2024-03-05", landing: str | None = None) -> DataFrame:
    """Load one site-day into the landing zone."""
    target = landing or work_dir(spark, "landing")
    lines = _lines(spark, tables_dir)
    sinks.land_raw(lines, target, site, arrival_date)
    day = dt.date.fromisoformat(arrival_date)
    landed = sinks.read_landing(spark, target)
    return (landed.where((F.col("site") == site) & (F.col("arrival_date") == F.lit(day)))
            .select("site", "arrival_date", "file_path", "line_no", "line"))


def scan_access_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access-log lines parsed into typed columns with a bad-line flag."""
    return access.scan_access_logs(read_table(spark, tables_dir, ACCESS_LINES))


def access_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes per web-server host, day and status."""
    return access.access_status_summary(scan_access_logs(spark, tables_dir))


def add_reserved_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access-log rows with the 23 spare enriched columns appended."""
    rows = read_table(spark, tables_dir, ACCESS_LINES).select("file_path", "line_no")
    return normalize.add_reserved_columns(rows)


def infer_site_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The layout that each raw file really has, and whether its site is configured for it."""
    lines = _lines(spark, tables_dir).unionByName(read_table(spark, tables_dir, MIXED_LINES))
    sites = layouts.configured_layouts(_config(spark, tables_dir), read_table(spark, tables_dir, LAYOUT_RULES))
    return layouts.infer_layouts(lines).join(sites, "site", "left").select(
        "file_path", "site", "layout", "padded", "lines", "fitting", layouts.as_configured().alias("as_configured"))


def changed_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redelivered raw files that aren't equal to their earlier delivery, or are, by their lines."""
    return compared_deliveries(_lines(spark, tables_dir))


# --- DuckDB statements of the same jobs, used by the tests as oracles --------------------------

UNION_SITES_SQL = r"""
SELECT l.site, l.file_path, l.line_no, l.line FROM proxy_lines l
WHERE l.line <> '' AND NOT starts_with(l.line, '#')
  AND l.site IN (SELECT trim(site) FROM site_config WHERE active)
"""

SCAN_UNPROCESSED_SQL = r"""
SELECT file_path, line_no, line FROM proxy_lines WHERE NOT ends_with(file_path, '.processed')
"""

MISSING_SITE_REPORT_SQL = r"""
WITH a AS (SELECT trim(site) AS site FROM site_config WHERE active),
l AS (SELECT site, count(DISTINCT file_path) AS files,
             count(*) FILTER (WHERE line <> '' AND NOT starts_with(line, '#')) AS lines
      FROM proxy_lines WHERE arrival_date = DATE '2024-03-05' GROUP BY 1)
SELECT a.site, coalesce(l.files, 0) AS files, coalesce(l.lines, 0) AS lines,
       CASE WHEN coalesce(l.files, 0) = 0 THEN 'skipped' ELSE 'ok' END AS status
FROM a LEFT JOIN l ON l.site = a.site
"""

REDELIVERED_FILES_SQL = r"""
SELECT site, regexp_extract(file_path, '([^/]*)$', 1) AS file_name,
       count(DISTINCT arrival_date) AS folders, min(arrival_date) AS first_arrival,
       max(arrival_date) AS last_arrival, count(*) AS lines
FROM proxy_lines GROUP BY 1, 2 HAVING count(DISTINCT arrival_date) > 1
"""

LAND_RAW_SQL = r"""
SELECT site, arrival_date, file_path, line_no, line FROM proxy_lines
WHERE site = 'ams1' AND arrival_date = DATE '2024-03-05'
"""

ADD_LINEAGE_SQL = r"""
SELECT file_path, line_no, regexp_extract(file_path, '([^/]*)$', 1) AS file_name,
       TIMESTAMPTZ '2024-04-01 06:00:00+00' AS insert_datetime, 'proxy' AS source, site,
       sha256(file_path || chr(9) || line || chr(9) ||
              CAST(row_number() OVER (PARTITION BY file_path, line ORDER BY line_no) AS VARCHAR)) AS uuid
FROM proxy_lines WHERE line <> '' AND NOT starts_with(line, '#')
"""

ADD_RESERVED_COLUMNS_SQL = (
    "SELECT file_path, line_no, "
    + ", ".join(f"CAST(NULL AS VARCHAR) AS c{i}" for i in range(17)) + ", "
    + ", ".join(f"CAST(NULL AS BIGINT) AS m{i}" for i in range(1, 7))
    + " FROM access_lines")

_CLF = (r"""'^(\S+) (\S+) (\S+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} """
        r"""[+-][0-9]{4})\] "(\S+) (\S+) (\S+)" ([0-9]{3}) (\S+) "([^"]*)" "([^"]*)"$'""")

ACCESS_STATUS_SUMMARY_SQL = f"""
WITH p AS (
  SELECT split_part(file_path, '/', 2) AS server,
         try_strptime(regexp_extract(line, {_CLF}, 4), '%d/%b/%Y:%H:%M:%S %z') AS ts,
         CAST(regexp_extract(line, {_CLF}, 8) AS INTEGER) AS status,
         regexp_extract(line, {_CLF}, 9) AS size
  FROM access_lines WHERE regexp_matches(line, {_CLF}))
SELECT server, CAST(ts AS DATE) AS day, status, count(*) AS requests,
       sum(CASE WHEN size = '-' THEN 0 ELSE CAST(size AS BIGINT) END) AS bytes
FROM p WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""

_FIELDS = r"""regexp_extract_all(line, '("[^"]*"|\[[^\]]*\]|[^ ]*)( |$)', 1)"""
INFER_SITE_LAYOUT_SQL = rf"""
WITH every AS (SELECT file_path, site, line FROM proxy_lines UNION ALL SELECT file_path, site, line FROM mixed_lines),
f AS (SELECT file_path, site, {_FIELDS} AS v, line FROM every WHERE line != '' AND line NOT LIKE '#%'),
c AS (SELECT file_path, site, len(v) - (CASE WHEN line LIKE '% ' THEN 0 ELSE 1 END) AS n, trim(v[1], '"') AS x FROM f),
known(kind, n, layout, padded) AS (VALUES ('t', 37, 'BASIC_B_V3', false), ('n', 19, 'BASIC_V', false),
  ('d', 25, 'BASIC_B', false), ('d', 26, 'BASIC_B', true), ('d', 28, 'BASIC_B_V0', false), ('d', 29, 'BASIC_B_V0', true),
  ('d', 30, 'BASIC_B_V1', false), ('d', 31, 'BASIC_B_V1', true), ('d', 35, 'BASIC_B_V2', false), ('d', 36, 'BASIC_B_V2', true)),
fit AS (SELECT file_path, site, k.layout, k.padded, k.n, count(*) AS fitting FROM c JOIN known k ON k.n = c.n AND k.kind =
          CASE WHEN x LIKE '[%]' THEN 't' WHEN regexp_full_match(x, '\d{{4}}-\d\d-\d\d') THEN 'd' WHEN regexp_full_match(x, '-?\d+([.]\d+)?') THEN 'n' END
        GROUP BY file_path, site, k.layout, k.padded, k.n QUALIFY row_number() OVER (PARTITION BY file_path, site ORDER BY count(*) DESC, k.n DESC) = 1),
sites AS (SELECT trim(site) AS site, CASE WHEN new_schema THEN 'BASIC_B_V3' ELSE trim(layout) END AS l, NOT new_schema AND magic_space AS p FROM site_config
          UNION ALL SELECT site, layout, false FROM layout_rules)
SELECT a.file_path, a.site, layout, padded, lines, coalesce(fitting, 0) AS fitting, coalesce(layout = l AND padded = p, false) AS as_configured
FROM (SELECT file_path, site, count(*) AS lines FROM c GROUP BY ALL) a LEFT JOIN fit USING (file_path, site) LEFT JOIN sites USING (site)
"""

CHANGED_REDELIVERIES_SQL = r"""
WITH files AS (SELECT DISTINCT file_path, site, arrival_date, regexp_replace(regexp_extract(file_path, '[^/]*$'), '[.]processed$', '') AS name FROM proxy_lines),
pairs AS (SELECT *, lag(file_path) OVER (PARTITION BY site, name ORDER BY arrival_date, file_path) AS earlier_path FROM files QUALIFY earlier_path IS NOT NULL),
n AS (SELECT file_path, line, count(*) AS n FROM proxy_lines GROUP BY 1, 2),
d AS (SELECT pair, line, sum(n) AS d FROM (
        SELECT p.file_path AS pair, line, n FROM pairs p JOIN n ON n.file_path = p.file_path UNION ALL
        SELECT p.file_path, line, -n FROM pairs p JOIN n ON n.file_path = p.earlier_path) GROUP BY 1, 2),
s AS (SELECT pair, sum(greatest(d, 0)) AS added, sum(greatest(-d, 0)) AS missing FROM d GROUP BY 1)
SELECT file_path, site, earlier_path, CASE WHEN added = 0 AND missing = 0 THEN 'equal' WHEN missing = 0 THEN 'longer' ELSE 'changed' END AS verdict,
       added, missing FROM pairs JOIN s ON pair = file_path
"""
