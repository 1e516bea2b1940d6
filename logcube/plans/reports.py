"""Report jobs over the enriched request table and its lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logcube.operators import enrich, reports
from logcube.sources.tables import ENRICHED, ORG_SNAPSHOTS, USER_DIRECTORY, read_table


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ENRICHED)


def top_hosts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten hosts with the most requests on each event day."""
    return reports.top_hosts_daily(_enriched(spark, tables_dir), k=10)


def user_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, bytes and distinct hosts per user and event day."""
    return reports.user_daily_activity(_enriched(spark, tables_dir))


def blocked_requests_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Denied requests per event day, site and category, with their share."""
    return reports.blocked_requests_report(_enriched(spark, tables_dir))


def denied_category_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, the week-over-week change in the denied share."""
    return reports.denied_category_trend(_enriched(spark, tables_dir))


def user_session_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and day, sessions split on 30-minute gaps with request and byte totals."""
    return reports.user_session_activity(_enriched(spark, tables_dir))


def threat_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct users per site and threat-risk level."""
    return reports.threat_risk_summary(_enriched(spark, tables_dir))


def virus_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request with a detected virus, once per request id."""
    return reports.virus_detections(_enriched(spark, tables_dir))


def hourly_traffic_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes per site and UTC hour."""
    return reports.hourly_traffic_series(_enriched(spark, tables_dir))


def host_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each host was first and last requested, and by how many users."""
    return reports.host_first_seen(_enriched(spark, tables_dir))


def company_daily_traffic(spark: SparkSession, tables_dir: str,
                          snapshot_date: str | None = "2024-03-31") -> DataFrame:
    """Requests and bytes per company and event day, via the directory and an org snapshot.

    With ``snapshot_date=None`` the latest snapshot is used (a scalar subquery
    Spark evaluates once and applies as a filter literal).
    """
    snapshots = read_table(spark, tables_dir, ORG_SNAPSHOTS)
    companies = enrich.snapshot_companies(snapshots, snapshot_date)
    users = read_table(spark, tables_dir, USER_DIRECTORY).select("username", "vid", "vzeid",
                                                                 "updated_at")
    directory = enrich.current_directory(users)
    return reports.company_daily_traffic(_enriched(spark, tables_dir), directory, companies)


def top_users_by_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five users downloading the most bytes per site and event day."""
    return reports.top_users_by_bytes(_enriched(spark, tables_dir), k=5)


def application_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct users per web application and operation."""
    return reports.application_usage(_enriched(spark, tables_dir))


def supplier_country_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, bytes and failures per site and upstream supplier country."""
    return reports.supplier_country_traffic(_enriched(spark, tables_dir))


def partition_date_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows filed under an event-date folder that disagrees with their time."""
    return reports.partition_date_mismatch(_enriched(spark, tables_dir))


def approx_distinct_users_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per site and event day."""
    return reports.approx_distinct_users_daily(_enriched(spark, tables_dir))


def approx_time_taken_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of response time per site."""
    return reports.approx_time_taken_quantiles(_enriched(spark, tables_dir))


def heavy_hitter_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts taking at least 1% of a day's requests."""
    return reports.heavy_hitter_hosts(_enriched(spark, tables_dir), share=0.01)


def approx_distinct_hosts_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct hosts each user visited over the whole period."""
    return reports.approx_distinct_hosts_by_user(_enriched(spark, tables_dir))


def dedupe_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request id (all columns kept); shown as key and a few columns."""
    deduped = reports.dedupe_enriched(_enriched(spark, tables_dir))
    return deduped.select("uuid", "site", "arrival_date", "datetime", "sc_bytes")


def lookup_miss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose user is missing from the directory, per site and event day."""
    return reports.lookup_miss_report(_enriched(spark, tables_dir),
                                      read_table(spark, tables_dir, USER_DIRECTORY))


def late_backlog_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late, future-dated and undated rows per site and arrival day."""
    return reports.late_backlog_by_site(_enriched(spark, tables_dir), lookback=5)


def arrival_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per site, arrival day and day lag between event and arrival."""
    return reports.arrival_lag_profile(_enriched(spark, tables_dir))


def user_directory_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current directory entry per normalised username."""
    return enrich.current_directory(read_table(spark, tables_dir, USER_DIRECTORY))


def org_snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People whose company changed between consecutive organisation snapshots."""
    return enrich.company_changes(read_table(spark, tables_dir, ORG_SNAPSHOTS))


def enrich_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched requests with vid and vzeid attached from the directory."""
    rows = _enriched(spark, tables_dir).select("uuid", "cs_username")
    out = enrich.enrich_users(rows, read_table(spark, tables_dir, USER_DIRECTORY))
    return out.select("uuid", "cs_username", "vid", "vzeid")


def enrich_org(spark: SparkSession, tables_dir: str, snapshot_date: str | None = "2024-02-29") -> DataFrame:
    """Enriched requests with the company name of one dated org snapshot."""
    rows = _enriched(spark, tables_dir).select("uuid", "vzeid")
    out = enrich.enrich_org(rows, read_table(spark, tables_dir, ORG_SNAPSHOTS), snapshot_date)
    return out.select("uuid", "vzeid", "company_name")


# --- DuckDB statements of the same reports, used by the tests as oracles -----------------------
# They assume the session time zone is UTC and the tables are registered as views.

TOP_HOSTS_DAILY_SQL = r"""
WITH h AS (
  SELECT CAST(datetime AS DATE) AS day,
         lower(regexp_replace(cs_host, '^\s+|\s+$', '', 'g')) AS host,
         count(*) AS requests, sum(coalesce(sc_bytes, 0)) AS sc_bytes
  FROM enriched_requests WHERE datetime IS NOT NULL AND cs_host IS NOT NULL GROUP BY 1, 2)
SELECT day, CAST(rank AS INTEGER) AS rank, host, requests, sc_bytes FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY requests DESC, host ASC) AS rank FROM h)
WHERE rank <= 10
"""

USER_DAILY_ACTIVITY_SQL = r"""
SELECT CAST(datetime AS DATE) AS day, u AS "user", count(*) AS requests,
       sum(coalesce(sc_bytes, 0)) AS sc_bytes, sum(coalesce(cs_bytes, 0)) AS cs_bytes,
       count(DISTINCT lower(cs_host)) AS hosts
FROM (SELECT *, lower(regexp_replace(cs_username, '^\s+|\s+$', '', 'g')) AS u FROM enriched_requests)
WHERE datetime IS NOT NULL AND u IS NOT NULL AND u <> ''
GROUP BY 1, 2
"""

BLOCKED_REQUESTS_REPORT_SQL = r"""
SELECT CAST(datetime AS DATE) AS day, site, lower(cs_categories) AS category, count(*) AS requests,
       count(*) FILTER (WHERE upper(sc_filter_result) = 'DENIED') AS denied,
       (count(*) FILTER (WHERE upper(sc_filter_result) = 'DENIED'))::DOUBLE / count(*) AS share
FROM enriched_requests WHERE datetime IS NOT NULL GROUP BY 1, 2, 3
"""

DENIED_CATEGORY_TREND_SQL = r"""
WITH weeks AS (
  SELECT lower(cs_categories) AS category, CAST(date_trunc('week', datetime) AS DATE) AS week, count(*) AS requests,
         count(*) FILTER (WHERE upper(sc_filter_result) = 'DENIED') AS denied
  FROM enriched_requests WHERE datetime IS NOT NULL GROUP BY 1, 2)
SELECT w.category, w.week, w.requests, w.denied, w.denied::DOUBLE / w.requests AS share,
       w.denied::DOUBLE / w.requests - b.denied::DOUBLE / b.requests AS change
FROM weeks w LEFT JOIN weeks b ON w.category IS NOT DISTINCT FROM b.category AND b.week + 7 = w.week
"""

USER_SESSION_ACTIVITY_SQL = r"""
WITH kept AS (
  SELECT lower(regexp_replace(cs_username, '^\s+|\s+$', '', 'g')) AS u, datetime, coalesce(sc_bytes, 0) AS sc,
         coalesce(cs_bytes, 0) AS cs FROM enriched_requests WHERE datetime IS NOT NULL),
marked AS (
  SELECT *, coalesce(datetime - lag(datetime) OVER (PARTITION BY u ORDER BY datetime) >= INTERVAL 30 MINUTE, true) AS starts
  FROM kept WHERE u <> ''),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY u ORDER BY datetime ROWS UNBOUNDED PRECEDING) AS session FROM marked),
sessions AS (
  SELECT u, CAST(min(datetime) AS DATE) AS day, count(*) AS requests, sum(sc) AS sc, sum(cs) AS cs
  FROM numbered GROUP BY u, session)
SELECT u AS "user", day, count(*) AS sessions, sum(requests) AS requests, sum(sc) AS sc_bytes, sum(cs) AS cs_bytes
FROM sessions GROUP BY 1, 2
"""

THREAT_RISK_SUMMARY_SQL = r"""
SELECT site, cs_threat_risk, count(*) AS requests,
       count(DISTINCT lower(regexp_replace(cs_username, '^\s+|\s+$', '', 'g'))) AS users
FROM enriched_requests GROUP BY 1, 2
"""

VIRUS_DETECTIONS_SQL = r"""
SELECT DISTINCT ON (uuid) uuid, datetime, site, cs_username, c_ip, cs_host, cs_uri_path, x_virus_id
FROM enriched_requests
WHERE x_virus_id IS NOT NULL AND regexp_replace(x_virus_id, '^\s+|\s+$', '', 'g') <> ''
"""

HOURLY_TRAFFIC_SERIES_SQL = r"""
SELECT site, date_trunc('hour', datetime) AS hour, count(*) AS requests,
       sum(coalesce(sc_bytes, 0)) AS sc_bytes, sum(coalesce(cs_bytes, 0)) AS cs_bytes,
       count(*) FILTER (WHERE upper(sc_filter_result) = 'DENIED') AS denied
FROM enriched_requests WHERE datetime IS NOT NULL GROUP BY 1, 2
"""

HOST_FIRST_SEEN_SQL = r"""
SELECT lower(regexp_replace(cs_host, '^\s+|\s+$', '', 'g')) AS host, min(datetime) AS first_seen,
       max(datetime) AS last_seen, count(*) AS requests,
       count(DISTINCT lower(regexp_replace(cs_username, '^\s+|\s+$', '', 'g'))) AS users
FROM enriched_requests WHERE datetime IS NOT NULL AND cs_host IS NOT NULL GROUP BY 1
"""

COMPANY_DAILY_TRAFFIC_SQL = r"""
WITH d AS (
  SELECT k, vzeid FROM (
    SELECT lower(regexp_replace(username, '^\s+|\s+$', '', 'g')) AS k, vzeid,
           row_number() OVER (PARTITION BY lower(regexp_replace(username, '^\s+|\s+$', '', 'g'))
                              ORDER BY updated_at DESC, vid DESC) AS rn
    FROM user_directory) WHERE rn = 1),
c AS (
  SELECT vzeid, min(lower(regexp_replace(company_name, '^\s+|\s+$', '', 'g'))) AS company
  FROM org_snapshots WHERE snapshot_date = DATE '2024-03-31' GROUP BY 1)
SELECT CAST(e.datetime AS DATE) AS day, c.company, count(*) AS requests,
       sum(coalesce(e.sc_bytes, 0)) AS sc_bytes
FROM enriched_requests e
LEFT JOIN d ON d.k = lower(regexp_replace(e.cs_username, '^\s+|\s+$', '', 'g'))
LEFT JOIN c ON c.vzeid = d.vzeid
WHERE e.datetime IS NOT NULL GROUP BY 1, 2
"""

TOP_USERS_BY_BYTES_SQL = r"""
WITH u AS (
  SELECT site, CAST(datetime AS DATE) AS day, lower(regexp_replace(cs_username, '^\s+|\s+$', '', 'g')) AS "user",
         sum(coalesce(sc_bytes, 0)) AS sc_bytes, count(*) AS requests
  FROM enriched_requests WHERE datetime IS NOT NULL GROUP BY 1, 2, 3)
SELECT site, day, CAST(rank AS INTEGER) AS rank, "user", sc_bytes, requests FROM (
  SELECT *, row_number() OVER (PARTITION BY site, day ORDER BY sc_bytes DESC, "user" ASC) AS rank
  FROM u WHERE "user" IS NOT NULL AND "user" <> '')
WHERE rank <= 5
"""

APPLICATION_USAGE_SQL = r"""
SELECT x_bluecoat_application_name AS application, x_bluecoat_application_operation AS operation,
       count(*) AS requests,
       count(DISTINCT lower(regexp_replace(cs_username, '^\s+|\s+$', '', 'g'))) AS users,
       sum(coalesce(cs_bytes, 0)) AS cs_bytes
FROM enriched_requests WHERE x_bluecoat_application_name IS NOT NULL GROUP BY 1, 2
"""

SUPPLIER_COUNTRY_TRAFFIC_SQL = r"""
SELECT site, s_supplier_country, count(*) AS requests, sum(coalesce(sc_bytes, 0)) AS sc_bytes,
       sum(CASE WHEN regexp_matches(s_supplier_failures, '^\s*[+-]?[0-9]+\s*$')
                THEN CAST(trim(s_supplier_failures) AS BIGINT) ELSE 0 END) AS failures
FROM enriched_requests GROUP BY 1, 2
"""

PARTITION_DATE_MISMATCH_SQL = r"""
SELECT uuid, site, arrival_date, date, datetime FROM enriched_requests
WHERE (CASE WHEN regexp_matches(date, '^[0-9]{2}-[0-9]{2}-[0-9]{4}$')
            THEN try_strptime(date, '%m-%d-%Y')::DATE END) IS DISTINCT FROM CAST(datetime AS DATE)
"""

DEDUPE_ENRICHED_SQL = r"""
SELECT DISTINCT ON (uuid) uuid, site, arrival_date, datetime, sc_bytes FROM enriched_requests
"""

LOOKUP_MISS_REPORT_SQL = r"""
WITH r AS (
  SELECT site, CAST(datetime AS DATE) AS day,
         lower(regexp_replace(cs_username, '^\s+|\s+$', '', 'g')) AS u FROM enriched_requests
  WHERE datetime IS NOT NULL),
k AS (SELECT DISTINCT lower(regexp_replace(username, '^\s+|\s+$', '', 'g')) AS k FROM user_directory),
f AS (SELECT r.*, (u IS NOT NULL AND u <> '' AND k.k IS NULL) AS miss FROM r LEFT JOIN k ON k.k = r.u)
SELECT site, day, count(*) AS requests, count(*) FILTER (WHERE miss) AS missed_requests,
       count(DISTINCT CASE WHEN miss THEN u END) AS missed_users
FROM f GROUP BY 1, 2
"""

LATE_BACKLOG_BY_SITE_SQL = r"""
SELECT site, arrival_date,
       count(*) FILTER (WHERE CAST(datetime AS DATE) < arrival_date - INTERVAL 5 DAY) AS late,
       count(*) FILTER (WHERE CAST(datetime AS DATE) > arrival_date) AS future,
       count(*) FILTER (WHERE datetime IS NULL) AS unknown, count(*) AS total
FROM enriched_requests GROUP BY 1, 2
"""

USER_DIRECTORY_CURRENT_SQL = r"""
SELECT key, vid, vzeid, display_name, department, updated_at FROM (
  SELECT lower(regexp_replace(username, '^\s+|\s+$', '', 'g')) AS key, *,
         row_number() OVER (PARTITION BY lower(regexp_replace(username, '^\s+|\s+$', '', 'g'))
                            ORDER BY updated_at DESC, vid DESC) AS rn
  FROM user_directory) WHERE rn = 1
"""

ORG_SNAPSHOT_CHANGES_SQL = r"""
WITH p AS (
  SELECT vzeid, snapshot_date, min(lower(regexp_replace(company_name, '^\s+|\s+$', '', 'g'))) AS company
  FROM org_snapshots GROUP BY 1, 2),
d AS (SELECT snapshot_date AS from_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS to_date
      FROM (SELECT DISTINCT snapshot_date FROM org_snapshots))
SELECT a.vzeid, d.from_date, d.to_date, a.company AS from_company, b.company AS to_company
FROM p a JOIN d ON a.snapshot_date = d.from_date
JOIN p b ON b.vzeid = a.vzeid AND b.snapshot_date = d.to_date
WHERE a.company IS DISTINCT FROM b.company
"""

ENRICH_USERS_SQL = r"""
WITH d AS (
  SELECT k, vid, vzeid FROM (
    SELECT lower(regexp_replace(username, '^\s+|\s+$', '', 'g')) AS k, vid, vzeid,
           row_number() OVER (PARTITION BY lower(regexp_replace(username, '^\s+|\s+$', '', 'g'))
                              ORDER BY updated_at DESC, vid DESC) AS rn
    FROM user_directory) WHERE rn = 1)
SELECT e.uuid, e.cs_username, d.vid, d.vzeid FROM enriched_requests e
LEFT JOIN d ON d.k = lower(regexp_replace(e.cs_username, '^\s+|\s+$', '', 'g'))
"""

ARRIVAL_LAG_PROFILE_SQL = r"""
SELECT site, arrival_date, CAST(CAST(datetime AS DATE) - arrival_date AS INTEGER) AS lag_days,
       count(*) AS requests
FROM enriched_requests GROUP BY 1, 2, 3
"""

ENRICH_ORG_SQL = r"""
WITH c AS (
  SELECT vzeid, min(lower(regexp_replace(company_name, '^\s+|\s+$', '', 'g'))) AS company_name
  FROM org_snapshots WHERE snapshot_date = DATE '2024-02-29' GROUP BY 1)
SELECT e.uuid, e.vzeid, c.company_name FROM enriched_requests e LEFT JOIN c ON c.vzeid = e.vzeid
"""
