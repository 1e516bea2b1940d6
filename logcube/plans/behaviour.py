"""Jobs that watch the behaviour of users and machines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logcube.operators import behaviour
from logcube.sources.tables import ENRICHED, read_table


def attribute_anonymous_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request without a user, with whoever was last seen on its client address."""
    return behaviour.attribute_anonymous(read_table(spark, tables_dir, ENRICHED))


def host_contact_regularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How regularly each user's machine contacts each host; malware often calls home on a timer."""
    return behaviour.contact_regularity(read_table(spark, tables_dir, ENRICHED))


def user_upload_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's daily upload against their own four weeks before, to spot data leaving."""
    return behaviour.upload_baseline(read_table(spark, tables_dir, ENRICHED))


def virus_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who fetched an infected address without an alarm, and may be infected too."""
    return behaviour.virus_exposure(read_table(spark, tables_dir, ENRICHED))


# --- DuckDB statements of the same jobs, used by the tests as oracles --------------------------

_NAMED = r"nullif(lower(regexp_replace({}, '^\s+|\s+$', '', 'g')), '')"

ATTRIBUTE_ANONYMOUS_REQUESTS_SQL = f"""
WITH r AS (SELECT uuid, site, c_ip, datetime, {_NAMED.format("cs_username")} AS u FROM enriched_requests),
named AS (SELECT site, c_ip, datetime, min(u) AS u FROM r
          WHERE u IS NOT NULL AND c_ip IS NOT NULL AND datetime IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.uuid, a.site, a.c_ip, a.datetime, n.u AS likely_user, n.datetime AS seen_at
FROM (SELECT * FROM r WHERE u IS NULL) a
ASOF LEFT JOIN named n ON a.site = n.site AND a.c_ip = n.c_ip AND a.datetime >= n.datetime
"""

HOST_CONTACT_REGULARITY_SQL = f"""
WITH r AS (SELECT DISTINCT {_NAMED.format("cs_username")} AS u, {_NAMED.format("cs_host")} AS h, epoch_us(datetime) AS t
           FROM enriched_requests WHERE datetime IS NOT NULL),
g AS (SELECT *, t - lag(t) OVER (PARTITION BY u, h ORDER BY t) AS gap FROM r WHERE u IS NOT NULL AND h IS NOT NULL),
s AS (SELECT u, h, count(*) AS n, min(t) AS lo, max(t) AS hi, sum(gap::HUGEINT * gap) AS sq FROM g GROUP BY 1, 2)
SELECT u AS "user", h AS host, n AS contacts, make_timestamp(lo) AS first_seen, make_timestamp(hi) AS last_seen,
       (hi - lo) / (n - 1) / 1e6 AS mean_gap,
       sqrt(((n - 1) * sq - (hi - lo)::HUGEINT * (hi - lo))::DOUBLE) / (hi - lo) AS variation
FROM s WHERE n >= 3
"""

USER_UPLOAD_BASELINE_SQL = f"""
WITH d AS (SELECT {_NAMED.format("cs_username")} AS u, CAST(datetime AS DATE) AS day, sum(coalesce(cs_bytes, 0)) AS b
           FROM enriched_requests WHERE datetime IS NOT NULL GROUP BY 1, 2),
w AS (SELECT *, coalesce(sum(b) OVER (PARTITION BY u ORDER BY day
             RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) / 28 AS baseline
      FROM d WHERE u IS NOT NULL)
SELECT u AS "user", day, b AS cs_bytes, baseline, b / nullif(baseline, 0) AS ratio FROM w
"""

VIRUS_EXPOSURE_SQL = rf"""
WITH r AS (SELECT uuid, datetime, lower(cs_host) AS host, lower(cs_uri_path) AS path, {_NAMED.format("cs_username")} AS u,
                  coalesce(regexp_replace(x_virus_id, '\s+', '', 'g') != '', false) AS detected FROM enriched_requests),
d AS (SELECT host, path, min(datetime) AS first_detected FROM r WHERE detected GROUP BY 1, 2)
SELECT host, path, u AS "user", count(DISTINCT uuid) AS requests, min(datetime) AS first_request, max(datetime) AS last_request, first_detected
FROM r JOIN d USING (host, path) WHERE NOT detected AND u IS NOT NULL GROUP BY host, path, u, first_detected
"""
