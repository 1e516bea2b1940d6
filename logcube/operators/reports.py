"""Traffic reports over enriched requests.

All of these are grouped aggregates Spark runs as partial + final hash
aggregates, so hot keys (one host holds about a tenth of all requests) are
collapsed on the map side before the shuffle.  Distinct counts group by the
(key, value) pair first, then count, which Spark's planner does for
``count_distinct``.  Top-k reports filter ``row_number() <= k``, which Spark
turns into a partial per-partition limit before the shuffle, so no task ever
holds more than k candidates per group from each input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logcube.functions import timefmt
from logcube.functions.text import norm_key, norm_user, to_long
from logcube.operators.enrich import left_lookup


def _zero_sum(c: str) -> Column:
    return F.coalesce(F.sum(F.coalesce(F.col(c), F.lit(0).cast("bigint"))),
                      F.lit(0).cast("bigint"))


def _count() -> Column:
    return F.count(F.lit(1)).cast("bigint")


def with_day(df: DataFrame, time_col: str = "datetime") -> DataFrame:
    """Rows with a time, plus their UTC event ``day``."""
    return df.where(F.col(time_col).isNotNull()).withColumn("day", timefmt.utc_day(time_col))


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows per group in ``order``, numbered from 1."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_hosts_daily(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hosts with the most requests on each event day."""
    per_host = (with_day(df).where(F.col("cs_host").isNotNull())
                .withColumn("host", norm_key("cs_host"))
                .groupBy("day", "host")
                .agg(_count().alias("requests"), _zero_sum("sc_bytes").alias("sc_bytes")))
    ranked = top_k(per_host, ["day"], [F.desc("requests"), F.asc("host")], k)
    return ranked.select("day", F.col("rank").cast("int"), "host", "requests", "sc_bytes")


def user_daily_activity(df: DataFrame) -> DataFrame:
    """Requests, bytes and distinct hosts per user and event day."""
    rows = with_day(df).withColumn("user", norm_user()).where(F.col("user").isNotNull())
    return (rows.groupBy("day", "user")
            .agg(_count().alias("requests"), _zero_sum("sc_bytes").alias("sc_bytes"),
                 _zero_sum("cs_bytes").alias("cs_bytes"),
                 F.count_distinct(F.lower("cs_host")).cast("bigint").alias("hosts")))


def blocked_requests_report(df: DataFrame) -> DataFrame:
    """Denied requests per event day, site and category, with their share."""
    denied = (F.upper("sc_filter_result") == "DENIED")
    rows = with_day(df).withColumn("category", F.lower("cs_categories"))
    return (rows.groupBy("day", "site", "category")
            .agg(_count().alias("requests"),
                 F.count(F.when(denied, 1)).cast("bigint").alias("denied"))
            .withColumn("share", F.col("denied") / F.col("requests")))


def denied_category_trend(df: DataFrame) -> DataFrame:
    """Denied share per category and week (from Monday), and its change from the week before.

    The change is null where the category has no requests in that week.
    """
    denied = F.upper("sc_filter_result") == "DENIED"
    weeks = (with_day(df).groupBy(F.lower("cs_categories").alias("category"),
                                  F.date_sub("day", F.weekday("day")).alias("week"))
             .agg(_count().alias("requests"), F.count(F.when(denied, 1)).cast("bigint").alias("denied"))
             .withColumn("share", F.col("denied") / F.col("requests")))
    in_order = Window.partitionBy("category").orderBy("week")
    follows = F.lag("week").over(in_order) == F.date_sub("week", 7)
    return weeks.withColumn("change", F.when(follows, F.col("share") - F.lag("share").over(in_order)))


def user_session_activity(df: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per user and the UTC day they start on, with their requests and bytes.

    A request that comes ``gap_minutes`` or more after the user's one before
    starts a session.  Requests are first summed per slot of that length: no
    session splits inside a slot, so a busy account is ordered by slots, of
    which there are few, and not by requests.
    """
    gap = gap_minutes * 60_000_000
    at = F.unix_micros("datetime")
    slots = (df.where(F.col("datetime").isNotNull()).withColumn("user", norm_user()).where(F.col("user").isNotNull())
             .groupBy("user", F.floor(at / F.lit(gap)).alias("slot"))
             .agg(F.min(at).alias("first"), F.max(at).alias("last"), _count().alias("requests"),
                  _zero_sum("sc_bytes").alias("sc_bytes"), _zero_sum("cs_bytes").alias("cs_bytes")))
    in_order = Window.partitionBy("user").orderBy("slot")
    before = F.lag("last").over(in_order)
    starts = slots.withColumn("start", F.when(before.isNull() | (F.col("first") - before >= gap), F.col("first")))
    placed = starts.withColumn("session", F.last("start", ignorenulls=True).over(in_order))
    return (placed.groupBy("user", timefmt.utc_day(F.timestamp_micros("session")).alias("day"))
            .agg(F.count("start").cast("bigint").alias("sessions"),
                 *[F.sum(c).alias(c) for c in ("requests", "sc_bytes", "cs_bytes")]))


def threat_risk_summary(df: DataFrame) -> DataFrame:
    """Requests and distinct users per site and threat-risk level."""
    return (df.groupBy("site", "cs_threat_risk")
            .agg(_count().alias("requests"),
                 F.count_distinct(norm_key("cs_username")).cast("bigint").alias("users")))


def virus_detections(df: DataFrame) -> DataFrame:
    """Each request with a detected virus, once per request id."""
    cols = ["uuid", "datetime", "site", "cs_username", "c_ip", "cs_host", "cs_uri_path",
            "x_virus_id"]
    hits = df.where(F.col("x_virus_id").isNotNull() & (norm_key("x_virus_id") != ""))
    return newest_per_key(hits.select(*cols), "uuid", [F.asc("datetime")])


def hourly_traffic_series(df: DataFrame) -> DataFrame:
    """Requests, bytes and denied requests per site and UTC hour."""
    rows = df.where(F.col("datetime").isNotNull()).withColumn("hour", timefmt.utc_hour("datetime"))
    return (rows.groupBy("site", "hour")
            .agg(_count().alias("requests"), _zero_sum("sc_bytes").alias("sc_bytes"),
                 _zero_sum("cs_bytes").alias("cs_bytes"),
                 F.count(F.when(F.upper("sc_filter_result") == "DENIED", 1))
                 .cast("bigint").alias("denied")))


def host_first_seen(df: DataFrame) -> DataFrame:
    """First and last request time per host, with request and user counts."""
    rows = (df.where(F.col("datetime").isNotNull() & F.col("cs_host").isNotNull())
            .withColumn("host", norm_key("cs_host")))
    return (rows.groupBy("host")
            .agg(F.min("datetime").alias("first_seen"), F.max("datetime").alias("last_seen"),
                 _count().alias("requests"),
                 F.count_distinct(norm_key("cs_username")).cast("bigint").alias("users")))


def top_users_by_bytes(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` users with the most downloaded bytes per site and event day."""
    per_user = (with_day(df).withColumn("user", norm_user()).where(F.col("user").isNotNull())
                .groupBy("site", "day", "user")
                .agg(_zero_sum("sc_bytes").alias("sc_bytes"), _count().alias("requests")))
    ranked = top_k(per_user, ["site", "day"], [F.desc("sc_bytes"), F.asc("user")], k)
    return ranked.select("site", "day", F.col("rank").cast("int"), "user", "sc_bytes", "requests")


def application_usage(df: DataFrame) -> DataFrame:
    """Requests, distinct users and upload bytes per web application and operation."""
    rows = df.where(F.col("x_bluecoat_application_name").isNotNull())
    return (rows.groupBy(F.col("x_bluecoat_application_name").alias("application"),
                         F.col("x_bluecoat_application_operation").alias("operation"))
            .agg(_count().alias("requests"),
                 F.count_distinct(norm_key("cs_username")).cast("bigint").alias("users"),
                 _zero_sum("cs_bytes").alias("cs_bytes")))


def supplier_country_traffic(df: DataFrame) -> DataFrame:
    """Requests, bytes and upstream failures per site and supplier country."""
    failures = F.coalesce(to_long("s_supplier_failures"), F.lit(0).cast("bigint"))
    return (df.groupBy("site", "s_supplier_country")
            .agg(_count().alias("requests"), _zero_sum("sc_bytes").alias("sc_bytes"),
                 F.coalesce(F.sum(failures), F.lit(0).cast("bigint")).alias("failures")))


def partition_date_mismatch(df: DataFrame) -> DataFrame:
    """Rows filed under an event-date folder that disagrees with their own time."""
    folder = timefmt.parse_folder_date("date")
    day = timefmt.utc_day("datetime")
    return (df.where(~folder.eqNullSafe(day))
            .select("uuid", "site", "arrival_date", "date", "datetime"))


def _distinct(value: Column, size: int = 14) -> Column:
    """Estimated distinct values from a sketch that stays small, and all but exact, for few values."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, size))


def approx_distinct_users_daily(df: DataFrame) -> DataFrame:
    """Estimated distinct users per site and event day."""
    return (with_day(df).groupBy("site", "day")
            .agg(F.coalesce(_distinct(norm_user()), F.lit(0)).cast("bigint").alias("users")))


def approx_distinct_hosts_by_user(df: DataFrame) -> DataFrame:
    """Estimated distinct hosts each user visited over the whole period."""
    rows = df.withColumn("user", norm_user()).where(F.col("user").isNotNull())
    return (rows.groupBy("user")
            .agg(F.coalesce(_distinct(F.lower("cs_host")), F.lit(0)).cast("bigint").alias("hosts")))


def approx_time_taken_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of response time per site.

    ``percentile_approx`` keeps a mergeable summary per site with rank error
    at most ``1 / accuracy`` of the row count.
    """
    ms = to_long("time_taken")
    q = F.percentile_approx(ms, [0.5, 0.95, 0.99], accuracy)
    return (df.where(ms.isNotNull()).groupBy("site").agg(q.alias("_q"))
            .select("site", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))


def heavy_hitter_hosts(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Hosts taking at least ``share`` of a day's requests.

    Counts are exact: per-(day, host) partial aggregation already bounds the
    shuffle by the number of distinct hosts per map partition, and the day
    totals join back as a tiny per-day table.
    """
    rows = with_day(df).withColumn("host", norm_key("cs_host"))
    per_host = rows.groupBy("day", "host").agg(_count().alias("requests"))
    totals = per_host.groupBy("day").agg(F.sum("requests").alias("_total"))
    return (per_host.where(F.col("host").isNotNull()).join(totals, "day")
            .where(F.col("requests") >= F.col("_total") * F.lit(share))
            .select("day", "host", "requests"))


def newest_per_key(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """The first row per key in ``order`` (ties broken arbitrarily).

    A ``row_number() <= 1`` filter, which Spark runs as a per-partition
    limit before the shuffle and a final one after it, so even a key with
    a huge number of copies reaches the shuffle as one row per input
    partition; faster than aggregating wide rows into a struct.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rn = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rn", rn).where(F.col("_rn") <= 1).drop("_rn")


def dedupe_enriched(df: DataFrame, key: str = "uuid") -> DataFrame:
    """One row per request id; redelivered copies are identical, so any survives."""
    return newest_per_key(df, key, [F.desc("arrival_date")])


def lookup_miss_report(df: DataFrame, users: DataFrame) -> DataFrame:
    """Requests whose user is missing from the directory, per site and event day."""
    known = (users.select(norm_key("username").alias("user")).distinct()
             .withColumn("_known", F.lit(True)))
    rows = with_day(df).withColumn("user", norm_user())
    flagged = (left_lookup(rows, known, "user")
               .withColumn("_miss", F.col("user").isNotNull() & F.col("_known").isNull()))
    return (flagged.groupBy("site", "day")
            .agg(_count().alias("requests"),
                 F.count(F.when(F.col("_miss"), 1)).cast("bigint").alias("missed_requests"),
                 F.count_distinct(F.when(F.col("_miss"), F.col("user")))
                 .cast("bigint").alias("missed_users")))


def late_backlog_by_site(df: DataFrame, lookback: int = 5) -> DataFrame:
    """Late, future-dated and undated rows per site and arrival day."""
    day = timefmt.utc_day("datetime")
    arrival = F.col("arrival_date")
    return (df.groupBy("site", "arrival_date")
            .agg(F.count(F.when(day < F.date_sub(arrival, lookback), 1)).cast("bigint").alias("late"),
                 F.count(F.when(day > arrival, 1)).cast("bigint").alias("future"),
                 F.count(F.when(F.col("datetime").isNull(), 1)).cast("bigint").alias("unknown"),
                 _count().alias("total")))


def ip_lookup(df: DataFrame) -> DataFrame:
    """Client addresses per site and event day with their user, first and last sighting and hits."""
    rows = with_day(df).withColumn("user", norm_key("cs_username"))
    return (rows.groupBy("site", "day", "c_ip", "user")
            .agg(F.min("datetime").alias("first_seen"), F.max("datetime").alias("last_seen"),
                 _count().alias("hits")))


def company_daily_traffic(df: DataFrame, directory: DataFrame, companies: DataFrame) -> DataFrame:
    """Requests and bytes per company and event day.

    ``directory`` is the current directory (key, vzeid) and ``companies``
    one company per vzeid; unmatched requests fall under a null company.
    """
    rows = with_day(df).withColumn("_ukey", norm_key("cs_username"))
    d = directory.select(F.col("key").alias("_ukey"), F.col("vzeid").alias("_vzeid"))
    c = companies.select(F.col("vzeid").alias("_vzeid"), F.col("company_name").alias("company"))
    joined = left_lookup(left_lookup(rows, d, "_ukey"), c, "_vzeid")
    return (joined.groupBy("day", "company")
            .agg(_count().alias("requests"), _zero_sum("sc_bytes").alias("sc_bytes")))


def arrival_lag_profile(df: DataFrame) -> DataFrame:
    """Rows per site, arrival day and lag in days (event day minus arrival day).

    Negative lags are late-arriving rows, positive ones future-dated; rows
    without a time fall under a null lag.  The profile shows how much data a
    given lookback would leave out.
    """
    lag = F.datediff(timefmt.utc_day("datetime"), F.col("arrival_date"))
    return (df.groupBy("site", "arrival_date", lag.alias("lag_days"))
            .agg(_count().alias("requests")))
