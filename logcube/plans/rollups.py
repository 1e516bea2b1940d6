"""Jobs that build, merge, store and check the daily rollup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logcube import schemas
from logcube.functions import timefmt
from logcube.operators import late, rollup
from logcube.session import read_parquet, work_dir
from logcube.sinks import rollup_store, user_sketches
from logcube.sinks.tables import publish_records
from logcube.sources.tables import DAILY_ROLLUP, ENRICHED, read_table


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ENRICHED)


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DAILY_ROLLUP)


def _store_from_table(spark: SparkSession, tables_dir: str, name: str, days: list[dt.date] | None = None) -> str:
    """A fresh store seeded with the stored rollup table, or with some days of it."""
    path = work_dir(spark, name)
    stored = _stored(spark, tables_dir)
    rollup_store.init_store(stored if days is None else stored.where(F.col("day").isin(days)), path)
    return path


def _days_of(rows: DataFrame) -> list[dt.date]:
    return rollup_store.event_days(rows.select(timefmt.utc_day("datetime").alias("day")))


def rollup_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All enriched rows rolled up by UTC day and the 33 dimensions."""
    return rollup.rollup_daily(_enriched(spark, tables_dir))


def lookback_rollup_refresh(spark: SparkSession, tables_dir: str, run_date: str = "2024-03-20",
                            lookback: int = 5, store: str | None = None) -> DataFrame:
    """Rebuild the six event days of one run's lookback into the store; return those days."""
    path = store or work_dir(spark, "rollup-refresh")
    rollup_store.refresh_lookback(spark, path, _enriched(spark, tables_dir), run_date, lookback)
    lo, hi = late.event_window(run_date, lookback)
    days = rollup_store.read_store(spark, path)
    return days.where(F.col("day").between(F.lit(lo), F.lit(hi))).select(*schemas.ROLLUP_COLUMNS)


def late_rollup_merge(spark: SparkSession, tables_dir: str, run_date: str = "2024-03-20",
                      lookback: int = 5) -> DataFrame:
    """Merge one run's too-late rows into the stored days they touch; return those days."""
    late_rows = late.late_rows(_enriched(spark, tables_dir), run_date, lookback)
    path = _store_from_table(spark, tables_dir, "rollup-late", _days_of(late_rows))
    merged_days = rollup_store.merge_batch(spark, path, late_rows, f"late-{run_date}")
    stored = rollup_store.read_store(spark, path)
    return stored.where(F.col("day").isin(merged_days)).select(*schemas.ROLLUP_COLUMNS)


def merge_rollup(spark: SparkSession, tables_dir: str, arrival_date: str = "2024-03-20") -> DataFrame:
    """Stored rollup rows re-aggregated with one arrival day's rows, for the days they touch."""
    day = dt.date.fromisoformat(arrival_date)
    new_rows = _enriched(spark, tables_dir).where(F.col("arrival_date") == F.lit(day))
    return rollup.merge_rollup(_stored(spark, tables_dir), new_rows)


def write_rollup(spark: SparkSession, tables_dir: str, start: str = "2024-03-15",
                 end: str = "2024-03-21") -> DataFrame:
    """Write a rebuilt interval into the store; return the whole store afterwards."""
    lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    path = _store_from_table(spark, tables_dir, "rollup-write")
    rows = _enriched(spark, tables_dir).where(
        F.col("arrival_date").between(F.lit(lo - dt.timedelta(days=1)),
                                      F.lit(hi - dt.timedelta(days=1))))
    rollup_store.write_interval(spark, rollup.rollup_daily(rows), path, lo, hi)
    return rollup_store.read_store(spark, path).select(*schemas.ROLLUP_COLUMNS)


def backfill_rollup_range(spark: SparkSession, tables_dir: str, first_run: str = "2024-02-10",
                          last_run: str = "2024-03-31", lookback: int = 5) -> DataFrame:
    """The stored rollup after the lookback refresh of every run date in a range."""
    path = _store_from_table(spark, tables_dir, "rollup-backfill")
    rollup_store.backfill(spark, path, _enriched(spark, tables_dir), first_run, last_run, lookback)
    return rollup_store.read_store(spark, path).select(*schemas.ROLLUP_COLUMNS)


def replay_late_merge(spark: SparkSession, tables_dir: str, run_date: str = "2024-03-20",
                      lookback: int = 5) -> DataFrame:
    """Merge the same late batch twice; the second application adds nothing.

    Per affected day: requests stored before, after the first and after the
    second merge.  Each snapshot is written out before the next merge.
    """
    late_rows = late.late_rows(_enriched(spark, tables_dir), run_date, lookback)
    path = _store_from_table(spark, tables_dir, "rollup-replay", _days_of(late_rows))

    def totals(name: str) -> DataFrame:
        snap = work_dir(spark, name)
        (rollup_store.read_store(spark, path).groupBy("day")
         .agg(F.sum("count").cast("bigint").alias(name)).write.parquet(snap))
        return spark.read.parquet(snap)

    before = totals("stored_requests")
    merged_days = rollup_store.merge_batch(spark, path, late_rows, f"late-{run_date}")
    first = totals("after_first")
    rollup_store.merge_batch(spark, path, late_rows, f"late-{run_date}")
    second = totals("after_second")
    return (before.where(F.col("day").isin(merged_days)).join(first, "day").join(second, "day")
            .select("day", "stored_requests", "after_first", "after_second"))


def rollup_consistency_check(spark: SparkSession, tables_dir: str, first_day: str = "2024-01-01",
                             last_day: str = "2024-03-31") -> DataFrame:
    """Stored rollup against a full recomputation from enriched rows, per day."""
    lo, hi = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    stored = (_stored(spark, tables_dir).where(F.col("day").between(F.lit(lo), F.lit(hi)))
              .groupBy("day").agg(F.sum("count").cast("bigint").alias("stored_requests"),
                                  F.sum("sc_bytes").cast("bigint").alias("stored_sc_bytes")))
    t = F.col("datetime")
    detail = (_enriched(spark, tables_dir)
              .where((t >= timefmt.day_start(lo)) & (t < timefmt.day_start(hi + dt.timedelta(days=1))))
              .groupBy(timefmt.utc_day("datetime").alias("day"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("recomputed_requests"),
                   F.sum(F.coalesce("sc_bytes", F.lit(0).cast("bigint"))).cast("bigint")
                   .alias("recomputed_sc_bytes")))
    zero = F.lit(0).cast("bigint")
    both = stored.join(detail, "day", "full_outer")
    out = both.select(
        "day",
        F.coalesce("stored_requests", zero).alias("stored_requests"),
        F.coalesce("recomputed_requests", zero).alias("recomputed_requests"),
        F.coalesce("stored_sc_bytes", zero).alias("stored_sc_bytes"),
        F.coalesce("recomputed_sc_bytes", zero).alias("recomputed_sc_bytes"))
    return out.withColumn("matches", (F.col("stored_requests") == F.col("recomputed_requests"))
                          & (F.col("stored_sc_bytes") == F.col("recomputed_sc_bytes")))


def lookback_slice_summary(spark: SparkSession, tables_dir: str, run_date: str = "2024-03-20",
                           lookback: int = 5) -> DataFrame:
    """Requests and bytes per event day, site, host and status within one run's lookback."""
    rows = late.lookback_rows(_enriched(spark, tables_dir), run_date, lookback)
    slim = rollup.rollup_daily(rows, ["site", "cs_host", "sc_status"])
    return slim.select(F.col("day").alias("event_date"), "site", "cs_host", "sc_status",
                       F.col("count").alias("requests"), "sc_bytes", "cs_bytes")


def segment_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored rollup's day segments with row counts, request totals and distinct groups."""
    return rollup.segment_catalog(_stored(spark, tables_dir))


def read_rollup_days(spark: SparkSession, tables_dir: str,
                     intervals=(("2024-02-05", "2024-02-08"), ("2024-03-30", "2024-04-01"))) -> DataFrame:
    """Stored rollup rows whose day lies in any of the given day intervals."""
    rows = rollup.filter_days(_stored(spark, tables_dir), intervals)
    return rows.select("day", "site", "cs_host", "sc_status", "count", "sc_bytes", "cs_bytes")


def delta_dates(spark: SparkSession, tables_dir: str, run_date: str = "2024-03-20",
                lookback: int = 5) -> DataFrame:
    """Late event days of a run that already have stored rollup rows, with their intervals."""
    late_rows = late.late_rows(_enriched(spark, tables_dir), run_date, lookback)
    return late.delta_dates(late_rows, _stored(spark, tables_dir))


def publish_rollup_changes(spark: SparkSession, tables_dir: str, run_date: str = "2024-03-20", lookback: int = 5,
                           sink: str | None = None) -> DataFrame:
    """What one run's lookback refresh changes in the stored rollup, as published for a downstream copy.

    Messages are keyed by their day and group.  The rows returned are read back from them.
    """
    target = sink or work_dir(spark, "rollup-changes")
    days = F.col("day").between(*[F.lit(d) for d in late.event_window(run_date, lookback)])
    new = rollup.rollup_daily(late.lookback_rows(_enriched(spark, tables_dir), run_date, lookback))
    changes = rollup.state_changes(_stored(spark, tables_dir).where(days), new)
    group = F.sha2(F.to_json(F.struct("day", *schemas.ROLLUP_DIMENSIONS), {"ignoreNullFields": "false"}), 256)
    publish_records(changes.withColumn("group_key", group), target, key="group_key")
    sent = read_parquet(spark, target, "key string, value string")
    return sent.select(F.from_json("value", changes.schema).alias("of")).select("of.*")


def rollup_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods for which the stored rollup has no rows, with the requests that a backfill could put there."""
    return rollup.missing_periods(_stored(spark, tables_dir), _enriched(spark, tables_dir))


def rollup_distinct_users(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Active users per site over the last day, week and four weeks, from stored daily summaries."""
    path = store or work_dir(spark, "daily-users")
    user_sketches.add_users(_enriched(spark, tables_dir), path)
    return user_sketches.distinct_users(spark, path, (1, 7, 28))


# --- DuckDB statements of the same jobs, used by the tests as oracles --------------------------
# They assume the session time zone is UTC and the tables are registered as views.

_DIMS = ", ".join(schemas.ROLLUP_DIMENSIONS)
_ROLLUP_OF = (f"SELECT CAST(datetime AS DATE) AS day, {_DIMS}, count(*) AS count, "
              "sum(coalesce(sc_bytes, 0)) AS sc_bytes, sum(coalesce(cs_bytes, 0)) AS cs_bytes "
              "FROM ({rows}) WHERE datetime IS NOT NULL GROUP BY ALL")
_STORED_GROUPS = (f"SELECT day, {_DIMS}, sum(count) AS count, sum(sc_bytes) AS sc_bytes, "
                  "sum(cs_bytes) AS cs_bytes FROM ({rows}) GROUP BY ALL")

ROLLUP_DAILY_SQL = _ROLLUP_OF.format(rows="SELECT * FROM enriched_requests")

_LOOKBACK_ROWS = ("SELECT * FROM enriched_requests WHERE arrival_date BETWEEN DATE '2024-03-14' "
                  "AND DATE '2024-03-20' AND CAST(datetime AS DATE) BETWEEN DATE '2024-03-15' "
                  "AND DATE '2024-03-20'")

LOOKBACK_ROLLUP_REFRESH_SQL = _ROLLUP_OF.format(rows=_LOOKBACK_ROWS)

LOOKBACK_SLICE_SUMMARY_SQL = (
    "SELECT CAST(datetime AS DATE) AS event_date, site, cs_host, sc_status, count(*) AS requests, "
    "sum(coalesce(sc_bytes, 0)) AS sc_bytes, sum(coalesce(cs_bytes, 0)) AS cs_bytes "
    f"FROM ({_LOOKBACK_ROWS}) GROUP BY ALL")

_LATE_ROWS = ("SELECT * FROM enriched_requests WHERE arrival_date BETWEEN DATE '2024-03-14' "
              "AND DATE '2024-03-20' AND datetime IS NOT NULL "
              "AND CAST(datetime AS DATE) < arrival_date - 5")

_LATE_MERGED = _STORED_GROUPS.format(rows=(
    f"SELECT day, {_DIMS}, count, sc_bytes, cs_bytes FROM daily_rollup "
    f"WHERE day IN (SELECT CAST(datetime AS DATE) FROM ({_LATE_ROWS})) "
    f"UNION ALL " + _ROLLUP_OF.format(rows=_LATE_ROWS)))

LATE_ROLLUP_MERGE_SQL = (f"SELECT * FROM ({_LATE_MERGED}) "
                         "WHERE day IN (SELECT day FROM daily_rollup)")

_NEW_ROWS = "SELECT * FROM enriched_requests WHERE arrival_date = DATE '2024-03-20'"
MERGE_ROLLUP_SQL = _STORED_GROUPS.format(rows=(
    f"SELECT day, {_DIMS}, count, sc_bytes, cs_bytes FROM daily_rollup "
    f"WHERE day IN (SELECT CAST(datetime AS DATE) FROM ({_NEW_ROWS}) WHERE datetime IS NOT NULL) "
    f"UNION ALL " + _ROLLUP_OF.format(rows=_NEW_ROWS)))

WRITE_ROLLUP_SQL = (
    f"SELECT day, {_DIMS}, count, sc_bytes, cs_bytes FROM daily_rollup "
    "WHERE day < DATE '2024-03-15' OR day >= DATE '2024-03-21' UNION ALL "
    + _ROLLUP_OF.format(rows=(
        "SELECT * FROM enriched_requests WHERE arrival_date BETWEEN DATE '2024-03-14' AND "
        "DATE '2024-03-20' AND CAST(datetime AS DATE) BETWEEN DATE '2024-03-15' AND "
        "DATE '2024-03-20'")))

BACKFILL_ROLLUP_RANGE_SQL = (
    f"SELECT day, {_DIMS}, count, sc_bytes, cs_bytes FROM daily_rollup "
    "WHERE day < DATE '2024-02-05' OR day > DATE '2024-03-31' UNION ALL "
    + _ROLLUP_OF.format(rows=(
        "SELECT * FROM enriched_requests WHERE CAST(datetime AS DATE) BETWEEN DATE '2024-02-05' "
        "AND DATE '2024-03-31' AND arrival_date BETWEEN "
        "least(CAST(datetime AS DATE) + 5, DATE '2024-03-31') - 6 AND "
        "least(CAST(datetime AS DATE) + 5, DATE '2024-03-31')")))

REPLAY_LATE_MERGE_SQL = f"""
WITH late AS ({_LATE_ROWS}),
per_day AS (SELECT CAST(datetime AS DATE) AS day, count(*) AS n FROM late GROUP BY 1),
stored AS (SELECT day, sum(count) AS stored_requests FROM daily_rollup GROUP BY 1)
SELECT s.day, s.stored_requests, s.stored_requests + p.n AS after_first,
       s.stored_requests + p.n AS after_second
FROM stored s JOIN per_day p ON p.day = s.day
"""

ROLLUP_CONSISTENCY_CHECK_SQL = r"""
WITH s AS (SELECT day, sum(count) AS req, sum(sc_bytes) AS b FROM daily_rollup
           WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-03-31' GROUP BY 1),
r AS (SELECT CAST(datetime AS DATE) AS day, count(*) AS req, sum(coalesce(sc_bytes, 0)) AS b
      FROM enriched_requests WHERE CAST(datetime AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
      GROUP BY 1)
SELECT coalesce(s.day, r.day) AS day, coalesce(s.req, 0) AS stored_requests,
       coalesce(r.req, 0) AS recomputed_requests, coalesce(s.b, 0) AS stored_sc_bytes,
       coalesce(r.b, 0) AS recomputed_sc_bytes,
       coalesce(s.req, 0) = coalesce(r.req, 0) AND coalesce(s.b, 0) = coalesce(r.b, 0) AS matches
FROM s FULL OUTER JOIN r ON s.day = r.day
"""

SEGMENT_CATALOG_SQL = f"""
SELECT day, count(*) AS rows, sum(count) AS requests,
       count(DISTINCT ({_DIMS})) AS groups FROM daily_rollup GROUP BY 1
"""

READ_ROLLUP_DAYS_SQL = r"""
SELECT day, site, cs_host, sc_status, count, sc_bytes, cs_bytes FROM daily_rollup
WHERE (day >= DATE '2024-02-05' AND day < DATE '2024-02-08')
   OR (day >= DATE '2024-03-30' AND day < DATE '2024-04-01')
"""

DELTA_DATES_SQL = f"""
SELECT CAST(datetime AS DATE) AS day,
       strftime(CAST(datetime AS DATE), '%Y-%m-%d') || '_' ||
       strftime(CAST(datetime AS DATE) + 1, '%Y-%m-%d') AS interval,
       count(*) AS late_rows
FROM ({_LATE_ROWS}) WHERE CAST(datetime AS DATE) IN (SELECT day FROM daily_rollup) GROUP BY 1, 2
"""

_GROUP_TOTALS = f"SELECT day, {_DIMS}, sum(count) AS count, sum(sc_bytes) AS sc_bytes, sum(cs_bytes) AS cs_bytes FROM ({{rows}}) GROUP BY ALL"
_OLD_DAYS = _GROUP_TOTALS.format(rows="SELECT * FROM daily_rollup WHERE day BETWEEN DATE '2024-03-15' AND DATE '2024-03-20'")
PUBLISH_ROLLUP_CHANGES_SQL = f"""
SELECT CASE WHEN o.count IS NULL THEN 'insert' WHEN n.count IS NULL THEN 'delete' ELSE 'update' END AS op,
       {", ".join(f"coalesce(o.{c}, n.{c}) AS {c}" for c in ["day", *schemas.ROLLUP_DIMENSIONS])}, n.count, n.sc_bytes, n.cs_bytes
FROM ({_OLD_DAYS}) o FULL JOIN ({LOOKBACK_ROLLUP_REFRESH_SQL}) n
  ON {" AND ".join(f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in ["day", *schemas.ROLLUP_DIMENSIONS])}
WHERE (o.count, o.sc_bytes, o.cs_bytes) IS DISTINCT FROM (n.count, n.sc_bytes, n.cs_bytes)
"""

ROLLUP_GAPS_SQL = r"""
WITH d AS (SELECT CAST(datetime AS DATE) AS day, count(*) AS n, sum(coalesce(sc_bytes, 0)) AS b
           FROM enriched_requests WHERE datetime IS NOT NULL GROUP BY 1),
every AS (SELECT day FROM daily_rollup UNION SELECT day FROM d),
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM every),
missing AS (SELECT c.day, coalesce(n, 0) AS n, coalesce(b, 0) AS b, c.day - (row_number() OVER (ORDER BY c.day))::INT AS run
            FROM calendar c LEFT JOIN d ON c.day = d.day WHERE c.day NOT IN (SELECT day FROM daily_rollup))
SELECT min(day) AS start, max(day) + 1 AS "end", count(*) AS days, sum(n) AS requests, sum(b) AS sc_bytes FROM missing GROUP BY run
"""
