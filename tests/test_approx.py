"""Approximate reports stay within their stated error against exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from logcube.functions.text import norm_user, to_long
from logcube.plans import reports
from logcube.sources.tables import ENRICHED, read_table


def _within(est: int, exact: int) -> bool:
    if exact <= 100:
        return abs(est - exact) <= 1
    return abs(est - exact) <= 0.05 * exact


def test_distinct_users_daily(spark, sf001):
    df = read_table(spark, sf001, ENRICHED).where("datetime is not null")
    exact = {(r.site, r.day): r.n for r in df.groupBy("site", F.to_date("datetime").alias("day"))
             .agg(F.count_distinct(norm_user()).alias("n")).collect()}
    est = {(r.site, r.day): r.users for r in reports.approx_distinct_users_daily(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    assert all(_within(est[k], exact[k]) for k in exact)


def test_distinct_hosts_by_user(spark, sf001):
    df = read_table(spark, sf001, ENRICHED).withColumn("user", norm_user()).where("user is not null")
    exact = {r.user: r.n for r in df.groupBy("user").agg(F.count_distinct(F.lower("cs_host")).alias("n")).collect()}
    est = {r.user: r.hosts for r in reports.approx_distinct_hosts_by_user(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    assert all(_within(est[k], exact[k]) for k in exact)


def test_time_taken_quantiles_rank_error(spark, sf001):
    df = read_table(spark, sf001, ENRICHED).withColumn("ms", to_long("time_taken")).where("ms is not null")
    values = {}
    for r in df.select("site", "ms").collect():
        values.setdefault(r.site, []).append(r.ms)
    for row in reports.approx_time_taken_quantiles(spark, sf001).collect():
        vals = sorted(values[row.site])
        n = len(vals)
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            target = q * n
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_cover_one_percent(spark, sf001):
    df = read_table(spark, sf001, ENRICHED).where("datetime is not null")
    day = F.to_date("datetime")
    totals = {r.day: r.n for r in df.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {(r.day, r.host): r.requests for r in reports.heavy_hitter_hosts(spark, sf001).collect()}
    exact = df.where("cs_host is not null").groupBy(day.alias("day"), F.lower(F.trim("cs_host")).alias("host")) \
        .agg(F.count(F.lit(1)).alias("n")).collect()
    for r in exact:
        share = r.n / totals[r.day]
        if share >= 0.01:
            assert abs(got[(r.day, r.host)] - r.n) <= 0.001 * totals[r.day]
        if share < 0.009:
            assert (r.day, r.host) not in got
