"""Figures of ingest runs, and a site's data replaced without touching anything else."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from logcube import schemas
from logcube.operators.rollup import rollup_daily
from logcube.plans import ingest_runs
from logcube.sinks import day_loads, rollup_store
from logcube.sources.tables import DAILY_ROLLUP, PROXY_LINES, SITE_CONFIG, USER_DIRECTORY, read_table
from tests.helpers import bag


def rows_of(frame):
    return bag(map(tuple, frame.collect()))


@pytest.fixture()
def few_days(spark, sf001):
    """The lookup tables, with the raw lines of two arrival days and a few days of the rollup."""
    folder = tempfile.mkdtemp(prefix="logcube-test-")
    for name in (SITE_CONFIG, USER_DIRECTORY):
        os.symlink(f"{sf001}/{name}.parquet", f"{folder}/{name}.parquet")
    days = "between date'2024-03-04' and date'2024-03-05'"
    read_table(spark, sf001, PROXY_LINES).where(f"arrival_date {days}").coalesce(1).write.parquet(f"{folder}/{PROXY_LINES}.parquet")
    stored = read_table(spark, sf001, DAILY_ROLLUP).where(f"day {days} or site = 'sao1' and day > '2024-03-20'")
    stored.coalesce(1).write.parquet(f"{folder}/{DAILY_ROLLUP}.parquet")
    return folder


def check_figures(spark, figures, path):
    """Figures equal a recount of what was stored."""
    rows = day_loads.read_rows(spark, path).groupBy("arrival_date", "site").agg(
        F.count("*"), F.count_if(F.col("datetime").isNull()), F.count_if(F.col("vid").isNull()))
    assert rows_of(rows) == rows_of(figures.where("written > 0").select("arrival_date", "site", "written", "undated", "unknown_users"))
    bad = day_loads.read_malformed(spark, path).groupBy("arrival_date", "site").count()
    assert rows_of(bad) == rows_of(figures.where("malformed > 0").select("arrival_date", "site", "malformed"))


def test_figures_match_and_a_reingested_site_replaces_its_own_rows_only(spark, few_days, scratch):
    enriched, site = f"{scratch}/enriched", F.col("site") == "sao1"
    check_figures(spark, ingest_runs.observed_run_metrics(spark, few_days, out=enriched), enriched)
    first = day_loads.read_rows(spark, enriched)
    others, ours = rows_of(first.where(~site).select("uuid", "vid", "datetime")), first.where(site).count()

    # A wrong layout leaves the site without rows, the right one brings them all back.
    wrong = ingest_runs.reingest_site(spark, few_days, layout="BASIC_B", out=scratch).collect()
    assert day_loads.read_rows(spark, enriched).where(site).count() == 0 < ours
    assert sum(r.before for r in wrong if r.site == "sao1") > 0 == sum(r.after for r in wrong if r.site == "sao1")
    right = rows_of(ingest_runs.reingest_site(spark, few_days, out=scratch))
    stored = day_loads.read_rows(spark, enriched)
    assert stored.where(site).count() == ours and rows_of(stored.where(~site).select("uuid", "vid", "datetime")) == others
    part = rollup_store.read_store(spark, f"{scratch}/rollup").where(site)
    assert rows_of(part) == rows_of(rollup_daily(stored.where(site)).select(part.columns))
    assert all(before == after for _, name, before, after in right if name != "sao1")

    versions = rollup_store.stored_days(spark, f"{scratch}/rollup")
    assert rows_of(ingest_runs.reingest_site(spark, few_days, out=scratch)) == right
    assert rollup_store.stored_days(spark, f"{scratch}/rollup") == versions


def test_later_daily_loads_win_over_a_site_loaded_anew(spark, scratch):
    day, other = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    figures = lambda *keys: spark.createDataFrame([(d, s, n) for d, s, n in keys], "arrival_date date, site string, lines long").selectExpr(
        "*", *[f"0L AS {c}" for c in ("files", "bytes", "malformed", "written", "undated", "unknown_users")])
    rows = spark.createDataFrame([], schemas.enriched_schema(with_partitions=True))
    bad = spark.createDataFrame([], day_loads.LANDING_SCHEMA)
    add = lambda found, **covers: day_loads.add_load(rows, bad, found, scratch, **covers)
    add(figures((day, "a", 1), (day, "b", 2), (other, "a", 3)), days=[day, other])
    add(figures((other, "a", 4)), site="a")
    seen = lambda: rows_of(day_loads.read_figures(spark, scratch).select("arrival_date", "site", "lines"))
    assert seen() == bag([(day, "b", 2), (other, "a", 4)])
    add(figures((other, "b", 5)), days=[other])
    assert seen() == bag([(day, "b", 2), (other, "b", 5)])
