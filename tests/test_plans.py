"""Physical plans: filters reach the scan, top-k limits early, no Python in the hot path."""

from __future__ import annotations

import pytest

from logcube.plans import raw_logs, reports, rollups, storage


def _formatted(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_lookback_filters_are_pushed_to_parquet(spark, sf001):
    text = _formatted(rollups.lookback_slice_summary(spark, sf001))
    assert "GreaterThanOrEqual(arrival_date,2024-03-14)" in text
    assert "LessThan(datetime," in text
    assert "ReadSchema: struct<sc_status:string,cs_host:string,sc_bytes:bigint,cs_bytes:bigint," \
           "site:string,datetime:timestamp,arrival_date:date>" in text


def test_top_k_limits_before_the_shuffle(spark, sf001):
    text = _formatted(reports.top_hosts_daily(spark, sf001))
    first_limit = text.index("WindowGroupLimit")
    assert text.count("WindowGroupLimit") >= 2
    assert first_limit < text.index("Exchange")


def test_site_configuration_join_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in _formatted(raw_logs.scan_versioned_logs(spark, sf001))


@pytest.mark.parametrize("job", [
    raw_logs.scan_versioned_logs, raw_logs.derive_event_time, raw_logs.add_lineage,
    reports.top_users_by_bytes, reports.company_daily_traffic, rollups.rollup_daily,
    storage.day_interval, raw_logs.split_url,
])
def test_no_python_udf(spark, sf001, job):
    text = _formatted(job(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_null_keys_spread_when_the_lookup_is_shuffled(spark):
    from pyspark.sql import functions as F

    from logcube.operators.enrich import left_lookup
    # Made-up requests: most have no user, a few match a small dimension.
    rows = spark.range(4000).select(
        F.when(F.col("id") % 10 == 0, F.concat(F.lit("u"), (F.col("id") % 7).cast("string")))
        .alias("user"), F.col("id"))
    dim = spark.createDataFrame([(f"u{i}", i) for i in range(7)], "user string, v long")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = left_lookup(rows, dim, "user")
        assert "SortMergeJoin" in _formatted(joined)
        assert joined.count() == 4000
        assert joined.where("v is not null").count() == 400
        per_part = joined.where("user is null").groupBy(F.spark_partition_id()).count()
        assert per_part.count() > 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_store_merge_reads_only_the_days_it_touches(spark, sf001, scratch):
    import datetime as dt

    from logcube.sinks import rollup_store
    from logcube.sources.tables import DAILY_ROLLUP, read_table
    rollup_store.init_store(read_table(spark, sf001, DAILY_ROLLUP), f"{scratch}/store")
    from pyspark.sql import functions as F
    stored = rollup_store.read_store(spark, f"{scratch}/store").where(F.col("day").isin([dt.date(2024, 3, 1)]))
    assert "(day#" in _formatted(stored).split("PartitionFilters:")[1].split("\n")[0]
