"""Values at the edges: long epochs, control characters, empty reruns and small distinct counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from logcube.functions import timefmt
from logcube.operators import reports
from logcube.sinks import tables as sinks


def test_epoch_seconds_of_any_length(spark):
    texts = ["0", "-1", "+1.5", "99999999999999999999", "253402300799", "x", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in rows.select(F.unix_micros(timefmt.parse_epoch_seconds("t"))).collect()]
    assert got == [0, -1_000_000, 1_500_000, None, 253402300799_000_000, None, None, None]


def test_text_values_with_control_characters_round_trip(spark):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    rows = [("a\0b", "\\"), ("\\0", "\\\\t\t"), ("\\\0\\n\n", None), ("", "\r\\r")]
    lines = spark.createDataFrame(rows, schema).select(sinks.to_tsv_line(schema).alias("value"))
    assert [tuple(r) for r in sinks.from_tsv_lines(lines, schema).collect()] == rows


def test_landing_again_without_lines_empties_the_site_day(spark, scratch):
    day = dt.date(2024, 3, 1)
    lines = spark.createDataFrame([("f", 1, "x", "s1", day), ("g", 1, "y", "s2", day)], sinks.LANDING_SCHEMA)
    for site in ("s1", "s2"):
        sinks.land_raw(lines, f"{scratch}/landing", site, day)
    sinks.land_raw(lines.limit(0), f"{scratch}/landing", "s1", day)
    assert [r.site for r in sinks.read_landing(spark, f"{scratch}/landing").collect()] == ["s2"]


def test_distinct_counts_of_a_hundred_values_are_exact_within_one(spark):
    rows = spark.range(200_000).select((F.col("id") % 2000).cast("string").alias("cs_username"),
                                       F.concat(F.lit("h"), F.col("id")).alias("cs_host"))
    worst = reports.approx_distinct_hosts_by_user(rows).agg(F.max(F.abs(F.col("hosts") - 100)), F.count("*")).first()
    assert worst[0] <= 1 and worst[1] == 2000
