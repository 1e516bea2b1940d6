"""Taking in landed files: day by day, restarted and repeated runs agree with one run over all."""

from __future__ import annotations

from pyspark.sql import functions as F

from logcube.sinks import intake
from logcube.sources.tables import PROXY_LINES, read_table
from tests.helpers import bag


def _bag(df):
    return bag(map(tuple, df.collect()))


def test_runs_in_parts_hand_on_every_line_once(spark, sf0001, scratch):
    lines = read_table(spark, sf0001, PROXY_LINES)
    whole, parts = f"{scratch}/whole", f"{scratch}/parts"
    intake.take_in(lines, whole)
    for last in ("2024-02-10", "2024-03-01", "2024-12-31"):
        intake.take_in(lines.where(F.col("arrival_date") <= F.lit(last).cast("date")), parts)
    # A run that stopped before its last step: its rows must not count.
    stopped = intake.read_ledger(spark, parts).withColumn("run", F.lit("stopped"))
    stopped.select("site", "arrival_date", "file_path", "outcome", "lines", "run").write.mode("append").parquet(f"{parts}/files")
    intake.take_in(lines, parts)
    assert _bag(intake.read_ledger(spark, parts)) == _bag(intake.read_ledger(spark, whole))
    assert _bag(intake.read_lines(spark, parts)) == _bag(intake.read_lines(spark, whole))
    assert intake.waiting(lines, parts).isEmpty()
    assert intake.read_lines(spark, parts).count() == intake.read_ledger(spark, parts).agg(F.sum("lines")).first()[0]
