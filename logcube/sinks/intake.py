"""Taking in every landed file once.

A run writes the outcome of each file that the ledger lacks and the lines it hands on, then one line
that makes both count.  A run that stops before that line leaves nothing visible, so it can simply
start again.  A file in the ledger is released: :func:`waiting` no longer returns its lines.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logcube.functions.text import base_name
from logcube.session import read_parquet
from logcube.sources.files import PROCESSED_SUFFIX

FILE = ["site", "arrival_date", "file_path"]
LEDGER_SCHEMA = "site string, arrival_date date, file_path string, outcome string, lines long, run string"
LINES_SCHEMA = "file_path string, line_no int, line string, site string, arrival_date date, run string"


def _finished(spark: SparkSession, path: str, name: str, schema: str) -> DataFrame:
    runs = read_parquet(spark, f"{path}/runs", "run string").distinct()
    return read_parquet(spark, f"{path}/{name}", schema).join(runs, "run", "left_semi").drop("run")


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """One row per file taken in: site, arrival_date, file_path, outcome and lines handed on."""
    return _finished(spark, path, "files", LEDGER_SCHEMA)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines handed on by all finished runs."""
    return _finished(spark, path, "lines", LINES_SCHEMA)


def waiting(lines: DataFrame, path: str) -> DataFrame:
    """Landed lines of the files that no finished run has taken in."""
    return lines.join(read_ledger(lines.sparkSession, path).select(*FILE), FILE, "left_anti")


def take_in(lines: DataFrame, path: str) -> None:
    """Take in all waiting files.

    A file is ``marked`` if its name ends with the marker of consumed files, else a ``repeat`` if its
    site had a file of that name on an earlier arrival day, else ``consumed``: only then are its lines
    handed on, all of them.
    """
    spark, run = lines.sparkSession, str(time.time_ns())
    left = waiting(lines, path)
    files = left.groupBy(*FILE).agg(F.count("*").alias("lines"))
    name = base_name("file_path")
    marked = name.endswith(PROCESSED_SUFFIX)
    plain = F.when(marked, F.left(name, F.length(name) - len(PROCESSED_SUFFIX))).otherwise(name).alias("name")
    first = (files.select(*FILE).unionByName(read_ledger(spark, path).select(*FILE))
             .groupBy("site", plain).agg(F.min("arrival_date").alias("first_arrival")))
    outcome = (F.when(marked, "marked").when(F.col("arrival_date") > F.col("first_arrival"), "repeat")
               .otherwise("consumed"))
    (files.select("*", plain).join(first, ["site", "name"]).withColumn("outcome", outcome)
     .select(*FILE, "outcome", F.when(F.col("outcome") == "consumed", F.col("lines")).otherwise(0).alias("lines"),
             F.lit(run).alias("run")).write.mode("append").parquet(f"{path}/files"))
    consumed = read_parquet(spark, f"{path}/files", LEDGER_SCHEMA).where(
        (F.col("run") == run) & (F.col("outcome") == "consumed"))
    (left.join(consumed.select(*FILE), FILE, "left_semi").select("file_path", "line_no", "line", "site", "arrival_date")
     .withColumn("run", F.lit(run)).write.mode("append").parquet(f"{path}/lines"))
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").parquet(f"{path}/runs")
