"""Enriched rows kept as loads, so that a rerun replaces whole arrival days or all days of one site.

A load adds its rows, its malformed lines and its figures, then ledger lines that make them visible
together.  A ledger line covers an arrival day with all its sites, or a site with all its days.  Readers
take the newest load that covers a row.  Stored loads are never changed: a failed run leaves everything
as it was, and event days that a rerun no longer has can't linger.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logcube.session import read_parquet
from logcube.sinks.tables import LANDING_SCHEMA, read_enriched_text, write_enriched_text

PARTITIONS = ("load", "site", "arrival_date", "date")
LEDGER_SCHEMA = T.StructType().add("arrival_date", "date").add("site", "string").add("load", "string")
MALFORMED_SCHEMA = T.StructType([*LANDING_SCHEMA.fields, T.StructField("load", T.StringType())])


FIGURES = ["arrival_date", "site", "files", "lines", "bytes", "malformed", "written", "undated", "unknown_users", "load"]
FIGURES_SCHEMA = "arrival_date date, site string, " + ", ".join(f"{c} long" for c in FIGURES[2:-1]) + ", load string"


def add_load(rows: DataFrame, malformed: DataFrame, figures: DataFrame, path: str, days: Sequence[dt.date] = (), site: str | None = None) -> None:
    """Store enriched rows, the raw lines that could not be parsed, and what became of each site's lines.

    They replace what the store has of these arrival days, or of ``site`` on all days.
    """
    spark, load = rows.sparkSession, str(time.time_ns())
    write_enriched_text(rows.withColumn("load", F.lit(load)), f"{path}/rows", PARTITIONS)
    malformed.select(*LANDING_SCHEMA.names, F.lit(load).alias("load")).write.mode("append").parquet(f"{path}/malformed")
    figures.withColumn("load", F.lit(load)).select(*FIGURES).write.mode("append").parquet(f"{path}/figures")
    covered = [(day, None, load) for day in days] if site is None else [(None, site, load)]
    spark.createDataFrame(covered, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/loads")


def covering_load(spark: SparkSession, path: str) -> Column:
    """The load that counts for a row's ``arrival_date`` and ``site``; null where the store covers neither.

    Built from an entry per calendar day and per site loaded anew, so Spark prunes other loads at listing.
    """
    ledger = read_parquet(spark, f"{path}/loads", LEDGER_SCHEMA)
    newest = ledger.groupBy("arrival_date", "site").agg(F.max("load").alias("load")).collect()

    def load_of(key: str) -> Column:
        entries = [F.lit(value) for line in newest if line[key] is not None for value in (line[key], line.load)]
        return F.try_element_at(F.create_map(*entries), F.col(key)) if entries else F.lit(None).cast("string")

    return F.greatest(load_of("arrival_date"), load_of("site"))


def read_rows(spark: SparkSession, path: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Enriched rows of all arrival days, or of those from ``first`` to ``last``."""
    stored = read_enriched_text(spark, f"{path}/rows", PARTITIONS).where(F.col("load") == covering_load(spark, path))
    if first is not None:
        stored = stored.where(F.col("arrival_date") >= F.lit(first))
    if last is not None:
        stored = stored.where(F.col("arrival_date") <= F.lit(last))
    return stored.drop("load")


def read_malformed(spark: SparkSession, path: str) -> DataFrame:
    """Malformed raw lines of all arrival days."""
    stored = read_parquet(spark, f"{path}/malformed", MALFORMED_SCHEMA)
    return stored.where(F.col("load") == covering_load(spark, path)).drop("load")


def read_figures(spark: SparkSession, path: str) -> DataFrame:
    """What each site delivered per arrival day and what became of it."""
    stored = read_parquet(spark, f"{path}/figures", FIGURES_SCHEMA)
    return stored.where(F.col("load") == covering_load(spark, path)).drop("load")
