"""Daily traffic totals that stay right while corrected requests keep arriving.

Every arrival day is one load.  A load stores its version of each request beside the version that it
replaces, and from these two how it changes each day's totals.  A ledger line then makes the load
count, so a load that stopped halfway, or comes again, changes nothing.  Totals are sums of changes.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logcube.functions import timefmt
from logcube.operators.reports import newest_per_key
from logcube.session import read_parquet

BYTES = ("sc_bytes", "cs_bytes")
LEDGER = "arrival_date date, load string"
VERSIONS = ("uuid string, arrival_date date, day date, sc_bytes long, cs_bytes long, "
            "old struct<day: date, sc_bytes: long, cs_bytes: long>, load string")
CHANGES = "arrival_date date, day date, requests long, sc_bytes long, cs_bytes long, load string"


def _counted(spark: SparkSession, path: str, name: str, schema: str) -> DataFrame:
    """Rows of loads that the ledger names."""
    ledger = read_parquet(spark, f"{path}/ledger", LEDGER).select("load").distinct()
    return read_parquet(spark, f"{path}/{name}", schema).join(ledger, "load").drop("load")


def add_loads(requests: DataFrame, path: str) -> None:
    """Take in the arrival days of ``requests`` that are not in the totals yet, as if one by one in order.

    ``requests`` has uuid, arrival_date, insert_datetime, text_path, line_no, datetime and the bytes.
    Within a day the latest insert_datetime of a uuid wins, then the greatest text_path and line_no.  A
    day before one that is already in is refused, as later days build on it.
    """
    spark = requests.sparkSession
    # At most one entry per calendar day.
    done = {r.arrival_date for r in read_parquet(spark, f"{path}/ledger", LEDGER).select("arrival_date").distinct().collect()}
    days = sorted({r.arrival_date for r in requests.select("arrival_date").distinct().collect()} - done)
    if not days:
        return
    if done and days[0] < max(done):
        raise ValueError(f"loads come in order of arrival: {days[0]} is before {max(done)}")
    new = newest_per_key(requests.where(F.col("arrival_date").isin(days)), ["uuid", "arrival_date"], [
        F.desc_nulls_last("insert_datetime"), F.desc("text_path"), F.desc("line_no")]).select(
        "uuid", "arrival_date", timefmt.utc_day("datetime").alias("day"), *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in BYTES])
    stored = _counted(spark, path, "versions", VERSIONS).drop("old").join(new.select("uuid").distinct(), "uuid", "left_semi")
    current = newest_per_key(stored, "uuid", [F.desc("arrival_date")])
    before = F.lag(F.struct("day", *BYTES)).over(Window.partitionBy("uuid").orderBy("arrival_date"))
    load = str(time.time_ns())
    versions = current.unionByName(new).withColumn("old", before).where(F.col("arrival_date").isin(days)).withColumn("load", F.lit(load))
    versions.write.mode("append").parquet(f"{path}/versions")

    stored = spark.read.schema(VERSIONS).parquet(f"{path}/versions").where(F.col("load") == load)
    one = F.lit(1).cast("long")
    effect = F.array(F.struct("day", one.alias("requests"), *BYTES), F.struct(
        F.col("old.day").alias("day"), (-one).alias("requests"), *[(-F.col(f"old.{c}")).alias(c) for c in BYTES]))
    changes = stored.select("arrival_date", F.inline(effect)).where("day is not null").groupBy("arrival_date", "day").agg(
        *[F.sum(c).alias(c) for c in ("requests", *BYTES)]).where("requests != 0 or sc_bytes != 0 or cs_bytes != 0")
    changes.withColumn("load", F.lit(load)).write.mode("append").parquet(f"{path}/changes")
    spark.createDataFrame([(day, load) for day in days], LEDGER).coalesce(1).write.mode("append").parquet(f"{path}/ledger")


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """How each load changed each day's requests and bytes."""
    return _counted(spark, path, "changes", CHANGES)


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """Current requests and bytes of each day that has any."""
    return read_changes(spark, path).groupBy("day").agg(*[F.sum(c).alias(c) for c in ("requests", *BYTES)]).where("requests != 0")
