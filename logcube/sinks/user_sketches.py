"""Stored daily summaries that tell how many different users a site had in any span of days.

A summary is a mergeable sketch of one site and day.  Sketches of several days merge into one that
counts a user once.  Adding the same rows again changes no estimate, so a stopped or repeated load
needs no repair, and rows that arrive later add to their own day only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logcube.functions import timefmt
from logcube.functions.text import norm_user
from logcube.session import read_parquet

SCHEMA = "site string, day date, users binary"
#: Below a percent of error; 16 KB for a busy site's day, and exact for few users.
PRECISION = 14


def add_users(rows: DataFrame, path: str) -> None:
    """Summarise the users of enriched rows per site and event day, and add that to the store."""
    known = rows.select("site", timefmt.utc_day("datetime").alias("day"), norm_user().alias("user")).where("day is not null and user is not null")
    known.groupBy("site", "day").agg(F.hll_sketch_agg("user", PRECISION).alias("users")).write.mode("append").parquet(path)


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """One summary per site and day."""
    return read_parquet(spark, path, SCHEMA).groupBy("site", "day").agg(F.hll_union_agg("users").alias("users"))


def distinct_users(spark: SparkSession, path: str, spans: Sequence[int]) -> DataFrame:
    """For each site and day with users: estimated users of the ``n`` days that end with it, as ``users_n``."""
    served = read_days(spark, path).withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))))
    within = lambda n: F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("back") < n, F.col("users"))))
    return served.groupBy("site", F.date_add("day", F.col("back").cast("int")).alias("day")).agg(
        F.min("back").alias("back"), *[within(n).alias(f"users_{n}") for n in spans]).where("back = 0").drop("back")
