"""What became of raw lines: figures per site and arrival day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logcube.functions.text import norm_user
from logcube.operators.normalize import derive_event_time
from logcube.sources.raw import extract_fields


def line_outcomes(classified: DataFrame, users: DataFrame) -> DataFrame:
    """Per arrival day and site: what arrived and what an ingest makes of it.

    ``files``, ``lines`` and ``bytes`` count everything delivered, ``malformed`` the quarantined data lines
    and ``written`` the other ones.  Of the written, ``undated`` have no readable time and
    ``unknown_users`` no user in the directory.  Lines are summed up per file and user before the
    directory is joined, so neither a large file nor a busy user is ever shuffled line by line.
    """
    fields = ["date", "time", "localtime", "timestamp", "cs_username"]
    good = (F.col("kind") == "data") & ~F.col("malformed")
    timed = derive_event_time(classified.select(
        "arrival_date", "site", "file_path", "malformed", good.alias("good"), F.octet_length("line").alias("size"),
        *extract_fields(classified, fields)))
    per_user = timed.groupBy("arrival_date", "site", "file_path", norm_user().alias("user")).agg(
        F.count("*").alias("lines"), F.sum("size").alias("bytes"), F.count_if("malformed").alias("malformed"),
        F.count_if("good").alias("written"), F.count_if(F.col("good") & F.col("datetime").isNull()).alias("undated"))
    known = users.select(norm_user("username").alias("user")).distinct().withColumn("known", F.lit(True))
    unknown = F.when(F.col("known").isNull(), F.col("written")).otherwise(0)
    return per_user.join(known, "user", "left").groupBy("arrival_date", "site").agg(
        F.count_distinct("file_path").alias("files"),
        *[F.sum(c).alias(c) for c in ("lines", "bytes", "malformed", "written", "undated")],
        F.sum(unknown).alias("unknown_users"))
