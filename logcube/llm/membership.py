"""Row keys, and a bitmap of bounded size that tells which rows can't match a set of ids before they are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 17


def split_by_membership(rows: DataFrame, key: Column, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` that may be in ``members`` (one column, of the key's type), and those that surely aren't.

    The bitmap has at most ``WORDS`` rows, whatever the number of members, so it is broadcast.  More
    members only let more rows through.
    """
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(WORDS * 64))
    bits = members.select(place(F.col(members.columns[0])).alias("place")).groupBy(
        F.floor(F.col("place") / 64).alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int"))).alias("_bits"))
    found = rows.withColumn("_place", place(key)).join(F.broadcast(bits), F.floor(F.col("_place") / 64) == F.col("_word"), "left")
    hit = F.coalesce(F.call_function("getbit", F.col("_bits"), (F.col("_place") % 64).cast("int")) == 1, F.lit(False))
    return found.where(hit).select(rows.columns), found.where(~hit).select(rows.columns)


def keyed_rows(docs: DataFrame, row_id: str, text: str, key: str) -> DataFrame:
    """``docs`` with a ``key`` of their own: the id, or a hash of id and text where the id is null or repeated.

    Rows that repeat both id and text become one.  Only rows with such ids are shuffled whole.
    """
    often = docs.where(F.col(row_id).isNotNull()).groupBy(F.col(row_id).cast("long").alias("_often")).count().where("count > 1").select("_often")
    maybe, sure = split_by_membership(docs, F.col(row_id).cast("long"), often)
    nameless = F.col(row_id).isNull()
    maybe = maybe.where(~nameless).union(docs.where(nameless)).join(often, F.col(row_id) == F.col("_often"), "left")
    own = F.when(nameless | F.col("_often").isNotNull(), F.xxhash64(row_id, text)).otherwise(F.col(row_id).cast("long"))
    return sure.where(~nameless).withColumn(key, F.col(row_id).cast("long")).union(
        maybe.withColumn(key, own).drop("_often").dropDuplicates([key]))
