"""Connected components of a distributed edge table, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logcube.session import read_parquet, work_dir


def _stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The distinct edges as a table of their own, with a fingerprint of its content."""
    spark = edges.sparkSession
    path = work_dir(spark, "components")
    edges.distinct().write.parquet(path)
    table = read_parquet(spark, path, edges.schema)
    return table, tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (long columns ``a`` and ``b``).

    The component is the smallest node that links reach.  Each round hangs larger neighbours onto a
    node's smallest one, then smaller ones, until only stars are left; their number of rounds grows
    with the logarithm of the longest path.  Self-links and nulls are ignored.
    """
    links = edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = _stored(links)
    while before[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("of"), F.least("a", "m").alias("m"))
        large = both.join(least, F.col("a") == F.col("of")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        root = large.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("of"), "m")
        small = large.join(root, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            root.select("of", "m")).where("a != b")
        links, after = _stored(small)
        if after == before:
            break
        before = after
    return links.groupBy("a").agg(F.min("b").alias("component")).select(F.col("a").alias("node"), "component").union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
