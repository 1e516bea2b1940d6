"""A grid of query blocks and index shards for searches that compare many queries with all rows.

Queries and index rows are dealt out by a hash of their id, so every cell of the grid holds a bounded
number of both, whatever the data look like.  A search function sees one cell at a time and returns
short lists; the lists of one query meet in a tree of merges.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def finite_vectors(rows: DataFrame, row_id: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` (array of double) of usable rows, one for each id.

    Rows without an id, and vectors that are null, empty or hold a null or non-finite component, are
    left out.  Of rows that share an id the smallest vector counts.
    """
    value = F.col(vector).cast("array<double>")
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = rows.where(F.col(row_id).isNotNull() & (F.size(value) > 0) & ~bad)
    return kept.groupBy(F.col(row_id).cast("long").alias("id")).agg(F.min(value).alias("vector"))


def entries(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ascending ids (the first column) and vectors (the second, of one length) of a cell's rows."""
    ids = table.column(0).to_numpy()
    flat = table.column(1).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    order = np.argsort(ids)
    return ids[order], flat.reshape(len(ids), -1)[order]


def best_of_tile(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of each row's k best scores, ties to the smaller id; never its own id.

    ``ids`` ascend.  Scores of minus infinity don't count.
    """
    place = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
    same = np.flatnonzero(ids[place] == own)
    scores[same, place[same]] = -np.inf
    if scores.shape[1] > k:
        least = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
    else:
        least = np.full(len(scores), -np.inf)
    row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < k], column[rank < k]


def search_grid(index: DataFrame, is_query: Column, k: int, search: Search, score_type: str,
                block_rows: int = 4096, shard_rows: int = 32768, fan_in: int = 16) -> DataFrame:
    """The k best index rows of each query: ``query_id, rank, vec_id, score``.

    ``index`` has ``id`` and ``vector``; rows where ``is_query`` holds are queries as well.
    ``search(query ids, queries, ids, vectors)`` gets a cell with ascending ids and returns query
    ids, found ids and scores.  Only vectors of equal length meet.  An empty index gives no rows.
    """
    sizes = index.agg(F.count("*").alias("n"), F.count_if(is_query).alias("q")).first()
    shards, blocks = max(1, math.ceil(sizes.n / shard_rows)), max(1, math.ceil(sizes.q / block_rows))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    length = F.size("vector").alias("length")
    stored = index.select("id", "vector", length, part(shards).alias("shard"), every(blocks).alias("block"))
    asked = index.where(is_query).select(F.col("id").alias("query_id"), F.col("vector").alias("query"), length, part(blocks).alias("block"),
                                         every(shards).alias("shard"))

    def cell(queries: pa.Table, rows: pa.Table) -> pa.Table:
        empty = queries.num_rows == 0 or rows.num_rows == 0
        shard = 0 if empty else rows.column("shard")[0].as_py()
        found = [np.array([], t) for t in ("i8", "i8", "f8" if score_type == "double" else "i8")]
        if not empty:
            found = search(*entries(queries), *entries(rows))
        return pa.table({"query_id": found[0], "vec_id": found[1], "score": found[2],
                         "shard": pa.array(np.full(len(found[0]), shard), pa.int32())})

    lists = asked.groupBy("length", "block", "shard").cogroup(
        stored.groupBy("length", "block", "shard")).applyInArrow(
        cell, f"query_id long, vec_id long, score {score_type}, shard int")
    while True:
        shards = math.ceil(shards / fan_in)
        lists = lists.withColumn("shard", F.floor(F.col("shard") / fan_in).cast("int"))
        best = Window.partitionBy("query_id", "shard").orderBy(F.desc("score"), "vec_id")
        lists = lists.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        if shards == 1:
            return lists.select("query_id", "rank", "vec_id", "score")
