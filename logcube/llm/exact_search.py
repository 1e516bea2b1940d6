"""Exact top-k search by inner product, as tiled matrix products.

A cell of the search grid multiplies its queries with its shard in tiles of bounded size, keeps the
best of each tile and merges them; the lists of the cells meet in a tree of merges.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logcube.llm.texts import prepare_workers
from logcube.llm.vector_grid import best_of_tile, finite_vectors, search_grid
from logcube.session import table_path

TILE = (512, 8192)
EXACT = 2.0**53


def integer_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered rows; beyond what doubles hold exactly, by Python's integers."""
    most = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if most < EXACT:
        return queries @ vectors.T
    whole = lambda m: np.array([[int(x) for x in row] for row in m], dtype=object)
    return np.clip(whole(queries) @ whole(vectors).T, -2**63 + 1, 2**63 - 1)


def top_products(index: DataFrame, is_query: Column, k: int, scale: int = 1024) -> DataFrame:
    """Each query's k highest integer inner products of vectors quantised to ``floor(scale * x)``.

    ``index`` has ``id`` and ``vector``.  Ties go to the smaller id, and a row is never its own
    result.  Products beyond a long are held at its ends.
    """

    def search(query_ids, queries, ids, vectors):
        queries, vectors = np.floor(scale * queries), np.floor(scale * vectors)
        found = []
        for q in range(0, len(queries), TILE[0]):
            own, best = query_ids[q:q + TILE[0]], []
            for v in range(0, len(vectors), TILE[1]):
                exact = integer_products(queries[q:q + TILE[0]], vectors[v:v + TILE[1]])
                row, column = best_of_tile(exact.astype(float), ids[v:v + TILE[1]], own, k)
                best.append((row, ids[v:v + TILE[1]][column], exact[row, column].astype(np.int64)))
            row, other, score = (np.concatenate(x) for x in zip(*best, strict=True))
            order = np.lexsort((other, -score, row))
            row, other, score = row[order], other[order], score[order]
            kept = np.arange(len(row)) - np.searchsorted(row, row) < k
            found.append((own[row[kept]], other[kept], score[kept]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    return search_grid(index, is_query, k, search, "long")


def nearest_by_product(spark: SparkSession, tables: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    prepare_workers(spark)
    index = finite_vectors(spark.read.parquet(table_path(tables, "embeddings")), "vec_id", "embedding")
    return top_products(index, F.col("id") % 100 == 0, 10)
