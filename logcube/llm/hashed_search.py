"""Approximate nearest neighbours by cosine, through multiprobe p-stable hashing.

Vectors of unit length are hashed by Gaussian projections cut into slots.  Each query takes the
distance of its own k-th neighbour in a sample, which is never nearer than its true one.  For each
table it estimates how likely every bucket is to hold a neighbour at that distance, visits the
buckets in that order and stops once the estimates add up to the success the table owes.  The rows
that the tables find together are ranked by their exact cosine.  Every index row is hashed; how many
are visited depends on the query: in a tight cluster few buckets do, among unstructured vectors most.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logcube.llm.texts import prepare_workers
from logcube.llm.vector_grid import finite_vectors, search_grid
from logcube.session import table_path

QUERIES_AT_ONCE = 128


@dataclass(frozen=True)
class HashParameters:
    """``success`` is the chance to aim for of meeting a true neighbour in one of the tables."""

    tables: int = 8
    projections: int = 8
    width: float = 1.5
    success: float = 0.96
    sample: int = 8192
    seed: int = 11


def unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(largest > 0, largest, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-300)


def cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosine of each row with one query, the same for equal rows wherever they stand."""
    scale = max(np.abs(query).max(), 1e-300)
    rows = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True), 1e-300)
    query = query / scale
    return (rows * query).sum(1) / (np.sqrt((rows * rows).sum(1)) * np.sqrt((query * query).sum()))


def normal_share(z: np.ndarray) -> np.ndarray:
    """Normal distribution function, to about 0.0002."""
    return 1 / (1 + np.exp(-np.clip(1.5976 * z + 0.070566 * z**3, -500, 500)))


def sampled_rows(index: DataFrame, sample: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and unit vectors of about ``sample`` rows drawn by a hash of the id, by length of the vector."""
    count = index.count()
    drawn = F.abs(F.xxhash64("id", F.lit(1)) % 1_000_003) / 1_000_003 < min(1.0, sample / max(count, 1))
    by_length: dict[int, list] = {}
    for row in index.where(drawn).select("id", "vector").toLocalIterator():
        by_length.setdefault(len(row.vector), []).append((row.id, np.array(row.vector)))
    return {size: (np.array([i for i, _ in rows]), unit(np.array([v for _, v in rows])).astype("f4")) for size, rows in by_length.items()}


def neighbour_cosines(own: np.ndarray, queries: np.ndarray, ids: np.ndarray, near: np.ndarray, k: int) -> np.ndarray:
    """Cosine of each query's k-th neighbour among sampled rows, itself left out; 0 if there are fewer.

    Rows nearer than a distance assumed too far are still met, unless its cosine is negative.
    """
    if len(ids) < k:
        return np.zeros(len(queries))
    among = queries.astype("f4") @ near.T
    among[own[:, None] == ids] = -1
    return np.clip(np.partition(among, len(ids) - k, axis=1)[:, -k].astype("f8"), 0, 0.999)


def buckets_to_visit(queries: np.ndarray, buckets: np.ndarray, shift: np.ndarray, cosine: np.ndarray, width: float,
                     success: float) -> np.ndarray:
    """For each projected query, which buckets it visits: the likeliest, until ``success`` is reached.

    ``cosine`` is the one at which each query looks for neighbours.
    """
    cosine = cosine[:, None]
    spread = np.sqrt(1 - cosine**2)
    chance = np.ones((len(queries), len(buckets)))
    for m in range(buckets.shape[1]):
        slots, at = np.unique(buckets[:, m], return_inverse=True)
        low = (slots * width - shift[m] - cosine * queries[:, m, None]) / spread
        chance *= (normal_share(low + width / spread) - normal_share(low))[:, at.ravel()]
    order = np.argsort(-chance, axis=1, kind="stable")
    sorted_chance = np.take_along_axis(chance, order, 1)
    visited = np.zeros(chance.shape, bool)
    np.put_along_axis(visited, order, np.cumsum(sorted_chance, 1) - sorted_chance < success, 1)
    return visited


def hashed_neighbours(index: DataFrame, is_query: Column, k: int, with_own: HashParameters | None = None) -> DataFrame:
    """Each query's k nearest found rows by cosine: ``query_id, rank, vec_id, score``.

    ``index`` has ``id`` and ``vector``; zero vectors take no part.  Ties go to the smaller id, and a
    row is never its own result.
    """
    with_own = with_own or HashParameters()
    index = index.where(F.exists("vector", lambda x: x != 0))
    sample = index.sparkSession.sparkContext.broadcast(sampled_rows(index, with_own.sample))
    owed = 1 - (1 - with_own.success) ** (1 / with_own.tables)

    def search(query_ids, queries, ids, vectors):
        random = np.random.default_rng(with_own.seed)
        size = vectors.shape[1]
        near, asked = unit(vectors), unit(queries)
        sampled = sample.value.get(size, (np.array([], "i8"), np.empty((0, size), "f4")))
        hashes = []
        for _ in range(with_own.tables):
            lines = random.normal(size=(size, with_own.projections))
            shift = random.uniform(0, with_own.width, with_own.projections)
            codes = np.floor((near @ lines + shift) / with_own.width).astype(np.int64)
            buckets, home = np.unique(codes, axis=0, return_inverse=True)
            hashes.append((lines, shift, buckets, home.ravel()))
        found = []
        for start in range(0, len(queries), QUERIES_AT_ONCE):
            some = slice(start, start + QUERIES_AT_ONCE)
            cosine = neighbour_cosines(query_ids[some], asked[some], *sampled, k)
            visits = [(buckets_to_visit(asked[some] @ lines, buckets, shift, cosine, with_own.width, owed), home)
                      for lines, shift, buckets, home in hashes]
            for i, own in enumerate(query_ids[some]):
                rows = np.flatnonzero(np.logical_or.reduce([visited[i][home] for visited, home in visits]))
                rows = rows[ids[rows] != own]
                about = near[rows] @ asked[start + i]
                if len(rows) > k:
                    rows = rows[about >= np.partition(about, len(rows) - k)[-k] - 1e-9]
                score = cosines(vectors[rows], queries[start + i])
                best = np.lexsort((ids[rows], -score))[:k]
                found.append((np.full(len(best), own), ids[rows][best], score[best]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    return search_grid(index, is_query, k, search, "double")


def nearest_by_cosine(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest embeddings found for every fiftieth one."""
    prepare_workers(spark)
    index = finite_vectors(spark.read.parquet(table_path(tables, "embeddings")), "vec_id", "embedding")
    return hashed_neighbours(index, F.col("id") % 50 == 0, 5)
