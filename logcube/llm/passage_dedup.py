"""Removal of passages that occur more than once, by words.

A window is a fixed number of consecutive words.  Its anchor is the smallest hash of the shorter
word groups in it, so equal windows have equal anchors, and neighbouring windows mostly share one.
Windows in a row with one anchor are a run.  Runs whose anchor occurs elsewhere are gathered by
anchor into shards, equal ones as one run with a weight.  Each shard is indexed for backward
search, and its runs are read against the index.  Shards have a bounded size; the windows of an
anchor that alone would exceed it are counted one by one instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logcube.llm.jaccard_join import ODD, mix, word_hashes
from logcube.llm.membership import split_by_membership
from logcube.llm.texts import prepare_workers
from logcube.llm.word_index import WordIndex
from logcube.session import read_parquet, table_path, work_dir

GROUP = 16
RUNS_PER_SHARD = 20_000
INVERSE = np.uint64(pow(int(ODD), -1, 1 << 64))


class _Sums:
    """Hashes of any stretch of a sequence of words, from sums over its beginnings."""

    def __init__(self, words: np.ndarray) -> None:
        one = np.ones(1, np.uint64)
        powers = np.cumprod(np.append(one, np.full(len(words), ODD, np.uint64)))
        self.inverse = np.cumprod(np.append(one, np.full(len(words), INVERSE, np.uint64)))
        self.sums = np.append(np.zeros(1, np.uint64), np.cumsum(words * powers[:-1], dtype=np.uint64))

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def window_runs(words: np.ndarray, counts: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows of texts that have ``counts`` of the ``words`` each: text, start, windows, anchor, key."""
    group = min(GROUP, window)
    if len(words) < window:
        none = np.array([], np.int64)
        return none, none, none, none, none
    sums = _Sums(words)
    at = np.arange(len(words) - group + 1)
    groups = least = sums.hashes(at, at + group)
    size, span = 1, window - group + 1
    while size < span:
        step = min(size, span - size)
        right = least[step:] < least[:-step]
        at, least = np.where(right, at[step:], at[:-step]), np.where(right, least[step:], least[:-step])
        size += step
    text_end = np.repeat(np.cumsum(counts), counts)
    start = np.flatnonzero(np.arange(len(at)) + window <= text_end[:len(at)])
    new = np.append(True, (np.diff(at[start]) != 0) | (np.diff(start) != 1))[:len(start)]
    first = np.flatnonzero(new)
    windows = np.diff(np.append(first, len(start)))
    start = start[first]
    text = np.repeat(np.arange(len(counts)), counts)[start]
    key = sums.hashes(start, start + windows + window - 1)
    return text, start - (np.cumsum(counts) - counts)[text], windows, groups[at[start]].view(np.int64), key.view(np.int64)


def _all_runs(docs: DataFrame, window: int) -> DataFrame:
    """``doc, body, start, windows, anchor, key`` of every run of windows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, *rest = window_runs(*word_hashes(batch.column(2).to_pylist(), lower=False), window)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text)), batch.column(1).take(pa.array(text)), *map(pa.array, rest)],
                ["doc", "body", "start", "windows", "anchor", "key"])

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.select("doc", "body", "text").mapInArrow(cut, f"doc {kind}, body long, start long, windows long, anchor long, key long")


def _texts_of_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """``anchor, key, n, words`` with the word hashes of each distinct run, read from its first text."""
    by_text = runs.groupBy("place.doc", "place.body").agg(
        F.collect_list(F.struct("anchor", "key", "n", "place.start", "place.length")).alias("runs"))
    maybe, _ = split_by_membership(docs, F.col("body"), by_text.select("body"))
    found = maybe.dropDuplicates(["doc", "body"]).join(
        by_text.withColumnsRenamed({"doc": "_doc", "body": "_body"}), F.col("doc").eqNullSafe(F.col("_doc")) & (F.col("body") == F.col("_body")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = word_hashes(batch.column(0).to_pylist(), lower=False)
            runs = batch.column(1)
            flat = runs.flatten()
            text = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy())
            start = flat.field("start").to_numpy() + (np.cumsum(counts) - counts)[text]
            own = [words[a:b].tobytes() for a, b in zip(start, start + flat.field("length").to_numpy(), strict=True)]
            yield pa.RecordBatch.from_arrays([*(flat.field(n) for n in ("anchor", "key", "n")), pa.array(own, pa.binary())],
                                             ["anchor", "key", "n", "words"])

    return found.select("text", "runs").mapInArrow(read, "anchor long, key long, n long, words binary")


def _searched(runs: DataFrame, window: int, shards: int) -> DataFrame:
    """``anchor, key, mask``: the repeated windows of each run, by an index of each shard."""

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        index = WordIndex([np.frombuffer(words, np.uint64) for words in shard.words], shard.n.to_numpy())
        return pd.DataFrame({"anchor": shard.anchor, "key": shard.key, "mask": index.repeated_windows(window)})

    return runs.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards))).groupBy("shard").applyInPandas(
        search, "anchor long, key long, mask long")


def _counted(runs: DataFrame, window: int) -> DataFrame:
    """The same for runs of crowded anchors: their windows are counted by 128 bits of hash."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [np.frombuffer(own, np.uint64) for own in batch.column(3).to_pylist()]
            sizes = np.array([len(own) for own in words], np.int64)
            windows = sizes - window + 1
            row = np.repeat(np.arange(len(words)), windows)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            start = (np.cumsum(sizes) - sizes)[row] + nth
            every = np.concatenate([np.array([], np.uint64), *words])
            hashes = [_Sums(values).hashes(start, start + window).view(np.int64) for values in (every, mix(every))]
            yield pa.RecordBatch.from_arrays([*(batch.column(i).take(pa.array(row)) for i in range(3)), *map(pa.array, [nth, *hashes])],
                                             ["anchor", "key", "n", "nth", "one", "two"])

    windows = runs.select("anchor", "key", "n", "words").mapInArrow(split, "anchor long, key long, n long, nth long, one long, two long")
    repeated = windows.groupBy("one", "two").agg(F.sum("n").alias("times")).where("times > 1").select("one", "two")
    return windows.join(repeated, ["one", "two"]).groupBy("anchor", "key").agg(F.expr("bit_or(shiftleft(1L, int(nth)))").alias("mask"))


def repeated_passages(docs: DataFrame, window: int) -> DataFrame:
    """``doc, body, hits`` for ``doc, body, text``: starts of runs, with a bit for each repeated window."""
    spark = docs.sparkSession
    path = work_dir(spark, "window-runs")
    _all_runs(docs, window).write.parquet(path)
    runs = spark.read.parquet(path)
    shared = runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    likely, _ = split_by_membership(runs, F.col("anchor"), shared.select("anchor"))
    place = F.struct("doc", "body", "start", (F.col("windows") + window - 1).alias("length"))
    distinct = likely.groupBy("anchor", "key").agg(F.count("*").alias("n"), F.min(place).alias("place"))
    among = distinct.groupBy("anchor").agg(F.sum("n").alias("all"), F.count("*").alias("texts")).where("all > 1").select(
        "anchor", (F.col("texts") > RUNS_PER_SHARD).alias("crowded"))
    distinct, path = distinct.join(among, "anchor"), work_dir(spark, "distinct-runs")
    distinct.write.parquet(path)
    distinct = read_parquet(spark, path, distinct.schema)
    sizes = dict(distinct.groupBy("crowded").count().collect())
    # Words are read on the way into their shards, not stored.
    found = _searched(_texts_of_runs(docs, distinct.where("not crowded")), window, sizes.get(False, 0) // RUNS_PER_SHARD + 1)
    if sizes.get(True):
        found = found.union(_counted(_texts_of_runs(docs, distinct.where("crowded")), window))
    path = work_dir(spark, "repeated-windows")
    found.where("mask != 0").write.parquet(path)
    masks = read_parquet(spark, path, "anchor long, key long, mask long")
    likely, _ = split_by_membership(runs, F.col("key"), masks.select("key"))
    return likely.join(masks, ["anchor", "key"]).groupBy("doc", "body").agg(F.collect_list(F.struct("start", "mask")).alias("hits"))


def remove_repeated_passages(docs: DataFrame, window: int = 35, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the words that any repeated window covers; adds ``n_words`` and ``n_removed``.

    A window is repeated if its words also start anywhere else, in the same text or another; no
    occurrence stays.  Words are runs of characters other than ASCII white space and compare as they
    are.  The words left are joined by single spaces.  Every row is a document of its own, so rows
    that repeat each other lose their windows; null and shorter texts lose nothing, and a null text
    becomes an empty one.  ``window`` is 2 to 63 words.
    """
    if not 2 <= window <= 63:
        raise ValueError(f"a window has 2 to 63 words, not {window}")
    prepare_workers(docs.sparkSession)
    body = F.xxhash64(text)
    path = work_dir(docs.sparkSession, "repeated-passages")
    found = repeated_passages(docs.select(F.col(row_id).alias("doc"), body.alias("body"), F.col(text).alias("text")), window)
    found.select(F.col("doc").alias("_doc"), F.col("body").alias("_body"), F.col("hits").alias("_hits")).write.parquet(path)
    found = read_parquet(docs.sparkSession, path, f"_doc {docs.schema[row_id].dataType.simpleString()}, _body long, _hits array<struct<start:long,mask:long>>")

    @F.pandas_udf("text string, n_words long, n_removed long")
    def left(texts: pd.Series, hits: pd.Series) -> pd.DataFrame:
        rows = []
        for own, covers in zip(texts, hits, strict=True):
            words = (own or "").encode().split()
            kept = words
            if covers is not None and len(covers):
                edges = np.zeros(len(words) + 1, np.int64)
                for cover in covers:
                    starts = cover["start"] + np.flatnonzero(cover["mask"] >> np.arange(63) & 1)
                    edges[starts] += 1
                    edges[starts + window] -= 1
                kept = [word for word, covered in zip(words, np.cumsum(edges[:-1]) > 0, strict=True) if not covered]
            rows.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    # Only texts that may have repeats are shuffled.
    maybe, clean = split_by_membership(docs, body, found.select("_body"))
    maybe = maybe.join(found, F.col(row_id).eqNullSafe(F.col("_doc")) & (body == F.col("_body")), "left")
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    every = maybe.select(*columns, "_hits").union(clean.select(*columns, F.lit(None).alias("_hits")))
    return every.withColumn("_left", left(text, "_hits")).select(
        *[F.col("_left.text").alias(c) if c == text else F.col(c) for c in columns], "_left.n_words", "_left.n_removed")


def documents_without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts and a digest of what is left of every document without its repeated passages."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
