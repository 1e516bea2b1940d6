"""Alignment of two tokenizers over the same texts.

Tokens of either side that cover a common byte overlap.  Every token points to the farthest-right
one that it overlaps, and pointers are doubled until they stay, so all tokens of a group end at the
same last token.  Groups are the smallest stretches at whose ends both sides cut.  Overlapping pairs
are links; how often a pair of ids is linked in the whole corpus tells which ids correspond.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logcube.llm.packing import encoder, read_vocabulary
from logcube.llm.texts import prepare_workers
from logcube.session import read_parquet, table_path, work_dir

CHUNK_BYTES = 1 << 20
#: Counts of so many of the most frequent pairs, 9 MB, go to every worker; those of others are joined.
FREQUENT = 1 << 19
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class _Pair:
    """Both tokenizers, with the bytes of every token and its id as text."""

    def __init__(self, vocabulary: str, model: bytes) -> None:
        self.first, self.second = encoder(vocabulary), sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = [int(line.split()[1]) for line in vocabulary.splitlines()]
        self.first_size, self.second_size = max(ids) + 1, self.second.vocab_size()
        self.first_lengths = np.zeros(self.first_size, np.int64)
        self.first_lengths[ids] = [len(self.first.decode_single_token_bytes(i)) for i in ids]
        pieces = [self.second.id_to_piece(i) for i in range(self.second_size)]
        self.second_bytes = [bytes([int(p[3:-1], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                             for i, p in enumerate(pieces)]
        self.second_lengths = np.array([len(b) for b in self.second_bytes])
        texts = [f"{i}{mark}" for size, marks in ((self.first_size, ",|"), (self.second_size, ",;")) for mark in marks for i in range(size)]
        self.shown = np.array(texts, object)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text by both, each with a space before it; none if the second changes the text."""
        none = np.array([], np.int64)
        if not text:
            return none, none
        ids = self.second.encode(text)
        if b"".join(map(self.second_bytes.__getitem__, ids)) != f" {text}".encode():
            return none, none
        return self.first.encode_to_numpy(f" {text}", disallowed_special=()).astype(np.int64), np.array(ids, np.int64)


@lru_cache(maxsize=2)
def _pair(vocabulary: str, model: bytes) -> _Pair:
    return _Pair(vocabulary, model)


def token_groups(first_ends: np.ndarray, second_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group numbers, from 0, of the tokens of two sides that cut the same bytes at these ends."""
    onward = len(first_ends) + np.searchsorted(second_ends, first_ends)
    back = np.searchsorted(first_ends, second_ends)
    own = len(first_ends) + np.arange(len(second_ends))
    points = np.concatenate((onward, np.where(first_ends[back] > second_ends, back, own))) if len(own) else onward
    while True:
        further = points[points]
        if np.array_equal(further, points):
            break
        points = further
    last = points == np.arange(len(points))
    number = (np.cumsum(last) - 1)[points]
    return number[:len(first_ends)], number[len(first_ends):]


def _aligned(texts: list[str | None], pair: _Pair) -> tuple:
    """Counts, groups as text, and distinct linked pairs with their numbers, for some texts."""
    encoded = [pair.encode(text) for text in texts]
    a, b = (np.concatenate([e[side] for e in encoded]) for side in (0, 1))
    sizes_a, sizes_b = (np.array([len(e[side]) for e in encoded]) for side in (0, 1))
    text_a, text_b = np.repeat(np.arange(len(texts)), sizes_a), np.repeat(np.arange(len(texts)), sizes_b)
    ends_a, ends_b = np.cumsum(pair.first_lengths[a]), np.cumsum(pair.second_lengths[b])
    group_a, group_b = token_groups(ends_a, ends_b)
    close_a, close_b = (np.append(np.diff(g) != 0, True)[:len(g)] for g in (group_a, group_b))
    # Each group shows its first ids, then its second ones.
    shown = np.empty(len(a) + len(b), np.int64)
    shown[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a + close_a * pair.first_size
    shown[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = b + 2 * pair.first_size + close_b * pair.second_size
    edges = np.concatenate(([0], np.cumsum(sizes_a + sizes_b)))
    strings = pair.shown[shown].tolist()
    groups = ["".join(strings[i:j])[:-1] for i, j in zip(edges, edges[1:], strict=False)]
    ends = np.unique(np.concatenate((ends_a, ends_b)))
    at = np.searchsorted(ends_a, ends)
    text = text_a[at]
    keys, times = np.unique(text * (pair.first_size * pair.second_size) + a[at] * pair.second_size + b[np.searchsorted(ends_b, ends)],
                            return_counts=True)
    owner, linked = np.divmod(keys, pair.first_size * pair.second_size)
    counts = [sizes_a, sizes_b, np.bincount(text_b[close_b], minlength=len(texts)), np.bincount(text, minlength=len(texts))]
    return counts, groups, np.bincount(owner, minlength=len(texts)), linked, times


def align_tokenizers(docs: DataFrame, vocabulary: str, model: bytes, text: str = "text") -> DataFrame:
    """``docs`` without their text, with the groups and links of both tokenizations.

    Adds ``n_a``, ``n_b``, ``n_groups``, ``n_links``; ``groups`` as ``a1,a2|b1;a3|b2,b3``; and each
    linked pair of ids once, as ``a * size of b + b`` in ``pairs``, with its ``times``.  Special tokens
    in a text are ordinary text.  Null and empty texts, and those that the second tokenizer doesn't
    give back unchanged, have no tokens.
    """
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))
    kept = [c for c in docs.columns if c not in (text, *COUNTS, "groups", "pairs", "times")]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(*shared.value)
        for batch in batches:
            texts, start = batch.column(0).to_pylist(), 0
            while start < len(texts):
                end, size = start, 0
                while end < len(texts) and size < CHUNK_BYTES:
                    size, end = size + len(texts[end] or ""), end + 1
                counts, groups, sizes, pairs, times = _aligned(texts[start:end], pair)
                edges = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
                lists = [pa.ListArray.from_arrays(edges, pa.array(values, pa.int64())) for values in (pairs, times)]
                own = [column.slice(start, end - start) for column in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays([*own, *[pa.array(c, pa.int64()) for c in counts], pa.array(groups), *lists],
                                                 [*kept, *COUNTS, "groups", "pairs", "times"])
                start = end

    added = StructType.fromDDL(", ".join(f"{c} long" for c in COUNTS) + ", groups string, pairs array<long>, times array<long>")
    return docs.select(text, *kept).mapInArrow(align, StructType([*docs.select(kept).schema, *added]))


def pair_counts(aligned: DataFrame, second_size: int) -> DataFrame:
    """``pair, n, best``: links of each pair in all texts, and whether no other pair of its second id has more."""
    linked = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("of")).groupBy(F.col("of.pairs").alias("pair")).agg(
        F.sum("of.times").alias("n"))
    # A second id meets at most as many first ids as there are.
    return linked.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(F.col("pair") % second_size)))


def weigh_links(aligned: DataFrame, second_size: int) -> DataFrame:
    """``aligned`` without pairs, plus ``n_best``, links whose pair is the best of its second id, and ``count_sum``.

    ``count_sum`` adds up, over a text's links, how often their pairs are linked in all texts.  A stored
    table is expected, as it is read several times.
    """
    spark = aligned.sparkSession
    path = work_dir(spark, "pair-counts")
    pair_counts(aligned, second_size).write.parquet(path)
    counts = read_parquet(spark, path, "pair long, n long, best boolean")
    # The least count that at most FREQUENT pairs reach, to an eighth of a doubling.
    level = F.floor(F.log2("n") * 8)
    sizes = dict(counts.groupBy(level.alias("level")).agg(F.count("*").alias("pairs")).collect())
    held, least = 0, max(sizes, default=0) + 1
    for step in sorted(sizes, reverse=True):
        held += sizes[step]
        if held > FREQUENT:
            break
        least = step
    known = counts.where(level >= least).toPandas().sort_values("pair")
    shared = spark.sparkContext.broadcast((known.pair.to_numpy(np.int64), known.n.to_numpy(np.int64), known.best.to_numpy(bool)))
    names = [c for c in aligned.columns if c not in ("pairs", "times", "n_best", "count_sum")]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = shared.value
        for batch in batches:
            own, times = (batch.column(i).flatten().to_numpy() for i in (0, 1))
            row = np.repeat(np.arange(len(batch)), batch.column(0).value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(pairs, own), max(len(pairs) - 1, 0))
            hit = pairs[at] == own if len(pairs) else np.zeros(len(own), bool)
            sums = [np.zeros(len(batch), np.int64) for _ in range(2)]
            for total, values in zip(sums, (best, n), strict=True):
                np.add.at(total, row[hit], times[hit] * values[at[hit]])
            edges = pa.array(np.concatenate(([0], np.cumsum(np.bincount(row[~hit], minlength=len(batch))))), pa.int32())
            rest = [pa.ListArray.from_arrays(edges, pa.array(values[~hit], pa.int64())) for values in (own, times)]
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], *map(pa.array, sums), *rest], [*names, "n_best", "count_sum", "pairs", "times"])

    added = StructType.fromDDL("n_best long, count_sum long, pairs array<long>, times array<long>")
    found = aligned.select("pairs", "times", *names).mapInArrow(look_up, StructType([*aligned.select(names).schema, *added]))
    if held <= FREQUENT:
        return found.drop("pairs", "times")
    path = work_dir(spark, "weighed-links")
    found.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    found = spark.read.parquet(path)
    rare = found.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("of")).join(
        counts.where(level < least), F.col("of.pairs") == F.col("pair")).groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("of.times")).otherwise(0)).alias("_best"), F.sum(F.col("of.times") * F.col("n")).alias("_sum"))
    return found.join(rare, "_row", "left").select(
        *names, (F.col("n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"), (F.col("count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"))


def aligned_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a piece vocabulary, from the folder ``tokenizers``, align over every document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    vocabulary = read_vocabulary(os.path.join(folder, "byte_bpe_50k.json"))
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    path = work_dir(spark, "aligned-documents")
    align_tokenizers(docs, vocabulary, model).select("doc_id", *COUNTS, digest, "pairs", "times").write.parquet(path)
    weighed = weigh_links(spark.read.parquet(path), sentencepiece.SentencePieceProcessor(model_proto=model).vocab_size())
    return weighed.select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")
