"""Packing of tokenised documents into sequences, by linear grouping and best fit.

Only the counts of pieces by length, at most one per possible length, decide the plan.  Long pieces
are split by length into groups of equal cardinality and rounded up to the longest of their group;
few sizes remain.  The fullest configuration around the longest one left is repeated as often as
pieces last.
Actual pieces then take the places of rounded ones, which frees some room, and short pieces go
where they fit best.  The plan lists runs of pieces and sequences; Spark numbers the pieces of each
length and looks their places up.
"""

from __future__ import annotations

import base64
import bisect
import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logcube.llm.texts import prepare_workers
from logcube.session import read_parquet, table_path, work_dir

#: How byte-level BPE splits a text before merging.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
NUMBERED_TOGETHER = 100_000


def read_vocabulary(path: str) -> str:
    """A byte-level BPE file's tokens as lines of token, id and kind, for use in any worker.

    Added tokens, such as an end-of-text mark, are found in a text before it is split.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    added = {t["content"]: t["id"] for t in content["added_tokens"]}
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    tokens = [(bytes(byte_of[c] for c in token), rank, "merged")
              for token, rank in content["model"]["vocab"].items() if token not in added]
    tokens += [(token.encode(), rank, "added") for token, rank in added.items()]
    return "\n".join(f"{base64.b64encode(token).decode()} {rank} {kind}" for token, rank, kind in tokens)


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> tiktoken.Encoding:
    tokens = [(base64.b64decode(token), int(rank), kind) for token, rank, kind in map(str.split, vocabulary.splitlines())]
    return tiktoken.Encoding("byte-level-bpe", pat_str=PATTERN,
                             mergeable_ranks={token: rank for token, rank, kind in tokens if kind == "merged"},
                             special_tokens={token.decode(): rank for token, rank, kind in tokens if kind == "added"})


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int, row_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Token pieces of each document: ``row_id, piece, start, length, ids_crc32, ids``.

    A document is its text's ids and the end id; a null text is empty.  One longer than ``capacity``
    is cut so that all pieces but the first are full.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = docs.schema[row_id].dataType.simpleString()
    schema = f"`{row_id}` {kind}, piece int, start long, length int, ids_crc32 long, ids array<int>"

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode_to_numpy
        for batch in batches:
            names, rows, texts = batch.column(0), {k: [] for k in ("at", "piece", "start", "length", "crc")}, [np.array([], "<u4")]
            for at, value in enumerate(batch.column(1).to_pylist()):
                ids = np.append(encode(value or "", allowed_special="all"), end_id).astype("<u4")
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(edges, edges[1:], strict=False)):
                    rows["at"].append(at)
                    rows["piece"].append(piece)
                    rows["start"].append(start)
                    rows["length"].append(end - start)
                    rows["crc"].append(zlib.crc32(ids[start:end].tobytes()))
                texts.append(ids)
            columns = [names.take(pa.array(rows["at"], pa.int64())), pa.array(rows["piece"], pa.int32()),
                       pa.array(rows["start"], pa.int64()), pa.array(rows["length"], pa.int32()), pa.array(rows["crc"], pa.int64())]
            # Pieces follow one another without gaps, so their lengths cut the ids of the whole batch.
            cuts = pa.array(np.cumsum([0, *rows["length"]]), pa.int32())
            columns.append(pa.ListArray.from_arrays(cuts, pa.array(np.concatenate(texts).astype("i4"))))
            yield pa.RecordBatch.from_arrays(columns, [row_id, "piece", "start", "length", "ids_crc32", "ids"])

    return docs.select(row_id, text).mapInArrow(tokenise, schema)


def _fullest(available: dict[int, int], capacity: int) -> list[int]:
    """The sizes, repeats allowed as far as available, whose sum is largest within the capacity."""
    last: list[int | None] = [None] * (capacity + 1)
    used = [0] * (capacity + 1)
    reached = [True] + [False] * capacity
    for size in sorted(available, reverse=True):
        used = [0] * (capacity + 1)
        for total in range(size, capacity + 1):
            if not reached[total] and reached[total - size] and used[total - size] < available[size]:
                reached[total], last[total], used[total] = True, size, used[total - size] + 1
    total = max(t for t in range(capacity + 1) if reached[t])
    chosen = []
    while total:
        chosen.append(last[total])
        total -= last[total]
    return chosen


def packing_plan(counts: dict[int, int], capacity: int, groups: int = 1024, small: float = 1 / 8) -> list[tuple]:
    """Runs ``(length, first piece, pieces, first sequence, offset)`` that place every counted piece.

    Pieces of a length are numbered from 0; a run puts consecutive ones into consecutive sequences.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    taken = dict.fromkeys(counts, 0)
    sequences = 0
    free: dict[int, list[tuple[int, int]]] = {}  # room left -> runs of (first sequence, sequences)

    def place(length: int, first: int, n: int, room: int) -> None:
        runs.append((length, taken[length], n, first, capacity - room))
        taken[length] += n

    # Equal-cardinality groups of the long pieces, each rounded up to its longest.
    long = {k: n for k, n in counts.items() if k > capacity * small}
    each = max(1, -(-sum(long.values()) // groups))
    members: dict[int, list[list[int]]] = {}
    top = filled = 0
    for length in sorted(long, reverse=True):
        left = long[length]
        while left:
            if not top or filled == each:
                top, filled = length, 0
            part = min(left, each - filled)
            members.setdefault(top, []).append([length, part])
            left, filled = left - part, filled + part
    while members:
        available = {k: sum(n for _, n in v) for k, v in members.items()}
        largest = max(available)
        rest = {k: n - (k == largest) for k, n in available.items() if k <= capacity - largest and n > (k == largest)}
        chosen = [largest, *_fullest(rest, capacity - largest)]
        times = min(available[k] // chosen.count(k) for k in set(chosen))
        # Actual pieces take the places: sequences are split where a length runs out.
        parts = [(sequences, times, capacity)]
        sequences += times
        for size in chosen:
            after = []
            for first, n, room in parts:
                while n:
                    length, have = members[size][0]
                    some = min(n, have)
                    place(length, first, some, room)
                    after.append((first, some, room - length))
                    members[size][0][1] -= some
                    if not members[size][0][1]:
                        members[size].pop(0)
                    first, n = first + some, n - some
            parts = after
            if not members[size]:
                del members[size]
        for first, n, room in parts:
            free.setdefault(room, []).append((first, n))
    # Best fit for the short pieces, longest first: the least room that holds a piece.
    rooms = sorted(free)
    for length in sorted(set(counts) - set(long), reverse=True):
        left = counts[length]
        while left:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                n = -(-left // (capacity // length))
                free.setdefault(capacity, []).append((sequences, n))
                sequences += n
                rooms.append(capacity)
            room = rooms[at]
            first, n = free[room].pop()
            if not free[room]:
                del free[room], rooms[at]
            some, deep = (min(n, left), 1) if left < n else (n, min(room // length, left // n))
            if some < n:
                free.setdefault(room, []).append((first + some, n - some))
                if room not in rooms:
                    bisect.insort(rooms, room)
            for i in range(deep):
                place(length, first, some, room - i * length)
            left -= some * deep
            rest = room - deep * length
            if rest:
                free.setdefault(rest, []).append((first, some))
                if rest not in rooms:
                    bisect.insort(rooms, rest)
    return runs


def pack(pieces: DataFrame, capacity: int, row_id: str = "doc_id") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; sequences hold at most ``capacity`` tokens, without gaps.

    ``pieces`` must be a stored table with ``length`` from 1 to ``capacity``.  An empty one gives no rows.
    """
    spark = pieces.sparkSession
    parts = pieces.withColumn("part", F.pmod(F.xxhash64(row_id, "piece"), F.lit(1024)))
    classes = parts.groupBy("length", "part").agg(F.count("*").alias("n"))
    order = Window.partitionBy("length").orderBy("part")
    before = classes.select(F.col("length").alias("of"), F.col("part").alias("in"),
                            (F.sum("n").over(order) - F.col("n")).alias("before"))
    within = Window.partitionBy("length", "part").orderBy(row_id, "piece", "start")
    numbered = parts.join(before, (F.col("length") == F.col("of")) & (F.col("part") == F.col("in"))).withColumn(
        "number", F.col("before") + F.row_number().over(within) - 1)
    counts = {r.length: r.n for r in classes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = sorted(packing_plan(counts, capacity))
    by_length: dict[int, list[tuple]] = {}
    for length, *run in plan:
        by_length.setdefault(length, []).append(tuple(run))
    runs = spark.createDataFrame(
        list(by_length.items()), "of_length int, runs array<struct<first:long,pieces:long,sequence:long,offset:long>>")
    # A piece's run is the last that begins at or before its number.
    return numbered.join(F.broadcast(runs), F.col("length") == F.col("of_length")).withColumn(
        "run", F.element_at(F.filter("runs", lambda r: (r["first"] <= F.col("number")) & (F.col("number") < r["first"] + r["pieces"])), 1)
    ).select(*pieces.columns, (F.col("run.sequence") + F.col("number") - F.col("run.first")).alias("sequence_id"),
             F.col("run.offset").alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Every document's pieces with their ids, the ids' checksum and their place in the packed sequences."""
    spark = docs.sparkSession
    prepare_workers(spark)
    path = work_dir(spark, "packing-pieces")
    pieces = token_pieces(docs, read_vocabulary(tokenizer), end_id, capacity)
    pieces.write.parquet(path)
    return pack(read_parquet(spark, path, pieces.schema), capacity).withColumn("length", F.col("length").cast("long"))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where the pieces of all documents lie in sequences of 1024 tokens, with checksums for their ids."""
    return pack_documents(spark.read.parquet(table_path(tables, "documents")), tokenizer_file()).drop("ids")


def pack_mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The pipeline's last stage: token ids of its documents and their places in sequences."""
    return pack_documents(docs, tokenizer_file())
