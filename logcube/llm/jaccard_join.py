"""Exact Jaccard self-join of shingle sets, with a token-group matrix.

Texts with the same words in the same order share one set, kept once.  Similar sets are brought into
groups: a set is cut into so many blocks of shingles that two similar ones must agree on a whole
block, so only sets that share a block, directly or through others, come together.  Within such a
group members stand in small bundles that store the union of their shingles.  How much of a set a
union covers bounds its overlap with every member; only bundles that could qualify are opened, and
their members compared exactly.  Results are links that connect the same texts as all pairs would.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logcube.llm.components import components
from logcube.llm.membership import keyed_rows, split_by_membership
from logcube.llm.texts import prepare_workers, slabs
from logcube.session import read_parquet, table_path, work_dir

BUNDLE = 32
SETS_PER_CELL = 1024
SHINGLES_PER_RANGE = 4_000_000
KEY_BYTES = 6
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


POWERS = np.cumprod(np.full(1024, ODD, np.uint64))


def word_hashes(texts: list[str | None], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A to Z in lower case unless told otherwise, and the number of words of each text.

    Words are runs of characters other than ASCII white space.
    """
    hashes, counts = [], np.zeros(len(texts), np.int64)
    for rows, pieces in slabs(texts):
        data = np.frombuffer(("\n".join(pieces) + "\n").encode("utf-8", "surrogatepass"), np.uint8)
        space = (data == 32) | ((data >= 9) & (data <= 13))
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + 32, data)
        begins = np.flatnonzero(~space & np.append(True, space[:-1]))
        ends = np.flatnonzero(space & np.append(False, ~space[:-1]))
        if len(begins):
            inside = np.arange(len(data)) - np.repeat(np.append(0, begins), np.diff(np.concatenate(([0], begins, [len(data)]))))
            value = mix(data.astype(np.uint64) + (inside >> 10).astype(np.uint64) * ODD) * POWERS[inside & 1023]
            value[space] = 0
            hashes.append(mix(np.add.reduceat(value, begins) + (ends - begins).astype(np.uint64)))
            edges = np.cumsum([len(p.encode("utf-8", "surrogatepass")) + 1 for p in pieces])
            np.add.at(counts, rows, np.diff(np.append(0, np.searchsorted(begins, edges))))
    return np.concatenate(hashes) if hashes else np.array([], np.uint64), counts


def shingle_sets(texts: list[str | None], width: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Each text's sorted distinct shingle hashes, and a hash of its sequence of words (0 without words).

    A text of fewer words has its whole sequence as the only shingle.
    """
    words, counts = word_hashes(texts)
    sets, sequences, start = [], np.zeros(len(texts), np.uint64), 0
    for i, count in enumerate(counts):
        own = words[start:start + count]
        start += count
        if not count:
            sets.append(own)
            continue
        size = min(width, count)
        shingles = np.zeros(count - size + 1, np.uint64)
        for k in range(size):
            shingles = mix(shingles * ODD + own[k:k + len(shingles)] + np.uint64(1))
        sets.append(np.unique(shingles + np.uint64(size)))
        order = mix(np.arange(1, count + 1, dtype=np.uint64))
        sequences[i] = mix((own * order).sum(dtype=np.uint64, keepdims=True))[0] | np.uint64(1)
    return sets, sequences


def block_keys(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Block keys of a set, and a number s: similar sets share more than s of the keys of one class.

    Similar sets differ in few shingles.  With more blocks than differences, some blocks are equal.
    The number of blocks follows the largest size of a class; a set takes part in its own class and
    the next smaller one, as its partner may be in either; a key's lowest bit tells them apart.
    """
    size, ratio = len(shingles), 100 / percent
    own = int(np.floor(np.log(size) / np.log(ratio) + 1e-9))
    keys, spares = [], []
    for level in (own - 1, own):
        largest = int(np.floor(ratio ** (level + 1) + 1e-6))
        if level < 0 or largest < 1:
            continue
        differences = int(np.floor(largest * (ratio - 1) + 1e-6)) + 1
        spare = differences // 4
        blocks = differences + 1 + spare
        at = ((shingles >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        sums = np.zeros(blocks, np.uint64)
        sums[at[first]] = np.add.reduceat(mix(shingles), first)
        place = np.arange(blocks, dtype=np.uint64) + np.uint64(level + 1) * np.uint64(1 << 32)
        keys.append(mix(sums + mix(place)) & ~np.uint64(1) | np.uint64(level % 2))
        spares.append(spare)
    return np.concatenate(keys), min(spares)


def _packed(keys: np.ndarray) -> bytes:
    """Keys by their lower six bytes; the rare false match costs a comparison and no link."""
    return np.ascontiguousarray(keys.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    whole = np.zeros((len(data) // KEY_BYTES, 8), np.uint8)
    whole[:, :KEY_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, KEY_BYTES)
    return whole.view(np.uint64).ravel()


def shared_keys(keys: DataFrame, parts: int) -> DataFrame:
    """Keys that several ids of ``id, keys`` have: rows ``id, key, common``, the last the number of ids.

    Keys travel in bulk: a task sends each of ``parts`` ranges one row for a batch of ids.
    """

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, own = batch.column(0).to_numpy(), [_unpacked(k) for k in batch.column(1).to_pylist()]
            every, row = np.concatenate([np.array([], np.uint64), *own]), np.repeat(np.arange(len(own)), [len(k) for k in own])
            part = ((every >> np.uint64(16)) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            every, row, part = every[order], row[order], part[order]
            edges = np.searchsorted(part, np.arange(parts + 1))
            out = {"part": [], "keys": [], "ids": [], "counts": []}
            for i in np.flatnonzero(np.diff(edges)):
                some = slice(edges[i], edges[i + 1])
                present, counts = np.unique(row[some], return_counts=True)
                for name, value in (("part", int(i)), ("keys", _packed(every[some])), ("ids", ids[present].astype("<i8").tobytes()),
                                    ("counts", counts.astype("<i4").tobytes())):
                    out[name].append(value)
            yield pa.RecordBatch.from_arrays([pa.array(out["part"], pa.int32()), *[pa.array(out[n], pa.binary()) for n in ("keys", "ids", "counts")]],
                                             ["part", "keys", "ids", "counts"])

    def meet(rows: pa.Table) -> pa.Table:
        every = _unpacked(b"".join(rows.column("keys").to_pylist()))
        ids = np.repeat(np.frombuffer(b"".join(rows.column("ids").to_pylist()), "<i8"),
                        np.frombuffer(b"".join(rows.column("counts").to_pylist()), "<i4"))
        order = np.argsort(every, kind="stable")
        every, ids = every[order], ids[order]
        starts = np.flatnonzero(np.append(True, every[1:] != every[:-1]))
        sizes = np.diff(np.append(starts, len(every))) if len(every) else starts
        common = np.repeat(sizes, sizes)
        several = common > 1
        return pa.table({"id": ids[several], "key": every[several].view(np.int64), "common": common[several]})

    bulk = keys.mapInArrow(scatter, "part int, keys binary, ids binary, counts binary")
    return bulk.groupBy("part").applyInArrow(meet, "id long, key long, common long")


def possible_links(keys: DataFrame, parts: int) -> DataFrame:
    """Links ``a, b`` that connect all similar sets, for rows of ``id, keys, spare``.

    Unlike texts that share a phrase may agree on a key or a few, which many texts then have.  Similar
    sets share more than ``spare`` keys, so each set can leave out its ``spare`` most common ones: the
    rarest key that two similar sets share stays with both.
    """
    spark = keys.sparkSession
    path = work_dir(spark, "shared-keys")
    shared = shared_keys(keys.select("id", "keys"), parts)
    shared.write.parquet(path)
    shared = read_parquet(spark, path, shared.schema)
    rank = F.row_number().over(Window.partitionBy("id", F.col("key") % 2 == 0).orderBy(F.desc("common"), "key"))
    left = shared.join(keys.select("id", "spare"), "id").withColumn("rank", rank).where("rank > spare").select("id", "key")
    least = left.groupBy("key").agg(F.min("id").alias("low"))
    return left.join(least, "key").where("id != low").select(F.col("id").alias("a"), F.col("low").alias("b")).distinct()


def linked_members(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of one cell.

    ``side`` tells the halves of a cell of two parts, whose inner pairs other cells compare; it is
    constant where all pairs count.  Sets already connected aren't compared again.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    root = {i: i for i in range(len(ids))}

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    both, links = len(set(side.tolist())) > 1, []
    bundles = [order[i:i + BUNDLE] for i in range(0, len(order), BUNDLE)]
    for number, bundle in enumerate(bundles):
        tokens = np.concatenate([sets[i] for i in bundle])
        member = np.repeat(np.arange(len(bundle)), [len(sets[i]) for i in bundle])
        by_token = np.argsort(tokens, kind="stable")
        tokens, member = tokens[by_token], member[by_token]
        union = tokens[np.append(True, tokens[1:] != tokens[:-1])]
        largest = len(sets[bundle[-1]])
        for query in order[number * BUNDLE:]:
            own = sets[query]
            if percent * len(own) > 100 * largest:
                break
            if all(find(i) == find(query) for i in bundle):
                continue
            place = np.minimum(np.searchsorted(union, own), len(union) - 1)
            if 100 * (union[place] == own).sum() < percent * len(own):
                continue
            low, high = np.searchsorted(tokens, own, "left"), np.searchsorted(tokens, own, "right")
            hits = np.repeat(low - np.append(0, np.cumsum(high - low)[:-1]), high - low) + np.arange((high - low).sum())
            shared = np.bincount(member[hits], minlength=len(bundle))
            for k in np.flatnonzero(shared):
                other = bundle[k]
                if other != query and not (both and side[other] == side[query]) and find(other) != find(query):
                    if 100 * shared[k] >= percent * (len(own) + len(sets[other]) - shared[k]):
                        root[find(other)] = find(query)
                        links.append((int(ids[query]), int(ids[other])))
    return links


def similar_texts(docs: DataFrame, percent: int, width: int, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``row_id, n_shingles, component_id`` of every text; ids are whole numbers.

    Two texts link when their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent`` hundredths.  The component is the smallest id that links reach.  Texts without words,
    null ones too, have no shingles and link with nothing.  Rows that repeat an id share a component.
    """
    spark = docs.sparkSession
    prepare_workers(spark)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start in range(0, len(texts), 200):
                sets, sequences = shingle_sets(texts[start:start + 200], width)
                blocks = [block_keys(s, percent) if len(s) else (s, 0) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, 200), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(sequences.view(np.int64)), pa.array([_packed(k) for k, _ in blocks], pa.binary()),
                     pa.array([s for _, s in blocks], pa.int32())], ["id", "n", "words", "keys", "spare"])

    whole = docs.select(F.col(row_id).cast("long").alias("id"), F.col(text).alias("text"))
    path = work_dir(spark, "shingle-summaries")
    summaries = whole.mapInArrow(summarise, "id long, n long, words long, keys binary, spare int")
    summaries.write.parquet(path)
    summaries = read_parquet(spark, path, summaries.schema)
    # One text stands for all with the same words; block keys are compared among these only.
    first = summaries.where("n > 0").groupBy("words").agg(F.min("id").alias("first"))
    copies = summaries.where("n > 0").select("id", "words").join(first, "words").where("id != first").select(
        F.col("id").alias("a"), F.col("first").alias("b"))
    alone = summaries.where("n > 0").join(copies.select(F.col("a").alias("id")).distinct(), "id", "left_anti")
    shingles = summaries.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    near = possible_links(alone.select("id", "keys", "spare"), 1 + shingles // SHINGLES_PER_RANGE)
    groups = components(near)
    # A large group is dealt out in parts; every two parts meet in one cell.
    parts = groups.groupBy("component").agg(F.ceil(F.count("*") / SETS_PER_CELL).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    cells = groups.join(parts, "component").select("node", "component", part.alias("part"), other.alias("other")).select(
        "node", "component", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    candidates, _ = split_by_membership(whole, F.col("id"), groups.select("node"))
    members = candidates.join(cells, F.col("id") == F.col("node")).select("id", "text", "component", "part", "low", "high")

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.drop_duplicates("id").sort_values("id")
        sets = [shingle_sets([t], width)[0][0] for t in cell["text"]]
        found = linked_members(cell["id"].to_numpy(), sets, cell["part"].to_numpy(), percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    links = members.groupBy("component", "low", "high").applyInPandas(compare, "a long, b long")
    found = components(links.union(copies))
    return summaries.join(found, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(row_id), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_texts(spark.read.parquet(table_path(tables, "documents")), percent=90, width=3)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of every group with a similarity of 0.8 in five-word shingles: that of the smallest id.

    Rows that repeat id and text count once; others that share an id, or have none, are told apart by a
    hash of their text, which then stands for the id.
    """
    keyed = keyed_rows(docs, "doc_id", "text", "_key")
    found = similar_texts(keyed, percent=80, width=5, row_id="_key")
    others = found.where("component_id != _key").select(F.col("_key").alias("_other"))
    maybe, sure = split_by_membership(keyed, F.col("_key"), others)
    return sure.union(maybe.join(others, F.col("_key") == F.col("_other"), "left_anti")).select(docs.columns)
