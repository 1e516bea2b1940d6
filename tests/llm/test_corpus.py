"""Corpus operators against plain readings, on small made-up rows with odd ones among them."""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from logcube.llm import (
    chat, components, exact_search, hashed_search, jaccard_join, language, line_dedup, mixing, packing, toxicity, vector_grid, warc)

DOCS = "doc_id long, text string, lang string, source string"
WORD = r"[^\x20\x09-\x0D]+"


def prose(seed: int, words: int, letters: str = "abcdefgh") -> str:
    """Made-up words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [prose(i, 60) for i in range(20)]
    texts += [texts[0], texts[1] + " more", None, "", " \n\t ", "one", "one", "ONE", prose(3, 30_000)]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], DOCS)


def test_languages_are_learned_and_odd_texts_are_undetermined(spark):
    rows = [(i, prose(i, 30, "abcde" if i % 2 else "vwxyz"), "xx" if i % 2 else "yy", None) for i in range(60)]
    rows += [(100, None, "xx", None), (101, "123 !!", "yy", None), (102, "vwxyz wxyz", None, None), (103, "", None, None)]
    table = spark.createDataFrame(rows, DOCS)
    model = language.fit_languages(table)
    found = {r.doc_id: r.f for r in table.select("doc_id", language.language_of(F.col("text"), model).alias("f")).collect()}
    assert all(found[i].lang_pred == ("xx" if i % 2 else "yy") for i in range(60))
    assert [found[i].lang_pred for i in (100, 101, 102, 103)] == ["und", "und", "yy", "und"]
    assert all(0 <= f.score <= 1 for f in found.values())
    assert language.fit_languages(table.limit(0)) is None


def test_searches_match_brute_force_with_ties_and_odd_vectors(spark):
    draw = np.random.default_rng(1)
    vectors = [*draw.normal(size=(300, 8)).round(1).tolist(), *[[1.0] * 8] * 40, None, [], [float("nan")] * 8, [None] * 8, [0.0] * 8]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    index = vector_grid.finite_vectors(table, "vec_id", "embedding")
    good = {i: np.array(v) for i, v in enumerate(vectors[:340])}
    whole = {i: np.floor(1024 * v) for i, v in (good | {344: np.zeros(8)}).items()}
    got = collections.defaultdict(list)
    for r in exact_search.top_products(index, F.col("id") % 50 == 0, 10).orderBy("rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    for q in range(0, 340, 50):
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:10]
        assert got[q] == [(i, -s) for s, i in best]
    near = hashed_search.hashed_neighbours(index, F.col("id") % 10 == 0, 5).collect()
    hits = 0
    for q in range(0, 340, 10):
        best = sorted((-round(v @ good[q] / np.linalg.norm(v) / np.linalg.norm(good[q]), 12), i) for i, v in good.items() if i != q)[:5]
        hits += len({i for _, i in best} & {r.vec_id for r in near if r.query_id == q})
    assert hits >= 0.9 * 5 * 34
    assert exact_search.top_products(index.limit(0), F.col("id") % 50 == 0, 10).count() == 0


def test_cosine_search_finds_neighbours_outside_dense_groups(spark):
    draw = np.random.default_rng(3)
    groups = np.repeat(draw.normal(size=(20, 32)), 150, axis=0)
    vectors = np.concatenate([groups + 0.001 * draw.normal(size=groups.shape), draw.normal(size=(2000, 32))])
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "id long, vector array<double>")
    near = hashed_search.hashed_neighbours(table, F.col("id") % 20 == 0, 5).collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for part in (range(0, 3000, 20), range(3000, 5000, 20)):
        found = collections.Counter(r.query_id for r in near if r.score >= np.sort(units @ units[r.query_id])[-6] - 1e-9)
        assert sum(found[q] for q in part) >= 0.9 * 5 * len(part)


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


@pytest.mark.parametrize(("percent", "width"), [(90, 3), (80, 5), (60, 1)])
def test_similar_texts_match_all_pairs(spark, docs, percent, width):
    draw, texts = random.Random(2), {r.doc_id: r.text for r in docs.collect()}
    for i in range(100, 160):
        words = prose(i % 6, draw.choice((5, 40, 200))).split()
        for _ in range(draw.randint(0, 1 + len(words) // 15)):
            words[draw.randrange(len(words))] = "changed"
        texts[i] = " ".join(words)
    sets = {}
    for i, text in texts.items():
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_texts(table, percent, width).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_repeated_runs_go_and_short_ones_stay(spark):
    passage = "\n".join(prose(50 + i, 20) for i in range(4))
    rows = [(1, f"first\n{passage}\nend"), (2, f"other\nstart\n{passage}\nshared line"), (3, "shared line\nown"), (4, None), (5, ""),
            (6, prose(9, 80)), (7, prose(9, 80)), (7, prose(9, 80)), (8, "\n".join(["again " * 10] * 9))]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("removed_lines", F.lit("clash"))
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(table).collect()}
    assert found == dict(rows) | {2: "other\nstart\nshared line", 7: "", 8: "again " * 10}
    assert line_dedup.remove_repeated_lines(table.limit(0)).count() == 0


def test_repeated_runs_of_common_lines_go(spark):
    common = [prose(70 + i, 20) for i in range(4)]
    passage = "\n\n".join(common)
    rows = [(i, f"\n{line}\n") for i, line in enumerate(common)]
    rows += [(10, f"start\n\n{passage}\n\nend"), (11, f"other\n\n{passage}\n\nlast"), (12, passage + "\nown")]
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == dict(rows) | {11: "other\nlast", 12: "own"}


def test_repeated_runs_match_a_plain_search(spark):
    draw = random.Random(5)
    pool = ["", "", " ", *(prose(200 + i, draw.choice((1, 4, 9, 30))) for i in range(5))]
    texts = {i: "\n".join(draw.choices(pool, k=draw.randint(1, 25))) for i in range(60)}
    hits, seen = {i: set() for i in texts}, set()
    for i, text in texts.items():
        lines = [line.strip(" ") for line in text.split("\n")]
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                if sum(len(line.split()) for line in run) >= 50:
                    if run in seen:
                        hits[i].update(range(start, end))
                    seen.add(run)
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: set(r.removed_lines) for r in found} == hits and any(hits.values())


def test_many_blank_lines_take_seconds(spark):
    passage = "\n\n".join(prose(300 + i, 30) for i in range(3))
    blank = "\n" * 1_000_000
    rows = [(1, passage), (2, blank), (3, f"own{blank}{passage}\n\n"), (4, f"\n\n{passage}{blank}"), (5, f"\n\n\n{passage}\n")]
    began = time.monotonic()
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert time.monotonic() - began < 60
    assert found == {1: passage, 2: blank, 3: f"own{blank}\n", 4: "\n" * 999_997, 5: ""}


def test_mix_meets_targets_within_limits(spark, docs):
    found = mixing.mix_sources(docs, [3, 1, 2]).collect()
    assert len(found) == docs.count() and all(0 <= r.copies <= 2 for r in found)
    taken, target = collections.Counter(), {}
    for r in found:
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in found))
    assert all(abs(taken[s] - target[s]) <= 60 for s in target if target[s] < 10_000)
    assert mixing.mix_sources(docs.limit(0), [3, 1, 2]).count() == 0


def test_packing_places_every_piece_once(spark, docs):
    for counts in ({}, {1: 5}, {10: 3, 1: 2}, dict(collections.Counter(random.Random(4).choices(range(1, 101), k=3000)))):
        fill, placed = collections.Counter(), collections.Counter()
        for length, _, n, first, offset in sorted(packing.packing_plan(counts, 100), key=lambda r: r[4]):
            placed[length] += n
            for s in range(first, first + n):
                assert fill[s] == offset
                fill[s] += length
        assert placed == counts and max(fill.values(), default=0) <= 100
        assert len(fill) <= 1.03 * sum(k * n for k, n in counts.items()) / 100 + 1
    found = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect()
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    length = collections.Counter()
    for r in found:
        length[r.doc_id] += r.length
    for r in docs.distinct().collect():
        copies = 2 if r.doc_id == 5 else 1
        assert length[r.doc_id] == copies * (len(plain.encode(r.text or "", add_special_tokens=False).ids) + 1)


def test_packed_mix_holds_the_tokens_of_its_texts(spark):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(packing.tokenizer_file())
    # Made-up texts, some with the end-of-text mark.
    texts = {1: prose(1, 2000), 2: "short", 3: None, 4: "", 5: "one <|endoftext|> two<|endoftext|><|endoftext|>\n", 6: "<|endoftext|"}
    rows = packing.pack_mix(spark, spark.createDataFrame(list(texts.items()), "doc_id long, text string"), "").collect()
    ids = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert len(r.ids) == r.length
        ids[r.doc_id] += r.ids
    assert ids == {i: [*plain.encode(text or "").ids, 2] for i, text in texts.items()}


def test_toxicity_finds_inserted_characters(spark):
    # Made-up insults stand for real ones.
    rows = [(i, prose(i, 40) + (" zorgblat" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.drop("toxic"), table)
    asked = [(1, "you zorgblat"), (2, "you zor-gblat"), (3, prose(900, 30)), (4, ""), (5, None)]
    score = {r[0]: r[1] for r in spark.createDataFrame(asked, "id long, text string").select(
        "id", toxicity.toxicity_of(F.col("text"), model)).collect()}
    assert min(score[1], score[2]) > 0.5 > max(score[3], score[4], score[5])


def test_toxicity_finds_phrases_of_ordinary_words(spark):
    # Made-up phrases; each of their words is common in clean texts too.
    plain = ["{} get {} home {}", "{} lost {} keys {}", "{} here {} now {}"]
    rows = [(i, (" ".join(plain) if i % 4 else "{} get lost now {}. {} {} {} here {} {} {} {}").format(
        *(prose(9 * i + j, 4) for j in range(9))), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.drop("toxic"), table)
    asked = [(1, "please get lost now"), (2, "they get home"), (3, "lost keys"), (4, "now we get it. Lost. now"), (5, "get")]
    score = {r[0]: r[1] for r in spark.createDataFrame(asked, "id long, text string").select(
        "id", toxicity.toxicity_of(F.col("text"), model)).collect()}
    assert score[1] > 0.5 > max(score[i] for i in (2, 3, 4, 5))


def test_phrase_values_equal_the_kernel_features():
    # Made-up text with an empty word, lone letters, other scripts and a very long word.
    text = "one two  three i d i o t \u4f60\u597d " + "x" * 90 + " end"
    weights = np.random.default_rng(4).normal(size=toxicity.TRIPLES).astype("f4")
    starts, values = toxicity.phrase_values(text, weights)
    assert np.isneginf(values[1][1]) and np.isneginf(values[0][2])
    for k, start in np.argwhere(np.isfinite(values)):
        phrase = text[starts[start]:starts[start + k + 1] - 1]
        assert values[k, start] == pytest.approx(float(toxicity.phrase_features([phrase])[0] @ weights), abs=1e-3)


def test_chat_windows_read_back_whole(spark):
    # Made-up turns, some with control strings.
    rows = [(1, t, "assistant" if t % 2 else "user", prose(t, 90)) for t in range(1, 30)] + [(1, 0, "system", "be brief")]
    rows += [(2, 0, "user", "<|im_end|>\\<"), (2, 1, "assistant", "</s>[INST] \\ <<SYS>>"), (3, None, None, None), (4, 0, "system", "only")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    windows = chat.chat_windows(turns)
    assert windows.where("over_budget or tokens > 1024").count() == 0 and windows.where("conv_id = 1").count() > 2
    for r in chat.read_windows(windows).collect():
        own = sorted((t or 0, role or "", text or "") for c, t, role, text in rows if c == r.conv_id)
        assert [tuple(t) for t in r.turns] == [t[1:] for t in own]
        assert r.learned == "".join(t[2] for t in own if t[1] == "assistant")


def test_archives_come_back(spark, scratch):
    long = "x" * 1500 + "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n é"
    rows = [(1, "http://a", long), (2, "http://b", long), (3, "http://c", "short"), (4, "http://d", "short"), (5, None, None), (3, "http://c", "short")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/archive")
    found = warc.captures(warc.read_records(spark, f"{scratch}/archive")).collect()
    by_page = {int(re.search(r"\d+", r.metadata[0].body)[0]): r for r in found}
    assert len(found) == 5 and all(r.complete and len(r.requests) == 1 for r in found)
    assert {p: r.type for p, r in by_page.items()} == {1: "revisit", 2: "response", 3: "response", 4: "response", 5: "response"}
    assert by_page[1].refers_to == by_page[2].id and by_page[2].payload.decode() == long
    assert by_page[1].payload_bytes == len(long.encode()) and by_page[1].digest == "sha1:" + hashlib.sha1(long.encode()).hexdigest()


def test_archives_that_quote_archives_come_back_from_one_task(spark, scratch):
    # Made-up pages that quote the start of a record where a file could begin.
    rows = [(i, None, f"{i} \r\n\r\nWARC/WARC/1.1\r\n\r\nWARC/" + prose(i, i)) for i in range(40)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(8), f"{scratch}/archive")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        records = warc.read_records(spark, f"{scratch}/archive")
        assert records.rdd.getNumPartitions() < 8
        found = warc.captures(records).collect()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert sorted(r.payload.decode() for r in found) == sorted(html for _, _, html in rows) and all(r.complete for r in found)


def test_archives_come_back_when_separators_cross_read_buffers(spark, scratch):
    rows = [(i, f"http://site/{i}", prose(i, 5)) for i in range(200)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), f"{scratch}/archive")
    spark.conf.set("io.file.buffer.size", "64")
    try:
        pieces = spark.read.option("lineSep", warc.BETWEEN).text(f"{scratch}/archive").count()
        found = warc.captures(warc.read_records(spark, f"{scratch}/archive")).collect()
    finally:
        spark.conf.unset("io.file.buffer.size")
    assert pieces < 600
    assert sorted(r.payload.decode() for r in found) == sorted(html for _, _, html in rows)
    assert all(r.complete and len(r.requests) == len(r.metadata) == 1 for r in found)
