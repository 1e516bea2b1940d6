"""Removal of repeated passages against a plain search."""

from __future__ import annotations

import collections
import random

import numpy as np
import pytest

from logcube.llm import passage_dedup
from logcube.llm.word_index import WordIndex


def left_of(texts: list[str | None], window: int) -> list[tuple[str, int, int]]:
    """What is left of each text, its number of words and how many go, by counting every window."""
    words = [(text or "").encode().split() for text in texts]
    seen = collections.Counter(tuple(own[i:i + window]) for own in words for i in range(len(own) - window + 1))
    out = []
    for own in words:
        gone = {i + k for i in range(len(own) - window + 1) if seen[tuple(own[i:i + window])] > 1 for k in range(window)}
        out.append((b" ".join(w for i, w in enumerate(own) if i not in gone).decode(), len(own), len(gone)))
    return out


def made_up_texts(seed: int) -> list[str | None]:
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdé", k=draw.randint(1, 4)))
    passages = [[word() for _ in range(draw.choice((34, 35, 36, 60, 150)))] for _ in range(6)]
    texts: list[str | None] = [None, "", " \n ", "same " * 40, "a b " * 30, "Same " * 40, "one word"]
    for _ in range(60):
        words = [word() for _ in range(draw.randint(0, 80))]
        for _ in range(draw.randint(0, 3)):
            own = list(draw.choice(passages))
            if draw.random() < 0.3:
                own[draw.randrange(len(own))] = "changed"
            at = draw.randint(0, len(words))
            words[at:at] = own
        texts.append(draw.choice((" ", "\n", "\t ")).join(words))
    return [*texts, texts[10], texts[11]]


@pytest.mark.parametrize("crowd", [20_000, 3])
def test_repeated_passages_match_a_plain_search(spark, monkeypatch, crowd):
    monkeypatch.setattr(passage_dedup, "RUNS_PER_SHARD", crowd)
    texts = made_up_texts(1)
    rows = [(None if i == 20 else i, text, "clash") for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    found = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in passage_dedup.remove_repeated_passages(table).collect()}
    assert found == {row[0]: left for row, left in zip(rows, left_of(texts, 35), strict=True)}
    assert passage_dedup.remove_repeated_passages(table.limit(0)).count() == 0


def test_rows_that_repeat_each_other_lose_their_passages(spark):
    text = " ".join(str(i) for i in range(50))
    found = passage_dedup.remove_repeated_passages(spark.createDataFrame([(1, text), (1, text), (2, "own")], "doc_id long, text string"))
    assert sorted((r.doc_id, r.n_removed) for r in found.collect()) == [(1, 50), (1, 50), (2, 0)]


def test_index_finds_windows_within_runs_only():
    draw = np.random.default_rng(2)
    for _ in range(30):
        runs = [draw.integers(1, 4, draw.integers(5, 20)).astype(np.uint64) for _ in range(12)]
        weights = draw.integers(1, 3, 12)
        seen = collections.Counter()
        for run, weight in zip(runs, weights, strict=True):
            for i in range(len(run) - 4):
                seen[tuple(run[i:i + 5])] += weight
        masks = WordIndex(runs, weights).repeated_windows(5)
        assert [int(m) for m in masks] == [sum(1 << i for i in range(len(r) - 4) if seen[tuple(r[i:i + 5])] > 1) for r in runs]
