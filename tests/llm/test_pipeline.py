"""The corpus pipeline, stage by stage and as a whole, on small made-up documents."""

from __future__ import annotations

import collections
import os
import random

import pytest

import corpus_pipeline
from logcube.llm import jaccard_join, mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, letters: str = "abcde") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [(i, prose(i, 120, "abcde" if i % 2 else "vwxyz"), "xx" if i % 2 else "yy") for i in range(60)]
    texts += [(5, texts[5][1], "xx"), (5, prose(500, 100), "xx"), (None, prose(501, 100), "xx"), (None, prose(502, 100), "xx"), (None, prose(502, 100), "xx")]
    texts += [(70, texts[7][1] + " more", "xx"), (71, None, None), (72, "", None), (73, "12 34 !!", "xx")]
    return spark.createDataFrame([(i, t, lang, f"s{n % 3}", len(t or "")) for n, (i, t, lang) in enumerate(texts)], SCHEMA)


def test_one_of_each_group_stays(spark, docs):
    kept = jaccard_join.keep_one_of_each(spark, docs.where("text like '% %'"), "").collect()
    expected = collections.Counter(r.text for r in docs.where("text like '% %' and (doc_id != 70 or doc_id is null)").distinct().collect())
    # Of repeated rows exactly one stays, and rows without an id stay like others.
    assert collections.Counter(r.text for r in kept) == dict.fromkeys(expected, 1)
    assert 70 not in {r.doc_id for r in kept} and sum(r.doc_id is None for r in kept) == 2


def test_copies_belong_to_their_own_rows(spark):
    rows = [(1, prose(1, 10), None, "a", 1), (1, prose(2, 400), None, "b", 1), (None, prose(3, 50), None, "a", 1), (2, prose(4, 50), None, "c", 1)]
    taken = collections.Counter((r.doc_id, r.source) for r in mixing.take_mix(spark, spark.createDataFrame(rows, SCHEMA), "").collect())
    # The long text under the same id is wanted less than twice, the short one fully.
    assert taken[1, "a"] == 2 and taken[None, "a"] == 2 and taken[1, "b"] == 1


def test_whole_pipeline_packs_what_its_stages_keep(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    # Work folders of its own, as other tests leave some in the shared place.
    spark.sparkContext.setCheckpointDir(f"{scratch}/shared")
    packed = corpus_pipeline.run(spark, scratch).collect()
    pieces = collections.Counter(r.doc_id for r in packed if r.piece == 0)
    # All but the near copy and texts without a language are there, with at most two copies of each row.
    assert {*range(60), None} - set(pieces) <= {i for i in range(60) if i % 2 == 0} and {70, 71, 72, 73}.isdisjoint(pieces)
    assert max(pieces[i] for i in range(60) if i != 5) <= 2 and pieces[5] <= 4 and pieces[None] <= 4
    fill = collections.defaultdict(list)
    for r in packed:
        fill[r.sequence_id].append((r.offset, r.length))
    for places in fill.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))] and sum(n for _, n in places) <= 1024
    work = os.path.dirname(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    assert sorted(name.rsplit("-", 1)[0] for name in os.listdir(f"{work}/logcube-work") if name.startswith(("pack", "mix-", "keep-", "identify"))) == ["pack-sequences"]
