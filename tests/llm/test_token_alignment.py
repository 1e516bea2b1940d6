"""Alignment of two tokenizers against a plain reading, byte by byte."""

from __future__ import annotations

import collections
import os

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logcube.llm import token_alignment
from logcube.llm.packing import read_vocabulary

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [None, "", " ", "a", "Hello, wörld!  naïve\n\ttokenisers", "<|endoftext|> <s> </s>", "a ▁ b", "日本語 text 😀", "x" * 3000, "nul \0 char",
         "Hello, again: tokenisers tokenise the text", "Hello, again: tokenisers tokenise the text", "<0x41>"]


def plain(texts: list[str | None]) -> list[tuple]:
    """Counts, groups and links of each text from the bytes that tokens cover."""
    first = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    byte_of = {chr(b): b for b in range(256) if b not in hidden} | {chr(256 + i): b for i, b in enumerate(hidden)}
    rows, counts = [], collections.Counter()
    for text in texts:
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
             for i in second.encode(text or "")]
        if not text or not b"".join(t for _, t in a) == b"".join(t for _, t in b) == f" {text}".encode():
            a, b = [], []
        owners = [[n for n, (_, token) in enumerate(side) for _ in token] for side in (a, b)]
        links = sorted(set(zip(*owners, strict=True)))
        counts.update((a[i][0], b[j][0]) for i, j in links)
        groups: list[tuple[list, list]] = []
        for at, (i, j) in enumerate(links):
            if not at or (i != links[at - 1][0] and j != links[at - 1][1]):
                groups.append(([], []))
            for side, n in zip(groups[-1], (i, j), strict=True):
                if n not in side:
                    side.append(n)
        shown = ";".join(",".join(str(a[i][0]) for i in g[0]) + "|" + ",".join(str(b[j][0]) for j in g[1]) for g in groups)
        rows.append((len(a), len(b), len(groups), len(links), shown, [(a[i][0], b[j][0]) for i, j in links]))
    most = collections.defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(*row[:5], sum(counts[p] == most[p[1]] for p in row[5]), sum(counts[p] for p in row[5])) for row in rows]


@pytest.mark.parametrize("frequent", [1 << 19, 20, 0])
def test_alignment_matches_a_plain_reading(spark, scratch, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    with open(f"{FOLDER}/piece_bpe_32k.model", "rb") as file:
        model = file.read()
    table = spark.createDataFrame([(i if i != 3 else None, text, "clash") for i, text in enumerate(TEXTS)], "doc_id long, text string, groups string")
    token_alignment.align_tokenizers(table, read_vocabulary(f"{FOLDER}/byte_bpe_50k.json"), model).write.parquet(f"{scratch}/aligned")
    found = token_alignment.weigh_links(spark.read.parquet(f"{scratch}/aligned"), 32_000).collect()
    expected = {i if i != 3 else None: row for i, row in enumerate(plain(TEXTS))}
    assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in found} == expected


def test_no_texts(spark):
    with open(f"{FOLDER}/piece_bpe_32k.model", "rb") as file:
        none = token_alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), read_vocabulary(f"{FOLDER}/byte_bpe_50k.json"), file.read())
    assert token_alignment.weigh_links(none, 32_000).where(F.col("n_a") >= 0).count() == 0
