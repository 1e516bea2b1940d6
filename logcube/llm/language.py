"""Language identification by error-correcting output codes over character n-grams.

Every language gets a codeword of bits.  One binary naive-Bayes classifier per bit tells, from
letter bigrams and trigrams, on which side of that bit a text's language stands.  Decoding adds up
the loss of each codeword over the bits, weighted by how reliable a bit proved for that language on
the training sample, and takes the nearest codeword.  A text about as near to a second codeword is
flagged as ambiguous.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logcube.llm.texts import code_points, fold, letters, slabs, prepare_workers
from logcube.session import table_path

BUCKETS = 1 << 14
UNDETERMINED = "und"
RESULT = "lang_pred string, score double, ambiguous boolean, letters long"


@dataclass(frozen=True)
class LanguageModel:
    """``bits`` has a column of log-odds per n-gram bucket and code bit; the rest is by language."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bits: np.ndarray


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """Codewords of -1 and 1, one row a language: every split for up to 5, else the best random code."""
    if languages <= 5:
        splits = [s for s in itertools.product((1, -1), repeat=languages) if s[0] == 1 and -1 in s]
        return np.array(splits, dtype=np.float32).T.reshape(languages, -1)
    length = int(np.ceil(10 * np.log2(languages)))
    random = np.random.default_rng(seed)
    tried = [random.choice(np.array([-1, 1], np.float32), (languages, length)) for _ in range(200)]
    tried = [c for c in tried if (abs(c.sum(0)) < languages).all()] or tried
    return max(tried, key=lambda c: -(c @ c.T - 2 * length * np.eye(languages)).max())


def _grams(pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every bigram and trigram, bucket 0 for those without content; piece starts; letters."""
    lowered = [p.lower() + "   " for p in pieces]
    codes = code_points("".join(lowered))
    starts = np.concatenate(([0], np.cumsum([len(p) for p in lowered])[:-1]))
    known = letters(codes)
    codes = np.where(known, codes, 0).astype(np.uint64)
    after = np.append(codes[1:], [np.uint64(0)])
    third = np.append(codes[2:], [np.uint64(0)] * 2)
    two = codes * np.uint64(0x9E3779B97F4A7C15) + after * np.uint64(0xC2B2AE3D27D4EB4F)
    three = two + third * np.uint64(0x165667B19E3779F9) + np.uint64(1)
    empty = (codes == 0) & (after == 0)
    ids = [np.where(empty, 0, 1 + (x >> np.uint64(33)) % np.uint64(BUCKETS - 1)) for x in (two, three)]
    return np.stack(ids).astype(np.int64), starts, np.add.reduceat(known, starts, dtype=np.int64)


def _evidence(texts: pd.Series, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean log-odds of each text by bit, and its number of letters."""
    total = np.zeros((len(texts), bits.shape[1]))
    count = np.zeros(len(texts), dtype=np.int64)
    for rows, pieces in slabs(texts.tolist()):
        ids, starts, known = _grams(pieces)
        for one in ids:
            np.add.at(total, rows, np.add.reduceat(bits[one], starts, axis=0))
        np.add.at(count, rows, known)
    return total / np.maximum(2 * count, 1)[:, None], count


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", row_id: str = "doc_id",
                  sample: int = 400) -> LanguageModel | None:
    """Fit on about ``sample`` labelled texts of each language, chosen by a hash of the row id.

    Rows without text or language teach nothing; None when no row is labelled.
    """
    prepare_workers(docs.sparkSession)
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(F.col(lang)).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return None
    rate = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample / sizes[k]))])
    drawn = F.abs(F.xxhash64(F.col(row_id).cast("string")) % 1_000_003) / 1_000_003
    chosen = labelled.where(drawn < rate[F.col(lang)]).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"))

    def count(batches):
        for batch in batches:
            for name, group in batch.groupby("lang"):
                sums = np.zeros(BUCKETS)
                for _, pieces in slabs(group["text"].tolist()):
                    sums += np.bincount(_grams(pieces)[0].ravel(), minlength=BUCKETS)
                yield pd.DataFrame({"lang": [name], "grams": [sums.tobytes()]})

    grams = {k: np.zeros(BUCKETS) for k in languages}
    for row in chosen.mapInPandas(count, "lang string, grams binary").toLocalIterator():
        grams[row.lang] += np.frombuffer(row.grams)
    table = np.array([grams[k] for k in languages])
    table[:, 0] = 0
    share = (table + 0.5) / (table + 0.5).sum(1, keepdims=True)
    codes = codewords(len(languages))
    side = [np.log(np.maximum((codes == s).T @ share, 1e-12) / np.maximum((codes == s).sum(0), 1)[:, None])
            for s in (1, -1)]
    bits = (side[0] - side[1]).T.astype(np.float32)
    bits[0] = 0

    def agreement(batches):
        for batch in batches:
            found, known = _evidence(batch["text"], bits)
            truth = codes[batch["lang"].map(languages.index).to_numpy()]
            right = pd.DataFrame((np.sign(found) == truth).astype(float))
            for name, group in right[known > 0].groupby(batch["lang"][known > 0]):
                yield pd.DataFrame({"lang": [name], "n": [len(group)], "right": [group.sum().tolist()]})

    weights = np.ones_like(codes, dtype=float)
    seen = np.full(len(languages), 1.0)
    for row in chosen.mapInPandas(agreement, "lang string, n long, right array<double>").toLocalIterator():
        weights[languages.index(row.lang)] += row.right
        seen[languages.index(row.lang)] += row.n
    weights = weights / seen[:, None]
    weights = weights / np.maximum(weights.sum(1, keepdims=True), 1e-9)
    return LanguageModel(languages, codes, weights, bits)


def language_of(text: Column, model: LanguageModel | None, margin: float = 0.2) -> Column:
    """Struct of ``lang_pred``, ``score`` (0 to 1), ``ambiguous`` and the number of ``letters``.

    Null texts, texts without letters and every text under a missing model are ``und`` with score
    0.  ``ambiguous`` marks texts whose best score leads the second by less than ``margin``.
    """

    @F.pandas_udf(RESULT)
    def identify(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0, "ambiguous": True,
                            "letters": 0})
        if model is None or not len(texts):
            return out
        found, known = _evidence(texts, model.bits)
        sure = found * np.minimum(np.sqrt(known), 30)[:, None]
        loss = np.logaddexp(0, -sure[:, None, :] * model.codes[None]) * model.weights[None]
        near = np.exp(-(loss.sum(2) - loss.sum(2).min(1, keepdims=True)))
        near /= near.sum(1, keepdims=True)
        order = np.sort(near, axis=1)
        second = order[:, -2] if near.shape[1] > 1 else np.zeros(len(near))
        has = known > 0
        out["lang_pred"] = np.where(has, np.array(model.languages, dtype=object)[near.argmax(1)], UNDETERMINED)
        out["score"] = np.where(has, order[:, -1], 0.0)
        out["ambiguous"] = ~has | (order[:, -1] - second < margin)
        out["letters"] = known
        return out

    return identify(text)


def predict_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from the three quarters of documents not held out."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    held_out = fold("doc_id", 4) == 2
    model = fit_languages(docs.where(~held_out))
    prepare_workers(spark)
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def keep_identified(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with a language: those without letters go, and long ones that fit none by half."""
    prepare_workers(spark)
    found = docs.withColumn("_language", language_of(F.col("text"), fit_languages(docs)))
    unfit = (F.col("_language.score") < 0.5) & (F.col("_language.letters") >= 200)
    return found.where((F.col("_language.lang_pred") != UNDETERMINED) & ~unfit).drop("_language")
