"""Toxicity scores from a support vector machine over a gap-weighted subsequence kernel.

Two phrases are alike when they share letter triples in order, gaps allowed at a discount, so insults
with inserted or dropped characters stay close to their plain form.  A phrase is one to three
consecutive words of a sentence.  The machine learns from labelled texts by their sentences: a toxic
text holds at least one toxic phrase, the sentences of a clean text none.  The phrases that tell
toxic texts from clean ones stand for them; the machine is fitted anew, several times, with the worst
phrases that it finds in clean sentences.  Some phrases serve as Nystroem landmarks.  As the kernel is
an inner product of triple weights, landmarks and machine fold into one weight per triple, and a whole
text is scored in one pass.  A text is as toxic as its worst phrase.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logcube.llm.texts import code_points, fold, prepare_workers, slabs
from logcube.session import read_parquet, table_path, work_dir

SYMBOLS = 32
TRIPLES = SYMBOLS**3
GAP = 0.6
WORDS = 3
# Partitions of the sample, whose size is bounded.
PARTS = 24
# Characters of a phrase that the machine learns from.
LONGEST = 200
SENTENCE_END = r"[.!?\u3002\uff01\uff1f](?=\s)|\n"
SPANS = [(a, b) for b in range(2, 6) for a in range(1, b)]


@dataclass(frozen=True)
class ToxicityModel:
    """``triples`` weighs letter triples; a text scores ``logistic(slope * worst phrase + offset)``."""

    triples: np.ndarray
    bias: float
    slope: float
    offset: float


_SYMBOL_OF: list[np.ndarray] = []


def _symbols(text: str) -> np.ndarray:
    """Symbols of the text between two spaces: 0 for white space, 1 to 26 for plain Latin letters, 31 for signs.

    Letters with accents share 27 to 30, and those of other scripts are dealt over 1 to 30.  Single letters set apart by single spaces count
    as one word, with signs for those spaces.
    """
    if not _SYMBOL_OF:
        table = np.full(0x110000, SYMBOLS - 1, np.int32)
        for code in range(0x110000):
            letter = unicodedata.normalize("NFKD", chr(code).lower())[:1]
            if chr(code).isspace():
                table[code] = 0
            elif "a" <= letter <= "z":
                plain = len(unicodedata.normalize("NFKD", chr(code))) == 1
                table[code] = ord(letter) - 96 if plain else 27 + ord(letter) % 4
            elif letter.isalpha():
                table[code] = 1 + ord(letter) % 30
        _SYMBOL_OF.append(table)
    symbols = _SYMBOL_OF[0][code_points(f" {text} ")]
    if len(symbols) > 4:
        space = symbols == 0
        lone = space[:-2] & ~space[1:-1] & space[2:]
        symbols[np.flatnonzero(lone[:-2] & lone[2:]) + 2] = SYMBOLS - 1
    return symbols


def _reach(lengths: np.ndarray) -> np.ndarray:
    """Norm of the triple weights of phrases with so many characters and no repeated triple; beyond 40 some repeat."""
    squares = sum(np.maximum(lengths + 1 - b, 0) * GAP ** (2 * b) for _, b in SPANS)
    return np.sqrt(np.maximum(squares, GAP**4) * np.maximum(lengths / 40, 1))


def phrase_values(text: str, triples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position in ``" " + text`` of the white space before each word, and the values of phrases from there.

    Row n of the values is for phrases of n + 1 words.  Phrases end at an empty word, which is what two
    spaces in a row enclose; there the values are minus infinity.
    """
    symbols = _symbols(text)
    space = symbols == 0
    word = np.cumsum(space, dtype=np.int32) - 1
    starts = np.flatnonzero(space)
    first, second = symbols * SYMBOLS**2, symbols * SYMBOLS
    inside = np.zeros(len(symbols), np.float32)
    # across[n]: triples from a word to the n-th after it.
    across = np.zeros((WORDS, len(starts)))
    for b in range(2, 6):
        n = len(symbols) - b
        if n <= 0:
            continue
        weight = triples[first[:n] + second[1:1 + n] + symbols[b:]]
        for a in range(2, b):
            weight = weight + triples[first[:n] + second[a:a + n] + symbols[b:]]
        weight *= np.float32(GAP**b)
        apart = word[b:] - word[:n]
        inside[:n] += np.where(apart == 0, weight, 0)
        for k in range(1, WORDS):
            at = np.flatnonzero(apart == k)
            across[k] += np.bincount(word[at], weight[at], len(starts))
    across[0] = np.add.reduceat(inside, starts)
    lengths = np.diff(np.append(starts, len(symbols))) - 1
    total, size, open_ = across[0].copy(), lengths.copy(), lengths > 0
    values = np.full((WORDS, len(starts)), -np.inf)
    values[0] = np.where(open_, total / _reach(size), -np.inf)
    for k in range(1, min(WORDS, len(starts))):
        n = len(starts) - k
        total, size, open_ = total[:n], size[:n] + 1 + lengths[k:], open_[:n] & (lengths[k:] > 0)
        # The word that joins brings its own triples and those that reach it from each word before.
        total = total + across[0][k:] + sum(across[k - j][j:j + n] for j in range(k))
        values[k, :n] = np.where(open_, total / _reach(size), -np.inf)
    return starts, values


def phrase_features(phrases: list[str]) -> np.ndarray:
    """The normalised triple weights of each phrase, a row a phrase."""
    out = np.zeros((len(phrases), TRIPLES), np.float32)
    for row, phrase in zip(out, phrases, strict=True):
        symbols = _symbols(phrase)[:-1]
        for a, b in SPANS:
            n = len(symbols) - b
            if n > 0:
                np.add.at(row, symbols[:n] * SYMBOLS**2 + symbols[a:a + n] * SYMBOLS + symbols[b:], GAP**b)
        row /= _reach(np.array([len(symbols) - 1]))[0]
    return out


def fit_machine(phrases: list[str], toxic: np.ndarray, weight: np.ndarray, landmarks: int = 512, penalty: float = 1e-5) -> tuple[np.ndarray, float]:
    """Triple weights and bias of a squared-hinge machine on Nystroem features, both classes weighing the same.

    The first phrases of either class are the landmarks.
    """
    chosen = np.concatenate([np.flatnonzero(toxic == side)[:landmarks // 2] for side in (True, False)])
    basis = phrase_features([phrases[i] for i in chosen])
    values, vectors = np.linalg.eigh(basis @ basis.T)
    kept = values > 1e-4 * values.max()
    project = basis.T @ (vectors[:, kept] / np.sqrt(values[kept]))
    features = np.concatenate([phrase_features(phrases[i:i + 500]) @ project for i in range(0, len(phrases), 500)])
    features = np.hstack([features, np.ones((len(features), 1), np.float32)]).astype(float)
    side = np.where(toxic, 1.0, -1.0)
    importance = weight * np.where(toxic, 0.5 / weight[toxic].sum(), 0.5 / weight[~toxic].sum())
    machine = np.zeros(features.shape[1])
    ridge = penalty * np.eye(len(machine))
    ridge[-1, -1] = 1e-9
    scales = 0.5 ** np.arange(8)

    def cost(at: np.ndarray) -> float:
        return at @ ridge @ at + importance @ np.maximum(1 - side * (features @ at), 0) ** 2

    for _ in range(30):
        wrong = side * (features @ machine) < 1
        some = features[wrong] * importance[wrong, None]
        step = np.linalg.solve(ridge + some.T @ features[wrong], some.T @ side[wrong]) - machine
        costs = [cost(machine + t * step) for t in scales]
        if min(costs) > cost(machine) - 1e-7:
            break
        machine = machine + scales[int(np.argmin(costs))] * step
    return (project @ machine[:-1]).astype(np.float32), float(machine[-1])


def _best_phrases(texts: pd.Series, triples: np.ndarray, with_phrase: bool) -> tuple[np.ndarray, np.ndarray]:
    """Value and, if asked for, wording of each text's phrase with the highest value; 0 and "" if none is above 0."""
    most, phrase = np.zeros(len(texts)), np.full(len(texts), "", object)
    for rows, pieces in slabs(texts.tolist()):
        pieces = [re.sub(SENTENCE_END, r"\g<0>  ", piece) for piece in pieces]
        joined = "  ".join(pieces)
        starts, values = phrase_values(joined, triples)
        best = values.max(axis=0)
        first = np.searchsorted(starts, np.concatenate(([0], np.cumsum([len(p) + 2 for p in pieces])[:-1])))
        top = np.maximum.reduceat(best, first)
        if with_phrase:
            reached = np.flatnonzero(best == np.repeat(top, np.diff(np.append(first, len(starts)))))
            for row, at, value in zip(rows, reached[np.searchsorted(reached, first)], top, strict=True):
                if value > most[row]:
                    end = at + int(np.argmax(values[:, at])) + 1
                    phrase[row] = joined[starts[at]:starts[end] - 1 if end < len(starts) else None][:LONGEST]
        np.maximum.at(most, rows, top)
    return most, phrase


def worst_value(text: Column, triples: np.ndarray, bias: float) -> Column:
    """The highest machine value of a text's phrases; for an empty text, that of a phrase without triples.

    A phrase lies within a sentence and a line.
    """

    @F.pandas_udf("double")
    def worst(texts: pd.Series) -> pd.Series:
        return pd.Series(_best_phrases(texts, triples, False)[0] + bias)

    return worst(text)


def worst_phrases(sentences: DataFrame, triples: np.ndarray, bias: float, most: int) -> list[str]:
    """The ``most`` distinct phrases of highest value, one a sentence at most, that lie above the machine's lower margin."""

    @F.pandas_udf("value double, phrase string")
    def worst(texts: pd.Series) -> pd.DataFrame:
        value, phrase = _best_phrases(texts, triples, True)
        return pd.DataFrame({"value": value + bias, "phrase": phrase})

    found = sentences.select(worst("sentence").alias("worst")).select("worst.*").where("value > -1 and phrase <> ''")
    return [r.phrase for r in found.groupBy("phrase").agg(F.max("value").alias("value")).orderBy(F.desc("value"), "phrase").limit(most).collect()]


def _sampled(docs: DataFrame, labels: DataFrame, text: str, toxic: str, row_id: str, sizes: dict[int, int]) -> tuple[DataFrame, dict[int, float]]:
    """``row, text, toxic`` of about so many labelled texts of either kind, stored, and the share taken of each.

    They are drawn by a hash of the id from the labels alone, so only their ids go to the texts.
    """
    spark = docs.sparkSession
    known = labels.where(F.col(toxic).isin(0, 1) & F.col(row_id).isNotNull()).select(F.col(row_id).alias("_id"), F.col(toxic).alias("toxic"))
    rate = {r[0]: min(1.0, sizes[r[0]] / r[1]) for r in known.groupBy("toxic").count().collect()}
    drawn = F.abs(F.xxhash64(F.col("_id").cast("string"), F.lit(2)) % 1_000_003) / 1_000_003
    chosen = known.where(drawn < F.when(F.col("toxic") == 1, rate.get(1, 0.0)).otherwise(rate.get(0, 0.0))).dropDuplicates(["_id"])
    path = work_dir(spark, "labelled-texts")
    found = docs.where(F.col(text).isNotNull()).join(F.broadcast(chosen), F.col(row_id) == F.col("_id"))
    found = found.select(F.col("_id").cast("string").alias("row"), F.col(text).alias("text"), "toxic")
    found.repartition(PARTS, "row").write.parquet(path)
    return read_parquet(spark, path, found.schema), rate


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", toxic: str = "toxic", row_id: str = "doc_id",
                 toxic_sample: int = 2000, clean_sample: int = 4000, rounds: int = 3, hardest: int = 1500) -> ToxicityModel | None:
    """Fit on about so many toxic and clean texts, drawn by a hash of the row id.

    Rows without text or label teach nothing.  Without texts of both kinds, or without a phrase that sets
    them apart, there is no model.  The machine is fitted ``rounds`` times, each time with the
    ``hardest`` phrases more that it took for toxic in sentences of clean texts.
    """
    prepare_workers(docs.sparkSession)
    sample, rate = _sampled(docs, labels, text, toxic, row_id, {1: toxic_sample, 0: clean_sample})
    taken = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    if len(taken) < 2:
        return None
    telling = telling_phrases(sample, taken[1] / (taken[0] + taken[1])).toPandas().sort_values(["texts", "phrase"], ascending=[False, True])
    if telling.empty:
        return None
    # Copies of a toxic text lend their ordinary phrases some weight, far less than insults have.
    telling = telling[telling.ratio > 0.04 * telling.ratio.max()]
    # Insults also come with a character put in or with signs after them.
    broken = [(changed, n / 2) for p, n in zip(telling.phrase, telling.texts, strict=True)
              for changed in (*(f"{p[:k]}-{p[k:]}" for k in sorted({len(p) // 2, len(p) // 3 + 1})), f"{p}***")]
    toxic_phrases = dict(broken) | dict(zip(telling.phrase, telling.texts.astype(float), strict=True))
    ordinary = some_phrases(sample.where("toxic = 0")).toPandas().phrase.sort_values().tolist()
    clean_phrases = dict.fromkeys(np.random.default_rng(3).permutation(ordinary).tolist())
    sentences = sample.where("toxic = 0").select(F.explode(F.split("text", SENTENCE_END)).alias("sentence"))
    toxic_first = sorted(toxic_phrases, key=lambda p: (-toxic_phrases[p], p))
    for _ in range(rounds):
        phrases = [*toxic_first, *[p for p in clean_phrases if p.lower() not in toxic_phrases]]
        weight = np.array([*[toxic_phrases[p] for p in toxic_first], *[1.0] * (len(phrases) - len(toxic_first))])
        triples, bias = fit_machine(phrases, np.arange(len(phrases)) < len(toxic_first), weight)
        clean_phrases = dict.fromkeys(worst_phrases(sentences, triples, bias, hardest)) | clean_phrases
    worst = sample.select("toxic", worst_value(F.col("text"), triples, bias).alias("value")).toPandas()
    slope, offset = _logistic(worst.value.to_numpy(), worst.toxic.to_numpy(), 1 / worst.toxic.map(rate).to_numpy())
    return ToxicityModel(triples, bias, slope, offset)


def phrases_of(text: Column) -> Column:
    """The distinct phrases of a text's sentences, in lower case and of letters alone."""
    words = lambda s: F.filter(F.split(F.regexp_replace(s, r"[^\p{L}\s]", ""), r"\s+"), lambda w: w != "")
    longer = lambda phrases, words, n: F.zip_with(phrases, F.slice(words, n, F.greatest(F.size(words), F.lit(1))), lambda p, w: F.concat(p, F.lit(" "), w))

    def of_sentence(words: Column) -> Column:
        found = [words]
        for n in range(2, WORDS + 1):
            found.append(longer(found[-1], words, n))
        return F.concat(*found)

    sentences = F.transform(F.split(F.lower(text), SENTENCE_END), words)
    return F.array_compact(F.array_distinct(F.flatten(F.transform(sentences, of_sentence))))


def telling_phrases(sample: DataFrame, share: float) -> DataFrame:
    """Phrases that tell toxic texts from clean ones: ``phrase, texts, ratio``.

    ``share`` is that of toxic texts.  All telling words count; longer phrases do if they are what best
    tells some text, as most only surround a telling word.
    """
    found = sample.select("row", "toxic", F.explode(phrases_of(F.col("text"))).alias("phrase"))
    counts = found.groupBy("phrase").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all")).where("bad > 0.9 * all and bad > 4")
    good = F.col("all") - F.col("bad")
    # Likelihood ratio of a phrase's split between toxic and clean texts against an even one.
    ratio = 2 * (F.col("bad") * F.log(F.col("bad") / (F.col("all") * share)) + F.when(
        good > 0, good * F.log(good / (F.col("all") * (1 - share)))).otherwise(0))
    counts = counts.select("phrase", F.col("bad").alias("texts"), ratio.alias("ratio")).where("ratio > 10")
    best = found.where("toxic = 1").join(counts, "phrase").groupBy("row").agg(
        F.max_by("phrase", F.struct("ratio", -F.length("phrase"), "phrase")).alias("phrase"), F.max("ratio").alias("ratio"))
    longer = best.where(F.col("phrase").contains(" ")).groupBy("phrase").agg(F.count("*").alias("texts"), F.max("ratio").alias("ratio"))
    return counts.where(~F.col("phrase").contains(" ")).unionByName(longer)


def some_phrases(texts: DataFrame) -> DataFrame:
    """One phrase of each text, drawn by its hash."""
    return texts.select(F.array_min(F.transform(phrases_of(F.col("text")), lambda p: F.struct(F.xxhash64(p).alias("h"), p.alias("phrase")))).alias("m")).select(
        F.substring("m.phrase", 1, LONGEST).alias("phrase")).where("phrase is not null").distinct()


def _logistic(value: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, lightly regularised so that separable labels stay finite."""
    design, fitted = np.stack([value, np.ones_like(value)], 1), np.zeros(2)
    weight = weight / weight.sum()
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ fitted, -30, 30)))
        curve = (design * (weight * chance * (1 - chance))[:, None]).T @ design + 1e-4 * np.eye(2)
        fitted = fitted + np.clip(np.linalg.solve(curve, design.T @ (weight * (label - chance)) - 1e-4 * fitted), -2, 2)
    return float(fitted[0]), float(fitted[1])


def toxicity_of(text: Column, model: ToxicityModel | None) -> Column:
    """Score from 0 to 1; null texts count as empty, and a missing model gives 0."""
    if model is None:
        return F.lit(0.0)
    return 1 / (1 + F.exp(-(model.slope * worst_value(text, model.triples, model.bias) + model.offset)))


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of the four fifths not held out."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    labels = spark.read.parquet(table_path(tables, "labels")).where(fold("doc_id", 5) != 0)
    model = fit_toxicity(docs, labels)
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), toxicity_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
