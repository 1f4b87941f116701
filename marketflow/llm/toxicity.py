"""Toxicity by two Kneser-Ney models of the letters in words, one of toxic and one of
ordinary documents."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.labels import fold, labelled_texts, score_column
from marketflow.llm.shingles import _BASE, _BASE_INVERSE, _powers, mix, text_pieces
from marketflow.llm.words import Words, find_words

# Bytes that a letter's probability depends on, and what a count gives up to the shared model.
CONTEXT, DISCOUNT = 9, 0.75
# Labelled documents of each class that the letter models learn from, and others that the curve
# from ratios to probabilities is fitted on, at most.
TRAINING_ROWS, CURVE_ROWS = 5_000, 10_000
# Words, and bytes of text, whose letters are worked on together: each takes about a hundred bytes.
WORDS_TOGETHER, PIECE_BYTES = 20_000, 2 << 20
_U = np.uint64
# Words are runs of letters, so that marks around or after a word don't hide it.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[:128] = 32
_LETTERS[97:123] = np.arange(97, 123)
_CODES = mix(np.arange(1, 257, dtype=_U))


def letter_words(texts: list[str | None]) -> Words:
    return find_words([(t or "").lower() for t in texts], _LETTERS)


def letter_grams(data: np.ndarray, starts: np.ndarray, with_contexts: bool = False) -> tuple[np.ndarray, ...]:
    """For each letter of each word, and the space after it: which word it is in, and the hash of
    it with up to CONTEXT bytes before it, back to the space before its word. With
    `with_contexts`, also the hash of those bytes alone, and both hashes without the earliest byte."""
    up, down = _powers(_BASE, len(data) + 1), _powers(_BASE_INVERSE, len(data) + 1)
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(_CODES[data] * up[:-1], out=sums[1:])
    spaces = np.flatnonzero(data == 32)
    sizes = spaces[np.searchsorted(spaces, starts)] + 1 - starts
    word = np.repeat(np.arange(len(starts)), sizes)
    places = np.arange(len(word)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    begins = np.maximum(places - CONTEXT, starts[word] - 1)

    def of(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mix((sums[b] - sums[a]) * down[a] + (b - a).astype(_U))

    gram = of(begins, places + 1)
    if not with_contexts:
        return word, gram
    return word, gram, of(begins, places), of(begins + 1, places + 1), of(begins + 1, places)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many different words each word of a piece of the documents follows, by class."""
    for batch in text_pieces(batches, "text", PIECE_BYTES):
        words = letter_words(batch.column("text").to_pylist())
        _, first, kind = np.unique(words.hashes, return_index=True, return_inverse=True)
        before = np.append(len(first), kind[:-1])
        before[words.bounds[:-1][np.diff(words.bounds) > 0]] = len(first)
        toxic = (batch.column("label").to_numpy() == 1)[words.texts()]
        counts = []
        for of_class in (toxic, ~toxic):
            pairs = np.unique(before[of_class] * len(first) + kind[of_class])
            counts.append(pa.array(np.bincount(pairs % max(1, len(first)), minlength=len(first)).astype(float)))
        yield pa.RecordBatch.from_arrays([pa.array(words.spelt(first), pa.binary()), *counts], ["word", "toxic", "ordinary"])


def letter_ratios(words: list[bytes], toxic: np.ndarray, ordinary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the hash of every letter with its context, sorted: log P(letter | context, toxic) -
    log P(letter | context, ordinary), from how often each word counts in both classes.

    Both classes fall back on one distribution, of how many contexts a shorter sequence follows
    over both classes; what neither has seen tells nothing."""
    order = np.array(sorted(range(len(words)), key=words.__getitem__))
    pieces = []
    # Neighbours in the alphabet share their first letters, so each part shrinks at once.
    for part in np.array_split(order, len(order) // WORDS_TOGETHER + 1):
        some = [words[i] for i in part]
        starts = np.cumsum([1, *(len(w) + 1 for w in some[:-1])])
        word, *hashes = letter_grams(np.frombuffer(b" " + b" ".join(some) + b" ", np.uint8), starts, True)
        _, first, at = np.unique(hashes[0], return_index=True, return_inverse=True)
        counted = (np.bincount(at, c[part][word], len(first)).astype(np.float32) for c in (toxic, ordinary))
        pieces.append((*(h[first] for h in hashes), *counted))
    columns = [np.concatenate(x) for x in zip(*pieces)]
    del pieces
    gram, first, at = np.unique(columns[0], return_index=True, return_inverse=True)
    counts = [np.bincount(at, c, len(gram)) for c in columns[4:]]
    context, short, short_context = (c[first] for c in columns[1:4])
    del columns, first, at
    context = np.unique(context, return_inverse=True)[1]
    _, one, short = np.unique(short, return_index=True, return_inverse=True)
    follows = np.bincount(short)
    short_context = np.unique(short_context[one], return_inverse=True)[1]
    shared = (follows / np.bincount(short_context, follows)[short_context])[short]

    def probability(count: np.ndarray) -> np.ndarray:
        total, kinds = np.bincount(context, count)[context], np.bincount(context, count > 0)[context]
        seen = (np.maximum(count - DISCOUNT, 0) + DISCOUNT * kinds * shared) / np.maximum(total, 1)
        return np.where(total > 0, seen, shared)

    return gram, np.log(probability(counts[0]) / probability(counts[1]))


def document_ratios(texts: list[str | None], model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For each text, log ratios of toxic to ordinary: the largest of one word, the largest mean
    per letter of one word, the mean of all words, and the sum of the three largest different
    ones. Texts without words have zeros."""
    words = letter_words(texts)
    out = np.zeros((len(texts), 4))
    if not len(words.starts):
        return out
    _, first, kind = np.unique(words.hashes, return_index=True, return_inverse=True)
    word, gram = letter_grams(words.data, words.starts[first])
    at = np.minimum(np.searchsorted(model[0], gram), len(model[0]) - 1)
    ratio = np.bincount(word, np.where(model[0][at] == gram, model[1][at], 0))
    by_letter = (ratio / np.bincount(word))[kind]
    ratio = ratio[kind]
    for i, (a, b) in enumerate(zip(words.bounds, words.bounds[1:])):
        if a < b:
            most = np.unique(ratio[a:b])[-3:]
            out[i] = most[-1], by_letter[a:b].max(), ratio[a:b].mean(), most.sum()
    return out


def fit_curve(features: np.ndarray, labels: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Logistic regression by Newton's method, with a little shrinkage. Returns what `curve` takes."""
    mean, size = features.mean(axis=0), features.std(axis=0) + 1e-9
    x = np.column_stack([(features - mean) / size, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + 0.1 * weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights)), slope)
    return np.concatenate([weights[:-1] / size, [weights[-1] - (weights[:-1] * mean / size).sum()]])


def curve(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))


class ToxicityModel(NamedTuple):
    """The ratios of all letters with their contexts, and the curve from a text's ratios to a
    probability."""

    letters: tuple[np.ndarray, np.ndarray]
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        return curve(document_ratios(texts.to_pylist(), self.letters), self.weights)


def learn_toxicity(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", most: int = TRAINING_ROWS, most_curve: int = CURVE_ROWS
) -> ToxicityModel | None:
    """A model of the documents that `labels` (an id, and 1 for toxic or 0) names: of at most
    `most` of each class, and `most_curve` others for the curve. All that these hold is kept.
    Without documents of both classes there is no model.

    A word counts once for each different word before it in a piece of the documents, so that
    copies of a document add little."""
    id_, label = labels.columns
    for_curve = F.pmod(F.xxhash64(id_), F.lit(5)) == 0
    rows = None
    for kind in (0, 1):
        part = labelled_texts(documents, labels.where(~for_curve & (F.col(label) == kind)), most, id_column, text_column)
        rows = part if rows is None else rows.unionByName(part)
    counts = rows.mapInArrow(_word_counts, "word binary, toxic double, ordinary double")
    words = counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).toPandas()
    if not (words.toxic.any() and words.ordinary.any()):
        return None
    letters = letter_ratios([bytes(w) for w in words.word], words.toxic.to_numpy(), words.ordinary.to_numpy())
    del counts, words
    shared = documents.sparkSession.sparkContext.broadcast(letters)

    def ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches, "text", PIECE_BYTES):
            made = document_ratios(batch.column("text").to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(list(made), pa.list_(pa.float64()))], ["label", "ratios"])

    seen = labelled_texts(documents, labels.where(for_curve), most_curve, id_column, text_column).mapInArrow(ratios, "label int, ratios array<double>").toPandas()
    if seen.label.nunique() < 2:
        return None
    return ToxicityModel(letters, fit_curve(np.stack(seen.ratios), seen.label.to_numpy()))


def toxicity(spark: SparkSession, model: ToxicityModel | None, text: str = "text") -> Column:
    """How likely each text is toxic, from 0 to 1. Null and empty texts have no words and get the
    score of ratios of zero; a very long text is read whole, by itself. Without a model, all
    scores are 0."""
    if model is None:
        return F.lit(0.0)
    shared = spark.sparkContext.broadcast(model)
    return score_column(lambda texts: shared.value.scores(texts), F.col(text), PIECE_BYTES)


def stored_toxicity(spark: SparkSession, folder: str) -> ToxicityModel | None:
    """The model learnt from a folder's documents and those of its labels that are not held out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold("doc_id", 4) != 2).select("doc_id", "toxic")
    return learn_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, with whether its label was held out of learning."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    score = toxicity(spark, stored_toxicity(spark, folder))
    scored = documents.select("doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
