"""Document quality by a generalised additive model with pairwise interactions: lookup tables
per feature and per pair of features, learnt by cyclic boosting of shallow trees."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.labels import fold, labelled_texts, score_column
from marketflow.llm.shingles import shingle_set, text_pieces, text_words

# Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 10
ROUNDS, PAIR_ROUNDS, RATE = 300, 100, 0.1

FEATURES = (
    "words", "bytes_per_word", "distinct_words", "commonest_word", "repeats_of_last_word", "distinct_triples",
    "capitals", "digits", "marks", "symbols", "lines_per_word", "distinct_lines",
)
_GROUPS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:!?'\"-()", b"#$%&*+/<=>@[\\]^_`{|}~")


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text: its size, and shares between 0 and 1 of its words, bytes or
    lines. A text without words has zeros."""
    words, bounds = text_words(texts)
    out = np.zeros((len(texts), len(FEATURES)))
    tables = np.zeros((len(_GROUPS), 256), bool)
    for table, group in zip(tables, _GROUPS):
        table[list(group)] = True
    for i, text in enumerate(texts.to_pylist()):
        own = words[bounds[i] : bounds[i + 1]]
        if not len(own):
            continue
        data = text.encode()
        counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        repeats = np.unique(own, return_counts=True)[1]
        lines = text.split("\n")
        out[i] = (
            np.log1p(len(own)), len(data) / len(own), len(repeats) / len(own), repeats.max() / len(own),
            (own[1:] == own[:-1]).mean() if len(own) > 1 else 0, len(shingle_set(own, 3)) / max(1, len(own) - 2),
            *(tables @ counts / len(data)), len(lines) / len(own), len(set(lines)) / len(lines),
        )
    return out


class AdditiveModel(NamedTuple):
    """Bin edges of each feature, a table of one value per bin, and tables of pairs of features
    over coarser bins. A row's log odds are the sum of what its bins hold."""

    start: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x, "right") for e, x in zip(self.edges, features.T)], 1)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        total = self.start + self.tables[np.arange(len(self.edges)), bins].sum(axis=1)
        coarse = bins * PAIR_BINS // BINS
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[:, a], coarse[:, b]]
        return total

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(features), -30, 30)))


def _worth(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope**2 / (weight + 1)


def shallow_tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A value per bin from a tree with at most 2 ** depth leaves over bins in their order."""
    left, left_weight = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    if depth and len(left):
        gain = _worth(left, left_weight) + _worth(slope.sum() - left, weight.sum() - left_weight)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > _worth(slope.sum(), weight.sum()) + 1e-9:
            return np.concatenate([shallow_tree(slope[:cut], weight[:cut], depth - 1), shallow_tree(slope[cut:], weight[cut:], depth - 1)])
    return np.full(len(slope), slope.sum() / (weight.sum() + 1))


def crossed_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best two crossing cuts of a grid: what they gain, and a value per cell."""
    s, w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (slope, weight))

    def corners(x: np.ndarray) -> list[np.ndarray]:
        a, low, high, all_ = x[1:-1, 1:-1], x[1:-1, -1:], x[-1:, 1:-1], x[-1, -1]
        return [a, low - a, high - a, all_ - low - high + a]

    parts = list(zip(corners(s), corners(w)))
    gain = sum(_worth(*p) for p in parts)
    i, j = np.unravel_index(int(gain.argmax()), gain.shape)
    values = [p[i, j] / (q[i, j] + 1) for p, q in parts]
    out = np.empty_like(slope)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = values
    return float(gain[i, j]), out


def fit_additive(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Boosts one feature after another, round by round; then picks the pairs of features that
    explain most of what is left and boosts those in turn."""
    width = features.shape[1]
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) for x in features.T]
    rate = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    model = AdditiveModel(float(np.log(rate / (1 - rate))), edges, np.zeros((width, BINS)), [], np.zeros((0, PAIR_BINS, PAIR_BINS)))
    bins = model.bins(features)
    odds = np.full(len(labels), model.start)

    def residual() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for f in range(width):
            slope, weight = (np.bincount(bins[:, f], x, BINS) for x in residual())
            step = RATE * shallow_tree(slope, weight)
            model.tables[f] += step
            odds += step[bins[:, f]]
    coarse = bins * PAIR_BINS // BINS
    cells = {(a, b): coarse[:, a] * PAIR_BINS + coarse[:, b] for a in range(width) for b in range(a + 1, width)}

    def grid(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        return crossed_tree(*(np.bincount(cells[pair], x, PAIR_BINS**2).reshape(PAIR_BINS, -1) for x in residual()))

    pairs = sorted(cells, key=lambda p: -grid(p)[0])[:PAIRS]
    pair_tables = np.zeros((len(pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(PAIR_ROUNDS):
        for k, pair in enumerate(pairs):
            step = RATE * grid(pair)[1]
            pair_tables[k] += step
            odds += step.reshape(-1)[cells[pair]]
    return model._replace(pairs=pairs, pair_tables=pair_tables)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_pieces(batches, "text"):
        made = pa.array(list(text_features(batch.column("text"))), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column("label"), made], ["label", "features"])


def learn_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", most: int = TRAINING_ROWS) -> AdditiveModel:
    """A model of the documents that `labels` (an id, and 1 for good or 0) names, of at most
    `most` of them. Without labelled documents, every text will score 0.5."""
    learnt = labelled_texts(documents, labels, most, id_column, text_column).mapInArrow(_features, "label int, features array<double>").toPandas()
    if learnt.empty:
        return fit_additive(np.zeros((2, len(FEATURES))), np.array([0, 1]))
    return fit_additive(np.stack(learnt.features), learnt.label.to_numpy())


def quality(model: AdditiveModel, text: str = "text") -> Column:
    """How likely each text is good, from 0 to 1. Null and empty texts are scored as texts
    without words; a very long text is read whole, by itself."""
    return score_column(lambda texts: model.scores(text_features(texts)), F.col(text))


def stored_quality(spark: SparkSession, folder: str) -> AdditiveModel:
    """The model learnt from a folder's documents and those of its labels that are not held out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold("doc_id", 3) != 1).select("doc_id", "quality")
    return learn_quality(spark.read.parquet(f"{folder}/documents.parquet"), labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, with whether its label was held out of learning."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    scored = documents.select("doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), quality(stored_quality(spark, folder)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
