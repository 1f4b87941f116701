"""How likely texts are, by the counts of their words and by an attention model of subwords that
all tasks train together."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.attention import Attention, Training
from marketflow.llm.key_sums import key_counts, key_sums
from marketflow.llm.labels import fold
from marketflow.llm.packing import SPLIT_PATTERN, VOCABULARY
from marketflow.llm.shingles import mix, text_pieces
from marketflow.llm.words import find_words
from marketflow.session import materialize

# The subword that ends a text, one more than the vocabulary has.
END = 50256
# Bytes of text, and of subwords with two bytes each, that are worked on together.
PIECE_BYTES, SUBWORD_BYTES = 1 << 19, 1 << 19
# Texts are learnt in passages of this many subwords. The first WARM_TEXTS texts train the model
# that all tasks start from; then every passage of all texts trains it further.
PASSAGE, WARM_TEXTS = 128, 1000
# Added to each word's count, so that new words have a probability.
PRIOR = 0.1
# Rows of a weight that travel together, and groups that they are first added up in.
ROWS, GROUPS = 4096, 64
# Where one word's white space, other than ASCII, would meet the next one's.
_MEETING = re.compile(r"[^\S ] [^\S ]")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[9:14] = 32
_LOWER[65:91] += 32


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of each run of the given size, one run after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _tokenizer(vocabulary: str) -> tiktoken.Encoding:
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def word_starts(encoding: tiktoken.Encoding) -> np.ndarray:
    """For each subword and the end of a text, whether it begins a word."""
    return np.array([encoding.decode_single_token_bytes(i)[:1] == b" " for i in range(END)] + [True])


def spell(words: list[str], encoding: tiktoken.Encoding, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The subwords of each word after a space, one word after another, and how many each has.
    All are encoded in one call, which gives the same as one for each unless white space meets."""
    together = "".join(" " + word for word in words)
    texts = [" " + word for word in words] if _MEETING.search(together) else [together]
    ids = np.concatenate([encoding.encode_to_numpy(text) for text in texts]).astype("<u2")
    return ids, np.diff(np.append(np.flatnonzero(np.take(opens, ids)), len(ids)))


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    encoding = _tokenizer(vocabulary)
    opens = word_starts(encoding)
    for batch in text_pieces(batches, "text", PIECE_BYTES):
        words = find_words(batch.column("text").to_pylist(), _LOWER)
        _, first, kind = np.unique(words.hashes, return_index=True, return_inverse=True)
        ids, sizes = spell([word.decode() for word in words.spelt(first)], encoding, opens)
        ids, sizes = np.append(ids, np.uint16(END)), np.append(sizes, 1)
        # Every text's words, and then its end.
        kinds, bounds = np.insert(kind, words.bounds[1:], len(first)), words.bounds + np.arange(len(words.bounds))
        places = np.concatenate([[0], np.cumsum(sizes[kinds])])
        text = ids[_ragged((np.cumsum(sizes) - sizes)[kinds], sizes[kinds])].tobytes()
        edges = (2 * places[bounds]).tolist()
        subwords = pa.array([text[a:b] for a, b in zip(edges, edges[1:])], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("learn"), pa.array(np.diff(bounds)), subwords], ["id", "learn", "n_tokens", "subwords"])


def _word_keys(batches: Iterator[pa.RecordBatch], opens: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The hash of each different word of each text, by its subwords, and how often it occurs.
    `opens` tells which subwords begin a word."""
    for batch in text_pieces(batches, "subwords", SUBWORD_BYTES):
        texts = _subwords(batch)
        ids = np.concatenate(texts)
        starts = np.flatnonzero(np.take(opens, ids))
        place = np.arange(len(ids)) - np.repeat(starts, np.diff(np.append(starts, len(ids))))
        keys = mix(np.add.reduceat(mix(ids + (place.astype(np.uint64) << np.uint64(16)) + np.uint64(1)), starts)).view(np.int64)
        kinds, kind = np.unique(keys, return_inverse=True)
        text = np.searchsorted(np.cumsum([len(t) for t in texts]), starts, "right")
        cells, times = np.unique(text * len(kinds) + kind, return_counts=True)
        lists = pa.array(np.searchsorted(cells, np.arange(len(batch) + 1) * len(kinds)).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("learn"), *(pa.ListArray.from_arrays(lists, pa.array(x)) for x in (kinds[cells % len(kinds)], times))], ["row", "learn", "keys", "times"]
        )


def _subwords(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(s, "<u2") for s in batch.column("subwords").to_pylist()]


def _subword_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(END + 1, np.int64)
    for batch in text_pieces(batches, "subwords", SUBWORD_BYTES):
        counts += np.bincount(np.concatenate(_subwords(batch)), minlength=END + 1)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(END + 1)), pa.array(counts)], ["id", "count"])


def passages(texts: list[np.ndarray], rows: list[int], one_in: int) -> tuple[list[np.ndarray], np.ndarray]:
    """One in `one_in` passages of each text, the first one by the text's row, and the subword
    before each."""
    found, starts = [], []
    for text, row in zip(texts, rows):
        for low in range(row % one_in * PASSAGE, len(text), one_in * PASSAGE):
            found.append(text[low : low + PASSAGE])
            starts.append(text[low - 1] if low else END)
    return found, np.array(starts, np.int64)


def _trained(batches: Iterator[pa.RecordBatch], shared: Broadcast, one_in: int) -> Iterator[pa.RecordBatch]:
    """What a task adds to the weights of the shared model, times how often it trained each row."""
    training = Training(shared.value)
    for batch in text_pieces(batches, "subwords", SUBWORD_BYTES):
        training.learn(*passages(_subwords(batch), batch.column("row").to_pylist(), one_in))
    group = int(training.times["shift"].sum()) % GROUPS
    for name, weights in training.model.weights.items():
        times = training.times[name]
        change = (weights - shared.value.weights[name]) * times[:, None]
        for low in range(0, len(times), ROWS):
            if times[low : low + ROWS].any():
                yield _part(group, name, low, times[low : low + ROWS], change[low : low + ROWS])


def _part(group: int, name: str, low: int, times: np.ndarray, change: np.ndarray) -> pa.RecordBatch:
    values = [[group], [name], [low], [times.astype("<f4").tobytes()], [change.astype("<f4").tobytes()]]
    return pa.RecordBatch.from_pydict(dict(zip(("group", "name", "low", "times", "change"), values)))


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[tuple, list[np.ndarray]] = {}
    for batch in batches:
        for part in batch.to_pylist():
            key, new = (part["group"], part["name"], part["low"]), [np.frombuffer(part[c], "<f4").astype(np.float64) for c in ("times", "change")]
            sums[key] = [a + b for a, b in zip(sums[key], new)] if key in sums else new
    for key, (times, change) in sums.items():
        yield _part(*key, times, change)


def _train(texts: DataFrame, model: Attention, one_in: int) -> Attention:
    """The model after every task trained a copy of it on its own texts: each row of a weight
    changes by the mean of its changes, by how often a task used it."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    schema = "group long, name string, low long, times binary, change binary"
    parts = texts.select("row", "subwords").mapInArrow(lambda x: _trained(x, shared, one_in), schema)
    # In two steps, so that no task reads a part of every other's.
    parts = parts.repartition("group", "name", "low").mapInArrow(_added, schema)
    parts = parts.withColumn("group", F.lit(0).cast("long")).repartition("name", "low").mapInArrow(_added, schema)
    weights = {name: w.copy() for name, w in model.weights.items()}
    for part in parts.toLocalIterator():
        times = np.frombuffer(part.times, "<f4")[:, None]
        rows = weights[part.name][part.low : part.low + len(times)]
        rows += np.frombuffer(part.change, "<f4").reshape(rows.shape) / np.maximum(times, 1)
    return Attention(model.tree, weights)


def learn_subwords(texts: DataFrame, one_in: int = 1) -> Attention:
    """A model of `texts` (row, subwords). It starts from the counts of all subwords in all texts."""
    counts = np.zeros(END + 1)
    for row in texts.select("subwords").mapInArrow(_subword_counts, "id long, count long").groupBy("id").agg(F.sum("count").alias("count")).toLocalIterator():
        counts[row.id] = row["count"]
    first = texts.orderBy(F.xxhash64("row"), "row").limit(WARM_TEXTS).coalesce(1)
    return _train(texts, _train(first, Attention.new(counts), 1), one_in)


def text_probability(documents: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text", learn: str = "learn", one_in: int = 1) -> DataFrame:
    """How likely each text is, learnt from the rows where the column `learn` is true. Every row
    returns one: the id; `learn`; n_tokens, its words and its end; n_known, those that the learnt
    texts have; train_tokens, how many those have in all; base_score, the log10 probability by
    the words' counts alone; score, that of the attention model, which reads each word after the
    ones before it. A-Z count as a-z.

    Words, subwords, their counts and the attention model's weights come from the whole of all
    learnt texts; a caller in a hurry may train the weights on one in `one_in` passages. Null and empty texts have an end and no words;
    a very long text is read whole. Without any text to learn from, every subword is equally
    likely at first and base scores are 0."""
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text_column).alias("text"))
    schema = f"id {dict(rows.dtypes)['id']}, learn boolean, n_tokens long, subwords binary"
    encoded = materialize(rows.mapInArrow(lambda x: _encoded(x, vocabulary), schema).withColumn("row", F.monotonically_increasing_id()))
    learnt = encoded.where("learn")

    opens = word_starts(_tokenizer(vocabulary))
    # Written, so that they are found once and no task needs a second Python process for them.
    keys = materialize(encoded.select("row", "learn", "subwords").mapInArrow(lambda x: _word_keys(x, opens), "row long, learn boolean, keys array<long>, times array<long>"))
    counts = materialize(key_counts(keys.where("learn")))
    tokens, kinds = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    total = tokens + PRIOR * (kinds + 1)
    values = counts.select("key", "count", F.lit(1).cast("long").alias("n_known"), F.log10((F.col("count") + PRIOR) / total).alias("known_score"))
    sums = key_sums(keys, values)

    shared = documents.sparkSession.sparkContext.broadcast(learn_subwords(learnt, one_in))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches, "subwords", SUBWORD_BYTES):
            score = shared.value.scores(_subwords(batch), np.full(len(batch), END)) / np.log(10)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(score)], [*batch.schema.names[:-1], "score"])

    columns = encoded.select("row", "id", "learn", "n_tokens", "subwords")
    scores = columns.mapInArrow(scored, f"row long, id {dict(rows.dtypes)['id']}, learn boolean, n_tokens long, score double")
    new = (F.col("n_tokens") - F.col("n_known")) * F.log10(F.lit(PRIOR / total))
    return scores.join(sums, "row").select(
        F.col("id").alias(id_column), F.col("learn").alias(learn), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), (F.col("known_score") + new).alias("base_score"), "score"
    )


def document_probability(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How likely every document is, after learning from nine in ten. `tokenizers` is the folder
    of the vocabulary, which TOKENIZER_DIR names by default."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    documents = documents.select("doc_id", "text", F.coalesce(fold("doc_id", 10) != 0, F.lit(True)).alias("learn"))
    found = text_probability(documents, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY))
    return found.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
