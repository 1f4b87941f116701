"""Best-fit packing of token sequences: a configuration linear program over the histogram of
lengths, solved by multiplicative weights and rounded."""

from __future__ import annotations

import base64
import json
import os
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketflow.llm.shingles import text_pieces
from marketflow.session import materialize

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
# How words, numbers and marks part before they are encoded, each with one space before it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces that are ranked together.
NUMBERED_TOGETHER = 100_000


def text_encoder(path: str) -> tiktoken.Encoding:
    """The encoder of a file of ranks, each token with its id. The tokenizer's JSON file beside it
    names the tokens that stand for a whole string, such as <|endoftext|>."""
    with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("text", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


def token_pieces(documents: DataFrame, vocabulary: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """(id, piece, start, length, ids_crc32) of each document's ids and the separator after them,
    cut into pieces of at most `most` ids; only the first piece of several may be shorter.
    `documents` has columns id and text; a null text is empty."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary)
        for batch in text_pieces(batches, "text"):
            rows = []
            for id_, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.array([*encoder.encode(text or "", allowed_special="all"), SEPARATOR], "<u4").tobytes()
                size = len(ids) // 4
                stops = range((size - 1) % most + 1, size + 1, most)
                for piece, stop in enumerate(stops):
                    start = max(0, stop - most) if piece else 0
                    rows.append((id_, piece, start, stop - start, crc32(ids[4 * start : 4 * stop])))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], ["id", "piece", "start", "length", "ids_crc32"])

    return documents.select("id", "text").mapInArrow(cut, "id long, piece long, start long, length long, ids_crc32 long")


def best_patterns(values: np.ndarray, room: int, slack: float = 0.01) -> list[dict[int, int]]:
    """Patterns, which are lengths that fit into `room`, each any number of times, that are worth
    at most `slack` less than the best; no length is in two of them. `values` holds what each
    length from 0 is worth. Solves the knapsack once, for every room up to `room`."""
    lengths = np.flatnonzero(values > 0)
    worth, last = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    prices = values[lengths]
    fits = np.searchsorted(lengths, np.arange(room + 1), "right")
    for size in range(int(lengths[0]), room + 1):
        sums = worth[size - lengths[: fits[size]]] + prices[: fits[size]]
        k = int(sums.argmax())
        worth[size], last[size] = sums[k], lengths[k]
    with_length = prices + worth[room - lengths]
    used: set[int] = set()
    patterns = []
    for k in np.argsort(-with_length, kind="stable"):
        if with_length[k] < (1 - slack) * with_length.max():
            break
        pattern, size = {int(lengths[k]): 1}, room - int(lengths[k])
        while last[size]:
            pattern[int(last[size])] = pattern.get(int(last[size]), 0) + 1
            size -= int(last[size])
        if used.isdisjoint(pattern):
            used.update(pattern)
            patterns.append(pattern)
    return patterns


def fractional_patterns(counts: np.ndarray, room: int, step: float = 0.34) -> list[tuple[dict[int, int], float]]:
    """Patterns and how often to use each, so that every length is covered: the configuration
    linear program by multiplicative weights. Each round prices the lengths by how much of
    them is still uncovered, finds what is worth most in one sequence, and uses each such
    pattern until a length in it is covered by `step` more."""
    covered = np.zeros(len(counts))
    size = np.arange(len(counts)) / room
    found = []
    while ((counts > 0) & (covered < 1)).any():
        open_ = (counts > 0) & (covered < 1)
        for pattern in best_patterns(np.where(open_, size * np.exp(-0.2 * covered), 0), room):
            times = min(step * counts[length] / many for length, many in pattern.items())
            for length, many in pattern.items():
                covered[length] += times * many / counts[length]
            found.append((pattern, times))
    return found


def packing_plan(counts: np.ndarray, room: int) -> list[tuple[dict[int, int], int]]:
    """Patterns and whole numbers of sequences that hold exactly `counts` pieces of each length.

    The fractional solution is rounded down; what is left, a few pieces a pattern however large
    the corpus, is packed longest first, each into the fullest sequence with room for it."""
    left = counts.copy()
    plan = []
    for pattern, times in fractional_patterns(counts, room):
        whole = min(int(times), *(int(left[length]) // many for length, many in pattern.items()))
        if whole:
            plan.append((pattern, whole))
            for length, many in pattern.items():
                left[length] -= whole * many
    spaces: list[list[dict[int, int]]] = [[] for _ in range(room + 1)]
    free = np.zeros(room + 1, np.int64)
    for length in np.flatnonzero(left)[::-1].tolist():
        for _ in range(int(left[length])):
            at = length + int((free[length:] > 0).argmax())
            if free[at]:
                held = spaces[at].pop()
                free[at] -= 1
            else:
                held, at = {}, room
            held[length] = held.get(length, 0) + 1
            spaces[at - length].append(held)
            free[at - length] += 1
    return plan + [(held, 1) for row in spaces for held in row]


class Places(NamedTuple):
    """Runs of pieces of one length, sorted by length and first rank: from rank `first` on, `many`
    go into each sequence from number `sequence`, the first at `offset`."""

    key: np.ndarray
    first: np.ndarray
    many: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    length: np.ndarray


def places(plan: list[tuple[dict[int, int], int]]) -> Places:
    used: defaultdict[int, int] = defaultdict(int)
    runs, sequence = [], 0
    for pattern, times in plan:
        offset = 0
        for length, many in pattern.items():
            runs.append((used[length], many, sequence, offset, length))
            used[length] += many * times
            offset += many * length
        sequence += times
    first, many, numbers, offset, length = np.array(sorted(runs, key=lambda r: (r[4], r[0])), np.int64).reshape(-1, 5).T
    return Places(length * (1 << 48) + first, first, many, numbers, offset, length)


def pack(documents: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text", most: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32, sequence_id and offset.

    A document is its token ids and a separator; only longer ones are cut, into pieces of `most`
    ids of which the first may be shorter. Null and empty texts are a separator alone. Repeated
    rows are packed each. Only the histogram of lengths, of `most` numbers, is collected; the
    plan made from it says by length and rank where each piece goes, and pieces are ranked in
    groups of bounded size.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    pieces = materialize(token_pieces(texts, vocabulary, most))
    groups = max(1, pieces.count() // NUMBERED_TOGETHER)
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("id", "piece"), F.lit(groups)))
    sizes = materialize(grouped.groupBy("length", "group").count())
    histogram = np.zeros(most + 1, np.int64)
    for length, count in sizes.groupBy("length").agg(F.sum("count")).collect():
        histogram[length] = count
    whole, histogram[most] = int(histogram[most]), 0
    plan = packing_plan(histogram, most) if histogram.any() else []
    table = places([*plan, ({most: 1}, whole)] if whole else plan)
    before = sizes.select(
        "length", "group", (F.sum("count").over(Window.partitionBy("length").orderBy("group")) - F.col("count")).alias("before")
    )
    order = Window.partitionBy("length", "group").orderBy("id", "piece")
    ranked = grouped.withColumn("place", F.row_number().over(order) - 1).join(before, ["length", "group"])

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(table.key, length.to_numpy() * (1 << 48) + rank.to_numpy(), "right") - 1
        sequence, position = np.divmod(rank.to_numpy() - table.first[run], table.many[run])
        return pd.DataFrame({"sequence_id": table.sequence[run] + sequence, "offset": table.offset[run] + position * table.length[run]})

    return ranked.withColumn("at", placed("length", F.col("before") + F.col("place"))).select(
        F.col("id").alias(id_column), F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32", "at.sequence_id", "at.offset"
    )


def pack_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The documents table in sequences of 2048 tokens. `tokenizers` is the folder of the
    vocabulary, which TOKENIZER_DIR names by default."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary)
