"""How the tokens of two tokenizers overlap in the same texts, by products of sparse matrices."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.key_sums import key_counts, key_sums
from marketflow.llm.packing import SPLIT_PATTERN, VOCABULARY
from marketflow.llm.sentence_pieces import MARKER, MODEL
from marketflow.llm.shingles import text_pieces
from marketflow.session import materialize

# Bytes of text that are aligned at once: each takes about two hundred bytes.
PIECE_BYTES = 1 << 20


class Sparse(NamedTuple):
    """A matrix by rows: row i has its columns, in order, and their values from bounds[i] on."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def incidence(ends: np.ndarray) -> Sparse:
    """Tokens by bytes: row i has a 1 for each byte of token i, which ends before byte ends[i]."""
    return Sparse(np.concatenate([[0], ends]), np.arange(ends[-1] if len(ends) else 0), np.ones(ends[-1] if len(ends) else 0, np.int64))


def transposed(matrix: Sparse, width: int) -> Sparse:
    order = np.argsort(matrix.columns, kind="stable")
    rows = np.repeat(np.arange(len(matrix.bounds) - 1), np.diff(matrix.bounds))
    return Sparse(np.concatenate([[0], np.cumsum(np.bincount(matrix.columns, minlength=width))]), rows[order], matrix.values[order])


def product(a: Sparse, b: Sparse) -> Sparse:
    """a times b: each row of `a` picks rows of `b` by its columns and adds them up."""
    sizes = np.diff(b.bounds)[a.columns]
    picked = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(b.bounds[a.columns], sizes)
    rows = np.repeat(np.repeat(np.arange(len(a.bounds) - 1), np.diff(a.bounds)), sizes)
    width = int(b.columns.max()) + 1 if len(b.columns) else 1
    cells, values = rows * width + b.columns[picked], np.repeat(a.values, sizes) * b.values[picked]
    if (cells[1:] < cells[:-1]).any():
        order = np.argsort(cells, kind="stable")
        cells, values = cells[order], values[order]
    first = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])[: len(cells)])
    values = np.add.reduceat(values, first) if len(first) else values
    return Sparse(np.searchsorted(cells[first], np.arange(len(a.bounds)) * width), cells[first] % width, values)


class Alignment(NamedTuple):
    """Of the tokens A and B of one text: `links` has the bytes that A's token i and B's token j
    share; the groups are the shortest runs of both that cover the same bytes."""

    links: Sparse
    a_groups: np.ndarray
    b_groups: np.ndarray

    def group_links(self) -> Sparse:
        """Which of A's and B's tokens are in one group: the product of both with the groups."""
        count = int(self.a_groups[-1]) + 1 if len(self.a_groups) else 0
        in_group = [Sparse(np.arange(len(g) + 1), g, np.ones(len(g), np.int64)) for g in (self.a_groups, self.b_groups)]
        return product(in_group[0], transposed(in_group[1], count))


def align(a_ends: np.ndarray, b_ends: np.ndarray) -> Alignment:
    """`a_ends` and `b_ends` are the bytes that each token ends before; the last ones are equal."""
    length = int(a_ends[-1]) if len(a_ends) else 0
    shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
    links = product(incidence(a_ends), transposed(incidence(b_ends), length))
    return Alignment(links, np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends))


class Tokenizers:
    """Both tokenizers of a folder: A has byte-level merges, B pieces with a marker for a space."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.a = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, MODEL))
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.a_sizes[rank] = len(token)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        bytes_ = [re.fullmatch("<0x([0-9A-F]{2})>", p) for p in pieces]
        self.b_texts = [bytes.fromhex(m[1]) if m else p.replace(MARKER, " ").encode() for m, p in zip(bytes_, pieces)]
        self.b_sizes = np.array([len(t) for t in self.b_texts])
        # Each id as text, with what may follow it in a list of groups.
        most = max(len(self.a_sizes), len(pieces))
        self.width = most
        self.spelt = [f"{i}{mark}" for mark in ",|;" for i in range(most)]

    def __call__(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of each text by A and by B. A text that its pieces don't restore has none."""
        a, b = [], []
        for text, ids in zip(texts, self.b.encode([t or "" for t in texts], num_threads=1)):
            plain = text and b"".join(map(self.b_texts.__getitem__, ids)) == f" {text}".encode()
            a.append(np.array(self.a.encode_ordinary(f" {text}") if plain else [], np.int64))
            b.append(np.array(ids if plain else [], np.int64))
        return a, b


def group_lists(a: np.ndarray, b: np.ndarray, found: Alignment, tokenizers: Tokenizers) -> list[str]:
    """The ids of each token in the order of groups, A's before B's, each with the mark after it."""
    a_in, b_in = found.a_groups, found.b_groups
    groups = int(a_in[-1]) + 1 if len(a_in) else 0
    a_before, b_before = (np.concatenate([[0], np.cumsum(np.bincount(g, minlength=groups))]) for g in (a_in, b_in))
    out = np.empty(len(a) + len(b), np.int64)
    last = lambda g: np.append(g[1:] != g[:-1], True)[: len(g)]
    out[np.arange(len(a)) + b_before[a_in]] = a + tokenizers.width * last(a_in)
    out[np.arange(len(b)) + a_before[b_in + 1]] = b + 2 * tokenizers.width * last(b_in)
    return list(map(tokenizers.spelt.__getitem__, out.tolist()))


def _aligned(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    tokenizers = Tokenizers(folder)
    for batch in text_pieces(batches, "text", PIECE_BYTES):
        a_texts, b_texts = tokenizers(batch.column("text").to_pylist())
        a, b = np.concatenate(a_texts), np.concatenate(b_texts)
        # The texts of a piece are aligned as one; where a text ends, both have a token's end.
        found = align(np.cumsum(tokenizers.a_sizes[a]), np.cumsum(tokenizers.b_sizes[b]))
        n_a, n_b = (np.array([len(x) for x in side]) for side in (a_texts, b_texts))
        a_rows, b_rows = np.repeat(np.arange(len(n_a)), n_a), np.repeat(np.arange(len(n_b)), n_b)
        lists, at, hashes = group_lists(a, b, found, tokenizers), 0, []
        for size in (n_a + n_b).tolist():
            hashes.append(hashlib.sha256("".join(lists[at : at + size])[:-1].encode()).hexdigest() if size else "")
            at += size
        sizes = np.diff(found.links.bounds)
        rows = np.repeat(a_rows, sizes)
        pairs = (np.repeat(a, sizes) << 32) + b[found.links.columns]
        order = np.lexsort((pairs, rows))
        pairs, ordered = pairs[order], rows[order]
        first = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]) | (ordered[1:] != ordered[:-1]))[: len(pairs)])
        bounds = pa.array(np.searchsorted(ordered[first], np.arange(len(n_a) + 1)).astype(np.int32))
        times = np.diff(np.append(first, len(pairs)))
        group_rows = a_rows[np.append(found.a_groups[1:] != found.a_groups[:-1], True)[: len(a)]]
        counts = (n_a, n_b, np.bincount(group_rows, minlength=len(n_a)), np.bincount(rows, minlength=len(n_a)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *(pa.array(c.astype(np.int64)) for c in counts), pa.array(hashes), *(pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (pairs[first], times))],
            ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "keys", "times"],
        )


def tokenizer_alignment(documents: DataFrame, tokenizers: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How the tokens of byte_bpe_50k (A) and piece_bpe_32k (B), in the folder `tokenizers`,
    overlap in each text with a space before it. Every row returns one: the id; n_a and n_b,
    the tokens; n_groups, the shortest runs of both that cover the same bytes; n_links, the pairs
    of tokens that share a byte; n_best, the links of two ids of which B's is linked with no id
    more often in all documents; count_sum, how often all documents link the ids of each link;
    groups_sha256, the hash of all groups' ids.

    Null and empty texts, and those that B does not restore, such as texts with its marker, have
    no tokens: zeros, and an empty hash. A very long text is aligned whole, by itself.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = dict(texts.dtypes)["id"]
    columns = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, keys array<long>, times array<long>"
    aligned = texts.mapInArrow(lambda x: _aligned(x, tokenizers), f"id {kind}, {columns}")
    aligned = materialize(aligned.withColumn("row", F.monotonically_increasing_id()))
    counts = materialize(key_counts(aligned))
    # One row for each id of B, so no more than its vocabulary has.
    b_id = F.col("key").bitwiseAND(F.lit((1 << 32) - 1))
    highest = counts.groupBy(b_id.alias("b")).agg(F.max("count").alias("highest"))
    values = counts.join(F.broadcast(highest), b_id == F.col("b")).select(
        "key", "count", (F.col("count") == F.col("highest")).cast("long").alias("n_best"), F.col("count").alias("count_sum")
    )
    sums = key_sums(aligned, values)
    return aligned.join(sums, "row").select(F.col("id").alias(id_column), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How two tokenizers cut the documents table. `tokenizers` is the folder of both, which
    TOKENIZER_DIR names by default."""
    return tokenizer_alignment(spark.read.parquet(f"{folder}/documents.parquet"), tokenizers or os.environ["TOKENIZER_DIR"])
