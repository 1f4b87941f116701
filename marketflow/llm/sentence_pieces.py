"""SentencePiece encoding and decoding: the likeliest segmentation by a unigram model, found by
Viterbi's algorithm over a double-array trie of the pieces."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.shingles import text_pieces

MODEL = "piece_bpe_32k.model"
MARKER = "▁"
# What an unknown character costs beyond the least likely piece.
UNKNOWN_PENALTY = 10.0
# Words that a task remembers, and words segmented together.
MOST_WORDS, TOGETHER = 500_000, 20_000
_WORDS = re.compile(r" *[^ ]+| +")


class Pieces(NamedTuple):
    """Ids in a double-array trie of the pieces' bytes: from state s, byte b leads to
    base[s] + b + 1 if check holds s there. Where a piece ends, `ids` has its id, else -1."""

    base: np.ndarray
    check: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    texts: list[bytes]
    byte_ids: np.ndarray


def double_array(words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The three arrays for `words` and their ids. A state with one branch takes the first free
    place; one with more takes the next where all find room, and crowded stretches are left."""
    tree: dict = {}
    for word, id_ in words.items():
        node = tree
        for byte in word:
            node = node.setdefault(byte, {})
        node[-1] = id_
    size = 4096 + 8 * sum(map(len, words))
    base, check, ids = [0] * size, [-1] * size, [-1] * size
    check[0] = 0
    single = several = 257
    todo = [(0, tree)]
    while todo:
        state, node = todo.pop()
        ids[state] = node.get(-1, -1)
        branches = sorted(b for b in node if b >= 0)
        if not branches:
            continue
        if len(branches) == 1:
            while check[single] >= 0:
                single += 1
            place = single
        else:
            place = several
            while any(check[place + b - branches[0]] >= 0 for b in branches):
                place += 1
            if place > several + 64:
                several = place
        base[state] = place - branches[0] - 1
        for b in branches:
            check[base[state] + b + 1] = state
        todo += [(base[state] + b + 1, node[b]) for b in branches]
    last = max(i for i, c in enumerate(check) if c >= 0) + 258
    return tuple(np.array((x + [-1] * 258)[:last], np.int32) for x in (base, check, ids))


def build_pieces(pieces: list[str], scores: np.ndarray, byte_ids: np.ndarray) -> Pieces:
    """`pieces` by id, with the marker for a space; empty ones are never chosen. `byte_ids` has
    the ids of the 256 byte pieces."""
    texts = [p.replace(MARKER, " ").encode() for p in pieces]
    for byte, id_ in enumerate(byte_ids):
        texts[id_] = bytes([byte])
    known = {p.replace(MARKER, " ").encode(): i for i, p in enumerate(pieces) if p}
    return Pieces(*double_array(known), scores, texts, byte_ids)


def read_pieces(path: str) -> Pieces:
    """The pieces of a model file. Where its scores are the ranks of merges, a piece's log
    probability is taken from its rank by Zipf's law."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.vocab_size())
    special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) for i in ids]
    scores = np.array([model.get_score(i) for i in ids])
    plain = scores[~np.array(special)]
    if (plain == np.rint(plain)).all():
        scores = -np.log(np.maximum(0, -scores) + 2)
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    return build_pieces(["" if s else model.id_to_piece(i) for i, s in zip(ids, special)], scores, byte_ids)


def segment(words: list[bytes], pieces: Pieces) -> list[bytes]:
    """The ids of the likeliest segmentation of each word, as 32-bit numbers. A character that no piece begins or
    covers falls back to its bytes. All words are worked through side by side, byte by byte."""
    n, longest = len(words), max(map(len, words))
    data = np.zeros((n, longest), np.int32)
    sizes = np.array([len(w) for w in words])
    data[np.arange(longest) < sizes[:, None]] = np.frombuffer(b"".join(words), np.uint8)
    best = np.full((n, longest + 4), -np.inf)
    came, chosen = np.zeros(best.shape, np.int32), np.full(best.shape, -1, np.int32)
    best[:, 0] = 0
    unknown = pieces.scores[pieces.ids[pieces.ids >= 0]].min() - UNKNOWN_PENALTY
    scores = np.append(pieces.scores, -np.inf)  # the last one stands for no piece, -1
    # Bytes that are a piece by themselves never need to fall back.
    first = pieces.base[0] + np.arange(256) + 1
    alone = (pieces.check[first] == 0) & (pieces.ids[first] >= 0)
    for start in range(longest):
        rows = np.flatnonzero((best[:, start] > -np.inf) & (start < sizes))
        bare = rows[~alone[data[rows, start]]]
        lead = data[bare, start]
        ends = start + 1 + (lead >= 0xC0).astype(np.int32) + (lead >= 0xE0) + (lead >= 0xF0)
        total = best[bare, start] + unknown
        better = total > best[bare, ends]
        at, end = bare[better], ends[better]
        best[at, end], came[at, end], chosen[at, end] = total[better], start, -1
        before = best[rows, start]
        states = np.zeros(len(rows), np.int32)
        for end in range(start + 1, longest + 1):
            ahead = pieces.base[states] + data[rows, end - 1] + 1
            going = (end <= sizes[rows]) & (pieces.check[ahead] == states) & (ahead > 0)
            rows, states, before = rows[going], ahead[going], before[going]
            if not len(rows):
                break
            ids = pieces.ids[states]
            total = before + scores[ids]
            better = total > best[rows, end]
            at = rows[better]
            best[at, end], came[at, end], chosen[at, end] = total[better], start, ids[better]
    # All words are read back together, from their ends.
    places, steps = sizes.copy(), []
    live = np.arange(n)
    while len(live):
        steps.append((live, chosen[live, places[live]], came[live, places[live]], places[live]))
        places[live] = came[live, places[live]]
        live = live[places[live] > 0]
    rows, ids, starts, ends = (np.concatenate(x)[::-1] for x in zip(*steps))
    order = np.argsort(rows, kind="stable")
    rows, ids, starts, ends = rows[order], ids[order], starts[order], ends[order]
    many = np.where(ids >= 0, 1, ends - starts)
    ids = np.repeat(ids, many)
    if (ids < 0).any():
        within = np.arange(len(ids)) - np.repeat(np.cumsum(many) - many, many)
        byte = data[np.repeat(rows, many), np.repeat(starts, many) + within]
        ids = np.where(ids >= 0, ids, pieces.byte_ids[byte])
    joined = ids.astype(np.int32).tobytes()
    stops = (4 * np.cumsum(np.bincount(rows, many, n).astype(np.int64))).tolist()
    return [joined[a:b] for a, b in zip([0, *stops], stops)]


class Encoder:
    """Ids of whole texts. No piece has a space after another character, so a text's best
    segmentation is that of its words, each with the spaces before it."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.known = pieces, {}

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        split = [_WORDS.findall(" " + t) if t else [] for t in texts]
        if len(self.known) > MOST_WORDS:
            self.known = {}
        new = sorted({w for words in split for w in words if w not in self.known}, key=len)
        for at in range(0, len(new), TOGETHER):
            part = [w.encode() for w in new[at : at + TOGETHER]]
            low = 0
            while low < len(part):  # words of like length share a matrix
                high = low + max(1, min(len(part) - low, (1 << 20) // len(part[-1])))
                self.known.update(zip(new[at + low : at + high], segment(part[low:high], self.pieces)))
                low = high
        known = self.known
        return [np.frombuffer(b"".join([known[w] for w in words]), np.int32) for words in split]


def decode(ids: np.ndarray, pieces: Pieces) -> str:
    """The text that ids stand for, without the space that encoding puts before it. Bytes that
    make no character become U+FFFD."""
    return b"".join(map(pieces.texts.__getitem__, ids.tolist())).decode(errors="replace")[1:]


def encode_texts(documents: DataFrame, pieces: Pieces, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ids, restored): the ids of each text, and whether decoding them gives it back.

    Null and empty texts have no ids. A marker character in a text is encoded by its bytes, so
    it comes back as it was. Every row returns one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(pieces)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in text_pieces(batches, "text", 4 << 20):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids = encoder(texts)
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            made = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
            same = pa.array([decode(i, shared.value) == t for i, t in zip(ids, texts)])
            yield pa.RecordBatch.from_arrays([batch.column("id"), made, same], [id_column, "ids", "restored"])

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(encode, f"`{id_column}` {dict(texts.dtypes)['id']}, ids array<int>, restored boolean")


def encode_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The documents table as ids. `tokenizers` is the folder of the model, which TOKENIZER_DIR
    names by default."""
    pieces = read_pieces(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL))
    return encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), pieces)
