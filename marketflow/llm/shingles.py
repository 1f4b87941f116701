"""Word shingles of whole texts as 64-bit hashes, computed over the UTF-8 bytes of an
Arrow column at once.

A word is a maximal run of bytes other than the ASCII white space characters (space and
tab to carriage return); A-Z count as a-z. Both rules touch ASCII bytes only, so they hold
for UTF-8 as they stand, in every language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_BASE_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
# Bytes hashed together; a longer text is hashed by itself.
PIECE_BYTES = 1 << 22


def mix(x: np.ndarray) -> np.ndarray:
    """The finalising step of a 64-bit hash: every input bit moves every output bit."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, _U)
    out[0] = 1
    return np.multiply.accumulate(out)


_BYTE_CODES = mix(np.arange(1, 257, dtype=_U))
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_tables: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables.get("up", ())) < n:
        size = max(1 << 16, 1 << int(n - 1).bit_length())
        _tables["up"], _tables["down"] = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
    return _tables["up"], _tables["down"]


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word in a byte array, and the byte where each starts."""
    if not len(data):
        return np.zeros(0, _U), np.zeros(0, np.int64)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _IS_WORD[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(_U)), starts


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in row order, and each text's first word: text i has the
    words from bounds[i] to bounds[i + 1]. A null text has none."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    hashes, counts = [], np.zeros(len(texts), np.int64)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, "right")) - 1)
        # A white space byte between texts keeps their words apart.
        lengths = np.diff(offsets[row : last + 1])
        begins = np.concatenate([[0], np.cumsum(lengths + 1)])
        piece = np.full(begins[-1], 32, np.uint8)
        body = np.ones(begins[-1], bool)
        body[begins[1:] - 1] = False
        piece[body] = data[offsets[row] : offsets[last]]
        found, starts = word_hashes(piece)
        hashes.append(found)
        counts[row:last] = np.diff(np.searchsorted(starts, begins))
        row = last
    if texts.null_count:
        counts[np.asarray(texts.is_null())] = 0
    return (np.concatenate(hashes) if hashes else np.zeros(0, _U)), np.concatenate([[0], np.cumsum(counts)])


def shingle_set(words: np.ndarray, size: int = 5) -> np.ndarray:
    """The distinct shingles of `size` consecutive words, sorted. Fewer words make one
    shingle of them all; no words make none."""
    if not len(words):
        return words
    width = min(size, len(words))
    total = np.full(len(words) - width + 1, width, _U)
    for k in range(width):
        total = (total + words[k : k + len(total)]) * _BASE
        total ^= total >> _U(29)
    return np.unique(mix(total))


def text_pieces(batches: Iterator[pa.RecordBatch], text: str, most_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that a piece holds about `most_bytes` of text or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = max(1, int(batch.num_rows * most_bytes / max(batch.column(text).nbytes, most_bytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
