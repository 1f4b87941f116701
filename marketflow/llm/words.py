"""Where the words of some texts are, found over their bytes at once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from marketflow.llm.shingles import word_hashes


class Words(NamedTuple):
    """The bytes of some texts, with a space between words: where each word starts and ends, its
    hash, and the first word of each text and of the end."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def spelt(self, some: np.ndarray) -> list[bytes]:
        letters = self.data.tobytes()
        return [letters[a:b] for a, b in zip(self.starts[some].tolist(), self.ends[some].tolist())]

    def texts(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def find_words(texts: list[str | None], letters: np.ndarray) -> Words:
    """The words of `texts`. `letters` maps each of the 256 bytes to itself, to another, or to a
    space if it parts words. Null texts have none."""
    encoded = [(t or "").encode() for t in texts]
    data = letters[np.frombuffer(b" " + b" ".join(encoded) + b" ", np.uint8)]
    hashes, starts = word_hashes(data)
    spaces = np.flatnonzero(data == 32)
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in encoded)]))
    return Words(data, starts, spaces[np.searchsorted(spaces, starts)], hashes, bounds)
