"""Batches of texts as flat numpy arrays: characters, words, word hashes and shingles.

Operators that look at every word of a corpus work on these arrays inside Spark tasks, so
the cost per word is a few array operations instead of a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

# Odd multipliers of the rolling hashes (arithmetic is modulo 2**64).
CHAR_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93

_SPACE_LIMIT = 0x3001  # no white space lies above the ideographic space
_SPACES = np.array([chr(c).isspace() for c in range(_SPACE_LIMIT)])


def mix(h: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit hashes so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of CHAR_BASE and of its inverse modulo 2**64."""
    size = 1 << bits
    out = []
    for base in (CHAR_BASE, pow(CHAR_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def chunks(texts: Sequence[str], max_chars: int = 1 << 20) -> Iterator[slice]:
    """Slices of ``texts`` of about ``max_chars`` characters, to bound the arrays' memory.
    A longer text comes alone, whole."""
    start, total = 0, 0
    for i, text in enumerate(texts):
        if total and total + len(text) > max_chars:
            yield slice(start, i)
            start, total = i, 0
        total += len(text) + 1
    if start < len(texts):
        yield slice(start, len(texts))


class WordArrays:
    """The words (maximal runs without white space) of some texts.

    ``codes`` holds the code points of all texts, each followed by a line feed; ``offsets``
    where each text starts.  Word w spans ``codes[starts[w]:ends[w]]`` of text ``docs[w]``.
    """

    def __init__(self, texts: Sequence[str]):
        joined = "\n".join(texts) + "\n"
        self.codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
        self.offsets = np.cumsum(lengths) - lengths
        space = (self.codes < _SPACE_LIMIT) & _SPACES[np.minimum(self.codes, _SPACE_LIMIT - 1)]
        edge = np.flatnonzero(np.diff(space, prepend=True))
        self.starts, self.ends = edge[::2], edge[1::2]
        self.docs = np.searchsorted(self.offsets, self.starts, side="right") - 1

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same wherever the word stands."""
        powers, inverse = _powers(max(20, int(len(self.codes)).bit_length()))
        terms = mix(self.codes.astype(np.uint64)) * powers[: len(self.codes)]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        return mix((sums[self.ends] - sums[self.starts]) * inverse[self.starts])

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words within a text, and the text of each.  A
        text of fewer words gives one shingle of all its words; one without words, none."""
        words, docs = self.hashes(), self.docs
        n = len(words)
        total = words.copy()
        full = np.ones(n, bool)
        factor = 1
        for k in range(1, size):
            factor = factor * WORD_BASE % (1 << 64)
            same = np.zeros(n, bool)
            same[: n - k] = docs[k:] == docs[: n - k]
            shifted = np.zeros(n, np.uint64)
            shifted[: n - k] = words[k:]
            total += np.where(same, shifted * np.uint64(factor), np.uint64(0))
            full &= same
        first = np.diff(docs, prepend=-1) != 0
        keep = full | first
        return mix(total[keep]), docs[keep]
