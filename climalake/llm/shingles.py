"""Sets of word shingles of whole texts, hashed in bulk.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.  A
shingle is five words in a row; a text with fewer words is one shingle, and a
text without words has none.  Each shingle is a 64-bit hash, so two different
shingles of a corpus are practically never taken for one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from climalake.llm.batches import text_bytes

SHINGLE_WORDS = 5
_PIECE = 1 << 20

_RANDOM = np.random.Generator(np.random.PCG64(20240607))
_LETTER = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE = _RANDOM.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of a column, and where each text's words begin."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _PIECE)))
        span = slice(starts[at], ends[to - 1])
        letters = _LETTER[_LOWER[data[span][inside[span]]]]
        lengths = ends[at:to] - starts[at:to]
        begins = np.cumsum(lengths) - lengths
        powers = np.multiply.accumulate(np.full(int(lengths.max()), _STEP))
        letters *= powers[np.arange(len(letters)) - np.repeat(begins, lengths)]
        out[at:to] = mix(np.add.reduceat(letters, begins) + lengths.astype(np.uint64))
        at = to
    return out, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """The shingles of one text's word hashes, in order and with repeats."""
    size = min(len(words), SHINGLE_WORDS)
    if not size:
        return words
    count = len(words) - size + 1
    total = np.full(count, size, np.uint64)
    for place in range(size):
        total += words[place:place + count] * _PLACE[place]
    return mix(total)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingles of each text."""
    words, begins = word_hashes(texts)
    return [np.unique(shingle_hashes(words[a:b])) for a, b in zip(begins[:-1], begins[1:])]
