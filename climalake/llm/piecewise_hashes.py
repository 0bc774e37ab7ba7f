"""Context-triggered piecewise hashes of documents.

A rolling hash over seven bytes decides where a text is cut, so an edit moves
only the cuts beside it.  Every chunk gives one of 64 symbols.  Cuts come in
levels: each level keeps about half of the cuts of the one below.  A fingerprint
holds the lowest level at which the text has at most 64 chunks, the symbols at
that level, and those at the next.  Two fingerprints are compared by edit
distance at a level that both hold.

A null or empty text has the fingerprint ``0::``, which is fully alike to itself
and not to any other.  Equal texts have equal fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, StringType

from climalake.llm.batches import text_bytes
from climalake.llm.shingles import mix

SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
WINDOW = 7
CHUNKS = 64
_PIECE = 1 << 20

_DRAW = np.random.Generator(np.random.PCG64(7))
_BYTE = _DRAW.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE = _DRAW.integers(1, 1 << 63, WINDOW, dtype=np.uint64) | np.uint64(1)
_ALPHABET = np.frombuffer(SYMBOLS.encode(), np.uint8)


def _window_hashes(data: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Hash of the last ``WINDOW`` bytes at each position of a stretch."""
    lead = min(start, WINDOW - 1)
    values = np.concatenate([np.zeros(WINDOW - 1 - lead, np.uint64), _BYTE[data[start - lead:stop]]])
    total = np.zeros(stop - start, np.uint64)
    for place in range(WINDOW):
        total += values[place:place + stop - start] * _PLACE[place]
    return mix(total)


def _chunks(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Level of each cut and sum of the hashes since the cut before it.

    Cuts far below the level that can matter are left out, so that the arrays
    stay small for long texts.  The last entry is the text's end.
    """
    lowest = max(0, (len(data) // CHUNKS).bit_length() - 6)
    levels, sums, rest = [], [], np.zeros(1, np.uint64)
    for start in range(0, len(data), _PIECE):
        hashes = _window_hashes(data, start, min(len(data), start + _PIECE))
        low = np.uint64((1 << lowest) - 1)
        cuts = np.flatnonzero((hashes & low) == 0)
        running = np.cumsum(hashes)
        at_cuts = running[cuts]
        if len(cuts):
            sums.append(np.diff(at_cuts, prepend=np.uint64(0)))
            sums[-1][:1] += rest
            rest = running[-1:] - at_cuts[-1:]
            marks = hashes[cuts] | np.uint64(1 << 62)
            levels.append(np.bitwise_count((marks & (~marks + np.uint64(1))) - np.uint64(1)))
        else:
            rest = rest + running[-1:]
    return (np.concatenate([*levels, [255]]).astype(np.int64),
            np.concatenate([*sums, rest]))


def _symbols(levels: np.ndarray, sums: np.ndarray, level: int) -> str:
    ends = np.flatnonzero(levels >= level)
    totals = np.diff(np.cumsum(sums)[ends], prepend=np.uint64(0))
    if len(ends) > 1 and ends[-1] == ends[-2] + 1 and not sums[-1]:
        totals = totals[:-1]  # the text ends with a cut
    return _ALPHABET[(mix(totals) & np.uint64(63)).astype(np.int64)].tobytes().decode()


def fingerprint_bytes(data: np.ndarray) -> str:
    """The fingerprint of one text's UTF-8 bytes: level, symbols, symbols one level up."""
    if not len(data):
        return "0::"
    levels, sums = _chunks(data)
    counts = np.cumsum(np.bincount(np.minimum(levels, 63), minlength=64)[::-1])[::-1]
    level = int(np.argmax(counts <= CHUNKS))
    return "{0}:{1}:{2}".format(level, _symbols(levels, sums, level), _symbols(levels, sums, level + 1))


@arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Column function: the fingerprint of each text."""
    data, ends = text_bytes(texts.fill_null(""))
    return pa.array([fingerprint_bytes(data[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.string())


def edit_distances(one: list[str], other: list[str]) -> np.ndarray:
    """Levenshtein distance of each pair of strings of at most 64 symbols.

    The columns of the distance table are bit vectors of vertical differences,
    and all pairs advance together by one symbol of ``other``.
    """
    rows = len(one)
    sizes, lengths = np.array([[len(x) for x in side] for side in (one, other)], np.int64)
    places = np.zeros((rows, 256), np.uint64)
    flat = np.frombuffer("".join(x.ljust(CHUNKS, "\0") for x in one).encode(), np.uint8)
    for at, symbols in enumerate(flat.reshape(rows, CHUNKS).T):
        places[np.arange(rows), symbols] |= np.uint64(1 << at)
    steps = np.frombuffer("".join(x.ljust(CHUNKS, "\1") for x in other).encode(), np.uint8)
    up, down = np.full(rows, ~np.uint64(0)), np.zeros(rows, np.uint64)
    top = np.uint64(1) << np.maximum(sizes - 1, 0).astype(np.uint64)
    score, one_bit = sizes.copy(), np.uint64(1)
    for at, symbols in enumerate(steps.reshape(rows, CHUNKS).T):
        equal = places[np.arange(rows), symbols]
        vertical = equal | down
        level = (((equal & up) + up) ^ up) | equal
        grows, shrinks = down | ~(level | up), up & level
        live = at < lengths
        score += live & ((grows & top) != 0)
        score -= live & ((shrinks & top) != 0)
        grows, shrinks = (grows << one_bit) | one_bit, shrinks << one_bit
        up, down = shrinks | ~(vertical | grows), grows & vertical
    return np.where(sizes == 0, lengths, score)


@arrow_udf(DoubleType())
def likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    """Column function: likeness of two fingerprints, 0 to 1; null if either is null.

    One less the edit distance as a share of the longer symbol string, at the
    common level that shows the texts more alike; 0 without a common level.
    """
    a, b, row = [], [], []
    known = np.ones(len(one), bool)
    for at, pair in enumerate(zip(one.to_pylist(), other.to_pylist())):
        if None in pair:
            known[at] = False
            continue
        (la, *sa), (lb, *sb) = (x.split(":") for x in pair)
        for i, j in ((0, 0), (1, 1), (0, 1), (1, 0)):
            if int(la) + i == int(lb) + j:
                a.append(sa[i])
                b.append(sb[j])
                row.append(at)
    out = np.zeros(len(one))
    if row:
        longest = np.array([max(len(x), len(y), 1) for x, y in zip(a, b)])
        np.maximum.at(out, row, 1 - edit_distances(a, b) / longest)
    empty = np.array([(x == "0::") != (y == "0::") for x, y in zip(one.to_pylist(), other.to_pylist())])
    out[empty] = 0.0
    return pa.array(out, pa.float64(), mask=~known)
