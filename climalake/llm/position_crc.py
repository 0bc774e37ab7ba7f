"""CRC-32 of many byte strings at once, from tables of positions.

A CRC is linear: each byte adds a share that depends on its value and its distance
from the end of the string, and the length adds a constant.  The shares of
``BLOCK`` distances are tabulated, so the checksum of a string is the exclusive or
of one table entry for each byte.  Longer strings are cut into blocks from their
end, and pairs of blocks are folded until one is left.
"""

from __future__ import annotations

import functools
import zlib

import numpy as np

BLOCK = 64


def _after_zeros(states: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Each state moved on by the number of zero bytes that ``tables`` stand for."""
    parts = [tables[i, (states >> np.uint32(8 * i)) & np.uint32(255)] for i in range(4)]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]


@functools.lru_cache(maxsize=1)
def _shares() -> np.ndarray:
    """The share of each byte value (second axis) at each distance from the end (first)."""
    empty = [zlib.crc32(bytes(n + 1)) for n in range(BLOCK)]
    return np.array([[zlib.crc32(bytes([b]) + bytes(n)) ^ empty[n] for b in range(256)]
                     for n in range(BLOCK)], np.uint32)


@functools.lru_cache(maxsize=64)
def _zeros(doublings: int) -> np.ndarray:
    """Tables that move a state on by ``BLOCK`` * 2^doublings zero bytes, one for each of its bytes."""
    if doublings:
        half = _zeros(doublings - 1)
        return _after_zeros(_after_zeros(
            np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None]), half), half)
    # A state stands for the four bytes that it is combined with.
    shares = _shares()
    return np.stack([shares[BLOCK - 1 - i] for i in range(4)])


@functools.lru_cache(maxsize=4096)
def _of_zeros(length: int) -> int:
    return zlib.crc32(bytes(length))


def span_crcs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of ``data``; spans may overlap but not be empty."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    blocks = -(-lengths // BLOCK)
    short = blocks == 1
    out = np.zeros(len(starts), np.uint32)
    if short.any():
        out[short] = _plain(data, starts[short], lengths[short])
    for count in np.unique(blocks[~short]):
        # All spans of this many blocks; the first block of each may be incomplete.
        rows = np.flatnonzero(blocks == count)
        ends = (starts + lengths)[rows, None] - BLOCK * np.arange(count - 1, -1, -1)
        begins = np.maximum(ends - BLOCK, starts[rows, None])
        parts = _plain(data, begins.ravel(), (ends - begins).ravel()).reshape(ends.shape)
        doublings = 0
        while parts.shape[1] > 1:
            if parts.shape[1] % 2:
                parts = np.pad(parts, ((0, 0), (1, 0)))
            parts = _after_zeros(parts[:, ::2], _zeros(doublings)) ^ parts[:, 1::2]
            doublings += 1
        out[rows] = parts[:, 0]
    sizes, which = np.unique(lengths, return_inverse=True)
    return out ^ np.array([_of_zeros(int(n)) for n in sizes], np.uint32)[which]


def _plain(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Exclusive or of the shares of each span's bytes, of which there are at most ``BLOCK``."""
    begins = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(begins, lengths)
    at = place + np.repeat(starts, lengths)
    distance = np.repeat(lengths, lengths) - 1 - place
    return np.bitwise_xor.reduceat(_shares()[distance, data[at]], begins)
