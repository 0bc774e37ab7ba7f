"""Benchmark passages inside documents.

A document leaks a benchmark item if some stretch of it, as long as the item in
words, has the item's five-word shingles with a weighted similarity of 0.75 or
more; a shingle weighs as often as it occurs.

Only stretches that hold a shingle of the benchmark can be similar, so one pass
over a document's shingles finds where to look.  There, SimHash fingerprints of
all item-sized windows come from running sums.  A fingerprint's 64 bits fall
into eight blocks, and two fingerprints within 23 bits of each other differ by
at most two bits in some block.  So lists of items by block value propose every
item within that radius, and the exact similarity decides.

Items are hashed where they lie.  Then the benchmark is searched for block by
block: only one block's index is in memory, and its matches are stored before the
next one is built.

Null and empty documents leak nothing.  Items of under five words, null ones
included, are too short to tell copying from chance and match nothing.  Repeated
documents are each reported, and so are repeated items.  An empty table on either
side gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climalake.llm.batches import map_texts, slices
from climalake.llm.shingles import SHINGLE_WORDS, shingle_hashes, word_hashes
from climalake.workspace import new_folder

RADIUS = 23
BLOCKS = 8
REGION = 4096
BLOCK_BYTES = 256 << 20
_ITEM_BYTES, _SHINGLE_BYTES = 80_000, 400  # what an index holds for each
_SCREEN = np.uint64((1 << 22) - 1)
_ITEMS = "piece long, size long, item_id long, print long, shingles binary"
_LEAKS = "doc_id long, item_id long, similarity double, first_word long, n_words long"
_NEAR = [m for m in range(256) if m.bit_count() <= RADIUS // BLOCKS]


def simhashes(shingles: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of every run of ``size`` shingles: the majority of each hash bit."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, 0, dtype=np.int32)])
    return np.packbits(2 * (sums[size:] - sums[:-size]) > size, axis=1).view(np.uint64).ravel()


def weighted_similarity(one: np.ndarray, other: np.ndarray) -> float:
    """Shared over joint weight of two lists of shingles."""
    values, which = np.unique(np.concatenate([one, other]), return_inverse=True)
    a = np.bincount(which[:len(one)], minlength=len(values))
    b = np.bincount(which[len(one):], minlength=len(values))
    return float(np.minimum(a, b).sum() / np.maximum(a, b).sum())


class PassageIndex:
    """Benchmark items by shingle, and by blocks of their fingerprints."""

    def __init__(self, ids: list[int], items: list[np.ndarray], prints: list[int]):
        self.ids, self.items, self.prints = ids, items, prints
        self.screen = np.zeros(int(_SCREEN) + 1, bool)
        self.sizes = defaultdict(set)
        self.blocks = defaultdict(list)
        for at, item in enumerate(self.items):
            self.screen[item & _SCREEN] = True
            for shingle in item.tolist():
                self.sizes[shingle].add(len(item))
            for block, value in enumerate(prints[at].to_bytes(8, "little")):
                for mask in _NEAR:
                    self.blocks[len(item), block, value ^ mask].append(at)

    def within_radius(self, fingerprint: int, size: int) -> list[int]:
        """Places of the items of ``size`` shingles within the radius."""
        near = set()
        for block, value in enumerate(fingerprint.to_bytes(8, "little")):
            near.update(self.blocks.get((size, block, value), ()))
        return [at for at in near if (self.prints[at] ^ fingerprint).bit_count() <= RADIUS]

    def leaks(self, shingles: np.ndarray) -> dict[int, tuple[float, int]]:
        """Best similarity and its first word for each item that the shingles leak."""
        found: dict[int, tuple[float, int]] = {}
        around = defaultdict(list)
        for at in np.flatnonzero(self.screen[shingles & _SCREEN]).tolist():
            for size in self.sizes.get(int(shingles[at]), ()):
                around[size].append(at)
        for size, hits in around.items():
            hits = np.array(hits)
            starts = np.maximum(hits - size + 1, 0)
            new = np.flatnonzero(np.diff(hits, prepend=-2 * size - 1) > size)
            for a, b in zip(new, [*new[1:], len(hits)]):
                for first in range(int(starts[a]), int(hits[b - 1]) + 1, REGION):
                    last = min(int(hits[b - 1]) + 1, first + REGION) + size - 1
                    part = shingles[first:last]
                    if len(part) < size:
                        part, first = shingles[-size:], max(0, len(shingles) - size)
                    self._compare(part, first, size, found)
        return found

    def _compare(self, part: np.ndarray, first: int, size: int, found: dict) -> None:
        if len(part) < size:  # the whole document is shorter than the item
            windows = [(0, int(simhashes(part, len(part))[0]))]
        else:
            windows = enumerate(simhashes(part, size).tolist())
        for start, fingerprint in windows:
            for at in self.within_radius(fingerprint, size):
                alike = weighted_similarity(part[start:start + size], self.items[at])
                if alike > found.get(at, (0.0, 0))[0]:
                    found[at] = alike, first + start


def _hashed_items(benchmark: DataFrame, limit: int) -> DataFrame:
    """Shingles and fingerprint of every item, in numbered pieces of about ``limit`` bytes of index."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, held = TaskContext.get().partitionId() << 32, 0
        for part in (part for batch in batches for part in slices(batch, "text")):
            words, begins = word_hashes(part["text"])
            rows = []
            for item, a, b in zip(part["item_id"].to_pylist(), begins[:-1], begins[1:]):
                if b - a < SHINGLE_WORDS:
                    continue
                shingles = shingle_hashes(words[a:b])
                size = _ITEM_BYTES + _SHINGLE_BYTES * len(shingles)
                if held and held + size > limit:
                    piece, held = piece + 1, 0
                held += size
                rows.append((piece, size, item, int(simhashes(shingles, len(shingles)).view(np.int64)[0]),
                             shingles.tobytes()))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 4 + [pa.binary()])],
                names=[c.split()[0] for c in _ITEMS.split(", ")])
    return benchmark.where("text is not null").selectExpr(
        "cast(item_id as long) item_id", "text").mapInArrow(run, _ITEMS)


def _item_blocks(benchmark: DataFrame) -> Iterator[PassageIndex]:
    """Indexes of at most ``BLOCK_BYTES`` each, or of one item that is larger."""
    spark = benchmark.sparkSession
    folder = new_folder(spark, "benchmark-items")
    _hashed_items(benchmark, BLOCK_BYTES // 4).write.parquet(folder)
    items = spark.read.schema(_ITEMS).parquet(folder)
    blocks, held = [], BLOCK_BYTES
    for piece, size in items.groupBy("piece").agg(F.sum("size")).orderBy("piece").toLocalIterator():
        if held + size > BLOCK_BYTES:
            blocks, held = [*blocks, []], 0
        blocks[-1].append(piece)
        held += size
    for pieces in blocks:
        rows = items.where(F.col("piece").isin(pieces)).collect()
        yield PassageIndex([r.item_id for r in rows], [np.frombuffer(r.shingles, np.uint64) for r in rows],
                           [r.print & (1 << 64) - 1 for r in rows])


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Columns doc_id, item_id, similarity, first_word and n_words for every leaked item.

    Each block of the benchmark takes one scan of ``docs``.
    """
    spark = docs.sparkSession
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    folder = new_folder(spark, "benchmark-leaks")
    spark.createDataFrame([], _LEAKS).write.parquet(folder)
    for index in _item_blocks(benchmark):
        shared = spark.sparkContext.broadcast(index)

        def search(batch: pa.RecordBatch, shared=shared) -> pa.RecordBatch:
            index = shared.value
            words, begins = word_hashes(batch["text"])
            every = shingle_hashes(words)
            rows = []
            hits = np.flatnonzero(index.screen[every & _SCREEN]) if len(words) >= SHINGLE_WORDS else []
            touched = np.unique(np.searchsorted(begins, hits, side="right") - 1)
            for at in touched.tolist():
                a, b = begins[at], begins[at + 1]
                if b - a < SHINGLE_WORDS:
                    continue
                for item, (alike, first) in index.leaks(every[a:b - SHINGLE_WORDS + 1]).items():
                    if alike >= threshold:
                        rows.append((batch["doc_id"][at].as_py(), index.ids[item], alike, first,
                                     len(index.items[item]) + SHINGLE_WORDS - 1))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                names=[c.split()[0] for c in _LEAKS.split(", ")])
        map_texts(texts, search, _LEAKS).write.mode("append").parquet(folder)
        shared.destroy()
    return spark.read.schema(_LEAKS).parquet(folder)
