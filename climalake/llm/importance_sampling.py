"""Draw documents that resemble a target collection, by importance resampling.

Runs of words are hashed into buckets.  A bucket that is more frequent in the
target than in the corpus speaks for a document, and its gain is the logarithm of
that ratio.  A document's weight is its mean gain.  Adding random noise of the
right shape (Gumbel) to the weights and taking the highest sums draws without
replacement, each document with a chance in proportion to its likelihood ratio.
The noise comes from a hash of the id, so a draw can be repeated.

Bucket numbers are CRC-32 sums, taken for all words of a batch at once.  The counts
cover all texts; their size is that of the bucket table, whatever the corpus.

A text that is null or has no word has no features and weight 0.  A row without an
id is counted but never drawn; repeated rows are each drawn on their own.  An empty
corpus gives an empty result, and an empty target lets rare words count more.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climalake.llm.batches import map_texts, slices, text_bytes
from climalake.llm.position_crc import span_crcs

BUCKETS = 10_000
UNIT = 1000
_SPAN_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# ASCII digits and letters, and every byte of other characters.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_WEIGHED = "doc_id long, n_words long, n_features long, weight long, score long"


def _words(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Lower-cased bytes of all texts, begin and length of each word, and each text's first word."""
    data, offsets = text_bytes(texts)
    inside = np.concatenate([[False], _IN_WORD[data], [False]])
    turns = inside[1:] != inside[:-1]
    begins = turns[:-1] & inside[1:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges + 1]
    starts = np.flatnonzero(begins)
    ends = turns[1:] & inside[1:-1]
    ends[edges - 1] = inside[edges]
    return _LOWER[data], starts, np.flatnonzero(ends) + 1 - starts, np.searchsorted(starts, offsets)


def features(texts: pa.Array, longest: int, buckets: int = BUCKETS) -> tuple[np.ndarray, ...]:
    """Buckets of all runs of 1 to ``longest`` words, the text of each, and words per text."""
    data, starts, lengths, first = _words(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    if longest > 1 and len(starts):
        # Runs are hashed with one space between words.
        at = np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
        starts = np.cumsum(lengths + 1) - lengths - 1
        spaced = np.full(lengths.sum() + len(lengths), 32, np.uint8)
        spaced[np.arange(lengths.sum()) + np.repeat(np.arange(len(lengths)), lengths)] = data[at]
        data = spaced
    found, owner = [], []
    for run in range(1, longest + 1):
        last = np.arange(run - 1, len(starts))
        last = last[text[last] == text[last - run + 1]]
        begin = starts[last - run + 1]
        size = starts[last] + lengths[last] - begin
        cuts = np.searchsorted(np.cumsum(size), np.arange(_SPAN_BYTES, size.sum(), _SPAN_BYTES))
        for a, b in zip([0, *cuts], [*cuts, len(last)]):
            found.append(span_crcs(data, begin[a:b], size[a:b]) % np.uint32(buckets))
        owner.append(text[last])
    return np.concatenate(found).astype(np.int64), np.concatenate(owner), np.diff(first)


def bucket_counts(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all texts of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(features(part["text"], longest, buckets)[0], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    counted = docs.where("text is not null").select("text").mapInArrow(count, "bucket long, n long")
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logarithm of each bucket's smoothed share in the target over that in the corpus, in 1/UNIT."""
    ours, theirs = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(UNIT * math.log((t + 1) * ours / ((s + 1) * theirs)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(doc_id: int, seed: int) -> int:
    """Gumbel noise in 1/UNIT from a hash of the id."""
    drawn = int.from_bytes(hashlib.sha256("{0}:{1}".format(seed, doc_id).encode()).digest()[:4], "big")
    return math.floor(-UNIT * math.log(-math.log((drawn + 0.5) / 2.0 ** 32)))


def weigh(docs: DataFrame, gains: np.ndarray, seed: int, longest: int = 1) -> DataFrame:
    """Words, features, weight and noisy score of every document."""
    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        bucket, text, words = features(batch["text"], longest, len(gains))
        counts = np.bincount(text, minlength=batch.num_rows)
        totals = np.zeros(batch.num_rows, np.int64)
        np.add.at(totals, text, gains[bucket])
        weights = totals // np.maximum(counts, 1)
        scores = [None if i is None else w + noise(i, seed)
                  for i, w in zip(batch["doc_id"].to_pylist(), weights.tolist())]
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(words), pa.array(counts), pa.array(weights),
             pa.array(scores, pa.int64())],
            names=["doc_id", "n_words", "n_features", "weight", "score"])
    return map_texts(docs.selectExpr("cast(doc_id as long) doc_id", "text"), score, _WEIGHED)


def draw(docs: DataFrame, target: DataFrame, folder: str, percent: int, seed: int,
         min_words: int = 0, longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """Rank the ``percent`` of the documents with at least ``min_words`` words that are drawn.

    Returns every document with n_words, n_features, weight, score and rank, which
    is null if it isn't drawn.  Ties go to the smaller id.  ``folder`` takes the
    weighed documents, so that texts are read twice in all.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    weigh(docs, gains, seed, longest).write.parquet(folder)
    weighed = docs.sparkSession.read.parquet(folder)
    eligible = F.col("score").isNotNull() & (F.col("n_words") >= min_words)
    # Scores are whole numbers of a narrow range, so there are few different ones.
    at_score = weighed.where(eligible).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    above = at_score.select("score", (F.sum("n").over(
        Window.orderBy(F.desc("score"))) - F.col("n")).alias("above")).checkpoint()
    wanted = percent * (at_score.agg(F.sum("n")).first()[0] or 0) // 100
    least = above.where(F.col("above") < wanted).agg(F.min("score")).first()[0]
    drawn = eligible & (F.col("score") >= F.lit(least).cast("long"))
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    top = (weighed.where(drawn).join(F.broadcast(above), "score")
           .withColumn("rank", F.when(place <= wanted, place)))
    rest = weighed.where(~F.coalesce(drawn, F.lit(False))).withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    return top.select(columns).unionByName(rest.select(columns))
