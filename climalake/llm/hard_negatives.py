"""Hard negatives for contrastive training, by threshold joins over an inverted index.

For an anchor, its positives are the most similar rows of the same label.  A hard
negative has another label and a similarity in a window below that of a positive:
close enough to teach something, not so close that its label is doubtful.

Rows are dealt to slices, and every slice is searched for all anchors.  A slice is
indexed by groups of dimensions.  For scores of at least a threshold, a row's last
dimensions need no entry as long as their norm is too small to reach it alone.
Partial scores are added up over the index, a pair is dropped when the norms of
what remains can't lift it over the threshold, and the others are completed.  Each
anchor starts with a threshold judged from a few rows, which is lowered until its
windows are full or it reaches their lower end.  The result is that of a full
comparison.

Rows with a null label take no part.  Of rows that repeat a vec_id, the least by
label and vector counts.  An empty table, or one without anchors, gives an empty
result; so does an anchor without positives.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climalake.llm.vectors import matrix, norms, products, without_spare_copies

SLICE = 1 << 15
LEAST_SLICES = 16
ANCHORS = 1 << 15
GROUP = 8
_TOGETHER = 256
_JUDGED = 512

_FOUND = "anchor_id long, window long, vec_id long, score long"


def remaining_norms(rows: np.ndarray) -> np.ndarray:
    """Norm of each row's components from every group of dimensions on, and 0 after the last."""
    starts = np.arange(0, rows.shape[1], GROUP)
    squares = np.add.reduceat(rows ** 2, starts, axis=1) if len(starts) else rows
    return np.sqrt(np.pad(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], ((0, 0), (0, 1))))


class DimensionIndex:
    """Postings of one slice's rows by group of dimensions, without what a bound covers.

    For scores over ``share`` times the query's norm, a row is listed only in the
    groups before the one where the norm of its remaining components falls below
    that share.  Rows with longer lists come first, so each posting list is a run.
    """

    def __init__(self, rows: np.ndarray, left: np.ndarray, share: float):
        listed = (left[:, :-1] >= share).sum(1)
        self.order = np.argsort(-listed, kind="stable")
        self.rows, self.listed = rows[self.order], listed[self.order]
        #: Norm of the components that have no entry.
        self.unlisted = left[self.order, self.listed]
        self.postings = [(GROUP * n, int(np.count_nonzero(listed > n)))
                         for n in range(left.shape[1] - 1)]

    def pairs(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, ...]:
        """Query, row and score of all pairs that score at least ``least`` of the query."""
        width = min(queries.shape[1], self.rows.shape[1])
        queries, rows = queries[:, :width], self.rows[:, :width]
        partial = np.zeros((len(queries), len(rows)))
        for start, count in self.postings:
            if count and start < width:
                span = slice(start, start + GROUP)
                partial[:, :count] += queries[:, span] @ rows[:count, span].T
        remains = np.stack([norms(queries[:, GROUP * n:]) for n in range(len(self.postings) + 1)], 1)
        # Rows of one list length lie together.  Half a unit covers rounding, as scores are whole.
        query, row = [], []
        for n in np.unique(self.listed):
            begin, end = np.searchsorted(-self.listed, [-n, 1 - n])
            able = partial[:, begin:end] + remains[:, n:n + 1] * self.unlisted[begin:end]
            at = np.nonzero(able >= least[:, None] - 0.5)
            query.append(at[0])
            row.append(at[1] + begin)
        query, row = np.concatenate(query), np.concatenate(row)
        score = partial[query, row]
        for n in np.unique(self.listed[row]):
            some = np.flatnonzero(self.listed[row] == n)
            score[some] += np.einsum("ij,ij->i", queries[query[some], GROUP * n:],
                                     rows[row[some], GROUP * n:])
        enough = score >= least[query]
        return query[enough], self.order[row[enough]], score[enough]


def _fill(rows: np.ndarray, left: np.ndarray, ids: np.ndarray, labels: np.ndarray | None,
          queries: np.ndarray, own: np.ndarray, avoid: np.ndarray, low: np.ndarray,
          high: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """The best ``size`` rows in each window (query, place) with scores from ``low`` to ``high``.

    Rows with the query's ``own`` id, or the label that it has to ``avoid``, don't count.
    """
    lengths, longest = norms(queries), left[:, 0].max()
    low = np.where(low <= high, low, np.inf)
    lowest, top = low.min(1), np.where(low <= high, high, np.inf).min(1)
    # A first threshold: what a few times the wanted number of rows would reach, judged from some.
    some = products(queries, rows[:_JUDGED])
    some[(some > top[:, None]) | (own[:, None] == ids[:_JUDGED])] = -np.inf
    rank = min(some.shape[1], 1 + 4 * size * _JUDGED // len(rows))
    least = np.maximum(-np.partition(-some, rank - 1, axis=1)[:, rank - 1], lowest)
    bottom = np.maximum(lowest, -lengths * longest - 1)
    least = np.maximum(least, bottom)
    step = lengths * longest / 16 + 1
    live, out = np.flatnonzero((low <= high).any(1)), []
    while len(live):
        share = (least[live] / np.maximum(lengths[live], 1e-300)).min()
        index = DimensionIndex(rows, left, share)
        query, row, score = index.pairs(queries[live], least[live])
        query = live[query]
        valid = own[query] != ids[row]
        if labels is not None:
            valid &= labels[row] != avoid[query]
        query, row, score = query[valid], row[valid], score[valid]
        order = np.lexsort((ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        full, taken = np.ones(len(queries), bool), []
        for window in range(low.shape[1]):
            inside = (score >= low[query, window]) & (score <= high[query, window])
            mine = query[inside]
            rank = np.arange(len(mine)) - np.searchsorted(mine, mine)
            best = np.flatnonzero(inside)[rank < size]
            taken.append((query[best], np.full(len(best), window), row[best], score[best]))
            full &= ((np.bincount(mine, minlength=len(queries)) >= size)
                     | (least <= np.maximum(low[:, window], bottom)) | (low[:, window] > high[:, window]))
        for part in taken:
            out.append([c[full[part[0]]] for c in part])
        live = live[~full[live]]
        least = np.maximum(least - step, bottom)
        step = step * 2
    return tuple(map(np.concatenate, zip(*out))) if out else (np.zeros(0, np.int64),) * 4


def _join(rows: DataFrame, anchors: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Fill the windows of all anchors from each slice of the rows.

    ``anchors`` has anchor_id, label, units and the lists low and high; with label
    among the keys rows must share it, otherwise they must not.
    """
    other_label = "label" not in keys

    def fill(key, held: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if held.num_rows and asked.num_rows:
            units, ids = matrix(held["units"]), held["vec_id"].to_numpy()
            labels = held["label"].to_numpy()
            kept = without_spare_copies(ids, np.column_stack([units, labels]), size + 1)
            units, ids, labels = units[kept], ids[kept], labels[kept]
            mixed = np.random.default_rng(0).permutation(len(ids))
            units, ids, labels = units[mixed], ids[mixed], labels[mixed]
            left = remaining_norms(units)
            for begin in range(0, asked.num_rows, _TOGETHER):
                part = asked.slice(begin, _TOGETHER)
                own = part["anchor_id"].to_numpy()
                query, window, row, score = _fill(
                    units, left, ids, labels if other_label else None, matrix(part["units"]), own,
                    part["label"].to_numpy(), matrix(part["low"], math.inf),
                    matrix(part["high"], -math.inf), size)
                found.append((own[query], window, ids[row], score.astype(np.int64)))
        columns = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(("anchor_id", "window", "vec_id", "score"), columns)))

    return (rows.groupBy(*keys).cogroup(anchors.groupBy(*keys)).applyInArrow(fill, _FOUND))


def mine(vectors: DataFrame, is_anchor: str, folder: str, positives: int = 5, negatives: int = 10,
         low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """Hard negatives of each anchor and positive.

    ``vectors`` has vec_id, label and units; ``is_anchor`` is a condition on them.
    A negative scores from ``low_percent`` to ``high_percent`` of the positive.  Higher
    scores come first, ties by smaller vec_id; all are returned if there are fewer
    than wanted.  ``folder`` takes the rows as they are searched.  Columns:
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    spark = vectors.sparkSession
    (vectors.where("label is not null and vec_id is not null")
     .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
     .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "units")).alias("row"))
     .select("vec_id", "row.label", "row.units").write.parquet(folder))
    rows = spark.read.parquet(folder)
    slices = max(LEAST_SLICES, math.ceil(rows.count() / SLICE))
    anchors = spark.read.parquet(folder).where(is_anchor).select(F.col("vec_id").alias("anchor_id"), "label", "units")
    blocks = max(1, math.ceil(anchors.count() / ANCHORS))
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda c, n: F.pmod(F.xxhash64(c), F.lit(n)).cast("int")
    held = (rows.withColumn("slice", dealt("vec_id", slices))
            .withColumn("block", all_of(blocks)))
    asked = (anchors.withColumn("slice", all_of(slices))
             .withColumn("block", dealt("anchor_id", blocks)))

    open_end = lambda sign: F.array(F.lit(sign * math.inf))
    same = _join(held, asked.withColumn("low", open_end(-1)).withColumn("high", open_end(1)),
                 ["label", "slice", "block"], positives)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = (same.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
            .select("anchor_id", (F.col("place") - 1).cast("long").alias("window"),
                    F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
            .checkpoint())

    bound = lambda share, rounded: F.transform(
        "w", lambda w: rounded(w["positive_score"] * share / 100).cast("double"))
    windows = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(
        F.struct("window", "positive_score"))).alias("w")).select(
            "anchor_id", bound(low_percent, F.ceil).alias("low"), bound(high_percent, F.floor).alias("high"))
    other = _join(held, asked.join(windows, "anchor_id"), ["slice", "block"], negatives)
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return (other.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .join(near, ["anchor_id", "window"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
