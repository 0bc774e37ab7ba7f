"""Exact search for the highest inner products in a stored metric tree (M-tree).

The tree has three levels.  Its root holds up to ``CELLS`` routing vectors, drawn
from the rows; every row belongs to the cell of the nearest one.  A cell is cut
into pieces of about ``PIECE`` rows, so that a crowd of similar vectors is spread
over tasks, and a piece into pages of up to ``PAGE`` rows around a routing vector
of their own.  A page stores its covering radius and the distance from its router
to that of the cell; a row stores its distance to the page's router.

No row x of a page with router r can score more than q.r + |q| * |x - r|.  So a
query first searches the cell nearest to it and then those cells that can still
hold a better row.  In a piece it takes the most promising page first and stops
when no page can improve its result; the stored distances rule out pages and rows
before anything is computed for them.  The result is that of a full comparison.

Repeated rows count once.  A vec_id that names several vectors is searched for
with the least of them, and each of them is a candidate.  An empty table, or one
without usable vectors, gives an empty result; so does a query without candidates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climalake.llm.vectors import (distances, matrix, nearest, norms, products,
                                   without_spare_copies)

CELLS = 32
PIECE = 1 << 16
PAGE = 256
QUERIES = 1 << 16

_PAGE = ("cell int, piece int, router array<double>, radius double, to_root double, "
         "ids array<long>, units array<double>, to_router array<double>")
_FOUND = "query_id long, vec_id long, score long"


@dataclass(frozen=True)
class MetricTree:
    """A stored tree: its folder, and router, covering radius and pieces of each cell."""
    path: str
    routers: np.ndarray
    radii: np.ndarray
    pieces: np.ndarray
    most: int


def _routers(rows: DataFrame) -> np.ndarray:
    """Up to ``CELLS`` different vectors, drawn by hash of the id."""
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id", "units").limit(8 * CELLS).collect()
    kept = list(dict.fromkeys(tuple(r.units) for r in drawn))[:CELLS]
    return matrix(pa.array(kept, pa.list_(pa.float64())))


def _pages(ids: np.ndarray, rows: np.ndarray, most: int) -> list[tuple]:
    """Cut a piece into pages: router, ids, vectors and distances, nearest rows first.

    Of equal vectors only the ``most`` + 1 smallest ids can be in a result.
    """
    kept = without_spare_copies(ids, rows, most + 1)
    ids, rows = ids[kept], rows[kept]
    centres = rows[::max(1, PAGE // 2)]
    owner = nearest(rows, centres)
    out = []
    for at in np.unique(owner):
        inside = np.flatnonzero(owner == at)
        far = distances(rows[inside], centres[at])
        order = np.argsort(far, kind="stable")
        for begin in range(0, len(inside), PAGE):
            part = order[begin:begin + PAGE]
            out.append((centres[at], ids[inside[part]], rows[inside[part]], far[part]))
    return out


def build(vectors: DataFrame, path: str, most: int = 10) -> MetricTree:
    """Store a tree over ``vectors`` (vec_id, units) that finds up to ``most`` rows a query."""
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), "units")
    routers = _routers(rows)
    if not len(routers):
        return MetricTree(path, routers, np.zeros(0), np.zeros(0, np.int64), most)

    def place(batches):
        for batch in batches:
            units = matrix(batch["units"])
            cell = nearest(units, routers)
            far = np.zeros(len(cell))
            for one in np.unique(cell):
                far[cell == one] = distances(units[cell == one], routers[one])
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["units"], pa.array(cell, pa.int32()), pa.array(far)],
                names=["vec_id", "units", "cell", "far"])

    rows.mapInArrow(place, "vec_id long, units array<double>, cell int, far double") \
        .write.parquet(path + "/rows")
    placed = spark.read.parquet(path + "/rows")
    radii, pieces = np.zeros(len(routers)), np.zeros(len(routers), np.int64)
    for r in placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("far").alias("far")).collect():
        radii[r.cell], pieces[r.cell] = r.far, math.ceil(r.n / PIECE)

    def make_pages(table: pa.Table) -> pa.Table:
        cell, piece = table["cell"][0].as_py(), table["piece"][0].as_py()
        pages = _pages(table["vec_id"].to_numpy(), matrix(table["units"]), most)
        columns = zip(*((cell, piece, c, far[-1], distances(c[None], routers[cell])[0],
                         ids, units.ravel(), far) for c, ids, units, far in pages))
        types = [pa.int32(), pa.int32(), pa.list_(pa.float64()), pa.float64(), pa.float64(),
                 pa.list_(pa.int64()), pa.list_(pa.float64()), pa.list_(pa.float64())]
        return pa.Table.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)],
                                    names=[p.split()[0] for p in _PAGE.split(", ")])

    # Rows that repeat an id and a vector meet in one piece, which keeps one of them.
    count = F.element_at(F.lit([int(max(1, n)) for n in pieces]), F.col("cell") + 1)
    (placed.withColumn("piece", F.pmod(F.xxhash64("vec_id"), count).cast("int"))
     .select("cell", "piece", "vec_id", "units")
     .groupBy("cell", "piece").applyInArrow(make_pages, _PAGE).write.parquet(path + "/pages"))
    return MetricTree(path, routers, radii, pieces, most)


class _Best:
    """The best ``size`` rows of each query, and the score that a new one must reach."""

    def __init__(self, floor: np.ndarray, size: int):
        self.floor, self.size = floor.copy(), size
        self.query = np.zeros(0, np.int64)
        self.score, self.ids = np.zeros(0), np.zeros(0, np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        query = np.concatenate([self.query, query])
        score, ids = np.concatenate([self.score, score]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.size - 1
        self.floor[query[last]] = np.maximum(self.floor[query[last]], score[last])
        kept = rank < self.size
        self.query, self.score, self.ids = query[kept], score[kept], ids[kept]


def _best_first(pages: list[dict], routers: np.ndarray, root: np.ndarray, queries: np.ndarray,
                floor: np.ndarray, size: int) -> _Best:
    """Search the pages of one piece for all queries, each taking its best page next."""
    best, length = _Best(floor, size), norms(queries)
    slack = 1e-6 * (1 + length)
    reach = np.array([p["radius"] for p in pages])
    at_root = products(queries, root[None])[:, 0]
    # What the stored distance to the root already rules out for every query isn't computed.
    open_ = np.flatnonzero((at_root[:, None] + length[:, None] * (
        reach + [p["to_root"] for p in pages]) + slack[:, None] >= floor[:, None]).any(0))
    at_router = np.full((len(queries), len(pages)), -np.inf)
    at_router[:, open_] = products(queries, routers[open_])
    limit = at_router + length[:, None] * reach + slack[:, None]
    order = np.argsort(-limit, axis=1, kind="stable")
    live = np.arange(len(queries))
    for step in range(len(open_)):
        page = order[live, step]
        going = limit[live, page] >= best.floor[live]
        live, page = live[going], page[going]
        if not len(live):
            break
        found = []
        for at in np.unique(page):
            group = live[page == at]
            one = pages[at]
            # Rows lie in order of distance to the router: those too near it can't score enough.
            short = (best.floor[group] - at_router[group, at] - slack[group]) / np.maximum(
                length[group], 1e-300)
            begin = int(np.searchsorted(one["to_router"], short.min()))
            scores = products(queries[group], one["units"][begin:])
            least = best.floor[group]
            if scores.shape[1] > size:
                least = np.maximum(least, np.partition(scores, -size, axis=1)[:, -size])
            who, which = np.nonzero(scores >= least[:, None])
            found.append((group[who], scores[who, which], one["ids"][begin + which]))
        best.add(*map(np.concatenate, zip(*found)))
    return best


def _visit(tree: MetricTree, queries: DataFrame, blocks: int, size: int) -> DataFrame:
    """Search each query (query_id, units, floor, cell, piece) in its piece."""
    spark = queries.sparkSession

    def search(key, stored: pa.Table, asked: pa.Table) -> pa.Table:
        if not stored.num_rows or not asked.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.int64())})
        plain = {c: stored[c].to_numpy() for c in ("radius", "to_root", "ids", "units", "to_router")}
        pages = [dict(zip(plain, values)) for values in zip(*plain.values())]
        for page in pages:
            page["units"] = page["units"].reshape(len(page["ids"]), -1)
        best = _best_first(pages, matrix(stored["router"]), tree.routers[key[0].as_py()],
                           matrix(asked["units"]), asked["floor"].to_numpy(), size)
        ids = asked["query_id"].to_numpy()
        return pa.table({"query_id": ids[best.query], "vec_id": best.ids,
                         "score": best.score.astype(np.int64)})

    keys = ["cell", "piece", "block"]
    pages = spark.read.parquet(tree.path + "/pages").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    return pages.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, _FOUND)


def search(tree: MetricTree, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query (vec_id, units) among all other rows.

    Columns query_id, rank (from 1), vec_id and score.  Ties go to the smaller
    vec_id.  All rows are returned if there are fewer than ``k``.
    """
    if k > tree.most:
        raise ValueError("the tree was built for up to {0} rows a query".format(tree.most))
    spark: SparkSession = queries.sparkSession
    if not len(tree.routers):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    size = k + 1  # a query also finds itself
    asked = queries.groupBy(F.col("vec_id").cast("long").alias("query_id")).agg(
        F.min("units").alias("units"))

    def first_piece(batches):
        held = np.flatnonzero(tree.pieces)
        for batch in batches:
            cell = held[nearest(matrix(batch["units"]), tree.routers[held])]
            piece = batch["query_id"].to_numpy() % tree.pieces[cell]
            yield pa.RecordBatch.from_arrays(
                [batch["query_id"], batch["units"], pa.array(np.full(len(cell), -np.inf)),
                 pa.array(cell, pa.int32()), pa.array(piece, pa.int32())],
                names=["query_id", "units", "floor", "cell", "piece"])

    def other_pieces(batches):
        for batch in batches:
            units, floor = matrix(batch["units"]), batch["floor"].to_numpy()
            length = norms(units)[:, None]
            limit = products(units, tree.routers) + length * tree.radii + 1e-6 * (1 + length)
            for cell, piece in ((c, p) for c, n in enumerate(tree.pieces) for p in range(n)):
                seen = (batch["cell"].to_numpy() == cell) & (batch["piece"].to_numpy() == piece)
                rows = np.flatnonzero((limit[:, cell] >= floor) & ~seen)
                part = batch.select(["query_id", "units", "floor"]).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(np.full(len(rows), cell), pa.int32()),
                     pa.array(np.full(len(rows), piece), pa.int32())],
                    names=["query_id", "units", "floor", "cell", "piece"])

    layout = "query_id long, units array<double>, floor double, cell int, piece int"
    start = asked.mapInArrow(first_piece, layout).checkpoint()
    blocks = math.ceil(start.count() / QUERIES) or 1
    near = _visit(tree, start, blocks, size).checkpoint()
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    floors = (near.withColumn("n", F.row_number().over(by_score)).where(F.col("n") == size)
              .select("query_id", F.col("score").cast("double").alias("reached")))
    rest = (start.join(floors, "query_id", "left")
            .withColumn("floor", F.coalesce("reached", "floor")).drop("reached")
            .mapInArrow(other_pieces, layout))
    found = near.unionByName(_visit(tree, rest, blocks, size)).where("query_id != vec_id")
    return (found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
