"""Searches over vectors against a comparison of all rows."""

import math

import numpy as np
import pyarrow as pa
import pytest

from climalake.llm import hard_negatives, metric_tree, queries
from climalake.llm.vectors import in_units, matrix

SCHEMA = "vec_id long, label int, embedding array<float>, units string, cell int"


def made_up_rows(count=900, width=20):
    """Clusters, equal vectors, rows without use, and vectors of other lengths."""
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, width)) / math.sqrt(width)
    rows = []
    for i in range(count):
        vector = (centres[i % 6] + draw.normal(size=width) * 0.05 * (i % 4)).astype(np.float32).tolist()
        rows.append([i, i % 5 if i % 11 else None, vector, "x", 1])
    for i in range(0, count, 3):
        rows[i][2] = rows[0][2]  # a third of all rows is one vector
    for i, odd in [(50, None), (51, [None] * width), (52, [math.nan] * width), (53, [math.inf] * width),
                   (54, []), (55, [1.0, -2.0]), (56, [0.0] * width)]:
        rows[i][2] = odd
    return rows + [rows[60], rows[61], [10 ** 12, 3, [0.5] * (width + 4), "y", 2]]


@pytest.fixture(scope="module")
def vectors(spark):
    return in_units(spark.createDataFrame(made_up_rows(), SCHEMA).drop("units").repartition(5))


def plain(vectors):
    """Distinct rows as ids, labels (-1 for null) and a matrix."""
    rows = sorted({(r.vec_id, -1 if r.label is None else r.label, tuple(r.units))
                   for r in vectors.collect()})
    units = matrix(pa.array([r[2] for r in rows], pa.list_(pa.float64())))
    return np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), units


def ranked(ids, scores):
    return np.lexsort((ids, -scores))


def test_unusable_vectors_are_left_out_and_components_floored(spark, vectors):
    assert not {50, 51, 52, 53} & {r.vec_id for r in vectors.collect()}
    assert vectors.where("vec_id = 55").first().units == [256.0, -512.0]
    row = spark.createDataFrame([(1, [0.999, -0.001])], "vec_id long, embedding array<double>")
    assert in_units(row).first().units == [255.0, -1.0]


@pytest.mark.parametrize("sizes", [(32, 1 << 16, 256), (5, 40, 8)])
def test_tree_search_equals_full_comparison(vectors, scratch, monkeypatch, sizes):
    for name, value in zip(("CELLS", "PIECE", "PAGE"), sizes):
        monkeypatch.setattr(metric_tree, name, value)
    tree = metric_tree.build(vectors, scratch + "/tree", most=4)
    found = metric_tree.search(tree, vectors.where("vec_id % 7 < 3"), 4)
    ids, _, units = plain(vectors)
    expected = []
    for at in np.flatnonzero(ids % 7 < 3):
        scores = units @ units[at]
        order = [j for j in ranked(ids, scores) if ids[j] != ids[at]][:4]
        expected += [(ids[at], rank, ids[j], scores[j]) for rank, j in enumerate(order, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    with pytest.raises(ValueError):
        metric_tree.search(tree, vectors, 5)


def test_tree_of_no_rows_or_of_one(vectors, scratch):
    for number, rows in enumerate((vectors.where("vec_id < 0"), vectors.where("vec_id = 8"))):
        tree = metric_tree.build(rows, "{0}/{1}".format(scratch, number))
        assert metric_tree.search(tree, rows, 3).collect() == []


def expected_negatives(vectors, step, positives, negatives, low, high):
    ids, labels, units = plain(vectors.where("label is not null"))
    for at in np.flatnonzero(ids % step == 0):
        scores = (units @ units[at]).astype(int)
        order = [j for j in ranked(ids, scores) if ids[j] != ids[at]]
        for p in [j for j in order if labels[j] == labels[at]][:positives]:
            fit = [j for j in order if labels[j] != labels[at]
                   and low * scores[p] <= 100 * scores[j] <= high * scores[p]][:negatives]
            yield from ((ids[at], ids[p], rank, ids[j], scores[p], scores[j])
                        for rank, j in enumerate(fit, 1))


@pytest.mark.parametrize("least_slices, low, high", [(1, 30, 90), (7, -50, 100)])
def test_hard_negatives_equal_full_comparison(vectors, scratch, monkeypatch, least_slices, low, high):
    monkeypatch.setattr(hard_negatives, "LEAST_SLICES", least_slices)
    monkeypatch.setattr(hard_negatives, "_JUDGED", 16)
    found = hard_negatives.mine(vectors, "vec_id % 10 = 0", scratch + "/rows", 3, 6, low, high)
    assert sorted(map(tuple, found.collect())) == sorted(
        expected_negatives(vectors, 10, 3, 6, low, high))


def test_no_anchors_no_negatives(vectors, scratch):
    assert hard_negatives.mine(vectors, "vec_id < 0", scratch + "/a").collect() == []
    assert hard_negatives.mine(vectors.where("vec_id < 0"), "true", scratch + "/b").collect() == []


def test_index_lists_only_what_the_threshold_needs():
    rows = np.zeros((2, 3 * hard_negatives.GROUP))
    rows[0, 0], rows[1, -1] = 10, 10
    index = hard_negatives.DimensionIndex(rows, hard_negatives.remaining_norms(rows), 5.0)
    assert [count for _, count in index.postings] == [2, 1, 1]


def test_nearest_embeddings_of_the_stored_table(spark, data_root):
    found = queries.nearest_embeddings(spark, data_root + "/sf0.001").toPandas()
    sizes = found.groupby("query_id")["rank"].agg(["min", "max", "size"])
    assert (sizes == [1, 5, 5]).all().all() and (found.query_id % 50 == 0).all()
