"""Numeric vectors as whole numbers, and as matrices inside tasks.

Scores are inner products of whole numbers held as doubles, which are exact below
2^53.  A shorter vector counts as one that is filled up with zeros.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNITS = 256
_LARGEST = 1.7976931348623157e308


def in_units(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """Replace ``vector`` by ``units``: each component x as floor(256 * x).

    Rows whose vector is null or holds a null or non-finite component are left out.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) <= _LARGEST, F.lit(False)) & ~F.isnan(x))
    scaled: Column = F.transform(vector, lambda x: F.floor(x.cast("double") * UNITS).cast("double"))
    return (rows.where(F.col(vector).isNotNull() & finite)
            .withColumn("units", scaled).drop(vector))


def matrix(column: pa.Array | pa.ChunkedArray, fill: float = 0.0) -> np.ndarray:
    """A list column without nulls as the rows of a matrix, shorter lists filled up."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    ends = column.offsets.to_numpy()
    values = column.values.to_numpy(zero_copy_only=False)
    sizes = np.diff(ends)
    width = int(sizes.max(initial=0))
    if len(sizes) and sizes.min() == width:
        return values[ends[0]:ends[-1]].reshape(len(sizes), width)
    out = np.full((len(sizes), width), fill)
    out[np.arange(width) < sizes[:, None]] = values[ends[0]:ends[-1]]
    return out


def products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Inner products of all rows of one matrix with all rows of another."""
    width = min(one.shape[1], other.shape[1])
    return one[:, :width] @ other[:, :width].T


def norms(rows: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", rows, rows))


def distances(rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Distance of each row to one point."""
    square = (rows ** 2).sum(1) + (centre ** 2).sum() - 2 * products(rows, centre[None])[:, 0]
    return np.sqrt(np.maximum(square, 0))


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The place of the nearest centre for each row; of equal ones the first."""
    return ((centres ** 2).sum(1) - 2 * products(rows, centres)).argmin(1)


def without_spare_copies(ids: np.ndarray, rows: np.ndarray, most: int) -> np.ndarray:
    """Places of the rows that can be among the ``most`` best of any query, ties by smaller id.

    Of equal vectors those are the ``most`` smallest different ids.
    """
    same = np.unique(rows, axis=0, return_inverse=True)[1].ravel()
    order = np.lexsort((ids, same))
    by_id, by_row = ids[order], same[order]
    new = np.ones(len(ids), bool)
    new[1:] = (by_id[1:] != by_id[:-1]) | (by_row[1:] != by_row[:-1])
    order, by_row = order[new], by_row[new]
    return order[np.arange(len(order)) - np.searchsorted(by_row, by_row) < most]
