"""Administrative boundaries stored as WKB, decoded into vertex rows.

Spark has no geometry type for WKB polygons, so decoding is the one step that
runs Python on executors: an Arrow-batched ``mapInPandas`` turns each WKB value
into vertex rows with numpy.  Everything after that (edges, centroids,
point-in-polygon) is plain DataFrame work on those rows.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERTEX_SCHEMA = ("feature_id bigint, layer string, name string, part_no int, ring_no int, "
                 "point_no int, x double, y double")

_POLYGON = 3
_MULTIPOLYGON = 6


def _polygon(buf: bytes, off: int, part_no: int, out: list) -> int:
    order = "<" if buf[off] == 1 else ">"
    gtype = struct.unpack_from(order + "I", buf, off + 1)[0] % 1000
    off += 5
    if gtype != _POLYGON:
        raise ValueError("expected a WKB Polygon inside a MultiPolygon, got type %d" % gtype)
    return _rings(buf, off, order, part_no, out)


def _rings(buf: bytes, off: int, order: str, part_no: int, out: list) -> int:
    (n_rings,) = struct.unpack_from(order + "I", buf, off)
    off += 4
    for ring_no in range(1, n_rings + 1):
        (n_points,) = struct.unpack_from(order + "I", buf, off)
        off += 4
        xy = np.frombuffer(buf, dtype=np.dtype(order + "f8"), count=2 * n_points, offset=off)
        off += 16 * n_points
        xy = xy.reshape(-1, 2)
        out.append((part_no, ring_no, xy[:, 0].astype(np.float64), xy[:, 1].astype(np.float64)))
    return off


def wkb_rings(buf: bytes) -> list:
    """Parse a WKB Polygon or MultiPolygon (either byte order) into rings.

    Returns ``(part_no, ring_no, xs, ys)`` tuples with 1-based numbering; the
    first ring of every part is its shell and later rings are holes.
    """
    buf = bytes(buf)
    order = "<" if buf[0] == 1 else ">"
    gtype = struct.unpack_from(order + "I", buf, 1)[0] % 1000
    out: list = []
    if gtype == _POLYGON:
        _rings(buf, 5, order, 1, out)
    elif gtype == _MULTIPOLYGON:
        (n_parts,) = struct.unpack_from(order + "I", buf, 5)
        off = 9
        for part_no in range(1, n_parts + 1):
            off = _polygon(buf, off, part_no, out)
    else:
        raise ValueError("unsupported WKB geometry type %d" % gtype)
    return out


def _explode_vertices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["feature_id", "layer", "name", "part_no", "ring_no", "point_no", "x", "y"]
    for pdf in batches:
        pieces = []
        for fid, layer, name, geom in zip(pdf["feature_id"], pdf["layer"], pdf["name"],
                                          pdf["geom"]):
            for part_no, ring_no, xs, ys in wkb_rings(geom):
                n = len(xs)
                pieces.append(pd.DataFrame({
                    "feature_id": np.full(n, fid, dtype=np.int64),
                    "layer": [layer] * n,
                    "name": [name] * n,
                    "part_no": np.full(n, part_no, dtype=np.int32),
                    "ring_no": np.full(n, ring_no, dtype=np.int32),
                    "point_no": np.arange(1, n + 1, dtype=np.int32),
                    "x": xs,
                    "y": ys,
                }))
        if pieces:
            yield pd.concat(pieces, ignore_index=True)[cols]


def decode_boundaries(boundaries: DataFrame) -> DataFrame:
    """One row per stored vertex, closing vertex included.

    Columns: feature_id, layer, name, part_no (1-based polygon within the
    feature), ring_no (1 = shell, later rings are holes), point_no (1-based
    position in the ring), x (longitude) and y (latitude).
    """
    return (boundaries.select("feature_id", "layer", "name", "geom")
            .mapInPandas(_explode_vertices, VERTEX_SCHEMA))


def boundary_layer(vertices: DataFrame, layer: str) -> DataFrame:
    """The vertex rows of one layer."""
    return vertices.where(F.col("layer") == layer)
