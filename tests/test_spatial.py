"""Point-in-polygon, centroids and WKB decoding against hand-made shapes and brute force."""

import os
import struct

import pytest
from pyspark.sql import functions as F

from climalake.operators import spatial
from climalake.plans import inputs
from climalake.schemas import DISTRICT_LAYER, REGION_LAYER
from climalake.sources.boundaries import decode_boundaries, wkb_rings


def _ring(order, pts):
    out = struct.pack(order + "I", len(pts))
    for x, y in pts:
        out += struct.pack(order + "dd", x, y)
    return out


def polygon_wkb(rings, little=True):
    order = "<" if little else ">"
    out = bytes([1 if little else 0]) + struct.pack(order + "I", 3)
    out += struct.pack(order + "I", len(rings))
    for r in rings:
        out += _ring(order, r)
    return out


def multipolygon_wkb(polys, little=True):
    order = "<" if little else ">"
    out = bytes([1 if little else 0]) + struct.pack(order + "I", 6)
    out += struct.pack(order + "I", len(polys))
    for i, rings in enumerate(polys):
        out += polygon_wkb(rings, little=(i % 2 == 0))
    return out


SQUARE = [(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)]
HOLE = [(4, 4), (4, 6), (6, 6), (6, 4), (4, 4)]  # clockwise on purpose
ENCLAVE = [(4, 4), (6, 4), (6, 6), (4, 6), (4, 4)]
ISLAND = [(20, 0), (22, 0), (22, 2), (20, 2), (20, 0)]
SQUARE_CW = list(reversed(SQUARE))


@pytest.fixture(scope="module")
def shapes(spark):
    rows = [
        (1, REGION_LAYER, "Outer", polygon_wkb([SQUARE, HOLE], little=True)),
        (2, REGION_LAYER, "Enclave", polygon_wkb([ENCLAVE], little=False)),
        (3, REGION_LAYER, "Islands", multipolygon_wkb([[[(11, 0), (15, 0), (15, 4), (11, 4),
                                                         (11, 0)]], [ISLAND]])),
        (4, DISTRICT_LAYER, None, polygon_wkb([SQUARE_CW], little=False)),
        (5, DISTRICT_LAYER, "Overlap", polygon_wkb([[(8, 8), (12, 8), (12, 12), (8, 12),
                                                     (8, 8)]])),
    ]
    df = spark.createDataFrame(rows, "feature_id bigint, layer string, name string, geom binary")
    return decode_boundaries(df).cache()


# Made-up station rows for the test: interior, hole, edge, vertex, outside, NULL.
POINTS = [
    ("P_INSIDE", 2.0, 2.0),
    ("P_HOLE", 5.0, 5.0),
    ("P_HOLE_EDGE", 4.0, 5.0),
    ("P_EDGE", 10.0, 5.0),
    ("P_VERTEX", 0.0, 0.0),
    ("P_OUTSIDE", -1.0, 5.0),
    ("P_ISLAND", 21.0, 1.0),
    ("P_OVERLAP", 9.0, 9.0),
    ("P_NULL", None, None),
    ("P_RAY_VERTEX", 2.0, 10.0),
]


def _stations(spark):
    return spark.createDataFrame(
        [(s, None if y is None else float(y), None if x is None else float(x))
         for s, x, y in POINTS], "station_id string, latitude double, longitude double")


def test_wkb_both_byte_orders_round_trip():
    for little in (True, False):
        rings = wkb_rings(polygon_wkb([SQUARE, HOLE], little=little))
        assert [(p, r, len(xs)) for p, r, xs, _ in rings] == [(1, 1, 5), (1, 2, 5)]
        assert list(rings[1][2]) == [x for x, _ in HOLE]
    multi = wkb_rings(multipolygon_wkb([[SQUARE], [ISLAND]]))
    assert [(p, r) for p, r, _, _ in multi] == [(1, 1), (2, 1)]


def test_decoded_vertices_numbered(shapes):
    v = shapes.where("feature_id = 1").orderBy("ring_no", "point_no").collect()
    assert [(r.part_no, r.ring_no, r.point_no) for r in v][:2] == [(1, 1, 1), (1, 1, 2)]
    assert {r.ring_no for r in v} == {1, 2}


def test_regions_respect_holes_edges_and_vertices(spark, shapes):
    j = spatial.spatial_join_within(_stations(spark), shapes, REGION_LAYER)
    got = {(r.station_id, r.feature_name) for r in j.collect()}
    assert got == {
        ("P_INSIDE", "Outer"), ("P_HOLE", "Enclave"), ("P_HOLE_EDGE", None),
        ("P_EDGE", None), ("P_VERTEX", None), ("P_OUTSIDE", None), ("P_ISLAND", "Islands"),
        ("P_OVERLAP", "Outer"), ("P_NULL", None), ("P_RAY_VERTEX", None),
    }


def test_overlapping_districts_give_two_rows_and_null_names(spark, shapes):
    j = spatial.spatial_join_within(_stations(spark), shapes, DISTRICT_LAYER)
    got = sorted((r.station_id, r.feature_id) for r in j.collect()
                 if r.station_id == "P_OVERLAP")
    assert got == [("P_OVERLAP", 4), ("P_OVERLAP", 5)]
    inside = j.where("station_id = 'P_INSIDE'").collect()
    assert [(r.feature_id, r.feature_name) for r in inside] == [(4, None)]


def test_centroids_subtract_holes_and_ignore_direction(shapes):
    c = {r.feature_id: r for r in spatial.polygon_centroids(shapes).collect()}
    assert c[1].area == pytest.approx(96.0)
    assert c[1].region_lon == pytest.approx(5.0) and c[1].region_lat == pytest.approx(5.0)
    assert c[2].area == pytest.approx(4.0)
    assert c[3].area == pytest.approx(16.0 + 4.0)
    assert c[3].region_lon == pytest.approx((13.0 * 16 + 21.0 * 4) / 20.0)
    assert c[4].area == pytest.approx(100.0)


def test_locate_pairs_regions_with_districts(spark, shapes):
    loc = spatial.locate_stations(_stations(spark), shapes)
    rows = [(r.station_id, r.region, r.city) for r in loc.collect()
            if r.station_id == "P_OVERLAP"]
    assert len(rows) == 2
    assert set(rows) == {("P_OVERLAP", "Outer", None), ("P_OVERLAP", "Outer", "Overlap")}
    null = loc.where("station_id = 'P_NULL'").collect()
    assert [(r.region, r.city, r.region_lat) for r in null] == [(None, None, None)]


def test_band_size_does_not_change_results(spark, shapes):
    st = _stations(spark)
    a = spatial.spatial_join_within(st, shapes, REGION_LAYER, band_degrees=0.5)
    b = spatial.spatial_join_within(st, shapes, REGION_LAYER, band_degrees=7.0)
    key = ["station_id", "feature_id"]
    assert sorted(map(tuple, a.select(key).collect()), key=str) == \
        sorted(map(tuple, b.select(key).collect()), key=str)


def _brute_inside(px, py, rings_by_part):
    """Plain even-odd ray casting over every ring of a part; edges count as outside."""
    for rings in rings_by_part.values():
        crossings = 0
        on_edge = False
        for xs, ys in rings:
            for i in range(len(xs) - 1):
                x1, y1, x2, y2 = xs[i], ys[i], xs[i + 1], ys[i + 1]
                cross = (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1)
                if cross == 0 and min(x1, x2) <= px <= max(x1, x2) \
                        and min(y1, y2) <= py <= max(y1, y2):
                    on_edge = True
                if (y1 > py) != (y2 > py):
                    xi = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
                    if px < xi:
                        crossings += 1
        if crossings % 2 == 1 and not on_edge:
            return True
    return False


def test_real_boundaries_match_brute_force(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    b = spark.read.parquet(base + "/boundaries.parquet").collect()
    feats = {}
    for r in b:
        parts = {}
        for part_no, _ring_no, xs, ys in wkb_rings(r.geom):
            parts.setdefault(part_no, []).append((list(xs), list(ys)))
        feats[r.feature_id] = (r.layer, parts)
    st = inputs.station_rows(spark, base)
    got = {(r.station_id, r.feature_id) for r in
           spatial.spatial_join_within(st, inputs.boundary_vertices(spark, base),
                                       REGION_LAYER).collect()}
    want = set()
    for s in st.collect():
        if s.latitude is None or s.longitude is None:
            want.add((s.station_id, None))
            continue
        hit = [fid for fid, (layer, parts) in feats.items()
               if layer == REGION_LAYER and _brute_inside(float(s.longitude), float(s.latitude),
                                                         parts)]
        for fid in hit or [None]:
            want.add((s.station_id, fid))
    assert got == want
