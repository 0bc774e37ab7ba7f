"""k nearest stations and proximity groups against brute force on made-up points."""

import math
import random

from climalake.operators import proximity
from climalake.operators.proximity import nearest_stations, proximity_groups


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dl = math.radians(b[1] - a[1])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def _points():
    rnd = random.Random(5)
    pts = []
    # A dense cluster, a chain of stations 20 km apart, far-away loners and exact ties.
    for i in range(40):
        pts.append(("C%03d" % i, 55 + rnd.uniform(-0.3, 0.3), 37 + rnd.uniform(-0.3, 0.3)))
    for i in range(6):
        pts.append(("L%03d" % i, 60.0, 30.0 + i * 20.0 / (111.32 * math.cos(math.radians(60)))))
    pts += [("F001", -45.0, 170.0), ("F002", 89.9, 0.0), ("F003", 0.0, -179.99),
            ("T001", 10.0, 10.0), ("T002", 10.0, 10.1), ("T003", 10.0, 9.9)]
    return pts


def _df(spark, pts):
    return spark.createDataFrame(pts, "station_id string, latitude double, longitude double")


def test_nearest_matches_brute_force(spark):
    pts = _points()
    got = {}
    for r in nearest_stations(_df(spark, pts), 3).collect():
        got.setdefault(r.station_id, []).append((r.rank, r.neighbor_id, r.distance_km))
    for sid, lat, lon in pts:
        others = sorted(((_hav((lat, lon), (la, lo)), o) for o, la, lo in pts if o != sid),
                        key=lambda t: (round(t[0], 6), t[1]))[:3]
        mine = sorted(got[sid])
        assert [m[1] for m in mine] == [o for _, o in others], sid
        for (_, _, d), (dw, _) in zip(mine, others):
            assert abs(d - dw) < 1e-6
        assert [m[0] for m in mine] == [1, 2, 3]


def test_nearest_with_fewer_stations_than_k(spark):
    got = nearest_stations(_df(spark, [("A", 0.0, 0.0), ("B", 0.0, 1.0)]), 3).collect()
    assert sorted((r.station_id, r.rank, r.neighbor_id) for r in got) == [
        ("A", 1, "B"), ("B", 1, "A")]


def _groups(pts):
    """Group and group size of each station, by union-find over all pairs."""
    parent = {p[0]: p[0] for p in pts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(pts):
        for b in pts[i + 1:]:
            if _hav(a[1:], b[1:]) <= 25.0:
                ra, rb = find(a[0]), find(b[0])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for p in pts:
        members.setdefault(find(p[0]), []).append(p[0])
    return {m: (min(ms), len(ms)) for ms in members.values() for m in ms}


def test_groups_match_union_find(spark):
    pts = _points()
    want = _groups(pts)
    got = {r.station_id: (r.group_id, r.group_size)
           for r in proximity_groups(_df(spark, pts), 25.0).collect()}
    assert got == want
    assert got["L000"] == ("L000", 6)


def test_nearest_with_many_stations_at_one_coordinate(spark):
    # Made-up stations: thirty at one coordinate, three at another, a few loners.
    pts = [("S%03d" % i, 48.0, 11.0) for i in range(30)]
    pts += [("D%d" % i, 48.05, 11.0) for i in range(3)]
    pts += [("X001", 48.2, 11.3), ("X002", 47.5, 10.0), ("X003", -20.0, 50.0)]
    got = {}
    for r in nearest_stations(_df(spark, pts), 3).collect():
        got.setdefault(r.station_id, []).append((r.rank, r.neighbor_id, r.distance_km))
    assert set(got) == {p[0] for p in pts}
    for sid, lat, lon in pts:
        others = sorted(((_hav((lat, lon), (la, lo)), o) for o, la, lo in pts if o != sid),
                        key=lambda t: (round(t[0], 6), t[1]))[:3]
        mine = sorted(got[sid])
        assert [m[1] for m in mine] == [o for _, o in others], sid
        for (_, _, d), (dw, _) in zip(mine, others):
            assert abs(d - dw) < 1e-6
        assert [m[0] for m in mine] == [1, 2, 3]


def test_groups_of_scattered_stations(spark):
    # Made-up stations, so far apart that many groups only just hold together.
    rnd = random.Random(11)
    pts = [("R%03d" % i, 50 + rnd.uniform(0, 4), 40 + rnd.uniform(0, 6)) for i in range(420)]
    got = {r.station_id: (r.group_id, r.group_size)
           for r in proximity_groups(_df(spark, pts), 25.0).collect()}
    assert got == _groups(pts)


def test_links_of_a_city_grow_with_its_stations(spark, monkeypatch):
    # Made-up stations of one city; listing all pairs would give 44,850 links.
    rnd = random.Random(3)
    pts = [("C%03d" % i, 55 + rnd.uniform(-0.1, 0.1), 37 + rnd.uniform(-0.1, 0.1)) for i in range(300)]
    links, components = [], proximity.connected_components

    def counted(vertices, edges):
        links.append(edges.count())
        return components(vertices, edges)

    monkeypatch.setattr(proximity, "connected_components", counted)
    assert {r.group_size for r in proximity_groups(_df(spark, pts), 25.0).collect()} == {300}
    assert sum(links) < 2 * len(pts)


def test_listed_cells_are_not_broadcast(spark):
    # A broadcast passes through the driver whole, with 27 rows for each station.
    pts = proximity._on_sphere(_df(spark, _points()))
    plan = proximity._window_pairs(pts, pts, 0.1)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
