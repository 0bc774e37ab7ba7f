"""Climate change, revisions and borders against SQL, brute force and planted values."""

import datetime as dt
import math
import os
from collections import defaultdict
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from climalake.operators import change as ops
from climalake.operators.climate import climate_revisions
from climalake.operators.spatial import polygon_centroids, shared_borders
from climalake.plans import change, climate, inputs, stations
from climalake.plans.incremental import _spread_by_month, read_monthly_climate, refresh_monthly_climate
from climalake.schemas import DAILY_SCHEMA
from tests.compare import assert_same

SQL_DIR = Path(ops.__file__).resolve().parents[1] / "plans" / "sql_change"
D = dt.date


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", ["national_climate_series", "temperature_change_grid"])
def test_query_matches_sql(spark, base, name):
    con = duckdb.connect()
    regions = change.region_vertices(spark, base)
    for view, df in {"daily": inputs.refreshed_daily(spark, base),
                     "region_members": change.region_members(spark, base),
                     "region_centroids": polygon_centroids(regions),
                     "cells": ops.grid_cells(regions),
                     "station_points": stations.unique_points(spark, base)}.items():
        con.register(view, df.toArrow())
    assert_same(getattr(change, name)(spark, base), con.execute((SQL_DIR / (name + ".sql")).read_text()).df(),
                tol=1e-7)


def test_a_region_with_many_stations_counts_by_its_area(spark):
    """Made up: nine stations of a small region warm by 2 degrees, one of a large region doesn't."""
    rows = [("S{0}".format(i), D(year, 1, 1), 0, 0 if year == 2000 or i == 9 else 40, None, None, None, None)
            for i in range(10) for year in (2000, 2021)]
    rows.append(("S0", D(2021, 1, 2), -9999, 100, None, -9999, None, None))
    members = spark.createDataFrame([("S{0}".format(i), 2 if i == 9 else 1) for i in range(10)] * 2,
                                    "station_id string, feature_id long")
    centroids = spark.createDataFrame([(1, 1.0, 0.0), (2, 6.0, 60.0), (3, 4.0, 0.0)],
                                      "feature_id long, area double, region_lat double")
    got = {r.year: r for r in ops.national_climate_series(
        spark.createDataFrame(rows, DAILY_SCHEMA), members, centroids).collect()}
    assert got[2021].temp_anomaly_c == pytest.approx(2 * 1 / (1 + 3))
    assert got[2021].stations == 10 and got[2021].prcp_anomaly_mm is None
    assert got[2021].temp_area_share == pytest.approx(4 / 8)


def _square(feature, part, ring, x, y, size, clockwise=False):
    ring_points = [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]
    return [(feature, "ADM_ADM_1", None, part, ring, i, float(a), float(b))
            for i, (a, b) in enumerate(ring_points[::-1] if clockwise else ring_points, 1)]


VERTICES = ("feature_id long, layer string, name string, part_no int, ring_no int, point_no int, "
            "x double, y double")


def test_station_in_the_centre_of_a_cell_decides_alone(spark):
    vertices = spark.createDataFrame(_square(1, 1, 1, 10, 50, 2), VERTICES)
    points = spark.createDataFrame([("A", 50.5, 10.5), ("B", 50.5, 10.5), ("C", 51.5, 11.5)],
                                   "station_id string, latitude double, longitude double")
    rows = [(s, D(y, 7, 1), 0, t, None, None, None, None) for s, warm in (("A", 20), ("B", 60), ("C", 0))
            for y, t in ((1970, 0), (2000, warm))]
    got = {(r.latitude, r.longitude): r for r in ops.temperature_change_grid(
        spark.createDataFrame(rows, DAILY_SCHEMA), points, vertices).collect()}
    assert len(got) == 4 and all(r.stations == 3 and r.month == 7 for r in got.values())
    assert got[50.5, 10.5].change_c == 2.0 and got[51.5, 11.5].change_c == 0.0
    assert 0 < got[50.5, 11.5].change_c < 2


def test_return_levels_of_equal_and_of_few_years(spark):
    rows = [(s, D(y, 5, 1), None, None, None, 123, None, None)
            for s, n in (("A", 10), ("B", 9)) for y in range(2000, 2000 + n)]
    got = ops.precipitation_return_levels(spark.createDataFrame(rows * 2, DAILY_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [("A", 10, 12.3, 12.3, 12.3)]


def test_neighbours_share_edges_around_holes_and_islands_but_not_corners(spark):
    """Made up: 1 has a hole that 2 fills; 3 lies beside 1 and has an island that meets 4 in a corner."""
    rows = (_square(1, 1, 1, 0, 0, 4) + _square(1, 1, 2, 1, 1, 1, True) + _square(2, 1, 1, 1, 1, 1)
            + _square(3, 1, 1, 4, 0, 4, True) + _square(3, 2, 1, 20, 0, 1) + _square(4, 1, 1, 21, 1, 1))
    got = {(r.feature_id, r.neighbor_id): r.border_km
           for r in shared_borders(spark.createDataFrame(rows, VERTICES)).collect()}
    assert set(got) == {(1, 2), (2, 1), (1, 3), (3, 1)}
    assert got[1, 3] == got[3, 1] == pytest.approx(4 * math.pi * 6371 / 180)


def test_stored_borders_equal_a_comparison_of_all_edges(spark, base):
    rings = defaultdict(list)
    for r in change.region_vertices(spark, base).orderBy("point_no").collect():
        rings[r.feature_id, r.part_no, r.ring_no].append((r.x, r.y))
    edges = defaultdict(set)
    for (feature, _, _), points in rings.items():
        edges[feature] |= {frozenset(e) for e in zip(points, points[1:]) if e[0] != e[1]}
    expected = {(a, b) for a in edges for b in edges if a != b and edges[a] & edges[b]}
    got = stations.region_neighbours(spark, base).collect()
    assert {(r.feature_id, r.neighbor_id) for r in got} == expected and len(got) == len(expected)


def test_revisions_name_changed_measures_and_new_months(spark):
    keys = "region string, region_lat double, region_lon double, city string, year int, month int"
    schema = keys + ", tmin decimal(7,2), total_prcp decimal(10,2)"
    place = (None, 1.0, 2.0, "x")
    n = __import__("decimal").Decimal
    before = spark.createDataFrame([(*place, 2024, 1, n(1), n(2)), (*place, 2024, 2, n(1), None)], schema)
    after = spark.createDataFrame([(*place, 2024, 1, n(1), n(3)), (*place, 2024, 2, None, None),
                                   (*place, 2024, 3, n(5), None)], schema)
    got = sorted(tuple(r)[5:] for r in climate_revisions(before, after).collect())
    assert got == [(1, "total_prcp", 2, 3, False), (2, "tmin", 1, None, False), (3, "tmin", None, 5, True)]
    assert climate_revisions(after, after).count() == 0


def test_no_revisions_after_the_last_arrival(spark, data_root):
    late = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    assert climate.monthly_climate_revisions(spark, data_root + "/sf0.001", late).count() == 0


def test_each_refresh_leaves_what_a_rebuild_would_give(spark, data_root, scratch):
    base = data_root + "/sf0.001"
    raw = inputs.raw_observations(spark, base).where("date >= '2023' and date < '2026'")
    locations = inputs.station_locations(spark, base).cache()
    cuts = [F.lit(c).cast("timestamp") for c in ("2000-01-01", "2024-12-01", "2025-03-01", "2100-01-01")]
    rebuilt = lambda rows: climate.ops.monthly_climate(climate.pivot_daily(
        climate.stage_observations(climate.clean_observations(rows))), locations)
    for number, (begin, end) in enumerate(zip(cuts, cuts[1:])):
        new = raw.where((F.col("landed_at") >= begin) & (F.col("landed_at") < end))
        for _ in range(1 + number % 2):  # a repeated refresh changes nothing
            refresh_monthly_climate(spark, new, locations, scratch, str(number))
        got = read_monthly_climate(spark, scratch)
        assert got.where("last_delivery is null").count() == 0
        assert_same(got.drop("last_delivery"), rebuilt(raw.where(F.col("landed_at") < end)).toPandas())


def test_few_rows_of_many_months_are_written_by_several_tasks(spark):
    rows = spark.range(600).selectExpr("cast(1950 + id div 12 as int) year", "cast(1 + id % 12 as int) month")
    tasks = _spread_by_month(rows).select(F.spark_partition_id()).distinct().count()
    assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))
