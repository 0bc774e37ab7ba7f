"""Rebuild jobs against the queries they store, and reports against brute force."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest

from climalake.operators.climate import monthly_climate
from climalake.plans import climate, coverage, inputs, jobs, reports, stations
from climalake.schemas import DAILY_SCHEMA
from tests.test_plans import plan


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_rebuilt_tables_have_the_rows_of_their_queries(spark, base):
    want = {"monthly_climate": climate.monthly_climate(spark, base).count(),
            "yearly_climate": climate.yearly_climate(spark, base).count(),
            "yesterday_weather": climate.yesterday_weather(spark, base).count()}
    for _ in range(2):
        assert _counts(jobs.rebuild_climate_tables(spark, base)) == want
    assert spark.table("yesterday_weather").count() == want["yesterday_weather"]
    cover = {"region_year_station_counts": coverage.region_year_station_counts(spark, base).count(),
             "decade_snapshots": coverage.decade_snapshots(spark, base).count()}
    assert _counts(jobs.rebuild_coverage_tables(spark, base)) == cover


def test_dashboard_datasets_have_the_rows_of_their_queries(spark, base):
    assert _counts(jobs.build_dashboard_datasets(spark, base)) == {
        "stations_by_year": coverage.stations_by_year(spark, base).count(),
        "station_map_points": coverage.station_map_points(spark, base).count(),
        "station_heatmap": coverage.station_heatmap(spark, base).count()}


def test_nightly_refresh_reports_every_table(spark, base):
    got = _counts(jobs.nightly_refresh(spark, base))
    assert set(got) == {"daily", "monthly_climate", "yearly_climate", "yesterday_weather",
                        "region_year_station_counts", "decade_snapshots"}
    assert got["daily"] >= inputs.daily_snapshot(spark, base).count()


def test_stored_locations_keep_nulls_and_full_precision(spark, base):
    key = lambda rows: Counter(tuple(r) for r in rows.collect())
    assert key(stations.locate_stations(spark, base)) == key(inputs.station_locations(spark, base))


def test_conflicts_and_unlocated_stations_follow_the_containment_lists(spark, base):
    inside = defaultdict(lambda: [set(), set()])
    for side, rows in enumerate((stations.stations_in_regions(spark, base),
                                 stations.stations_in_districts(spark, base))):
        for r in rows.collect():
            inside[r.station_id, r.latitude, r.longitude][side].add(r.feature_id)
    size = {k: [len(s - {None}) for s in v] for k, v in inside.items()}
    lost = {(r.station_id, r.latitude, r.longitude): [r.in_region, r.in_district]
            for r in stations.unlocated_stations(spark, base).collect()}
    assert lost == {k: [n > 0 for n in v] for k, v in size.items() if min(v) == 0}
    twice = {(r.station_id, r.latitude, r.longitude): [r.region_matches, r.district_matches]
             for r in stations.station_location_conflicts(spark, base).collect()}
    assert twice == {k: v for k, v in size.items() if max(v) > 1}


def test_quantiles_lie_near_their_rank(spark, base):
    values = defaultdict(list)
    days = inputs.refreshed_daily(spark, base).join(
        inputs.station_locations(spark, base).select("station_id", "region"), "station_id")
    for r in days.selectExpr("region", "year(obs_date) y", "month(obs_date) m",
                             "tmax").where("tmax is not null").collect():
        values[r.region, r.y, r.m].append(r.tmax / 10)
    got = reports.approx_monthly_temperature_quantiles(spark, base)
    names = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    rows = [r for r in got.collect() if r.region is not None and r["p50"] is not None]
    assert rows
    for r in rows:
        group = sorted(values[r.region, r.year, r.month])
        for name, share in names.items():
            below = sum(v < r[name] - 1e-9 for v in group)
            upto = sum(v <= r[name] + 1e-9 for v in group)
            assert below - 1 - 0.01 * len(group) <= math.ceil(share * len(group)) <= upto + 1


def test_means_of_three_reports_are_rounded_once(spark):
    # Three days of a third each add up to one tenth: 0.1 / 4 days is exactly a half of a hundredth.
    third = 1 / 3
    rows = [("S", dt.date(2020, 1, d), None, None, t, None, None, None)
            for d, t in enumerate([third, third, third, 1.0], 1)]
    locations = spark.createDataFrame([("S", "R", 1.0, 2.0, "C")], stations.LOCATION_SCHEMA)
    got = monthly_climate(spark.createDataFrame(rows, DAILY_SCHEMA), locations).first()
    assert str(got.tavg) == "0.05"


@pytest.mark.parametrize("job", [jobs.rebuild_climate_tables, reports._stored_maxima])
def test_raw_rows_are_pivoted_once(spark, base, monkeypatch, job):
    stored = []
    for module in (jobs, reports, inputs):
        write = module.materialize
        monkeypatch.setattr(module, "materialize", lambda df, path, *args, write=write, **more: (
            stored.append(plan(df).count("obs_raw.parquet")), write(df, path, *args, **more))[1])
    job(spark, base)
    assert sum(stored) == 1
