"""Drought index, climate zones and mergeable station counts."""

import datetime as dt
import math
from collections import defaultdict
from pathlib import Path
from statistics import NormalDist, fmean

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from climalake.operators import coverage as coverage_ops
from climalake.operators import indices
from climalake.plans import change, coverage, inputs
from climalake.schemas import DAILY_SCHEMA
from tests.compare import assert_same

SQL_DIR = Path(indices.__file__).resolve().parents[1] / "plans" / "sql_change"
D = dt.date


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return "{0}/{1}".format(data_root, request.param)


def _share_by_integration(shape, x):
    """Area under the gamma density up to x, with points packed near 0, where it may be steep."""
    u = np.linspace(0, 1, 200_001)[1:]
    t = x * u ** 6
    density = np.exp((shape - 1) * np.log(t) - t - math.lgamma(shape)) * 6 * x * u ** 5
    return float(np.trapezoid(density, u))


def test_share_of_a_gamma_distribution():
    cases = [(0.3, 0.01), (0.5, 2.0), (1.0, 1.0), (4.2, 9.0), (60.0, 55.0), (900.0, 1000.0), (2.0, 700.0)]
    got = indices.gamma_share(*np.array(cases).T)
    assert got == pytest.approx([_share_by_integration(k, x) for k, x in cases], abs=1e-6)
    assert got[2] == pytest.approx(1 - math.exp(-1), abs=1e-14)
    assert len(indices.gamma_share(np.array([]), np.array([]))) == 0


def _drought(daily, members):
    """The index by loops over plain rows."""
    features = defaultdict(set)
    for station, feature in members:
        features[station].add(feature)
    days = defaultdict(list)
    for station, day, prcp in daily:
        for feature in features[station]:
            days[feature, day.year * 12 + day.month - 1].append(prcp)
    length = lambda n: (D((n + 1) // 12, (n + 1) % 12 + 1, 1) - D(n // 12, n % 12 + 1, 1)).days
    month = {k: sum(v) / (10 * len(v)) * length(k[1]) for k, v in days.items()}
    three = {(f, n): month[f, n - 2] + month[f, n - 1] + month[f, n]
             for f, n in month if (f, n - 1) in month and (f, n - 2) in month}
    samples = defaultdict(list)
    for (f, n), total in three.items():
        samples[f, n % 12].append(total)
    out, normal = {}, NormalDist()
    for (f, n), total in three.items():
        sample = samples[f, n % 12]
        wet = [v for v in sample if v > 0]
        if len(sample) < 30:
            continue
        out[f, n // 12, n % 12 + 1] = total, None
        if wet and max(wet) - min(wet) > 1e-9:
            a = math.log(fmean(wet)) - fmean(map(math.log, wet))
            k, q = (1 + math.sqrt(1 + 4 * a / 3)) / (4 * a), 1 - len(wet) / len(sample)
            p = q + (1 - q) * (_share_by_integration(k, total * k / fmean(wet)) if total else 0)
            score = normal.inv_cdf(min(max(p, 1e-9), 1 - 1e-9))
            out[f, n // 12, n % 12 + 1] = total, min(max(score, -3.09), 3.09)
    return out


def test_drought_index_equals_loops_over_all_days(spark, base):
    daily = inputs.refreshed_daily(spark, base).where("prcp >= 0").select("station_id", "obs_date", "prcp")
    expected = _drought(daily.collect(), change.region_members(spark, base).collect())
    rows = change.drought_index(spark, base).collect()
    got = {(r.feature_id, r.year, r.month): (r.prcp_mm, r.spi) for r in rows}
    assert len(rows) == len(got) and got.keys() == expected.keys()
    for key, (total, score) in expected.items():
        assert got[key][0] == pytest.approx(total, abs=1e-6)
        assert got[key][1] == (score if score is None else pytest.approx(score, abs=2e-3)), key


def test_dry_and_wet_seasons_stand_out(spark):
    """Made up: 31 springs; region 1 has a dry and a wet one, and the others never change."""
    wet = lambda y: {1990: 1, 2010: 90}.get(y, 20 + y % 7)
    rows = [(s, D(y, m, 5), None, None, None, wet(y) if s == "A" else 7 * (s == "B"), None, None)
            for s in "ABC" for y in range(1985, 2016) for m in (3, 4, 5, 7)]
    members = spark.createDataFrame([("A", 1), ("A", 1), ("B", 2), ("C", 3)], "station_id string, feature_id long")
    regions = spark.createDataFrame([(1, "x"), (2, None), (3, "z")], "feature_id long, region string")
    got = indices.drought_index(spark.createDataFrame(rows, DAILY_SCHEMA), members, regions).collect()
    assert len(got) == 3 * 31 and {r.month for r in got} == {5}
    scores = {r.year: r.spi for r in got if r.feature_id == 1}
    assert min(scores, key=scores.get) == 1990 and max(scores, key=scores.get) == 2010
    assert scores[1990] < -2 and scores[2010] > 2
    assert {r.spi for r in got if r.feature_id != 1} == {None}


def test_climate_zones_match_sql(spark, base):
    con = duckdb.connect()
    con.register("daily", inputs.refreshed_daily(spark, base).toArrow())
    assert_same(change.climate_zone_shift(spark, base),
                con.execute((SQL_DIR / "climate_zone_shift.sql").read_text()).df())


def test_climate_zones_of_known_climates(spark):
    """Made up: a station that thaws, one in a desert, one in the tropics, and one without a last December."""
    def year(station, y, temps, rain, months=12):
        return [(station, D(y, m + 1, 1), 10 * t - 20, 10 * t + 20, None, rain, None, None)
                for m, t in enumerate(temps[:months])]
    cold, mild, hot = [-20] * 6 + [5] + [-20] * 5, [2, 4, 8, 12, 16, 19, 21, 20, 16, 11, 6, 3], [27] * 12
    rows = (year("A", 1970, cold, 20) + year("A", 2000, mild, 20) + year("B", 1970, hot, 1) + year("B", 2000, hot, 90)
            + year("C", 1970, mild, 20) + year("C", 2000, mild, 20, 11)
            + [("A", D(1970, 7, 2), -9999, 300, None, -9999, None, None)])
    got = indices.climate_zone_shift(spark.createDataFrame(rows, DAILY_SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [("A", "ET", "Cb"), ("B", "BW", "A")]


def test_merged_station_counts_stay_close_to_exact_ones(spark, base):
    located = coverage.refreshed_station_years(spark, base).join(
        inputs.station_locations(spark, base).select("station_id", "region").distinct(), "station_id")
    exact = defaultdict(set)
    for r in located.select("station_id", "region", F.year("obs_date").alias("year")).collect():
        decade = r.year // 10 * 10
        for key in [("region_decade", r.region, decade), ("region", r.region, None), ("decade", None, decade),
                    ("all", None, None)]:
            exact[key].add(r.station_id)
    rows = coverage.coverage_sketches(spark, base).collect()
    got = {(r.scope, r.region, r.decade): r.station_count for r in rows}
    assert len(rows) == len(got) and got.keys() == exact.keys()
    assert all(abs(got[k] - len(v)) <= max(5, 0.05 * len(v)) for k, v in exact.items())


def test_stations_of_several_years_and_regions_count_once(spark):
    """Made up: 20,000 stations that report in three years, a tenth of them in two regions."""
    days = spark.range(20_000).selectExpr("concat('S', id) station_id", "explode(array(1999, 2000, 2001)) y",
                                          "make_date(y, 1, 1) obs_date")
    places = spark.range(20_000).selectExpr(
        "concat('S', id) station_id", "explode(if(id % 10 = 0, array('a', 'b'), array('a'))) region")
    sketches = coverage_ops.coverage_sketches(days.union(days), places)
    assert sketches.count() == 6
    got = {(r.scope, r.region, r.decade): r.station_count
           for r in coverage_ops.merged_station_counts(sketches).collect()}
    assert got["all", None, None] == pytest.approx(20_000, rel=0.05)
    assert got["region", "b", None] == pytest.approx(2_000, rel=0.05)
    assert got["region_decade", "a", 2000] == pytest.approx(20_000, rel=0.05)
    assert coverage_ops.merged_station_counts(sketches.limit(0)).count() == 0
