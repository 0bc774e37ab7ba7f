"""Model queries against numpy brute force and internal consistency checks."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from climalake.plans import inputs, reports


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_tavg_model_matches_numpy_least_squares(spark, base):
    got = reports.tavg_from_extremes_model(spark, base).first()
    d = inputs.refreshed_daily(spark, base).where(
        "tmin IS NOT NULL AND tmax IS NOT NULL AND tavg IS NOT NULL").select(
        "tmin", "tmax", "tavg").toPandas().astype(float)
    x = np.column_stack([np.ones(len(d)), d["tmin"], d["tmax"]])
    coef, *_ = np.linalg.lstsq(x, d["tavg"].to_numpy(), rcond=None)
    rmse = float(np.sqrt(np.mean((d["tavg"].to_numpy() - x @ coef) ** 2)))
    assert got.n == len(d)
    assert got.a == pytest.approx(coef[0], rel=1e-7, abs=1e-7)
    assert got.b == pytest.approx(coef[1], rel=1e-7)
    assert got.c == pytest.approx(coef[2], rel=1e-7)
    assert got.rmse == pytest.approx(rmse, rel=1e-6)


def _days(rows):
    return [(station, day, None if t is None else round(t), None if p is None else round(p))
            for station, day, t, p in rows]


DAILY = "station_id string, obs_date date, tmax int, prcp int"


def test_every_station_is_clustered_or_without_readings(spark, base):
    c = reports.station_climate_clusters(spark, base).toPandas()
    ids = inputs.refreshed_daily(spark, base).select("station_id").distinct().count()
    assert c["station_id"].is_unique and len(c) == ids
    assert (c["cluster"].isna() == (c["readings"] == 0)).all()


def test_imputed_days_have_no_maximum_and_plausible_values(spark, base):
    est = reports.missing_tmax_imputation(spark, base)
    daily = inputs.refreshed_daily(spark, base)
    has = daily.where(F.col("tmax").isNotNull()).select("station_id", "obs_date").distinct()
    assert est.join(has, ["station_id", "obs_date"], "left_semi").count() == 0
    stats = est.agg(F.min("tmax_estimate"), F.max("tmax_estimate"),
                    F.min("neighbours_used")).first()
    if stats[0] is not None:
        assert -800 < stats[0] <= stats[1] < 700 and stats[2] >= 1


def test_breakpoints_are_found_in_the_tables(spark, base):
    found = reports.homogeneity_breakpoints(spark, base).collect()
    assert found
    for r in found:
        assert r.t_stat > 8.0 and r.years >= 10 and r.break_year is not None
