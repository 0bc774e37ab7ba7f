"""Climate summary queries over a data folder of input tables.

Each function takes the session and the folder holding the input tables and
returns a lazy DataFrame of the summary.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalake.operators import climate as ops
from climalake.operators.cleaning import clean_observations, stage_observations
from climalake.operators.daily import merge_daily, pivot_daily
from climalake.plans import inputs
from climalake.plans.daily import recent_source
from climalake.sources.sinks import materialize, publish_view
from climalake.workspace import new_folder

DEFAULT_AS_OF = _dt.date(2025, 1, 4)
DEFAULT_CUTOFF = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc)


def _monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.monthly_climate(inputs.refreshed_daily(spark, base_dir),
                               inputs.station_locations(spark, base_dir))


def monthly_climate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly district climate from the refreshed daily table, stored by year and month."""
    return spark.read.parquet(materialize(
        _monthly(spark, base_dir), new_folder(spark, "monthly-climate"), ["year", "month"]))


def yearly_climate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly district climate from the refreshed daily table, stored by year."""
    yearly = ops.yearly_climate(inputs.refreshed_daily(spark, base_dir),
                                inputs.station_locations(spark, base_dir))
    return spark.read.parquet(materialize(yearly, new_folder(spark, "yearly-climate"), ["year"]))


def raw_to_monthly_climate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows straight to the monthly district climate, without a prior daily table."""
    return ops.monthly_climate(inputs.pivoted_days(spark, base_dir),
                               inputs.station_locations(spark, base_dir))


def yesterday_weather(spark: SparkSession, base_dir: str,
                      as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The day before ``as_of`` per station, after the late-data refresh for ``as_of``.

    Publishes the result as the view ``yesterday_weather``.
    """
    daily = merge_daily(inputs.daily_snapshot(spark, base_dir),
                        pivot_daily(recent_source(inputs.staged_rows(spark, base_dir), as_of)))
    return spark.table(publish_view(ops.yesterday_weather(
        daily, inputs.station_rows(spark, base_dir), as_of), "yesterday_weather"))


def station_monthly_climate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-station monthly climate over all stations of the refreshed table."""
    return ops.station_monthly_climate(inputs.refreshed_daily(spark, base_dir))


def region_yearly_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hottest and coldest station-day per region and year."""
    return ops.region_yearly_extremes(inputs.refreshed_daily(spark, base_dir),
                                      inputs.station_locations(spark, base_dir))


def station_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time records per station."""
    return ops.station_records(inputs.refreshed_daily(spark, base_dir))


def monthly_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """District monthly mean maximum against its 1991-2020 average."""
    return ops.monthly_anomalies(_monthly(spark, base_dir))


def district_monthly_normals(spark: SparkSession, base_dir: str) -> DataFrame:
    """1991-2020 monthly normals per district, from the monthly climate table."""
    return ops.monthly_normals(_monthly(spark, base_dir))


def monthly_climate_revisions(spark: SparkSession, base_dir: str,
                              cutoff: _dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """How deliveries since ``cutoff`` changed the monthly district climate."""
    raw = inputs.raw_observations(spark, base_dir)
    locations = inputs.station_locations(spark, base_dir)
    known_then = raw.where(F.col("landed_at") < F.lit(cutoff))
    then, now = (ops.monthly_climate(pivot_daily(stage_observations(clean_observations(rows))),
                                     locations) for rows in (known_then, raw))
    return ops.climate_revisions(then, now)
