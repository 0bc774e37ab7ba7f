"""Quality, ingest and analytics queries over a data folder of input tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalake.operators import analytics, models, reports
from climalake.operators.daily import merge_daily
from climalake.operators.proximity import nearest_stations
from climalake.plans import inputs
from climalake.sources.sinks import materialize
from climalake.workspace import new_folder


def observation_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file: rows read, kept and dropped per reason."""
    return reports.observation_quality_report(inputs.raw_observations(spark, base_dir))


def lake_partition_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and stations per (year, element) partition of the lake."""
    return reports.lake_partition_counts(inputs.lake_rows(spark, base_dir))


def element_station_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year and daily element: stations reporting, rows, description."""
    return reports.element_station_counts(inputs.staged_rows(spark, base_dir),
                                          inputs.glossary(spark, base_dir))


def orphan_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean observations from ids missing in the station file."""
    return reports.orphan_observations(inputs.lake_rows(spark, base_dir),
                                       inputs.station_rows(spark, base_dir))


def duplicate_observation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station, date and element keys reported more than once."""
    return reports.duplicate_observation_report(
        inputs.lake_rows(spark, base_dir, keep_source=True))


def correction_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values delivered again by a later file, and which value is current."""
    return reports.correction_report(inputs.raw_observations(spark, base_dir))


def station_element_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of over 30 missing days per station and element, to ask for again."""
    return analytics.coverage_gaps(inputs.lake_rows(spark, base_dir))


def spread_multiday_precipitation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily precipitation, completed by multi-day totals spread over their days."""
    return analytics.spread_multiday_precipitation(inputs.lake_rows(spark, base_dir))


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late each daily drop file's observations arrived."""
    return reports.late_arrival_report(inputs.raw_observations(spark, base_dir))


def file_year_mismatch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows filed under a year other than their date's year."""
    return reports.file_year_mismatch_report(inputs.raw_observations(spark, base_dir))


def tmin_above_tmax_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station-days with minimum above maximum in the refreshed table."""
    return reports.tmin_above_tmax_days(inputs.refreshed_daily(spark, base_dir))


def outlier_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged values far from their station-element-month norm."""
    return reports.outlier_observations(inputs.staged_rows(spark, base_dir))


def inventory_vs_observed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inventory years against years present in the lake."""
    return reports.inventory_vs_observed(inputs.inventory_rows(spark, base_dir),
                                         inputs.lake_rows(spark, base_dir))


def silent_stations(spark: SparkSession, base_dir: str,
                    as_of: _dt.date = _dt.date(2025, 7, 1), days: int = 30) -> DataFrame:
    """Stations silent for ``days`` before ``as_of`` or never reporting.

    Only the refreshed table's keys matter, and those are the snapshot's keys
    plus the staged rows' keys, so no merge is computed.
    """
    snap = inputs.daily_snapshot(spark, base_dir).select("station_id", "obs_date")
    fresh = inputs.staged_rows(spark, base_dir).select("station_id", "obs_date")
    return reports.silent_stations(inputs.station_rows(spark, base_dir),
                                   snap.unionByName(fresh), as_of, days)


def daily_change_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year: keys a full refresh inserts, updates, leaves unchanged or untouched."""
    return reports.daily_change_report(inputs.daily_snapshot(spark, base_dir),
                                       inputs.pivoted_days(spark, base_dir))


def daily_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of days each station reported per year and measure."""
    return analytics.daily_completeness(inputs.refreshed_daily(spark, base_dir))


def heat_wave_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of at least three days above 30 degrees C per station."""
    return analytics.heat_wave_spells(inputs.refreshed_daily(spark, base_dir))


def wet_day_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of station-days with at least 1 mm per district and month."""
    return analytics.wet_day_frequency(inputs.refreshed_daily(spark, base_dir),
                                       inputs.station_locations(spark, base_dir))


def snow_cover_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snow days per station and winter season."""
    return analytics.snow_cover_days(inputs.refreshed_daily(spark, base_dir))


def rolling_30day_precipitation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and day, precipitation over the last 30 calendar days."""
    return analytics.rolling_30day_precipitation(inputs.refreshed_daily(spark, base_dir))


def station_temperature_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station, the linear trend of annual mean maximum temperature."""
    return analytics.station_temperature_trend(inputs.refreshed_daily(spark, base_dir))


def approx_monthly_temperature_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate percentiles of daily maxima per region and month."""
    return analytics.approx_monthly_temperature_quantiles(
        inputs.refreshed_daily(spark, base_dir), inputs.station_locations(spark, base_dir))


def tavg_from_extremes_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares fit of daily mean temperature from the daily extremes."""
    return models.tavg_from_extremes(inputs.refreshed_daily(spark, base_dir))


def station_climate_clusters(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Climate types of stations by k-means on monthly profiles."""
    return models.station_climate_clusters(inputs.refreshed_daily(spark, base_dir), k)


def _neighbours(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k nearest stations, stored once: the models join them several times."""
    from climalake.plans.stations import unique_points

    nearest = nearest_stations(unique_points(spark, base_dir), k)
    return spark.read.parquet(materialize(nearest, new_folder(spark, "neighbours")))


def _stored_maxima(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station, day and maximum of the refreshed table, stored once for models that reread them."""
    folder = new_folder(spark, "daily-maxima")
    days = merge_daily(inputs.daily_snapshot(spark, base_dir),
                       inputs.stored_pivot(spark, base_dir, folder))
    return spark.read.parquet(materialize(days.select("station_id", "obs_date", "tmax"),
                                          folder + "/maxima"))


def missing_tmax_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimates of missing daily maxima from the five nearest stations."""
    return models.impute_missing_tmax(_stored_maxima(spark, base_dir),
                                      _neighbours(spark, base_dir, 5))


def homogeneity_breakpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Likely breaks in station series relative to their five nearest neighbours."""
    return models.homogeneity_breakpoints(_stored_maxima(spark, base_dir),
                                          _neighbours(spark, base_dir, 5))
