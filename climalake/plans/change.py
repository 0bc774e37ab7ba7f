"""Queries on climate change over a data folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalake.operators import change as ops
from climalake.operators import indices
from climalake.operators.spatial import polygon_centroids
from climalake.plans import inputs
from climalake.plans.stations import stations_in_regions, unique_points
from climalake.schemas import DEFAULT_COUNTRY, REGION_LAYER


def region_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.boundary_vertices(spark, base_dir).where(F.col("layer") == REGION_LAYER)


def region_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each station with every region feature that contains it."""
    return (stations_in_regions(spark, base_dir).where("feature_id is not null")
            .select("station_id", "feature_id").distinct())


def national_climate_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The country's yearly temperature and precipitation anomaly against 1991 to 2020."""
    return ops.national_climate_series(
        inputs.refreshed_daily(spark, base_dir), region_members(spark, base_dir),
        polygon_centroids(region_vertices(spark, base_dir)))


def temperature_change_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warming from 1961-1990 to 1991-2020 on a one-degree grid over the country."""
    return ops.temperature_change_grid(
        inputs.refreshed_daily(spark, base_dir), unique_points(spark, base_dir),
        region_vertices(spark, base_dir))


def precipitation_return_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily precipitation expected once in 10, 50 and 100 years, per station."""
    return ops.precipitation_return_levels(inputs.refreshed_daily(spark, base_dir))


def drought_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """How unusually dry or wet each region was over three months."""
    regions = region_vertices(spark, base_dir).select(
        "feature_id", F.col("name").alias("region")).distinct()
    return indices.drought_index(inputs.refreshed_daily(spark, base_dir),
                                 region_members(spark, base_dir), regions)


def climate_zone_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Climate zone of the country's stations in 1961-1990 and in 1991-2020."""
    return indices.climate_zone_shift(inputs.refreshed_daily(spark, base_dir).where(
        F.col("station_id").startswith(DEFAULT_COUNTRY)))
