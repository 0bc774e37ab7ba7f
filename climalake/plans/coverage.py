"""Coverage and dashboard queries over a data folder of input tables.

Coverage only needs which stations reported in which years.  The keys of the
refreshed station-by-day table are exactly the snapshot's keys plus the
pivot's keys (a merge keeps one and adds the other), so these queries take
(station, year) pairs from both sides directly and skip the merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalake.operators import coverage as ops
from climalake.plans import inputs
from climalake.sources.sinks import materialize
from climalake.workspace import new_folder


def reported_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """(station_id, obs_date-year) of every reported value of the fully refreshed table.

    Returned with an ``obs_date`` column (the first of January of the year) so
    it plugs into operators that take daily rows.
    """
    snap = inputs.daily_snapshot(spark, base_dir).select(
        "station_id", F.year("obs_date").alias("y"))
    fresh = inputs.staged_rows(spark, base_dir).select(
        "station_id", F.year("obs_date").alias("y"))
    return snap.unionByName(fresh).select(
        "station_id", F.make_date("y", F.lit(1), F.lit(1)).alias("obs_date"))


def refreshed_station_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct rows of :func:`reported_years`."""
    return reported_years(spark, base_dir).distinct()


def _counts(spark: SparkSession, base_dir: str, country: str | None = None) -> DataFrame:
    label = country if country is not None else inputs.country_label(spark, base_dir)
    return ops.region_year_station_counts(reported_years(spark, base_dir),
                                          inputs.station_locations(spark, base_dir), label)


def region_year_station_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct reporting stations per region, centroid and year, with the country name."""
    return _counts(spark, base_dir)


def approx_region_year_station_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct stations per region and year (HyperLogLog++)."""
    label = inputs.country_label(spark, base_dir)
    return ops.approx_region_year_station_counts(reported_years(spark, base_dir),
                                                 inputs.station_locations(spark, base_dir),
                                                 label)


def decade_station_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct stations per region in every tenth year."""
    return ops.decade_station_counts(reported_years(spark, base_dir),
                                     inputs.station_locations(spark, base_dir))


def region_peak_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest tenth-year count per region."""
    return ops.region_peak_counts(decade_station_counts(spark, base_dir))


def top_regions(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    """The k regions with the highest peak count."""
    return ops.top_regions(region_peak_counts(spark, base_dir), k)


def decade_snapshots(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    """Tenth-year counts of the top-k regions, from one computation of the counts."""
    counts = decade_station_counts(spark, base_dir).cache()
    return ops.decade_snapshots(counts, ops.top_regions(ops.region_peak_counts(counts), k))


def stations_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total station count per year across regions, ascending."""
    return ops.stations_by_year(_counts(spark, base_dir))


def station_map_points(spark: SparkSession, base_dir: str, year: int = 2025) -> DataFrame:
    """Station count per region centroid for one year, with its label."""
    return ops.station_map_points(_counts(spark, base_dir), year)


def station_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station count per tenth year for the default list of regions."""
    counts = _counts(spark, base_dir).cache()
    return ops.station_heatmap(counts)


def coverage_sketches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store a station sketch per region and year, and count decades and regions from them."""
    sketches = ops.coverage_sketches(reported_years(spark, base_dir),
                                     inputs.station_locations(spark, base_dir))
    stored = materialize(sketches, new_folder(spark, "coverage-sketches"))
    return ops.merged_station_counts(spark.read.parquet(stored))
