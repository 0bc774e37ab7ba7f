"""First load of an empty store: from delivered files to every published table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalake.operators import climate, coverage, reports
from climalake.operators.cleaning import (clean_observations, quarantine_bad_observations,
                                          stage_observations)
from climalake.operators.daily import pivot_daily
from climalake.operators.spatial import locate_stations
from climalake.plans.stations import store_locations
from climalake.schemas import DAILY_ELEMENTS, DEFAULT_COUNTRY
from climalake.sources.boundaries import decode_boundaries
from climalake.sources.daily_table import read_daily_table, write_daily_table
from climalake.sources.lake import scan_lake, write_lake
from climalake.sources.metadata import (element_glossary, parse_country_lines,
                                        parse_inventory_lines, parse_station_lines)
from climalake.sources.sinks import materialize
from climalake.sources.tables import read_table
from climalake.workspace import new_folder


def initial_load_job(spark: SparkSession, source: Callable[[str], DataFrame], out_dir: str,
                     prefix: str = DEFAULT_COUNTRY, top: int = 50, map_year: int = 2025) -> DataFrame:
    """Build all 15 tables under ``out_dir``; returns one row per table with its row count.

    ``source`` gives the delivered tables by name.  Each table is written before the
    next needs it and read back from there, so raw observations are only cleaned
    once and stations are located once.  Rows that can't be loaded go to the
    quarantine and are counted in the quality report beside the lake; neither stops
    the load.  A second run replaces every table as a whole.
    """
    out = out_dir.rstrip("/")

    def store(name: str, df: DataFrame, sort_by: list[str] | None = None) -> DataFrame:
        return spark.read.parquet(materialize(df, "{0}/{1}".format(out, name), sort_by))

    tables = {
        "stations": store("stations", parse_station_lines(source("station_lines"), prefix)),
        "inventory": store("inventory", parse_inventory_lines(source("inventory_lines"), prefix)),
        "countries": store("countries", parse_country_lines(source("country_lines"))),
        "element": store("element", element_glossary(source("element_codes")))}

    raw = source("obs_raw")
    store("quality", reports.observation_quality_report(raw))
    tables["quarantine"] = store("quarantine", quarantine_bad_observations(raw, prefix))
    write_lake(clean_observations(raw, prefix), out + "/observations", whole=True)
    tables["observations"] = scan_lake(spark, out + "/observations")

    # Boundaries have a fixed size and are used for regions, districts and centroids.
    vertices = decode_boundaries(source("boundaries")).cache()
    tables["station_loc"] = locations = store_locations(
        spark, locate_stations(tables["stations"], vertices), out, "station_loc")
    vertices.unpersist()

    lake = scan_lake(spark, out + "/observations", elements=DAILY_ELEMENTS)
    write_daily_table(pivot_daily(stage_observations(lake)), out + "/daily")
    tables["daily"] = daily = read_daily_table(spark, out + "/daily")

    tables["monthly_climate"] = store("monthly_climate", climate.monthly_climate(daily, locations),
                                      ["year", "month"])
    tables["yearly_climate"] = store("yearly_climate", climate.yearly_climate(daily, locations),
                                     ["year"])
    names = tables["countries"].where(F.col("code") == prefix).select("name").head(1)
    counts = tables["region_year_station_counts"] = store(
        "region_year_station_counts", coverage.region_year_station_counts(
            daily, locations, names[0][0] if names else None), ["year"])
    decades = store("decade_station_counts", coverage.decade_station_counts(daily, locations))
    tables["decade_snapshots"] = store("decade_snapshots", coverage.decade_snapshots(
        decades, coverage.top_regions(coverage.region_peak_counts(decades), top)))
    tables["stations_by_year"] = store("stations_by_year", coverage.stations_by_year(counts))
    tables["station_map_points"] = store("station_map_points",
                                         coverage.station_map_points(counts, map_year))
    tables["station_heatmap"] = store("station_heatmap", coverage.station_heatmap(counts))
    return spark.createDataFrame([(name, table.count()) for name, table in tables.items()],
                                 "table_name string, row_count bigint")


def initial_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load a new store from the delivered tables of a data folder."""
    return initial_load_job(spark, lambda name: read_table(spark, base_dir, name),
                            new_folder(spark, "store"))
