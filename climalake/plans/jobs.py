"""End-to-end jobs that write tables into the cluster's shared folder.

Each job function works on explicit paths.  The ``(spark, base_dir)``
functions at the bottom run a job over a data folder of input tables in a
fresh folder under the shared root and return what the job produced.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalake.functions.dates import file_year
from climalake.operators import climate, coverage
from climalake.operators.cleaning import DROP_REASONS, clean_observations, drop_reason
from climalake.operators.daily import merge_daily
from climalake.operators.reports import LAKE_COLUMN_COUNT
from climalake.plans import inputs
from climalake.plans.daily import (
    DEFAULT_AS_OF,
    build_lake,
    recent_source,
    refresh_recent_job,
    seed_daily_table,
)
from climalake.plans.stations import stored_locations
from climalake.schemas import DEFAULT_COUNTRY, LAKE_SCHEMA
from climalake.sources.daily_table import read_daily_table
from climalake.sources.lake import scan_lake, write_lake_year
from climalake.sources.sinks import materialize, publish_view, read_typed_csv, write_csv
from climalake.workspace import new_folder

QUALITY_DIR = "_quality"


# ------------------------------------------------------------------ ingest

def quality_figures(raw: DataFrame, prefix: str = DEFAULT_COUNTRY) -> dict[int, dict]:
    """Per file year: rows read, kept, and dropped for each reason."""
    rows = raw.select(file_year("src_file").alias("year"), drop_reason(prefix).alias("reason"))
    counts = [F.count_if(F.col("reason") == r).alias(r) for r in DROP_REASONS]
    figures = rows.groupBy("year").agg(F.count(F.lit(1)).alias("rows_read"),
                                       F.count_if(F.col("reason").isNull()).alias("kept"), *counts)
    # One row for each calendar year.
    return {r["year"]: r.asDict() for r in figures.collect()}


def _publish_year(spark: SparkSession, clean: DataFrame, lake_path: str, year: int,
                  figures: dict[int, dict]) -> dict:
    """Replace a year of the lake, then store its quality report, which marks it as done.

    A year of which no row was read has a report of zeros.
    """
    write_lake_year(clean, lake_path, year)
    report = {"rule": "ColumnCount > 0", "column_count": LAKE_COLUMN_COUNT,
              "passed": LAKE_COLUMN_COUNT > 0,
              **dict.fromkeys(["rows_read", "kept", *DROP_REASONS], 0), **figures.get(year, {})}
    report["year"] = year
    columns = ["rows_read", "kept", *DROP_REASONS]
    schema = "rule string, column_count int, passed boolean, " + ", ".join(
        c + " bigint" for c in columns)
    row = tuple(report[c] for c in ["rule", "column_count", "passed", *columns])
    spark.createDataFrame([row], schema).coalesce(1).write.mode("overwrite").parquet(
        "{0}/{1}/year={2}".format(lake_path.rstrip("/"), QUALITY_DIR, year))
    return report


def ingest_year_job(spark: SparkSession, raw: DataFrame, lake_path: str, year: int,
                    prefix: str = DEFAULT_COUNTRY) -> dict:
    """Clean one year's delivered rows and replace that year in the lake.

    ``raw`` holds the rows of the year's file, or none if it was not delivered.
    The quality figures are stored beside the lake under ``_quality/year=Y``
    and never block the write.
    """
    return _publish_year(spark, clean_observations(raw, prefix), lake_path, int(year),
                         quality_figures(raw, prefix))


def completed_years(spark: SparkSession, lake_path: str) -> set[int]:
    """Years whose ingest finished (their quality report is written last)."""
    try:
        q = spark.read.parquet("{0}/{1}".format(lake_path.rstrip("/"), QUALITY_DIR))
    except AnalysisException:
        return set()
    return {int(r[0]) for r in q.select("year").distinct().collect()}


def quality_reports(spark: SparkSession, lake_path: str) -> DataFrame:
    return spark.read.parquet("{0}/{1}".format(lake_path.rstrip("/"), QUALITY_DIR))


def backfill_years_job(spark: SparkSession, raw: DataFrame, lake_path: str, first: int,
                       last: int, prefix: str = DEFAULT_COUNTRY, resume: bool = False,
                       parallel: int = 4) -> list[dict]:
    """Ingest the yearly files of ``first..last``, each row only in its own file's year.

    The files are read once and their clean rows staged by year.  Years are then
    published from there, ``parallel`` at a time.  Each replaces its own lake
    folder as a whole, so rerunning any subset is safe; with ``resume`` the
    years whose quality report exists are skipped, which continues an
    interrupted backfill without redoing finished years.
    """
    years = list(range(int(first), int(last) + 1))
    if resume:
        done = completed_years(spark, lake_path)
        years = [y for y in years if y not in done]
    yearly = raw.where(F.col("src_file").isin(["%04d.csv" % y for y in years]))
    figures = quality_figures(yearly, prefix)
    staging = new_folder(spark, "backfill-staging")
    (clean_observations(yearly, prefix).hint("rebalance", "year")
     .write.partitionBy("year").parquet(staging))
    staged = spark.read.schema(LAKE_SCHEMA).parquet(staging)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return list(pool.map(
            lambda year: _publish_year(spark, staged, lake_path, year, figures), years))


# ---------------------------------------------------------------- metadata

def load_station_metadata_job(spark: SparkSession, station_lines: DataFrame,
                              inventory_lines: DataFrame, country_lines: DataFrame,
                              out_dir: str, prefix: str = DEFAULT_COUNTRY) -> DataFrame:
    """Parse the three fixed-width files and publish typed tables and CSV exports.

    Each table is written as Parquet and as UTF-8 CSV with a header; the CSV
    is read back with the table's schema to confirm the round trip.  Returns
    one row per table with its row count.
    """
    from climalake.sources.metadata import (
        parse_country_lines,
        parse_inventory_lines,
        parse_station_lines,
    )

    tables = {
        "stations": parse_station_lines(station_lines, prefix),
        "inventory": parse_inventory_lines(inventory_lines, prefix),
        "countries": parse_country_lines(country_lines),
    }
    counts = []
    for name, df in tables.items():
        base = "{0}/{1}".format(out_dir.rstrip("/"), name)
        materialize(df, base + "/table")
        stored = spark.read.parquet(base + "/table")
        write_csv(stored, base + "/csv")
        back = read_typed_csv(spark, base + "/csv", stored.schema)
        counts.append((name, back.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# ---------------------------------------------------------------- summaries

def _table_counts(spark: SparkSession, items: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    rows = [(name, df.count()) for name, df in items]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def rebuild_climate_tables_job(spark: SparkSession, daily: DataFrame, locations: DataFrame,
                               stations: DataFrame, recent_daily: DataFrame, out_dir: str,
                               as_of) -> DataFrame:
    """Rebuild the monthly and yearly tables and publish the yesterday view."""
    out = out_dir.rstrip("/")
    monthly = materialize(climate.monthly_climate(daily, locations), out + "/monthly_climate",
                          sort_by=["year", "month"])
    yearly = materialize(climate.yearly_climate(daily, locations), out + "/yearly_climate",
                         sort_by=["year"])
    view = publish_view(climate.yesterday_weather(recent_daily, stations, as_of),
                        "yesterday_weather")
    return _table_counts(spark, [("monthly_climate", spark.read.parquet(monthly)),
                                 ("yearly_climate", spark.read.parquet(yearly)),
                                 ("yesterday_weather", spark.table(view))])


def rebuild_coverage_tables_job(spark: SparkSession, daily: DataFrame, locations: DataFrame,
                                country: str | None, out_dir: str, k: int = 50) -> DataFrame:
    """Rebuild the region-year counts and the tenth-year snapshots of the top regions.

    The tenth-year counts are written once and reused for the ranking and
    for the snapshot table.
    """
    out = out_dir.rstrip("/")
    counts = materialize(coverage.region_year_station_counts(daily, locations, country),
                         out + "/region_year_station_counts", sort_by=["year"])
    decade = materialize(coverage.decade_station_counts(daily, locations),
                         out + "/_decade_station_counts")
    d = spark.read.parquet(decade)
    snaps = materialize(coverage.decade_snapshots(d, coverage.top_regions(
        coverage.region_peak_counts(d), k)), out + "/decade_snapshots")
    return _table_counts(spark, [("region_year_station_counts", spark.read.parquet(counts)),
                                 ("decade_snapshots", spark.read.parquet(snaps))])


def build_dashboard_datasets_job(spark: SparkSession, counts: DataFrame, out_dir: str,
                                 year: int = 2025) -> DataFrame:
    """Write the line, map and heat-map datasets from one region-year count table."""
    out = out_dir.rstrip("/")
    chart = materialize(counts.select("region", "region_lat", "region_lon", "year",
                                      "station_count"), out + "/chart_dataset")
    c = spark.read.parquet(chart)
    line = materialize(coverage.stations_by_year(c), out + "/stations_by_year")
    points = materialize(coverage.station_map_points(c, year), out + "/station_map_points")
    heat = materialize(coverage.station_heatmap(c), out + "/station_heatmap")
    return _table_counts(spark, [("stations_by_year", spark.read.parquet(line)),
                                 ("station_map_points", spark.read.parquet(points)),
                                 ("station_heatmap", spark.read.parquet(heat))])


# ------------------------------------------------------- over a data folder

def ingest_year(spark: SparkSession, base_dir: str, year: int = 2020) -> DataFrame:
    """Ingest one yearly file into a fresh lake; returns the lake's rows for the year."""
    lake = new_folder(spark, "ingest-year") + "/lake"
    raw = inputs.raw_observations(spark, base_dir).where(F.col("src_file") == "%d.csv" % year)
    ingest_year_job(spark, raw, lake, year)
    return scan_lake(spark, lake, year, year)


def backfill_years(spark: SparkSession, base_dir: str, first: int = 1900,
                   last: int = 2025) -> DataFrame:
    """Backfill the yearly files of a range into one lake; returns the lake rows."""
    lake = new_folder(spark, "backfill") + "/lake"
    backfill_years_job(spark, inputs.raw_observations(spark, base_dir), lake, first, last,
                       parallel=8)
    return scan_lake(spark, lake, first, last)


def scan_lake_query(spark: SparkSession, base_dir: str, first: int = 2000, last: int = 2024,
                    elements=("TMAX", "PRCP")) -> DataFrame:
    """Build the lake from every delivered file, then read a year range and elements."""
    lake = build_lake(spark, base_dir, new_folder(spark, "scan") + "/lake")
    return scan_lake(spark, lake, first, last, list(elements))


def load_station_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the stations, inventory and countries tables; returns their row counts."""
    from climalake.sources.tables import read_table

    return load_station_metadata_job(
        spark, read_table(spark, base_dir, "station_lines"),
        read_table(spark, base_dir, "inventory_lines"),
        read_table(spark, base_dir, "country_lines"), new_folder(spark, "metadata"))


def rebuild_climate_tables(spark: SparkSession, base_dir: str,
                           as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rebuild the climate tables from the refreshed daily rows; returns row counts.

    Raw rows are pivoted once and the refreshed days stored once, for both tables and the view.
    """
    out = new_folder(spark, "climate")
    fresh, snapshot = inputs.stored_pivot(spark, base_dir, out), inputs.daily_snapshot(spark, base_dir)
    daily = spark.read.parquet(materialize(merge_daily(snapshot, fresh), out + "/refreshed-days"))
    return rebuild_climate_tables_job(
        spark, daily, stored_locations(spark, base_dir, out), inputs.station_rows(spark, base_dir),
        merge_daily(snapshot, recent_source(fresh, as_of)), out, as_of)


def rebuild_coverage_tables(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    """Rebuild the coverage tables from the refreshed daily keys; returns row counts."""
    from climalake.plans.coverage import reported_years

    out = new_folder(spark, "coverage")
    return rebuild_coverage_tables_job(
        spark, reported_years(spark, base_dir), stored_locations(spark, base_dir, out),
        inputs.country_label(spark, base_dir), out, k)


def build_dashboard_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the three chart datasets from one coverage table; returns row counts."""
    from climalake.plans.coverage import region_year_station_counts

    out = new_folder(spark, "dashboard")
    counts = materialize(region_year_station_counts(spark, base_dir), out + "/counts")
    return build_dashboard_datasets_job(spark, spark.read.parquet(counts), out)


def nightly_refresh(spark: SparkSession, base_dir: str,
                    as_of: _dt.date = DEFAULT_AS_OF, k: int = 50) -> DataFrame:
    """Late-data refresh of the stored daily table, then the climate and coverage rebuilds.

    Steps run in order and each writes its own output, so a failure leaves
    the earlier outputs valid.  Returns one row per table or view written.
    """
    root = new_folder(spark, "nightly")
    lake = build_lake(spark, base_dir, root + "/lake")
    daily_path = seed_daily_table(spark, base_dir, root + "/daily")
    refresh_recent_job(spark, lake, daily_path, root + "/staging", as_of)
    daily = read_daily_table(spark, daily_path)
    locations = stored_locations(spark, base_dir, root)
    stations = inputs.station_rows(spark, base_dir)
    clim = rebuild_climate_tables_job(spark, daily, locations, stations, daily,
                                      root + "/tables", as_of)
    cov = rebuild_coverage_tables_job(spark, daily, locations,
                                      inputs.country_label(spark, base_dir),
                                      root + "/tables", k)
    first = _table_counts(spark, [("daily", read_daily_table(spark, daily_path))])
    return first.unionByName(clim).unionByName(cov)
