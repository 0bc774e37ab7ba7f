"""Standard derived DataFrames over a data folder of input tables.

Each function takes the session and the folder holding the input tables and
returns a lazy DataFrame; nothing is computed until a job acts on it, so
Catalyst prunes columns and pushes filters through the whole chain (for
example a station count never reads the measure columns of the raw rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climalake.operators.cleaning import clean_observations, stage_observations
from climalake.operators.daily import merge_daily, pivot_daily
from climalake.operators.spatial import locate_stations
from climalake.schemas import DEFAULT_COUNTRY
from climalake.sources.boundaries import decode_boundaries
from climalake.sources.metadata import (
    element_glossary,
    parse_country_lines,
    parse_inventory_lines,
    parse_station_lines,
)
from climalake.sources.sinks import materialize
from climalake.sources.tables import read_table


def raw_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "obs_raw")


def lake_rows(spark: SparkSession, base_dir: str, prefix: str = DEFAULT_COUNTRY,
              keep_source: bool = False) -> DataFrame:
    """Clean country rows from every delivered file (what the lake holds)."""
    return clean_observations(raw_observations(spark, base_dir), prefix, keep_source)


def staged_rows(spark: SparkSession, base_dir: str, prefix: str = DEFAULT_COUNTRY) -> DataFrame:
    return stage_observations(lake_rows(spark, base_dir, prefix))


def pivoted_days(spark: SparkSession, base_dir: str, prefix: str = DEFAULT_COUNTRY) -> DataFrame:
    return pivot_daily(staged_rows(spark, base_dir, prefix))


def daily_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "daily_snapshot")


def refreshed_daily(spark: SparkSession, base_dir: str, prefix: str = DEFAULT_COUNTRY) -> DataFrame:
    """The station-by-day table after a full refresh from all lake history.

    The pivot groups by key, so the source is unique by construction and the
    merge needs no separate check here; the stored refresh job checks anyway.
    """
    return merge_daily(daily_snapshot(spark, base_dir), pivoted_days(spark, base_dir, prefix))


def stored_pivot(spark: SparkSession, base_dir: str, folder: str,
                 prefix: str = DEFAULT_COUNTRY) -> DataFrame:
    """:func:`pivoted_days`, stored once: a merge reads its source twice, and jobs merge repeatedly."""
    return spark.read.parquet(materialize(pivoted_days(spark, base_dir, prefix),
                                          folder + "/pivoted-days"))


def station_rows(spark: SparkSession, base_dir: str, prefix: str = DEFAULT_COUNTRY) -> DataFrame:
    return parse_station_lines(read_table(spark, base_dir, "station_lines"), prefix)


def inventory_rows(spark: SparkSession, base_dir: str,
                   prefix: str = DEFAULT_COUNTRY) -> DataFrame:
    return parse_inventory_lines(read_table(spark, base_dir, "inventory_lines"), prefix)


def country_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_country_lines(read_table(spark, base_dir, "country_lines"))


def glossary(spark: SparkSession, base_dir: str) -> DataFrame:
    return element_glossary(read_table(spark, base_dir, "element_codes"))


def boundary_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded boundary vertices, cached: a fixed-size dimension used several times."""
    return decode_boundaries(read_table(spark, base_dir, "boundaries")).cache()


def station_locations(spark: SparkSession, base_dir: str,
                      prefix: str = DEFAULT_COUNTRY) -> DataFrame:
    """Station to region, region centroid and district for the country's stations."""
    return locate_stations(station_rows(spark, base_dir, prefix),
                           boundary_vertices(spark, base_dir))


def country_label(spark: SparkSession, base_dir: str, code: str = DEFAULT_COUNTRY):
    """The country file's name for ``code`` (a single small lookup), or None."""
    rows = country_rows(spark, base_dir).where("code = '%s'" % code.replace("'", "''")) \
        .select("name").limit(1).collect()
    return rows[0][0] if rows else None
