"""Fixed-width station, inventory and country files, and the element glossary.

The files are read as text lines (``spark.read.text`` in production; any
DataFrame with a ``line`` column works) and cut with one ``select`` of
``substring`` expressions, so parsing runs in generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalake.functions.text import fixed_width_fields
from climalake.schemas import COUNTRY_LAYOUT, DEFAULT_COUNTRY, INVENTORY_LAYOUT, STATION_LAYOUT


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file as one ``line`` per row (the line separator is removed)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_fixed_width(lines: DataFrame, names, starts) -> DataFrame:
    """Cut each ``line`` at 1-based start columns into stripped, blank-as-NULL fields."""
    return lines.select(*fixed_width_fields("line", names, starts))


def _typed_stations(lines: DataFrame) -> DataFrame:
    f = read_fixed_width(lines, *STATION_LAYOUT)
    return f.select(
        "station_id",
        F.col("latitude").try_cast("decimal(8,4)").alias("latitude"),
        F.col("longitude").try_cast("decimal(9,4)").alias("longitude"),
        F.col("elevation").try_cast("decimal(6,2)").alias("elevation"),
        "name",
        "gsn_flag",
        F.col("wmo_id").try_cast("int").alias("wmo_id"),
    )


def parse_station_lines(lines: DataFrame, prefix: str = DEFAULT_COUNTRY) -> DataFrame:
    """Typed station rows of one country, identical rows once.

    The state and HCN/CRN columns are dropped; the WMO id becomes an integer,
    so leading zeros go.  An id listed with two coordinate sets gives two rows.
    """
    return _typed_stations(lines).where(F.col("station_id").startswith(prefix)).distinct()


def parse_all_station_lines(lines: DataFrame) -> DataFrame:
    """Typed station rows of every country, as in :func:`parse_station_lines`."""
    return _typed_stations(lines)


def parse_inventory_lines(lines: DataFrame, prefix: str = DEFAULT_COUNTRY) -> DataFrame:
    """Typed inventory rows of one country: station, element and years on record."""
    f = read_fixed_width(lines, *INVENTORY_LAYOUT)
    return (f.where(F.col("station_id").startswith(prefix))
            .select(
                "station_id",
                F.col("latitude").try_cast("decimal(8,4)").alias("latitude"),
                F.col("longitude").try_cast("decimal(9,4)").alias("longitude"),
                "element",
                F.col("firstyear").try_cast("int").alias("firstyear"),
                F.col("lastyear").try_cast("int").alias("lastyear"),
            ).distinct())


def parse_country_lines(lines: DataFrame) -> DataFrame:
    """Country code and name per line; a line holding only a code gives a NULL name."""
    return read_fixed_width(lines, *COUNTRY_LAYOUT)


def element_glossary(element_codes: DataFrame) -> DataFrame:
    """One row per element code with its description (listed copies collapse)."""
    return element_codes.select("element_code", "description").distinct()


def country_name(countries: DataFrame, code: str) -> DataFrame:
    """The single-row name lookup for a country code (used as a label)."""
    return countries.where(F.col("code") == code).select("name")
