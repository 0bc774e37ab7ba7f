"""Schemas and fixed layouts of the inputs and stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a delivered observation CSV, all read as text.
RAW_OBSERVATION_COLUMNS = [
    "id", "date", "element", "data_value", "m_flag", "q_flag", "s_flag", "obs_time",
]
RAW_OBSERVATION_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_OBSERVATION_COLUMNS]
)

# CSV null marker for reading deliveries: an empty unquoted field is NULL and a
# quoted empty field ("") stays empty text, as the writer encodes them.
NULL_MARK = "\u0000"

# Columns of the cleaned observation lake, partitioned by year then element.
LAKE_COLUMNS = ["id", "date", "year", "element", "data_value", "m_flag", "s_flag", "obs_time"]
# Stored schema; the partition columns year and element take their types from here.
LAKE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("data_value", T.StringType()),
    T.StructField("m_flag", T.StringType()),
    T.StructField("s_flag", T.StringType()),
    T.StructField("obs_time", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("element", T.StringType()),
])

# The six daily elements carried into the station-by-day table.
DAILY_ELEMENTS = ["TMIN", "TMAX", "TAVG", "PRCP", "SNWD", "MDPR"]

DAILY_KEYS = ["station_id", "obs_date"]
DAILY_MEASURES = ["tmin", "tmax", "tavg", "prcp", "snwd", "mdpr"]
DAILY_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("tmin", T.IntegerType()),
    T.StructField("tmax", T.IntegerType()),
    T.StructField("tavg", T.DoubleType()),
    T.StructField("prcp", T.IntegerType()),
    T.StructField("snwd", T.IntegerType()),
    T.StructField("mdpr", T.IntegerType()),
])

# Fixed-width layouts: field names and 1-based start columns.
STATION_LAYOUT = (
    ["station_id", "latitude", "longitude", "elevation", "state", "name", "gsn_flag",
     "hcn_flag", "wmo_id"],
    [1, 13, 22, 32, 39, 42, 73, 77, 81],
)
INVENTORY_LAYOUT = (
    ["station_id", "latitude", "longitude", "element", "firstyear", "lastyear"],
    [1, 13, 22, 32, 37, 42],
)
COUNTRY_LAYOUT = (["code", "name"], [1, 4])

# Boundary layers: first-level regions and second-level districts.
REGION_LAYER = "ADM_ADM_1"
DISTRICT_LAYER = "ADM_ADM_2"

DEFAULT_COUNTRY = "RS"
