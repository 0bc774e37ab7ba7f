"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so
it stays inside whole-stage code generation.
"""

from climalake.functions.dates import file_year, parse_compact_date, season_of
from climalake.functions.numbers import (
    parse_int64,
    rounded_mean,
    tenths,
)
from climalake.functions.text import blank_to_null, fixed_width_fields, strip_ws
from climalake.functions.geo import chord_length, haversine_km, unit_vector

__all__ = [
    "blank_to_null",
    "chord_length",
    "file_year",
    "fixed_width_fields",
    "haversine_km",
    "parse_compact_date",
    "parse_int64",
    "rounded_mean",
    "season_of",
    "strip_ws",
    "tenths",
    "unit_vector",
]
