"""Cleaning raw observation rows into the lake, and staging lake rows for the pivot.

One rule decides whether a raw row is clean, and it is written once here as
column expressions so that ingest, reports, quarantine and streaming jobs all
agree on it:

* the station id starts with the country prefix (case-sensitive),
* the quality flag is NULL or empty (a space or a letter rejects the row),
* the date is eight digits forming a real calendar date in the data year of
  the file that delivered it (the four leading characters of its name).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climalake.functions.dates import file_year, parse_compact_date
from climalake.functions.numbers import parse_int64
from climalake.schemas import DAILY_ELEMENTS, DEFAULT_COUNTRY, LAKE_COLUMNS

# Reasons a raw row is not loaded, in the order they are tested.
DROP_REASONS = ["other_country", "flagged", "bad_date", "wrong_year"]


def is_country(prefix: str = DEFAULT_COUNTRY) -> Column:
    return F.col("id").startswith(prefix)


def is_unflagged() -> Column:
    """No quality flag: NULL (how CSV readers give an empty field) or empty text."""
    return F.col("q_flag").isNull() | (F.col("q_flag") == "")


def parsed_date() -> Column:
    return parse_compact_date("date")


def in_file_year(year: Column | None = None) -> Column:
    """The parsed date falls in the data year of its file (or in ``year``)."""
    y = file_year("src_file") if year is None else year
    return F.year(parsed_date()) == y


def drop_reason(prefix: str = DEFAULT_COUNTRY) -> Column:
    """The first reason a raw row is not loaded, or NULL when it is kept."""
    return (F.when(~is_country(prefix), F.lit("other_country"))
            .when(~is_unflagged(), F.lit("flagged"))
            .when(parsed_date().isNull(), F.lit("bad_date"))
            .when(~in_file_year(), F.lit("wrong_year")))


def is_clean(prefix: str = DEFAULT_COUNTRY) -> Column:
    """True for a raw row that belongs in the lake."""
    return (is_country(prefix) & is_unflagged()
            & F.coalesce(in_file_year(), F.lit(False)))


def clean_observations(raw: DataFrame, prefix: str = DEFAULT_COUNTRY,
                       keep_source: bool = False) -> DataFrame:
    """Clean raw rows as the lake holds them.

    Output columns: id, date (parsed), year (the file's data year), element,
    data_value, m_flag, s_flag and obs_time unchanged as text.  Exact repeats
    and corrections stay separate rows; nothing is merged here.  With
    ``keep_source`` the delivering ``src_file`` is carried along too.
    """
    cols = [
        F.col("id"),
        parsed_date().alias("date"),
        file_year("src_file").alias("year"),
        F.col("element"), F.col("data_value"), F.col("m_flag"), F.col("s_flag"),
        F.col("obs_time"),
    ]
    if keep_source:
        cols.append(F.col("src_file"))
    # The cheap prefix and flag tests run first; the date is parsed only for survivors.
    return raw.where(is_country(prefix) & is_unflagged()).where(
        F.coalesce(in_file_year(), F.lit(False))).select(*cols)


def stage_observations(lake: DataFrame, elements: Sequence[str] = DAILY_ELEMENTS,
                       keep: Sequence[str] = ()) -> DataFrame:
    """Typed staging rows of the daily elements.

    Keeps rows whose element is exactly one of ``elements`` and whose value,
    with surrounding spaces removed, is a plain signed 64-bit integer (the
    sentinel -9999 is such an integer and stays).  Columns: station_id,
    obs_date, element, data_value (bigint), m_flag, s_flag, obs_time and those
    named in ``keep``.
    """
    value = parse_int64("data_value")
    return (lake.where(F.col("element").isin(list(elements)))
            .select(
                F.col("id").alias("station_id"),
                F.col("date").alias("obs_date"),
                F.col("element"),
                value.alias("data_value"),
                F.col("m_flag"), F.col("s_flag"), F.col("obs_time"), *keep,
            ).where(F.col("data_value").isNotNull()))


def quarantine_reason(prefix: str = DEFAULT_COUNTRY,
                      elements: Sequence[str] = DAILY_ELEMENTS) -> Column:
    """Why an unflagged country row cannot be loaded, or NULL when it loads."""
    return (F.when(parsed_date().isNull(), F.lit("bad_date"))
            .when(~in_file_year(), F.lit("wrong_year"))
            .when(F.col("element").isin(list(elements)) & parse_int64("data_value").isNull(),
                  F.lit("bad_value")))


def quarantine_bad_observations(raw: DataFrame, prefix: str = DEFAULT_COUNTRY,
                                elements: Sequence[str] = DAILY_ELEMENTS) -> DataFrame:
    """The country's unflagged raw rows that cannot be loaded, with the reason.

    All raw columns are kept unchanged, plus ``reason``: ``bad_date``,
    ``wrong_year`` or ``bad_value`` (a daily element whose value is not an
    integer).  Repeated raw rows are repeated here.
    """
    return (raw.where(is_country(prefix) & is_unflagged())
            .withColumn("reason", quarantine_reason(prefix, elements))
            .where(F.col("reason").isNotNull()))


def lake_columns(df: DataFrame) -> DataFrame:
    return df.select(*LAKE_COLUMNS)


def latest_observations(raw: DataFrame, prefix: str = DEFAULT_COUNTRY) -> DataFrame:
    """The current value of every clean station, date and element: its latest delivery.

    Corrections arrive as the same station, date and element in a later
    file.  Each key keeps the row of the latest arrival (ties by file name,
    then by value), found with a max over an ordered struct, which Spark
    aggregates partially on every task, so a key delivered many times never
    gathers its copies in one place.  ``copies`` counts every clean delivery
    of the key and ``files`` the distinct files.
    """
    clean = raw.where(is_clean(prefix)).select(
        "id", parsed_date().alias("date"), "element", "data_value", "m_flag", "s_flag",
        "obs_time", "src_file", "landed_at")
    last = F.max(F.struct("landed_at", "src_file", "data_value", "m_flag", "s_flag", "obs_time"))
    g = clean.groupBy("id", "date", "element").agg(
        last.alias("last"), F.count(F.lit(1)).alias("copies"),
        F.countDistinct("src_file").alias("files"))
    return g.select("id", "date", "element", F.col("last.data_value").alias("data_value"),
                    F.col("last.m_flag").alias("m_flag"), F.col("last.s_flag").alias("s_flag"),
                    F.col("last.obs_time").alias("obs_time"),
                    F.col("last.src_file").alias("src_file"),
                    F.col("last.landed_at").alias("landed_at"), "copies", "files")
