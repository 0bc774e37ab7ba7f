"""The station-by-day table: pivot of staged rows, and the merge (upsert) into it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climalake.schemas import DAILY_KEYS, DAILY_SCHEMA


def _value_of(element: str):
    return F.when(F.col("element") == element, F.col("data_value"))


def pivot_daily(staged: DataFrame, latest: Sequence[str] = ()) -> DataFrame:
    """One row per station and day with the six measures.

    Repeated reports of an element resolve by the least TMIN, the greatest
    TMAX, PRCP, SNWD and MDPR, and the mean of all TAVG reports (each report
    counts, so a repeat weighs twice).  A missing element gives NULL, and so does
    a value that no 32-bit integer holds.  The
    pivot is a single hash aggregate with conditional aggregates, so Spark
    combines map-side before the shuffle on (station_id, obs_date).  Columns named
    in ``latest`` are added with their greatest value.
    """
    return (staged.groupBy(*DAILY_KEYS).agg(
        F.min(_value_of("TMIN")).try_cast("int").alias("tmin"),
        F.max(_value_of("TMAX")).try_cast("int").alias("tmax"),
        F.avg(_value_of("TAVG")).cast("double").alias("tavg"),
        F.max(_value_of("PRCP")).try_cast("int").alias("prcp"),
        F.max(_value_of("SNWD")).try_cast("int").alias("snwd"),
        F.max(_value_of("MDPR")).try_cast("int").alias("mdpr"),
        *(F.max(c).alias(c) for c in latest),
    ))


def daily_columns(df: DataFrame) -> DataFrame:
    """Project and type a frame to the station-by-day schema, by name."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in DAILY_SCHEMA])


def merge_daily(target: DataFrame, source: DataFrame,
                keys: Sequence[str] = DAILY_KEYS) -> DataFrame:
    """Upsert ``source`` into ``target`` by key.

    Target rows whose key is absent from the source stay unchanged (a target
    key stored twice stays twice); every source row is taken once, replacing
    all measures of a matching key, NULL included.  Nothing is deleted.
    Expressed as a left anti join plus a union, so Catalyst picks the join
    strategy and reuses the source's hash partitioning when it has one.
    """
    source = daily_columns(source)
    untouched = target.join(source.select(*keys), list(keys), "left_anti")
    return daily_columns(untouched).unionByName(source)


def duplicate_key_count(df: DataFrame, keys: Sequence[str] = DAILY_KEYS) -> int:
    """Number of keys occurring more than once (a small aggregate action)."""
    return (df.groupBy(*keys).count().where(F.col("count") > 1).count())


def require_unique_keys(df: DataFrame, keys: Sequence[str] = DAILY_KEYS) -> None:
    """Fail before a merge when the source repeats a key."""
    n = duplicate_key_count(df, keys)
    if n:
        raise ValueError("merge source repeats %d keys of %s" % (n, list(keys)))


def in_date_range(df: DataFrame, first, last, date_col: str = "obs_date") -> DataFrame:
    """Rows with ``first <= date <= last`` (dates or ISO strings)."""
    return df.where(F.col(date_col).between(F.lit(first).cast("date"), F.lit(last).cast("date")))
