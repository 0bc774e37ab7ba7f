"""Published values that the supplier takes back by flagging them as bad later."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climalake.functions.numbers import parse_int64
from climalake.operators.cleaning import in_file_year, is_country, is_unflagged, parsed_date
from climalake.schemas import DAILY_ELEMENTS, DAILY_KEYS, DAILY_MEASURES, DEFAULT_COUNTRY


def withdrawn_observations(raw: DataFrame, prefix: str = DEFAULT_COUNTRY,
                           elements: Sequence[str] = DAILY_ELEMENTS) -> DataFrame:
    """Station, date and element whose last delivery holds only flagged rows.

    Only values that had been published before count; ``old_value`` is what the
    station-by-day table holds.  One unflagged row in the last delivery keeps the
    value.  Deliveries follow each other by arrival time, then by file name.
    """
    value = F.when(is_unflagged(), parse_int64("data_value"))
    rows = raw.where(is_country(prefix) & F.col("element").isin(list(elements))).where(
        F.coalesce(in_file_year(), F.lit(False))).select(
        F.col("id").alias("station_id"), parsed_date().alias("obs_date"), "element",
        # True sorts last, so the greatest of a delivery tells whether any row is unflagged.
        F.struct("landed_at", "src_file", is_unflagged().alias("good")).alias("delivery"),
        value.alias("value"))
    keys = ["station_id", "obs_date", "element"]
    # Deliveries hold text, so they are aggregated in sorted order.  Few rows share a key: sorting them
    # before the shuffle too, for partial results, would cost much and save little.
    grouped = rows.repartition(*keys).groupBy(*keys).agg(
        F.max("delivery").alias("last"), F.min("value").alias("least"),
        F.max("value").alias("greatest"), F.avg("value").alias("mean"))
    published = F.when(F.col("element") == "TAVG", F.col("mean")).otherwise(
        F.when(F.col("element") == "TMIN", F.col("least")).otherwise(F.col("greatest"))
        .try_cast("int").cast("double"))
    return grouped.where("not last.good and greatest is not null").select(
        "station_id", "obs_date", "element", F.col("last.src_file").alias("withdrawn_by"),
        F.col("last.landed_at").alias("withdrawn_at"), published.alias("old_value"))


def without_withdrawn(daily: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """The station-days that hold a withdrawn measure, with that measure set to NULL."""
    taken = withdrawn.groupBy(*DAILY_KEYS).agg(F.collect_set(F.lower("element")).alias("taken"))
    kept = lambda measure: F.when(~F.array_contains("taken", measure), F.col(measure)).alias(measure)
    return daily.join(taken, DAILY_KEYS).select(*DAILY_KEYS, *map(kept, DAILY_MEASURES))
