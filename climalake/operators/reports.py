"""Data-quality and ingest reports over raw rows, the lake and the daily table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climalake.functions.dates import file_year, parse_compact_date, utc_date
from climalake.functions.numbers import parse_int64
from climalake.operators.cleaning import drop_reason, is_clean
from climalake.schemas import DAILY_ELEMENTS, DAILY_KEYS, DAILY_MEASURES, DEFAULT_COUNTRY

LAKE_COLUMN_COUNT = 8


def observation_quality_report(raw: DataFrame, prefix: str = DEFAULT_COUNTRY) -> DataFrame:
    """Per delivered file: rows read, kept and dropped for each reason.

    Every raw row counts once, under the first reason that applies
    (other_country, flagged, bad_date, wrong_year), otherwise as kept.  The
    column-count rule of the cleaned rows (eight columns, ``> 0``) is
    reported as ``column_count`` and ``passed``.  One conditional-count
    aggregate per file, combined map-side.
    """
    r = raw.select("src_file", drop_reason(prefix).alias("reason"))

    def n(reason):
        return F.count_if(F.col("reason") == reason).alias(reason)

    return r.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows_read"),
        n("other_country"), n("flagged"), n("bad_date"), n("wrong_year"),
        F.count_if(F.col("reason").isNull()).alias("kept"),
    ).withColumn("column_count", F.lit(LAKE_COLUMN_COUNT)) \
     .withColumn("passed", F.col("column_count") > 0)


def lake_partition_counts(lake: DataFrame) -> DataFrame:
    """Rows and distinct stations per (year, element) partition of the lake."""
    return lake.groupBy("year", "element").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("stations"))


def element_station_counts(staged: DataFrame, glossary: DataFrame) -> DataFrame:
    """Per year and daily element: distinct stations, staged rows and the description."""
    g = staged.groupBy(F.year("obs_date").alias("year"), "element").agg(
        F.countDistinct("station_id").alias("stations"), F.count(F.lit(1)).alias("rows"))
    d = glossary.select(F.col("element_code").alias("element"), "description")
    return g.join(d, "element", "left").select(
        "year", "element", "description", "stations", "rows")


def orphan_observations(lake: DataFrame, stations: DataFrame) -> DataFrame:
    """Clean ids with no station-file entry: rows, first and last date, elements."""
    known = stations.select(F.col("station_id").alias("id")).distinct()
    orphans = lake.join(known, "id", "left_anti")
    return orphans.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"), F.countDistinct("element").alias("elements"))


def duplicate_observation_report(lake_with_source: DataFrame) -> DataFrame:
    """Station, date and element keys reported more than once, and whether copies disagree.

    The sets hold one entry per delivery of a key, and unlike distinct counts
    they need no extra copy of every row.
    """
    return (lake_with_source.groupBy("id", "date", "element").agg(
        F.count(F.lit(1)).alias("copies"),
        F.size(F.collect_set("data_value")).cast("long").alias("distinct_values"),
        F.size(F.collect_set("src_file")).cast("long").alias("files"))
        .where(F.col("copies") >= 2))


def correction_report(raw: DataFrame, prefix: str = DEFAULT_COUNTRY) -> DataFrame:
    """Values that a later file delivers again, beside the value before and the current one.

    Files are ordered by arrival, then name.  Reports within one file count as
    one value, as in the station-by-day table: the least TMIN, the mean TAVG,
    the greatest of the others.
    """
    keys = ["station_id", "obs_date", "element"]
    rows = (raw.where(is_clean(prefix) & F.col("element").isin(list(DAILY_ELEMENTS)))
            .select(F.col("id").alias("station_id"), parse_compact_date("date").alias("obs_date"),
                    "element", "src_file", "landed_at", parse_int64("data_value").alias("value"))
            .where(F.col("value").isNotNull()))
    value = (F.when(F.col("element") == "TMIN", F.min("value"))
             .when(F.col("element") == "TAVG", F.avg("value")).otherwise(F.max("value")))
    files = rows.groupBy(*keys, "landed_at", "src_file").agg(value.cast("double").alias("new_value"))
    w = Window.partitionBy(*keys).orderBy("landed_at", "src_file")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (files.withColumn("delivery_no", F.row_number().over(w))
            .withColumn("old_value", F.lag("new_value").over(w))
            .withColumn("current_value", F.last("new_value").over(whole))
            .where(F.col("delivery_no") > 1)
            .select(*keys, "delivery_no", "src_file", "landed_at", "old_value", "new_value",
                    (F.col("old_value") != F.col("new_value")).alias("corrected"), "current_value"))


def late_arrival_report(raw: DataFrame, lag_limit_days: int = 7) -> DataFrame:
    """Per daily drop file: rows, dated rows, greatest lag and rows later than the limit."""
    drops = raw.where(F.col("src_file").contains("_"))
    d = parse_compact_date("date")
    lag = F.datediff(utc_date("landed_at"), d)
    return drops.select("src_file", "landed_at", d.alias("d"), lag.alias("lag")).groupBy(
        "src_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count("d").alias("dated_rows"),
        F.max("lag").cast("int").alias("max_lag_days"),
        F.count_if(F.col("lag") > lag_limit_days).alias("late_rows"))


def file_year_mismatch_report(raw: DataFrame) -> DataFrame:
    """Rows whose valid date falls outside their file's data year, per file and year."""
    d = parse_compact_date("date")
    r = raw.select("src_file", F.year(d).alias("data_year"),
                   file_year("src_file").alias("fy")).where(F.col("data_year").isNotNull())
    return (r.where(F.col("fy").isNull() | (F.col("data_year") != F.col("fy")))
            .groupBy("src_file", "data_year").agg(F.count(F.lit(1)).alias("rows")))


def tmin_above_tmax_days(daily: DataFrame) -> DataFrame:
    """Station-days whose minimum exceeds the maximum (repeats kept)."""
    return daily.where(F.col("tmin") > F.col("tmax")).select("station_id", "obs_date",
                                                             "tmin", "tmax")


def outlier_observations(staged: DataFrame, sigmas: float = 5.0) -> DataFrame:
    """Staged values more than ``sigmas`` population deviations from their usual values.

    The usual value is the mean of the station, element and calendar month.
    Moments are aggregated per group (partial aggregation, so a heavy station
    spreads over map tasks), then joined back to the rows.
    """
    keys = ["station_id", "element", "m"]
    s = staged.withColumn("m", F.month("obs_date"))
    stats = s.groupBy(*keys).agg(F.avg("data_value").alias("mean"),
                                 F.stddev_pop("data_value").alias("sd"))
    j = s.join(stats.where(F.col("sd") > 0), keys)
    return (j.where(F.abs(F.col("data_value") - F.col("mean")) > F.lit(sigmas) * F.col("sd"))
            .select("station_id", "obs_date", "element", "data_value", "mean", "sd"))


def inventory_vs_observed(inventory: DataFrame, lake: DataFrame) -> DataFrame:
    """Inventory years beside observed years per station and element (full outer)."""
    inv = inventory.select("station_id", "element", "firstyear", "lastyear").distinct()
    obs = lake.groupBy(F.col("id").alias("station_id"), "element").agg(
        F.min(F.year("date")).alias("obs_first_year"),
        F.max(F.year("date")).alias("obs_last_year"),
        F.countDistinct("date").alias("obs_days"))
    return inv.join(obs, ["station_id", "element"], "full_outer").select(
        "station_id", "element", "firstyear", "lastyear", "obs_first_year", "obs_last_year",
        "obs_days")


def silent_stations(stations: DataFrame, daily: DataFrame, as_of: _dt.date,
                    days: int = 30) -> DataFrame:
    """Stations with no report in the ``days`` before ``as_of``, or none at all."""
    a = F.lit(as_of).cast("date")
    last = (daily.where(F.col("obs_date") < a).groupBy("station_id")
            .agg(F.max("obs_date").alias("last_date")))
    ids = stations.select("station_id").distinct()
    j = ids.join(last, "station_id", "left")
    return (j.where(F.col("last_date").isNull() | (F.col("last_date") < F.date_sub(a, days)))
            .select("station_id", "last_date",
                    F.datediff(a, F.col("last_date")).cast("int").alias("days_silent")))


def daily_change_report(before: DataFrame, source: DataFrame) -> DataFrame:
    """Per year, what a full refresh does to the table's distinct keys.

    inserted: source keys absent before; updated: source keys where some
    stored row differs in a measure (NULL against a value differs, NULL
    against NULL is equal); unchanged: source keys whose stored rows all
    match; untouched: stored keys absent from the source.

    Both sides are unioned with a side marker and grouped by key once: the
    least and greatest stored measure tuples equal the source tuple exactly
    when every stored copy does, so no join is needed and partial
    aggregation keeps repeated keys cheap.
    """
    def tagged(df, side):
        return df.select(*DAILY_KEYS, F.struct(*DAILY_MEASURES).alias("t"),
                         F.lit(side).alias("side"))

    u = tagged(before, 0).unionByName(tagged(source, 1))
    stored = F.when(F.col("side") == 0, F.col("t"))
    k = u.groupBy(*DAILY_KEYS).agg(
        F.max((F.col("side") == 0).cast("int")).alias("in_before"),
        F.max((F.col("side") == 1).cast("int")).alias("in_source"),
        F.min(stored).alias("lo"), F.max(stored).alias("hi"),
        F.max(F.when(F.col("side") == 1, F.col("t"))).alias("src"))
    both = (F.col("in_before") == 1) & (F.col("in_source") == 1)
    same = F.col("lo").eqNullSafe(F.col("src")) & F.col("hi").eqNullSafe(F.col("src"))
    return k.groupBy(F.year("obs_date").alias("year")).agg(
        F.count_if((F.col("in_source") == 1) & (F.col("in_before") == 0)).alias("inserted"),
        F.count_if(both & ~same).alias("updated"),
        F.count_if(both & same).alias("unchanged"),
        F.count_if((F.col("in_source") == 0) & (F.col("in_before") == 1)).alias("untouched"),
    )
