"""Climate analytics on the station-by-day table.

Windows used here are partitioned by station and ordered by date.  A station's
window partition holds at most one row per calendar day, so its size is
bounded by the calendar (about 46,000 days since 1900), not by how many rows
the station delivered.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climalake.functions.dates import season_of
from climalake.functions.numbers import parse_int64
from climalake.operators.climate import join_location

DATA_END = _dt.date(2025, 6, 30)


def daily_completeness(daily: DataFrame, data_end: _dt.date = DATA_END) -> DataFrame:
    """Share of calendar days each station reported per year, overall and per measure.

    ``days_in_year`` counts the year's days up to ``data_end`` (the last day
    the data can cover), so a partial final year is not penalised.
    """
    # One row per station-day first (repeated rows collapse map-side), then plain
    # sums per year: no distinct aggregate has to expand the rows.
    per_day = daily.groupBy("station_id", "obs_date").agg(
        F.max(F.col("tmax").isNotNull().cast("int")).alias("has_tmax"),
        F.max(F.col("tmin").isNotNull().cast("int")).alias("has_tmin"),
        F.max(F.col("prcp").isNotNull().cast("int")).alias("has_prcp"))
    g = per_day.groupBy("station_id", F.year("obs_date").alias("year")).agg(
        F.count(F.lit(1)).alias("days_any"),
        F.sum("has_tmax").cast("bigint").alias("days_tmax"),
        F.sum("has_tmin").cast("bigint").alias("days_tmin"),
        F.sum("has_prcp").cast("bigint").alias("days_prcp"),
    )
    start = F.make_date("year", F.lit(1), F.lit(1))
    end = F.least(F.make_date("year", F.lit(12), F.lit(31)), F.lit(data_end))
    days = (F.datediff(end, start) + 1).cast("int")
    return g.select("station_id", "year", days.alias("days_in_year"), "days_any", "days_tmax",
                    "days_tmin", "days_prcp",
                    (F.col("days_any") / days).alias("completeness"))


def heat_wave_spells(daily: DataFrame, threshold: int = 300, min_days: int = 3) -> DataFrame:
    """Runs of consecutive hot days per station (gaps-and-islands).

    A hot day has some row with ``tmax > threshold``.  Consecutive hot dates
    share ``date - row_number``, which labels each run without a self-join.
    """
    hot = (daily.where(F.col("tmax") > threshold)
           .groupBy("station_id", "obs_date").agg(F.max("tmax").alias("tmax")))
    w = Window.partitionBy("station_id").orderBy("obs_date")
    runs = hot.withColumn("run", F.date_sub("obs_date", F.row_number().over(w)))
    spells = runs.groupBy("station_id", "run").agg(
        F.min("obs_date").alias("start_date"), F.max("obs_date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"), F.max("tmax").cast("int").alias("peak_tmax"))
    return spells.where(F.col("days") >= min_days).select(
        "station_id", "start_date", "end_date", "days", "peak_tmax")


def coverage_gaps(lake: DataFrame, threshold: int = 30) -> DataFrame:
    """Runs of more than ``threshold`` missing days between two reports of a station and element.

    Any clean row is a report, whatever its value.  Days before the first and
    after the last report are no gap.
    """
    reported = lake.select(F.col("id").alias("station_id"), "element", "date").distinct()
    w = Window.partitionBy("station_id", "element").orderBy("date")
    missing = F.datediff("date", "before") - 1
    return (reported.withColumn("before", F.lag("date").over(w)).where(missing > threshold)
            .select("station_id", "element", F.date_add("before", 1).alias("gap_start"),
                    F.date_sub("date", 1).alias("gap_end"), missing.alias("missing_days")))


def spread_multiday_precipitation(lake: DataFrame, longest: int = 366) -> DataFrame:
    """Daily precipitation with multi-day totals spread over the days they cover.

    A total (MDPR) with its number of days (DAPR, 1 to ``longest``) covers the
    days up to its date, each with an equal share.  A reported value (PRCP) is
    never replaced, and a day that several totals cover takes the share of the
    one that ends first.  Negative values are no measurements.
    """
    def greatest(element):
        return F.max(F.when(F.col("element") == element, F.col("value"))).alias(element.lower())

    days = (lake.where(F.col("element").isin("PRCP", "MDPR", "DAPR"))
            .select(F.col("id").alias("station_id"), "date", "element",
                    parse_int64("data_value").alias("value")).where(F.col("value") >= 0)
            .groupBy("station_id", "date").agg(greatest("PRCP"), greatest("MDPR"), greatest("DAPR")))
    covers = F.when(F.col("mdpr").isNotNull() & F.col("dapr").between(1, longest),
                    F.col("dapr").cast("int"))
    # A row for every day back to the start of a total; days without one give themselves.
    dealt = (days.withColumn("covers", covers)
             .withColumn("back", F.explode(F.sequence(F.lit(0), F.coalesce("covers", F.lit(1)) - 1)))
             .select("station_id", F.date_sub("date", F.col("back")).alias("obs_date"),
                     F.when(F.col("back") == 0, F.col("prcp")).alias("prcp"),
                     F.when(F.col("covers").isNotNull(), F.struct(
                         "date", (F.col("mdpr") / 10 / F.col("covers")).alias("share"))).alias("total")))
    found = dealt.groupBy("station_id", "obs_date").agg(
        F.max("prcp").alias("prcp"), F.min("total").alias("total"))
    return (found.where(F.col("prcp").isNotNull() | F.col("total").isNotNull())
            .select("station_id", "obs_date",
                    F.coalesce(F.col("prcp") / 10, F.col("total.share")).alias("prcp_mm"),
                    F.when(F.col("prcp").isNotNull(), "reported").otherwise("spread").alias("source")))


def wet_day_frequency(daily: DataFrame, locations: DataFrame, wet_tenths: int = 10) -> DataFrame:
    """Per district and month: reported precipitation days, wet days and their share."""
    j = join_location(daily.where(F.col("prcp").isNotNull()), locations)
    g = j.groupBy("region", "city", F.year("obs_date").alias("year"),
                  F.month("obs_date").alias("month")).agg(
        F.count(F.lit(1)).alias("prcp_days"),
        F.count_if(F.col("prcp") >= wet_tenths).alias("wet_days"))
    return g.withColumn("wet_share", F.col("wet_days") / F.col("prcp_days"))


def snow_cover_days(daily: DataFrame) -> DataFrame:
    """Days with snow on the ground per station and winter season (July to June)."""
    d = (daily.where(F.col("snwd").isNotNull())
         .groupBy("station_id", "obs_date").agg(F.max("snwd").alias("snwd")))
    snowy = F.when(F.col("snwd") > 0, F.col("obs_date"))
    return d.groupBy("station_id", season_of("obs_date").alias("season")).agg(
        F.count(F.lit(1)).alias("snwd_days"),
        F.count(snowy).alias("snow_days"),
        F.min(snowy).alias("first_snow"), F.max(snowy).alias("last_snow"),
        F.max("snwd").cast("int").alias("max_snwd"))


def rolling_30day_precipitation(daily: DataFrame, days: int = 30) -> DataFrame:
    """Per station and reported day, precipitation over the ``days`` calendar days ending it.

    A range frame over the day number counts calendar days, so missing days
    add nothing and are not counted.
    """
    d = (daily.where(F.col("prcp").isNotNull())
         .groupBy("station_id", "obs_date").agg(F.max("prcp").alias("prcp")))
    w = (Window.partitionBy("station_id").orderBy(F.unix_date("obs_date"))
         .rangeBetween(-(days - 1), 0))
    return d.select("station_id", "obs_date", F.col("prcp").cast("int").alias("prcp"),
                    F.sum("prcp").over(w).cast("bigint").alias("prcp_30d"),
                    F.count("prcp").over(w).cast("int").alias("days_30d"))


def station_temperature_trend(daily: DataFrame, min_days: int = 20, min_years: int = 10,
                              at_year: int = 2000) -> DataFrame:
    """Least-squares trend of annual mean maximum temperature per station.

    Years with at least ``min_days`` maximum readings give an annual mean;
    stations with at least ``min_years`` such years get the OLS slope (per
    decade) and the fitted value at ``at_year``, from ``regr_slope`` and
    ``regr_intercept`` aggregates.
    """
    annual = (daily.where(F.col("tmax").isNotNull())
              .groupBy("station_id", F.year("obs_date").alias("year"))
              .agg(F.avg(F.col("tmax") / 10.0).alias("v"), F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= min_days))
    x = F.col("year").cast("double")
    g = annual.groupBy("station_id").agg(
        F.count(F.lit(1)).cast("int").alias("years"),
        F.regr_slope("v", x).alias("slope"),
        F.regr_intercept("v", x).alias("intercept"))
    return g.where(F.col("years") >= min_years).select(
        "station_id", "years", (F.col("slope") * 10).alias("slope_per_decade"),
        (F.col("intercept") + F.col("slope") * at_year).alias("mean_2000"))


QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95]


def approx_monthly_temperature_quantiles(daily: DataFrame, locations: DataFrame,
                                         accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of daily maximum temperature per region and month.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    groups aggregate partially on every task and no group is sorted whole.
    With ``accuracy`` 10000 the rank error is at most n/10000.
    """
    j = join_location(daily.where(F.col("tmax").isNotNull()), locations)
    g = j.groupBy("region", F.year("obs_date").alias("year"),
                  F.month("obs_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("tmax") / 10.0, QUANTILES, accuracy).alias("q"))
    names = ["p05", "p25", "p50", "p75", "p95"]
    return g.select("region", "year", "month", "n",
                    *[F.col("q")[i].alias(nm) for i, nm in enumerate(names)])
