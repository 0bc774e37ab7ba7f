"""Climate indices: drought by region, and climate zones by station.

Both take the station-by-day table with measures in tenths, where the value -9999
means that nothing was measured.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climalake.functions.numbers import measured

SPI_LIMIT = 3.09
MEAN_MONTH_DAYS = 30.4375


def gamma_share(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Share of a gamma distribution of scale 1 that lies below ``x``, for positive numbers.

    Sums the power series of the incomplete gamma function.  All terms are
    positive, so nothing cancels, and they shrink as soon as they outnumber ``x``.
    """
    log_first = shape * np.log(x) - x - np.array([math.lgamma(k + 1) for k in shape])
    term = total = np.ones(len(x))
    place = 0
    while len(x) and (term > 1e-16 * total).any():
        place += 1
        term = term * x / (shape + place)
        # Large x would overflow the plain sum; what is taken out returns in log_first.
        size = np.where(total > 1e200, total, 1.0)
        term, total, log_first = term / size, total / size + term / size, log_first + np.log(size)
    return np.minimum(np.exp(log_first + np.log(total)), 1.0)


def _standard_scores(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
    normal = NormalDist()
    least = normal.cdf(-SPI_LIMIT)
    for value, zeros, shape, scale in batches:
        chance = zeros.to_numpy(float).copy()
        wet = (value > 0).to_numpy()
        k = shape.to_numpy(float)[wet]
        chance[wet] += (1 - chance[wet]) * gamma_share(k, value.to_numpy(float)[wet] / scale.to_numpy(float)[wet])
        yield pd.Series([normal.inv_cdf(p) for p in np.clip(chance, least, 1 - least)], dtype=float)


def regional_monthly_totals(daily: DataFrame, members: DataFrame) -> DataFrame:
    """Precipitation (mm) per region feature, year and month: mean day times days of the month."""
    of_station = daily.where("prcp >= 0").groupBy(
        "station_id", F.trunc("obs_date", "month").alias("first_day")).agg(
        F.sum(F.col("prcp").cast("bigint")).alias("tenths"), F.count(F.lit(1)).alias("days"))
    days = F.dayofmonth(F.last_day("first_day"))
    return of_station.join(members.select("station_id", "feature_id").distinct(), "station_id").groupBy(
        "feature_id", "first_day").agg((F.sum("tenths") / (F.sum("days") * 10)).alias("day_mm")).select(
        "feature_id", F.year("first_day").alias("year"), F.month("first_day").alias("month"),
        (F.col("day_mm") * days).alias("month_mm"))


def drought_index(daily: DataFrame, members: DataFrame, regions: DataFrame,
                  least_years: int = 30) -> DataFrame:
    """Standardized precipitation index of three months per region, year and month.

    The total of a month and the two before it is placed in a gamma distribution
    fitted to the same months of all years, and given as a standard score: -2 is
    very dry and 2 very wet, in any region and season.  Calendar months with fewer
    than ``least_years`` totals are left out; without two different positive
    totals there is no score.  ``members`` pairs station_id with each feature_id it
    lies in, and ``regions`` names them (feature_id, region).
    """
    number = F.col("year") * 12 + F.col("month")
    # A region has one row for each month on record, so its window stays small.
    three = Window.partitionBy("feature_id").orderBy("number").rangeBetween(-2, 0)
    totals = regional_monthly_totals(daily, members).withColumn("number", number).select(
        "feature_id", "year", "month", F.sum("month_mm").over(three).alias("prcp_mm"),
        F.count(F.lit(1)).over(three).alias("months")).where("months = 3")

    sample = Window.partitionBy("feature_id", "month")
    wet = F.when(F.col("prcp_mm") > 0, F.col("prcp_mm"))
    fitted = totals.select(
        "feature_id", "year", "month", "prcp_mm", F.count(F.lit(1)).over(sample).alias("size"),
        F.avg(F.when(F.col("prcp_mm") > 0, 0.0).otherwise(1.0)).over(sample).alias("zeros"),
        F.avg(wet).over(sample).alias("mean"), F.avg(F.ln(wet)).over(sample).alias("mean_log"),
        # Rounding must not make equal totals differ.
        (F.max(wet).over(sample) > F.min(wet).over(sample) * (1 + 1e-12)).alias("varies")
    ).where(F.col("size") >= least_years)
    spread = F.ln("mean") - F.col("mean_log")
    shape = (1 + F.sqrt(1 + 4 * spread / 3)) / (4 * spread)
    score = F.pandas_udf(_standard_scores, "double")
    scored = fitted.where("varies").withColumn("shape", shape).select(
        "feature_id", "year", "month", "prcp_mm",
        score("prcp_mm", "zeros", "shape", F.col("mean") / F.col("shape")).alias("spi"))
    even = fitted.where("not coalesce(varies, false)").select(
        "feature_id", "year", "month", "prcp_mm", F.lit(None).cast("double").alias("spi"))
    return scored.unionByName(even).join(regions.select("feature_id", "region"), "feature_id").select(
        "feature_id", "region", "year", "month", "prcp_mm", "spi")


def _zone() -> Column:
    """Köppen-Geiger type from a period's yearly figures; the first that holds."""
    dry = 2 * F.col("mean") + F.when(F.col("summer") >= 0.7 * F.col("rain"), 28) \
        .when(F.col("summer") <= 0.3 * F.col("rain"), 0).otherwise(14)
    summers = F.when(F.col("warmest") >= 22, "a").when(F.col("mild") >= 4, "b") \
        .when(F.col("coldest") < -38, "d").otherwise("c")
    return (F.when(F.col("warmest") <= 0, "EF").when(F.col("warmest") < 10, "ET")
            .when(F.col("rain") < 5 * dry, "BW").when(F.col("rain") < 10 * dry, "BS")
            .when(F.col("coldest") >= 18, "A")
            .otherwise(F.concat(F.when(F.col("coldest") > 0, "C").otherwise("D"), summers)))


def climate_zone_shift(daily: DataFrame, earlier: tuple[int, int] = (1961, 1990),
                       later: tuple[int, int] = (1991, 2020)) -> DataFrame:
    """Each station's climate zone in two periods, from its monthly temperature and precipitation.

    Stations need both measures in every calendar month of both periods.
    """
    year = F.year("obs_date")
    both, rain = (measured("tmin") + measured("tmax")).cast("bigint"), measured("prcp").cast("bigint")
    months = daily.where(year.between(*earlier) | year.between(*later)).groupBy(
        "station_id", year.between(*later).alias("later"), F.month("obs_date").alias("month")).agg(
        (F.sum(both) / F.nullif(F.count(both) * 20, F.lit(0))).alias("t"),
        (F.sum(rain) / F.nullif(F.count(rain) * 10, F.lit(0)) * MEAN_MONTH_DAYS).alias("p"))
    periods = months.where("t is not null and p is not null").groupBy("station_id", "later").agg(
        F.count(F.lit(1)).alias("months"), F.max("t").alias("warmest"), F.min("t").alias("coldest"),
        F.avg("t").alias("mean"), F.count_if(F.col("t") > 10).alias("mild"), F.sum("p").alias("rain"),
        F.sum(F.when(F.col("month").between(4, 9), F.col("p")).otherwise(0.0)).alias("summer"))
    zones = periods.where("months = 12").select("station_id", "later", _zone().alias("zone"))
    return zones.groupBy("station_id").agg(
        F.max(F.when(~F.col("later"), F.col("zone"))).alias("zone_before"),
        F.max(F.when(F.col("later"), F.col("zone"))).alias("zone_after")
    ).where("zone_before is not null and zone_after is not null")
