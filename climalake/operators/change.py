"""How the climate changed: national series, maps of warming and rare rainfall.

All operators take the station-by-day table with measures in tenths, where the
value -9999 means that nothing was measured.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climalake.functions.numbers import measured
from climalake.operators.proximity import pairs_within
from climalake.operators.spatial import banded_edges, points_in_polygons

EULER_GAMMA = 0.5772156649


def _day_mean_sum() -> Column:
    """Minimum plus maximum of a day that has both, as a whole number of twentieths of a degree."""
    return (measured("tmin") + measured("tmax")).cast("bigint")


def station_monthly_values(daily: DataFrame) -> DataFrame:
    """Mean temperature (°C) and mean daily precipitation (mm) per station, year and month."""
    both, rain = _day_mean_sum(), measured("prcp").cast("bigint")
    return daily.groupBy("station_id", F.year("obs_date").alias("year"),
                         F.month("obs_date").alias("month")).agg(
        (F.sum(both) / (F.count(both) * 20)).alias("temp_c"),
        (F.sum(rain) / (F.count(rain) * 10)).alias("prcp_mm"))


def station_yearly_anomalies(daily: DataFrame, first_year: int = 1991,
                             last_year: int = 2020) -> DataFrame:
    """Sum and number of a station's monthly anomalies in each year.

    An anomaly is the distance of a monthly value from the station's own mean for
    that calendar month over the reference years; without one there is no anomaly.
    So neither a warm site nor a missing winter shifts a year.
    """
    of_month = Window.partitionBy("station_id", "month")
    in_reference = F.col("year").between(first_year, last_year)
    anomaly = lambda c: F.col(c) - F.avg(F.when(in_reference, F.col(c))).over(of_month)
    months = station_monthly_values(daily).select(
        "station_id", "year", anomaly("temp_c").alias("temp"), anomaly("prcp_mm").alias("prcp"))
    return months.groupBy("station_id", "year").agg(
        F.sum("temp").alias("temp"), F.count("temp").alias("n_temp"),
        F.sum("prcp").alias("prcp"), F.count("prcp").alias("n_prcp")
    ).where("n_temp > 0 or n_prcp > 0")


def national_climate_series(daily: DataFrame, members: DataFrame, centroids: DataFrame,
                            first_year: int = 1991, last_year: int = 2020) -> DataFrame:
    """Temperature and precipitation anomaly of the country per year, weighted by area.

    ``members`` pairs station_id with every region feature_id it lies in, and
    ``centroids`` has feature_id, area (square degrees) and region_lat.  Anomalies
    are averaged within a region first, so many stations in one region don't count
    for more than the region's share of the country.  ``temp_area_share`` says how
    much of the country had a temperature.
    """
    regions = centroids.select("feature_id", F.coalesce(
        F.col("area") * F.cos(F.radians("region_lat")), F.lit(0.0)).alias("weight"))
    # One row for each region of the country.
    regions = regions.withColumn("country", F.sum("weight").over(Window.partitionBy(F.lit(0))))
    located = station_yearly_anomalies(daily, first_year, last_year).join(
        members.select("station_id", "feature_id").distinct(), "station_id")
    mean = lambda c: F.sum(c) / F.nullif(F.sum("n_" + c), F.lit(0))
    regional = located.groupBy("year", "feature_id").agg(
        mean("temp").alias("temp"), mean("prcp").alias("prcp")).join(regions, "feature_id")
    weight = lambda c: F.sum(F.when(F.col(c).isNotNull(), F.col("weight")))
    weighted = lambda c: F.sum(F.col(c) * F.col("weight")) / F.nullif(weight(c), F.lit(0.0))
    national = regional.groupBy("year").agg(
        weighted("temp").alias("temp_anomaly_c"), weighted("prcp").alias("prcp_anomaly_mm"),
        (F.coalesce(weight("temp"), F.lit(0.0)) / F.max("country")).alias("temp_area_share"))
    stations = located.groupBy("year").agg(F.countDistinct("station_id").alias("stations"))
    return national.join(stations, "year").select(
        "year", "temp_anomaly_c", "prcp_anomaly_mm", "stations", "temp_area_share")


def period_changes(daily: DataFrame, earlier: tuple[int, int], later: tuple[int, int]) -> DataFrame:
    """Change of mean temperature (°C) between two periods per station and calendar month."""
    total = _day_mean_sum()
    year = F.year("obs_date")

    def mean(period: tuple[int, int]) -> Column:
        value = F.when(year.between(*period), total)
        return F.sum(value) / F.nullif(F.count(value) * 20, F.lit(0))
    months = daily.where(year.between(*earlier) | year.between(*later)).groupBy(
        "station_id", F.month("obs_date").alias("month"))
    return months.agg((mean(later) - mean(earlier)).alias("change_c")).where("change_c is not null")


def grid_cells(vertices: DataFrame, step: float = 1.0) -> DataFrame:
    """Centres of all cells of a regular grid (latitude, longitude) that a polygon contains.

    Candidates come from the bounding box of each polygon, so their number follows
    the area of the country and not that of the globe.
    """
    boxes = vertices.groupBy("feature_id", "part_no").agg(*(
        f(c).alias(n) for n, f, c in [("x1", F.min, "x"), ("x2", F.max, "x"),
                                      ("y1", F.min, "y"), ("y2", F.max, "y")]))
    along = lambda a, b: F.explode(F.sequence(F.floor(F.col(a) / step), F.floor(F.col(b) / step)))
    centre = lambda c: (F.col(c) + 0.5) * step
    points = (boxes.withColumn("i", along("x1", "x2")).withColumn("j", along("y1", "y2"))
              .select(centre("i").alias("x"), centre("j").alias("y")))
    inside = points_in_polygons(points, banded_edges(vertices))
    return inside.select(F.col("y").alias("latitude"), F.col("x").alias("longitude")).distinct()


def temperature_change_grid(daily: DataFrame, stations: DataFrame, vertices: DataFrame,
                            earlier: tuple[int, int] = (1961, 1990),
                            later: tuple[int, int] = (1991, 2020),
                            radius_km: float = 300.0) -> DataFrame:
    """Warming between two periods on a one-degree grid, per calendar month.

    A cell takes the changes of the stations within ``radius_km``, weighted by the
    inverse square of the distance; stations in the cell's very centre decide alone.
    ``stations`` has one row (station_id, latitude, longitude) for each station.
    """
    cells = grid_cells(vertices).withColumn("station_id", F.concat_ws(",", "latitude", "longitude"))
    near = (pairs_within(cells, stations, radius_km)
            .join(cells.withColumnRenamed("station_id", "cell"), "cell"))
    joined = near.join(period_changes(daily, earlier, later), "station_id")
    away = F.col("distance_km") > 0
    weight = F.when(away, 1 / F.pow("distance_km", F.lit(2)))
    return joined.groupBy("latitude", "longitude", "month").agg(
        F.count(F.lit(1)).alias("stations"),
        F.coalesce(F.avg(F.when(~away, F.col("change_c"))),
                   F.sum(weight * F.col("change_c")) / F.sum(weight)).alias("change_c"))


def precipitation_return_levels(daily: DataFrame, least_years: int = 10) -> DataFrame:
    """Daily precipitation (mm) exceeded once in 10, 50 and 100 years on average, per station.

    The wettest day of each year follows a Gumbel distribution, which is fitted by
    its mean and standard deviation.  Stations with fewer than ``least_years`` years
    are left out.
    """
    yearly = (daily.where("prcp >= 0").groupBy("station_id", F.year("obs_date").alias("year"))
              .agg((F.max("prcp") / 10).alias("wettest")))
    fitted = yearly.groupBy("station_id").agg(
        F.count(F.lit(1)).cast("int").alias("years"), F.avg("wettest").alias("mean"),
        # Rounding must not give equal years a spread.
        F.when(F.min("wettest") < F.max("wettest"), F.stddev_samp("wettest")).otherwise(0.0)
        .alias("deviation"), F.min("wettest").alias("least")).where(F.col("years") >= least_years)
    scale = F.col("deviation") * (math.sqrt(6) / math.pi)

    def level(years: int) -> Column:
        rare = -math.log(-math.log(1 - 1 / years)) - EULER_GAMMA
        return F.when(F.col("deviation") == 0, F.col("least")).otherwise(F.col("mean") + scale * rare)
    return fitted.select("station_id", "years", *(
        level(n).alias("rl{0}_mm".format(n)) for n in (10, 50, 100)))
