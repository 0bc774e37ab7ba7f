"""Climate summaries over the station-by-day table.

Measures are kept in their raw integer units until the final aggregate, and
means are computed from exact integer sums and counts, then rounded once, half
away from zero, to two decimals.  Aggregates skip NULL, and a group without
values gives NULL.  Every station-day weighs the same; a station placed in two
location rows counts twice, as the locations join says.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climalake.functions.numbers import rounded_mean, rounded_quotient, sum_in_parts, tenths

LOCATION_KEYS = ["region", "region_lat", "region_lon", "city"]
# A daily mean is a sum of whole tenths over its number of reports.  Every fraction with up to
# 16 reports, or of up to four decimals, is a whole number of these parts.
TAVG_PARTS = 720_720_000


def join_location(daily: DataFrame, locations: DataFrame) -> DataFrame:
    """Inner join on station id to every location row of the station.

    Stations absent from the locations are dropped; located-nowhere stations
    (NULL region and city) stay.  The location table holds one or a few rows
    per station of one country, so it is joined by key and Spark's adaptive
    execution broadcasts it when its measured size is small.
    """
    return daily.join(locations, "station_id", "inner")


def _by_station(daily: DataFrame, latest: Sequence[str] = (), **period) -> DataFrame:
    """Extremes, sums and counts per station and period, from which groups are made up.

    Rows are summed before they meet the locations, so the join sees a row per
    station and period, and a station with many rows is spread over all tasks.
    """
    whole = ["tmin", "tmax", "prcp", "snwd"]
    return daily.groupBy("station_id", *(c.alias(name) for name, c in period.items())).agg(
        F.min("tmin").alias("tmin"), F.max("tmax").alias("tmax"), F.max("snwd").alias("snwd"),
        *(F.sum(name).alias("sum_" + name) for name in whole),
        sum_in_parts("tavg", TAVG_PARTS).alias("sum_tavg"),
        *(F.count(name).alias("n_" + name) for name in [*whole, "tavg"]),
        *(F.max(name).alias(name) for name in latest))


def _mean(name: str, scale: int = 10, out: str = "decimal(7,2)"):
    return rounded_quotient(F.sum("sum_" + name), F.sum("n_" + name), scale, out)


def _measures():
    return [
        (F.min("tmin").cast("decimal(11,0)") / 10).cast("decimal(7,2)").alias("tmin"),
        _mean("tavg", 10 * TAVG_PARTS).alias("tavg"),
        (F.max("tmax").cast("decimal(11,0)") / 10).cast("decimal(7,2)").alias("tmax"),
        _mean("tmin").alias("avg_tmin"),
        _mean("tmax").alias("avg_tmax"),
        (F.sum("sum_prcp").cast("decimal(20,0)") / 10).cast("decimal(10,2)").alias("total_prcp"),
        F.max("snwd").cast("decimal(10,2)").alias("max_snowd"),
    ]


def monthly_climate(daily: DataFrame, locations: DataFrame, latest: Sequence[str] = ()) -> DataFrame:
    """Seven measures plus the mean snow depth per location group, year and month.

    ``max_snowd`` is the deepest snow; ``avg_snowd`` the mean depth.
    ``total_prcp`` adds up all stations of the group, so it is a station-sum,
    not a rainfall depth.  Columns named in ``latest`` are added with their greatest
    value.
    """
    months = _by_station(daily, latest, year=F.year("obs_date"), month=F.month("obs_date"))
    return (join_location(months, locations).groupBy(*LOCATION_KEYS, "year", "month")
            .agg(*_measures(), _mean("snwd", 1, "decimal(10,2)").alias("avg_snowd"),
                 *(F.max(name).alias(name) for name in latest)))


def yearly_climate(daily: DataFrame, locations: DataFrame) -> DataFrame:
    """The same measures, without the mean snow depth, per location group and year."""
    years = _by_station(daily, year=F.year("obs_date"))
    return join_location(years, locations).groupBy(*LOCATION_KEYS, "year").agg(*_measures())


def yesterday_weather(daily: DataFrame, stations: DataFrame, as_of) -> DataFrame:
    """Previous day's weather per station, name and coordinates.

    ``prcp_mm`` sums precipitation; ``tavg_c`` sums the mean temperature (the
    value an earlier version of this view reported under the precipitation
    name).  Only the day ``as_of - 1`` is read.
    """
    day = F.date_sub(F.lit(as_of).cast("date"), 1)
    d = daily.where(F.col("obs_date") == day)
    # Every distinct station row joins; rows differing only in other columns count apart.
    s = stations.withColumnRenamed("name", "station_name")
    j = d.join(s, "station_id", "inner")
    return j.groupBy("station_id", "latitude", "longitude", "station_name").agg(
        (F.max("tmax") / 10.0).alias("tmax_c"),
        (F.min("tmin") / 10.0).alias("tmin_c"),
        (F.sum("prcp") / 10.0).alias("prcp_mm"),
        (F.sum("tavg") / 10.0).alias("tavg_c"),
        F.max("snwd").cast("int").alias("snow_depth_mm"),
    )


def station_monthly_climate(daily: DataFrame) -> DataFrame:
    """Per station and month: reported days, mean temperatures, rain total, deepest snow."""
    return daily.groupBy("station_id", F.year("obs_date").alias("year"),
                         F.month("obs_date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        rounded_mean("tmin", divisor=10).alias("mean_tmin"),
        rounded_mean("tmax", divisor=10).alias("mean_tmax"),
        rounded_mean("tavg", divisor=10, parts=TAVG_PARTS).alias("mean_tavg"),
        (F.sum("prcp").cast("decimal(20,0)") / 10).cast("decimal(10,2)").alias("total_prcp"),
        F.max("snwd").cast("int").alias("max_snwd"),
    )


def _first_extreme(value, date_col, station_col, smallest: bool):
    """min_by/max_by over a struct that orders ties by earliest date then station."""
    key = F.struct((value if smallest else -value).alias("v"), F.col(date_col).alias("d"),
                   F.col(station_col).alias("s"))
    return F.min(F.when(value.isNotNull(), key))


def region_yearly_extremes(daily: DataFrame, locations: DataFrame) -> DataFrame:
    """Hottest and coldest station-day of each region and year, with date and station.

    Ties go to the earliest date, then the smallest station id.  Implemented
    as a min over an ordered struct, an ordinary partial aggregate, so no
    window or sort of a whole region is needed.
    """
    pairs = locations.select("station_id", "region").distinct()
    j = daily.join(pairs, "station_id", "inner")
    hot = _first_extreme(F.col("tmax"), "obs_date", "station_id", smallest=False)
    cold = _first_extreme(F.col("tmin"), "obs_date", "station_id", smallest=True)
    g = j.groupBy("region", F.year("obs_date").alias("year")).agg(
        hot.alias("hot"), cold.alias("cold"))
    return g.select(
        "region", "year",
        tenths(-F.col("hot.v"), "decimal(7,1)").alias("hottest_c"),
        F.col("hot.d").alias("hottest_date"), F.col("hot.s").alias("hottest_station"),
        tenths(F.col("cold.v"), "decimal(7,1)").alias("coldest_c"),
        F.col("cold.d").alias("coldest_date"), F.col("cold.s").alias("coldest_station"),
    )


def station_records(daily: DataFrame) -> DataFrame:
    """All-time highest maximum, lowest minimum and wettest day per station, first dates."""
    def first(value, smallest):
        key = F.struct((value if smallest else -value).alias("v"), F.col("obs_date").alias("d"))
        return F.min(F.when(value.isNotNull(), key))

    g = daily.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("days"),
        first(F.col("tmax"), False).alias("hx"),
        first(F.col("tmin"), True).alias("lo"),
        first(F.col("prcp"), False).alias("wet"),
    )
    return g.select(
        "station_id", "days",
        tenths(-F.col("hx.v"), "decimal(7,1)").alias("record_tmax_c"),
        F.col("hx.d").alias("record_tmax_date"),
        tenths(F.col("lo.v"), "decimal(7,1)").alias("record_tmin_c"),
        F.col("lo.d").alias("record_tmin_date"),
        tenths(-F.col("wet.v"), "decimal(10,1)").alias("record_prcp_mm"),
        F.col("wet.d").alias("record_prcp_date"),
    )


def monthly_anomalies(monthly: DataFrame, first_year: int = 1991,
                      last_year: int = 2020) -> DataFrame:
    """Monthly mean maximum temperature against its baseline-period average.

    The baseline of a location group and calendar month is the plain mean of
    its stored ``avg_tmax`` over the baseline years.  It is computed as a
    window over the (small) monthly table, so each row gets its group's value
    without a self-join; NULL group values match each other.
    """
    w = Window.partitionBy(*LOCATION_KEYS, "month")
    in_base = F.col("year").between(first_year, last_year)
    base = F.avg(F.when(in_base, F.col("avg_tmax").cast("double"))).over(w)
    return monthly.select(
        *LOCATION_KEYS, "year", "month", "avg_tmax",
        base.alias("baseline"),
    ).withColumn("anomaly", F.col("avg_tmax").cast("double") - F.col("baseline"))


def monthly_normals(monthly: DataFrame, first_year: int = 1991, last_year: int = 2020) -> DataFrame:
    """Climate normals per location group and calendar month over a reference period.

    From the stored monthly table: the number of years with a mean maximum,
    the mean, lowest and highest of those monthly mean maxima, and the mean
    monthly precipitation total.  A reusable baseline table for anomaly
    charts.
    """
    m = monthly.where(F.col("year").between(first_year, last_year))
    return m.groupBy(*LOCATION_KEYS, "month").agg(
        F.count("avg_tmax").cast("int").alias("years"),
        F.avg(F.col("avg_tmax").cast("double")).alias("normal_tmax"),
        F.min("avg_tmax").alias("lowest_tmax"),
        F.max("avg_tmax").alias("highest_tmax"),
        F.avg(F.col("total_prcp").cast("double")).alias("normal_prcp"))


def climate_revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Measures of the monthly climate that differ between two versions of it.

    One row per district month and measure, with its old and new value.  NULL
    against a value differs; ``new_month`` marks months that were absent before.
    Both versions are grouped together, which matches NULL keys and needs no join.
    """
    keys = [*LOCATION_KEYS, "year", "month"]
    measures = [c for c in after.columns if c not in keys]
    values = F.struct(*(F.col(c).cast("decimal(10,2)").alias(c) for c in measures))
    versions = before.select(*keys, values.alias("old"), F.lit(None).cast(
        after.select(values.alias("v")).schema["v"].dataType).alias("new")).unionByName(
            after.select(*keys, F.lit(None).alias("old"), values.alias("new")))
    both = versions.groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    changes = F.array(*(F.struct(F.lit(c).alias("measure"), F.col("old")[c].alias("old_value"),
                                 F.col("new")[c].alias("new_value")) for c in measures))
    return (both.select(*keys, F.col("old").isNull().alias("new_month"), F.inline(changes))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
            .select(*keys, "measure", "old_value", "new_value", "new_month"))
