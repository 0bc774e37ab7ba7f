"""Station-coverage summaries: distinct reporting stations per region and year.

Rows are first reduced to distinct stations and years (Spark's partial aggregate
removes repeats map-side), which are then located and counted, so a heavy station
or region never collects its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REGION_KEYS = ["region", "region_lat", "region_lon"]


def station_years(daily: DataFrame) -> DataFrame:
    """Distinct (station_id, year) pairs that reported at least one row."""
    return daily.select("station_id", F.year("obs_date").alias("year")).distinct()


def located_years(daily: DataFrame, locations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every station's reported years with the ``keys`` of its location, each combination once.

    Neither side of the join repeats a row, so counting rows counts stations and no
    task has to remember the ids it has seen.
    """
    return station_years(daily).join(
        locations.select("station_id", *keys).distinct(), "station_id")


def region_year_station_counts(daily: DataFrame, locations: DataFrame,
                               country: str | None) -> DataFrame:
    """Exact distinct stations per region, centroid and year, with a country label.

    Daily rows are first reduced to distinct (station, year) pairs, so the
    join with the locations runs on a table bounded by stations x years.
    """
    return (located_years(daily, locations, REGION_KEYS).groupBy(*REGION_KEYS, "year")
            .agg(F.count(F.lit(1)).alias("station_count"))
            .withColumn("country", F.lit(country).cast("string")))


def approx_region_year_station_counts(daily: DataFrame, locations: DataFrame,
                                      country: str | None, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the region-year station counts.

    The groups are exact; only the count is estimated, with relative standard
    deviation ``rsd`` (1% keeps the estimate inside a 5% bound with a wide
    margin, and small counts are exact in HLL++'s sparse range).
    """
    j = daily.select("station_id", F.year("obs_date").alias("year")).join(
        locations.select("station_id", *REGION_KEYS), "station_id", "inner")
    return (j.groupBy(*REGION_KEYS, "year")
            .agg(F.approx_count_distinct("station_id", rsd).alias("station_count"))
            .withColumn("country", F.lit(country).cast("string")))


def coverage_sketches(daily: DataFrame, locations: DataFrame, precision: int = 14) -> DataFrame:
    """One small summary of the reporting stations per region and year.

    Yearly station counts can't be added up, as most stations report every year.
    These sketches can be merged over any regions and years.  ``precision`` is the
    binary logarithm of a sketch's size: 14 takes 16 KiB at most and errs by about
    one percent.
    """
    regions = locations.select("station_id", "region").distinct()
    return station_years(daily).join(regions, "station_id").groupBy("region", "year").agg(
        F.hll_sketch_agg("station_id", precision).alias("stations"))


def merged_station_count() -> Column:
    """Aggregate over stored sketches: how many different stations they hold together."""
    return F.hll_sketch_estimate(F.hll_union_agg("stations"))


def merged_station_counts(sketches: DataFrame) -> DataFrame:
    """Different stations per region and decade, per region, per decade and in all.

    ``scope`` names the grouping: region_decade, region, decade or all.  Columns it
    doesn't group by are NULL; stations outside all regions form a NULL region too.
    """
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    by_decade = sketches.select("region", decade.alias("decade"), "stations")
    scope = F.element_at(F.array(*map(F.lit, ("region_decade", "region", "decade", "all"))),
                         F.grouping_id().cast("int") + 1)
    columns = [F.col("region"), F.col("decade")]
    counts = by_decade.groupingSets([columns, columns[:1], columns[1:], []], *columns).agg(
        scope.alias("scope"), merged_station_count().alias("station_count"))
    return counts.where("station_count > 0").select("scope", "region", "decade", "station_count")


def decade_station_counts(daily: DataFrame, locations: DataFrame, every: int = 10) -> DataFrame:
    """Distinct stations per region in years divisible by ``every`` (single years)."""
    tenth = daily.where(F.year("obs_date") % every == 0)
    return (located_years(tenth, locations, ["region"])
            .groupBy("region", F.col("year").alias("snapshot_year"))
            .agg(F.count(F.lit(1)).alias("station_count")))


def region_peak_counts(decade_counts: DataFrame) -> DataFrame:
    """Largest tenth-year count of each region (the NULL region included)."""
    return decade_counts.groupBy("region").agg(F.max("station_count").alias("peak_count"))


def top_regions(peaks: DataFrame, k: int = 50) -> DataFrame:
    """The k regions with the highest peak; ties by name ascending, NULL last.

    A global top-k: Spark plans it as ``TakeOrderedAndProject``, which keeps k
    rows per task and merges them, so no full sort happens.
    """
    top = peaks.orderBy(F.desc("peak_count"), F.asc_nulls_last("region")).limit(k)
    # Numbering k rows in one partition is bounded by k.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("peak_count"), F.asc_nulls_last("region"))))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "region", "peak_count")


def decade_snapshots(decade_counts: DataFrame, top: DataFrame) -> DataFrame:
    """Tenth-year counts of the top regions; the NULL region never matches."""
    names = top.select("region").where(F.col("region").isNotNull())
    return decade_counts.join(names, "region", "left_semi")


def stations_by_year(counts: DataFrame) -> DataFrame:
    """Line-chart data: counts summed over regions per year, ascending."""
    return (counts.groupBy("year").agg(F.sum("station_count").alias("station_count"))
            .orderBy("year"))


def station_map_points(counts: DataFrame, year: int = 2025) -> DataFrame:
    """Map data: greatest count per centroid, labelled with its one name or '-'."""
    c = counts.where(F.col("year") == year)
    g = c.groupBy("region_lat", "region_lon").agg(
        F.max("station_count").alias("station_count"),
        F.min("region").alias("lo"), F.max("region").alias("hi"))
    label = F.when(F.col("lo").isNull(), F.lit(None).cast("string")) \
        .when(F.col("lo") != F.col("hi"), F.lit("-")).otherwise(F.col("lo"))
    return g.select("region_lat", "region_lon", label.alias("region"), "station_count")


def default_heatmap_regions(counts: DataFrame, n: int = 30) -> DataFrame:
    """The n smallest distinct non-NULL region names, as a one-column frame."""
    return (counts.where(F.col("region").isNotNull()).select("region").distinct()
            .orderBy("region").limit(n))


def station_heatmap(counts: DataFrame, regions: Sequence[str] | DataFrame | None = None,
                    every: int = 10) -> DataFrame:
    """Heat-map cells: greatest count per tenth year and listed region.

    Rows are returned by year ascending, then region descending (the chart's
    column order).  ``regions`` may be a list of names or a one-column frame.
    """
    c = counts.where(F.col("year") % every == 0)
    if regions is None:
        regions = default_heatmap_regions(counts)
    if isinstance(regions, DataFrame):
        c = c.join(regions.select("region"), "region", "left_semi")
    else:
        c = c.where(F.col("region").isin(list(regions)))
    return (c.groupBy("year", "region").agg(F.max("station_count").alias("station_count"))
            .orderBy(F.asc("year"), F.desc("region")))


def heatmap_matrix(cells: DataFrame, regions: Sequence[str]) -> DataFrame:
    """The heat map as a matrix: one row per year, one column per region, descending."""
    cols = sorted(regions, reverse=True)
    return cells.groupBy("year").pivot("region", cols).agg(F.max("station_count")).orderBy("year")
