"""Station metadata and spatial queries over a data folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climalake.operators import spatial
from climalake.operators.proximity import nearest_stations as _nearest
from climalake.operators.proximity import proximity_groups as _groups
from climalake.plans import inputs
from climalake.schemas import DISTRICT_LAYER, REGION_LAYER
from climalake.sources.metadata import parse_all_station_lines
from climalake.sources.sinks import materialize, read_typed_csv, write_csv
from climalake.sources.tables import read_table
from climalake.workspace import new_folder

LOCATION_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()), T.StructField("region", T.StringType()),
    T.StructField("region_lat", T.DoubleType()), T.StructField("region_lon", T.DoubleType()),
    T.StructField("city", T.StringType())])


def parse_station_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed station rows of the country."""
    return inputs.station_rows(spark, base_dir)


def parse_inventory_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed inventory rows of the country."""
    return inputs.inventory_rows(spark, base_dir)


def parse_country_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country code and name rows."""
    return inputs.country_rows(spark, base_dir)


def element_glossary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per element code with its description."""
    return inputs.glossary(spark, base_dir)


def inventory_with_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The country's inventory with each element's description (left join)."""
    inv = inputs.inventory_rows(spark, base_dir)
    g = inputs.glossary(spark, base_dir)
    j = inv.join(g, inv["element"] == g["element_code"], "left")
    return j.select("station_id", "element", "firstyear", "lastyear", "description")


def country_station_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct parsed station ids per two-letter code, with the country name."""
    st = parse_all_station_lines(read_table(spark, base_dir, "station_lines"))
    counts = (st.where(F.col("station_id").isNotNull())
              .groupBy(F.substring("station_id", 1, 2).alias("code"))
              .agg(F.countDistinct("station_id").alias("station_count")))
    names = inputs.country_rows(spark, base_dir).select("code", F.col("name").alias("country_name"))
    # A code listed twice in the country file would repeat its station row; keep one name.
    names = names.groupBy("code").agg(F.min("country_name").alias("country_name"))
    return counts.join(names, "code", "left").select("code", "country_name", "station_count")


def decode_boundaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vertex rows of every boundary feature."""
    return inputs.boundary_vertices(spark, base_dir)


def region_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planar area and centroid of each region feature."""
    v = inputs.boundary_vertices(spark, base_dir)
    return spatial.polygon_centroids(v.where(F.col("layer") == REGION_LAYER))


def region_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regions that border each other, and along what length."""
    v = inputs.boundary_vertices(spark, base_dir)
    return spatial.shared_borders(v.where(F.col("layer") == REGION_LAYER))


def store_locations(spark: SparkSession, located: DataFrame, folder: str,
                    table: str = "station_locations") -> DataFrame:
    """Export located stations as a five-column CSV, and load it as the location table."""
    exported = write_csv(located, folder + "/locations-csv")
    loaded = read_typed_csv(spark, exported, LOCATION_SCHEMA)
    return spark.read.parquet(materialize(loaded, "{0}/{1}".format(folder, table)))


def stored_locations(spark: SparkSession, base_dir: str, folder: str) -> DataFrame:
    """Place the stations once; jobs read the stored table, so that none repeats the spatial join."""
    return store_locations(spark, inputs.station_locations(spark, base_dir), folder)


def locate_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station to region, region centroid and district, as the stored location table."""
    return stored_locations(spark, base_dir, new_folder(spark, "locations"))


def _within(spark: SparkSession, base_dir: str, layer: str, label: str) -> DataFrame:
    st = inputs.station_rows(spark, base_dir)
    j = spatial.spatial_join_within(st, inputs.boundary_vertices(spark, base_dir), layer)
    return j.select("station_id", "latitude", "longitude", "feature_id",
                    F.col("feature_name").alias(label))


def stations_in_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point-in-polygon left join of stations against regions."""
    return _within(spark, base_dir, REGION_LAYER, "region")


def stations_in_districts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point-in-polygon left join of stations against districts."""
    return _within(spark, base_dir, DISTRICT_LAYER, "district")


def _match_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    st = inputs.station_rows(spark, base_dir).select("station_id", "latitude", "longitude")
    return spatial.containment_counts(st, inputs.boundary_vertices(spark, base_dir))


def unlocated_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station rows that no region or no district contains."""
    m = _match_counts(spark, base_dir)
    return (m.select("station_id", "latitude", "longitude",
                     (F.col("region_matches") > 0).alias("in_region"),
                     (F.col("district_matches") > 0).alias("in_district"))
            .where(~F.col("in_region") | ~F.col("in_district")))


def station_location_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station rows inside more than one region or district feature."""
    m = _match_counts(spark, base_dir)
    return m.where((F.col("region_matches") > 1) | (F.col("district_matches") > 1))


def unique_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations with both coordinates; ids with more than one coordinate pair left out."""
    st = inputs.station_rows(spark, base_dir).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    pairs = st.select("station_id", "latitude", "longitude").distinct()
    single = pairs.groupBy("station_id").agg(F.count(F.lit(1)).alias("n")).where("n = 1")
    return pairs.join(single.select("station_id"), "station_id", "left_semi")


def nearest_stations(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Each station's k nearest other stations by great-circle distance."""
    return _nearest(unique_points(spark, base_dir), k)


def station_proximity_groups(spark: SparkSession, base_dir: str,
                             distance_km: float = 25.0) -> DataFrame:
    """Connected groups of stations linked by chains of short distances."""
    return _groups(unique_points(spark, base_dir), distance_km)
