"""Planar geometry on boundary vertex rows: edges, centroids and point-in-polygon.

Spark has no spatial predicate, so containment is expressed as an equi-join on
a latitude band followed by an even-odd ray-crossing count:

1. every ring is cut into edges, and each edge is listed once for every
   latitude band it touches;
2. each point joins the edges of its own band whose latitude span contains it
   and that reach at least as far east as the point;
3. a horizontal ray cast eastwards crosses an edge when the edge straddles the
   point's latitude (half-open, so a vertex is counted once) and the point
   lies west of the edge, decided by the sign of a cross product instead of a
   division;
4. per polygon part, an odd number of crossings over all its rings (shell and
   holes) means the interior; a point on any edge or vertex is never inside.

The banding is exact: a horizontal ray only meets edges spanning its latitude,
and those are all listed in its band.  Which side of a join is sent to every
task is left to adaptive execution, which knows the measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climalake.functions.geo import haversine_km
from climalake.schemas import DISTRICT_LAYER, REGION_LAYER

DEFAULT_BAND_DEGREES = 0.5


def ring_edges(vertices: DataFrame) -> DataFrame:
    """Consecutive vertex pairs of every ring as edges (x1, y1) -> (x2, y2)."""
    w = Window.partitionBy("feature_id", "part_no", "ring_no").orderBy("point_no")
    return (vertices
            .withColumn("x2", F.lead("x").over(w))
            .withColumn("y2", F.lead("y").over(w))
            .where(F.col("x2").isNotNull())
            .select("feature_id", "layer", "name", "part_no", "ring_no",
                    F.col("x").alias("x1"), F.col("y").alias("y1"), "x2", "y2"))


def polygon_centroids(vertices: DataFrame) -> DataFrame:
    """Planar area and area-weighted centroid of each feature, in degrees.

    For every ring the shoelace sums give its signed area A and centroid.
    Shells count +|A| and holes -|A| whatever the ring direction; all parts
    add up.  The centroid is the signed-area-weighted mean of ring centroids,
    NULL when the total area is zero.  Columns: feature_id, name, area,
    region_lat, region_lon.
    """
    e = ring_edges(vertices).withColumn(
        "cross", F.col("x1") * F.col("y2") - F.col("x2") * F.col("y1"))
    rings = e.groupBy("feature_id", "name", "part_no", "ring_no").agg(
        F.sum("cross").alias("a2"),
        F.sum((F.col("x1") + F.col("x2")) * F.col("cross")).alias("sx"),
        F.sum((F.col("y1") + F.col("y2")) * F.col("cross")).alias("sy"),
    )
    shell = F.when(F.col("ring_no") == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
    # |A| * centroid = sign(A) * S / 6, which stays finite for a degenerate ring.
    orient = F.signum("a2")
    feats = rings.groupBy("feature_id", "name").agg(
        F.sum(shell * F.abs(F.col("a2")) / 2).alias("area"),
        F.sum(shell * orient * F.col("sx") / 6).alias("wx"),
        F.sum(shell * orient * F.col("sy") / 6).alias("wy"),
    )
    return feats.select(
        "feature_id", "name", "area",
        F.when(F.col("area") != 0, F.col("wy") / F.col("area")).alias("region_lat"),
        F.when(F.col("area") != 0, F.col("wx") / F.col("area")).alias("region_lon"),
    )


def shared_borders(vertices: DataFrame) -> DataFrame:
    """Ordered pairs of features with a common border, and its length in km.

    Two features are neighbours if they share an edge with exactly equal ends, in
    either direction and on a shell or a hole; meeting in a point isn't enough.
    Features are told apart by feature_id, as names repeat or are missing.  Columns:
    feature_id, region, neighbor_id, neighbor, border_km.
    """
    ends = [F.struct(F.col(x).alias("x"), F.col(y).alias("y")) for x, y in (("x1", "y1"), ("x2", "y2"))]
    edges = (ring_edges(vertices).where("x1 != x2 or y1 != y2")
             .select("feature_id", F.least(*ends).alias("a"), F.greatest(*ends).alias("b")).distinct())
    # An edge has one feature on each side, or a few more where features overlap.
    sides = edges.groupBy("a", "b").agg(F.sort_array(F.collect_list("feature_id")).alias("ids"))
    pairs = (sides.where(F.size("ids") > 1)
             .select("a", "b", "ids", F.posexplode("ids").alias("at", "one"))
             .select("a", "b", "one", F.explode(F.slice(
                 "ids", F.col("at") + 2, F.size("ids"))).alias("other")))
    borders = pairs.groupBy("one", "other").agg(F.sum(
        haversine_km("a.y", "a.x", "b.y", "b.x")).alias("border_km"))
    both = borders.select(F.inline(F.array(
        F.struct(F.col("one").alias("feature_id"), F.col("other").alias("neighbor_id"), "border_km"),
        F.struct(F.col("other").alias("feature_id"), F.col("one").alias("neighbor_id"), "border_km"))))
    names = vertices.select("feature_id", "name").distinct()
    return (both.join(names.withColumnRenamed("name", "region"), "feature_id")
            .join(names.select(F.col("feature_id").alias("neighbor_id"), F.col("name").alias("neighbor")),
                  "neighbor_id")
            .select("feature_id", "region", "neighbor_id", "neighbor", "border_km"))


def banded_edges(vertices: DataFrame, band_degrees: float = DEFAULT_BAND_DEGREES) -> DataFrame:
    """Edges listed once per latitude band they touch, with their bounds and layer."""
    b = F.lit(float(band_degrees))
    e = ring_edges(vertices).select(
        "layer", "feature_id", "part_no", "x1", "y1", "x2", "y2",
        F.least("y1", "y2").alias("ymin"), F.greatest("y1", "y2").alias("ymax"),
        F.least("x1", "x2").alias("xmin"), F.greatest("x1", "x2").alias("xmax"))
    return e.withColumn(
        "band", F.explode(F.sequence(F.floor(F.col("ymin") / b), F.floor(F.col("ymax") / b))))


def points_in_polygons(points: DataFrame, edges: DataFrame,
                       band_degrees: float = DEFAULT_BAND_DEGREES) -> DataFrame:
    """Containment matches of distinct points (columns x, y) in the features of ``edges``.

    ``edges`` comes from :func:`banded_edges`.
    Returns one row per (x, y, layer, feature_id) where the point lies in the
    interior of some polygon part of the feature.  Points with a NULL
    coordinate match nothing.
    """
    b = F.lit(float(band_degrees))
    pts = (points.select(F.col("x").cast("double").alias("px"),
                         F.col("y").cast("double").alias("py"))
           .where(F.col("px").isNotNull() & F.col("py").isNotNull())
           .distinct()
           .withColumn("band", F.floor(F.col("py") / b)))
    pairs = pts.join(edges, "band").where(
        (F.col("ymin") <= F.col("py")) & (F.col("py") <= F.col("ymax"))
        & (F.col("xmax") >= F.col("px")))
    cross = ((F.col("x2") - F.col("x1")) * (F.col("py") - F.col("y1"))
             - (F.col("px") - F.col("x1")) * (F.col("y2") - F.col("y1")))
    on_edge = (cross == 0) & (F.col("xmin") <= F.col("px"))
    straddles = (F.col("y1") > F.col("py")) != (F.col("y2") > F.col("py"))
    crossing = straddles & (cross * F.signum(F.col("y2") - F.col("y1")) > 0)
    parts = pairs.groupBy("px", "py", "layer", "feature_id", "part_no").agg(
        F.sum(crossing.cast("int")).alias("crossings"),
        F.max(on_edge.cast("int")).alias("on_edge"),
    )
    inside = parts.where((F.col("crossings") % 2 == 1) & (F.col("on_edge") == 0))
    return (inside.select(F.col("px").alias("x"), F.col("py").alias("y"), "layer", "feature_id")
            .distinct())


def feature_names(vertices: DataFrame) -> DataFrame:
    """Distinct (layer, feature_id, name) of the boundary features."""
    return vertices.select("layer", "feature_id", "name").distinct()


def _with_point(stations: DataFrame) -> DataFrame:
    return (stations.withColumn("_x", F.col("longitude").cast("double"))
            .withColumn("_y", F.col("latitude").cast("double")))


def station_points(stations: DataFrame) -> DataFrame:
    """Distinct (x, y) = (longitude, latitude) of station rows, as doubles."""
    return stations.select(F.col("longitude").cast("double").alias("x"),
                           F.col("latitude").cast("double").alias("y")).distinct()


def _attach(stations: DataFrame, matches: DataFrame, cols) -> DataFrame:
    m = matches.select(F.col("x").alias("_mx"), F.col("y").alias("_my"), *cols)
    return stations.join(m, (F.col("_x") == F.col("_mx")) & (F.col("_y") == F.col("_my")),
                         "left").drop("_mx", "_my")


def layer_matches(stations: DataFrame, vertices: DataFrame,
                  band_degrees: float = DEFAULT_BAND_DEGREES) -> DataFrame:
    """Named containment matches of the stations' distinct points, for every layer."""
    edges = banded_edges(vertices, band_degrees)
    m = points_in_polygons(station_points(stations), edges, band_degrees)
    return m.join(feature_names(vertices), ["layer", "feature_id"])


def spatial_join_within(stations: DataFrame, vertices: DataFrame, layer: str,
                        band_degrees: float = DEFAULT_BAND_DEGREES) -> DataFrame:
    """Left join of station rows to the features of ``layer`` containing them.

    ``stations`` needs latitude and longitude columns.  Every input row is
    kept, repeated once per containing feature, with NULL ``feature_id`` and
    ``feature_name`` when nothing contains it (NULL coordinates included).
    Containment is decided once per distinct point, then joined back.
    """
    matches = layer_matches(stations, vertices.where(F.col("layer") == layer), band_degrees)
    out = _attach(_with_point(stations), matches,
                  [F.col("feature_id"), F.col("name").alias("feature_name")])
    return out.drop("_x", "_y")


def containment_counts(stations: DataFrame, vertices: DataFrame,
                       band_degrees: float = DEFAULT_BAND_DEGREES) -> DataFrame:
    """Per station row: how many region and how many district features contain it."""
    m = layer_matches(stations, vertices, band_degrees).groupBy("x", "y").agg(
        F.count_if(F.col("layer") == REGION_LAYER).cast("int").alias("region_matches"),
        F.count_if(F.col("layer") == DISTRICT_LAYER).cast("int").alias("district_matches"))
    out = _attach(_with_point(stations), m, ["region_matches", "district_matches"])
    return out.drop("_x", "_y").fillna(0, ["region_matches", "district_matches"])


def locate_stations(stations: DataFrame, vertices: DataFrame,
                    band_degrees: float = DEFAULT_BAND_DEGREES) -> DataFrame:
    """Station to region, region centroid and district.

    One row per station row and pair of (containing region or NULL) and
    (containing district or NULL).  The district is not required to lie in
    the region.  Both layers are tested in one banded join.  Columns:
    station_id, region, region_lat, region_lon, city.
    """
    matches = layer_matches(stations, vertices, band_degrees)
    centroids = polygon_centroids(vertices.where(F.col("layer") == REGION_LAYER)) \
        .select("feature_id", "region_lat", "region_lon")
    regions = matches.where(F.col("layer") == REGION_LAYER) \
        .join(centroids, "feature_id", "left")
    districts = matches.where(F.col("layer") == DISTRICT_LAYER)
    s = _with_point(stations.select("station_id", "latitude", "longitude"))
    s = _attach(s, regions, [F.col("name").alias("region"), "region_lat", "region_lon"])
    s = _attach(s, districts, [F.col("name").alias("city")])
    return s.select("station_id", "region", "region_lat", "region_lon", "city")
