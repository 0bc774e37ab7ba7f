"""Station neighbourhoods on the sphere without all-pairs comparisons.

Stations are placed on the unit sphere (x, y, z) and bucketed into a cubic
grid of side ``c``.  A station only meets stations of the 27 cells around its
own, found by an equi-join on the cell key.  Every station outside that window
differs by more than ``c`` along some axis, so its straight-line chord (which
grows monotonically with great-circle distance) exceeds ``c``.  That bound
makes both operators exact:

* k nearest: a station whose k-th candidate lies within chord ``c`` is final;
  the rest retry on a coarser grid, until the window spans the sphere.
* pairs within a distance: with ``c`` at least the chord of the distance, every
  such pair shares a window.

Proximity groups use cells so small that all stations of one are linked.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climalake.functions.geo import chord_length, haversine_km, unit_vector

_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def _on_sphere(points: DataFrame) -> DataFrame:
    ux, uy, uz = unit_vector("latitude", "longitude")
    return points.select("station_id", F.col("latitude").cast("double").alias("lat"),
                         F.col("longitude").cast("double").alias("lon"),
                         ux.alias("ux"), uy.alias("uy"), uz.alias("uz"))


def _cells(df: DataFrame, size: float) -> DataFrame:
    s = F.lit(float(size))
    return (df.withColumn("cx", F.floor(F.col("ux") / s))
            .withColumn("cy", F.floor(F.col("uy") / s))
            .withColumn("cz", F.floor(F.col("uz") / s)))


def _window_pairs(probes: DataFrame, targets: DataFrame, size: float,
                  keep_self: bool = False) -> DataFrame:
    """Pairs of (probe station, target station) whose cells are adjacent."""
    offs = F.array(*[F.array(F.lit(a), F.lit(b), F.lit(c)) for a, b, c in _OFFSETS])
    p = _cells(probes, size).withColumn("o", F.explode(offs)).select(
        "station_id", "lat", "lon", "ux", "uy", "uz",
        (F.col("cx") + F.col("o")[0]).alias("cx"),
        (F.col("cy") + F.col("o")[1]).alias("cy"),
        (F.col("cz") + F.col("o")[2]).alias("cz"))
    t = _cells(targets, size).select(
        F.col("station_id").alias("neighbor_id"), F.col("lat").alias("nlat"),
        F.col("lon").alias("nlon"), F.col("ux").alias("nux"), F.col("uy").alias("nuy"),
        F.col("uz").alias("nuz"), "cx", "cy", "cz")
    # Spark judges a side by its size before the cells are listed, and might broadcast all of them.
    pairs = p.join(t.hint("merge"), ["cx", "cy", "cz"])
    if not keep_self:
        pairs = pairs.where(F.col("neighbor_id") != F.col("station_id"))
    chord = F.sqrt(F.pow(F.col("ux") - F.col("nux"), 2) + F.pow(F.col("uy") - F.col("nuy"), 2)
                   + F.pow(F.col("uz") - F.col("nuz"), 2))
    return pairs.select(
        "station_id", "neighbor_id",
        haversine_km("lat", "lon", "nlat", "nlon").alias("distance_km"),
        chord.alias("chord"))


def _smallest_ids_per_site(pts: DataFrame, n: int, salts: int = 64) -> DataFrame:
    """The ``n`` smallest station ids at every distinct coordinate pair, ranked.

    Two steps keep one crowded coordinate from landing in one task: the top
    ``n`` per (coordinate, id-hash salt) first, then the top ``n`` of those at
    most ``salts * n`` survivors per coordinate.
    """
    salt = F.pmod(F.xxhash64("station_id"), F.lit(salts))
    first = (pts.withColumn("salt", salt)
             .withColumn("r", F.row_number().over(
                 Window.partitionBy("lat", "lon", "salt").orderBy("station_id")))
             .where(F.col("r") <= n).drop("salt", "r"))
    return (first.withColumn("site_rank", F.row_number().over(
        Window.partitionBy("lat", "lon").orderBy("station_id")))
        .where(F.col("site_rank") <= n))


def start_cell(n_points: int, k: int) -> float:
    """A first grid size expecting a few times k stations per 27-cell window.

    Cells meeting the unit sphere number about 4*pi/c^2, and a window covers
    about nine of them, so c = sqrt(16*pi*k / (9*n)) puts some 4k stations in
    a window when stations are spread evenly; clustered stations settle in the
    first round anyway and sparse ones in the next.
    """
    return min(2.0, math.sqrt(16.0 * math.pi * max(k, 1) / (9.0 * max(n_points, 1))))


def nearest_stations(points: DataFrame, k: int = 3, start_km: float | None = None,
                     growth: float = 4.0) -> DataFrame:
    """The k nearest other stations of each station by haversine distance.

    ``points`` has one row per station: station_id, latitude, longitude.
    Ties in distance go to the smaller neighbour id.
    Columns: station_id, rank, neighbor_id, distance_km.

    The search runs on sites (distinct coordinate pairs), not stations.
    Stations sharing a site are equally far from every other point, so only a
    site's k + 1 smallest ids can be anyone's neighbours (k for stations
    elsewhere, one more for the site's own members, one of which is the
    station itself); many stations at one coordinate therefore cost no more
    than k + 1.  Each site finds its k + 1 nearest candidate stations (its own
    members at distance zero included) on the grid; each round runs only on
    the sites not yet settled, on a grid ``growth`` times coarser, with the
    unsettled set checkpointed between rounds so lineage stays one round
    deep.  Every station then takes its site's list without itself.
    """
    pts = _on_sphere(points)
    need = k + 1
    cand = _smallest_ids_per_site(pts, need).cache()
    sites = cand.where(F.col("site_rank") == 1).drop("site_rank")
    targets = cand.drop("site_rank")
    size = chord_length(start_km) if start_km else start_cell(targets.count(), k)
    remaining = sites
    done = []
    while True:
        # To a micrometre, so that equal distances compare as equal whichever way they round.
        pairs = _window_pairs(remaining, targets, size, keep_self=True) \
            .withColumn("distance_km", F.round("distance_km", 9))
        w = Window.partitionBy("station_id").orderBy("distance_km", "neighbor_id")
        top = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= need)
        covers_all = size >= 2.0
        stats = top.groupBy("station_id").agg(F.count(F.lit(1)).alias("found"),
                                              F.max("chord").alias("reach"))
        settled = stats.where(
            F.lit(covers_all)
            | ((F.col("found") == need) & (F.col("reach") <= F.lit(size * (1 - 1e-9))))
        ).select("station_id")
        done.append(top.join(settled, "station_id", "left_semi").select(
            F.col("station_id").alias("site_id"), F.col("rank").alias("site_order"),
            "neighbor_id", "distance_km"))
        if covers_all:
            break
        remaining = remaining.join(settled, "station_id", "left_anti").checkpoint()
        if remaining.isEmpty():
            break
        size *= growth
    site_lists = done[0]
    for d in done[1:]:
        site_lists = site_lists.unionByName(d)
    # Every station meets its own site's list: at most k + 1 rows per station.
    members = pts.join(sites.select(F.col("station_id").alias("site_id"), "lat", "lon"),
                       ["lat", "lon"]).select("station_id", "site_id")
    lists = (members.join(site_lists, "site_id")
             .where(F.col("neighbor_id") != F.col("station_id")))
    ranked = lists.withColumn("rank", F.row_number().over(
        Window.partitionBy("station_id").orderBy("site_order")))
    return ranked.where(F.col("rank") <= k).select(
        "station_id", F.col("rank").cast("int").alias("rank"), "neighbor_id", "distance_km")


def pairs_within(probes: DataFrame, targets: DataFrame, distance_km: float) -> DataFrame:
    """Pairs of a probe and a target (station_id, latitude, longitude) within a distance.

    Columns: cell (the probe's id), station_id (the target's) and distance_km.
    """
    size = max(chord_length(distance_km) * (1 + 1e-9), 1e-12)
    pairs = _window_pairs(_on_sphere(probes), _on_sphere(targets), size, keep_self=True)
    return pairs.where(F.col("distance_km") <= F.lit(float(distance_km))).select(
        F.col("station_id").alias("cell"), F.col("neighbor_id").alias("station_id"), "distance_km")


def _cell_members(points: DataFrame, distance_km: float) -> DataFrame:
    """Stations with their cell, so small that all its stations are within the distance.

    A cell is named by the smallest station id in it.
    """
    size = max(chord_length(distance_km) / math.sqrt(3.0) * (1 - 1e-9), 1e-12)
    placed = _cells(_on_sphere(points), size).where(F.col("cx").isNotNull() & F.col("cy").isNotNull())
    names = placed.groupBy("cx", "cy", "cz").agg(F.min("station_id").alias("cell"))
    return placed.join(names, ["cx", "cy", "cz"])


def _close_cells(members: DataFrame, reach: float) -> DataFrame:
    """Pairs of different cells that a chord of length ``reach`` may span, each both ways.

    Columns: cell, other, and the bounds (``lo``, ``hi``) of the other's stations.
    """
    axes = ("ux", "uy", "uz")
    cells = members.groupBy("cx", "cy", "cz").agg(
        F.min("cell").alias("cell"), F.array(*(F.min(c) for c in axes)).alias("lo"),
        F.array(*(F.max(c) for c in axes)).alias("hi"))
    # A cell's side is over half the reach, so that it spans two cells at most.
    steps = F.array(*(F.lit(i) for i in range(-2, 3)))
    probes = cells.withColumnsRenamed({"cell": "other", "lo": "olo", "hi": "ohi"})
    for c in ("cx", "cy", "cz"):
        probes = probes.withColumn("step", F.explode(steps)).withColumn(c, F.col(c) + F.col("step"))
    gap = sum(F.pow(F.greatest(F.col("olo")[i] - F.col("hi")[i], F.col("lo")[i] - F.col("ohi")[i],
                               F.lit(0.0)), 2) for i in range(3))
    return (cells.join(probes.drop("step").hint("merge"), ["cx", "cy", "cz"])
            .where((F.col("cell") != F.col("other")) & (gap <= reach * reach))
            .select("cell", "other", F.col("olo").alias("lo"), F.col("ohi").alias("hi")))


def _facing_links(members: DataFrame, close: DataFrame, distance_km: float) -> DataFrame:
    """Links between cells whose stations nearest to the other's middle are within the distance."""
    off = sum(F.pow(F.col(c) - (F.col("lo")[i] + F.col("hi")[i]) / 2, 2)
              for i, c in enumerate(("ux", "uy", "uz")))
    facing = members.join(close, "cell").groupBy("cell", "other").agg(
        F.min_by(F.struct("lat", "lon"), off).alias("p"))
    back = facing.select(F.col("cell").alias("other"), F.col("other").alias("cell"), F.col("p").alias("q"))
    return (facing.where(F.col("cell") < F.col("other")).join(back, ["cell", "other"])
            .where(haversine_km("p.lat", "p.lon", "q.lat", "q.lon") <= F.lit(float(distance_km)))
            .select(F.col("cell").alias("a"), F.col("other").alias("b")))


def _remaining_links(members: DataFrame, close: DataFrame, labels: DataFrame,
                     distance_km: float, reach: float) -> DataFrame:
    """Links between groups: pairs of stations in close cells that ``labels`` holds apart.

    Only stations within reach of the other cell's bounds are compared.
    """
    apart = (close.join(labels.select(F.col("id").alias("cell"), F.col("label").alias("a")), "cell")
             .join(labels.select(F.col("id").alias("other"), F.col("label").alias("b")), "other")
             .where(F.col("a") != F.col("b")))
    off = sum(F.pow(F.greatest(F.col("lo")[i] - F.col(c), F.col(c) - F.col("hi")[i], F.lit(0.0)), 2)
              for i, c in enumerate(("ux", "uy", "uz")))
    near = (members.join(apart, "cell").where(off <= reach * reach)
            .select("cell", "other", "a", "b", "lat", "lon"))
    back = near.select(F.col("cell").alias("other"), F.col("other").alias("cell"),
                       F.col("lat").alias("nlat"), F.col("lon").alias("nlon"))
    return (near.where(F.col("cell") < F.col("other")).join(back, ["cell", "other"])
            .where(haversine_km("lat", "lon", "nlat", "nlon") <= F.lit(float(distance_km)))
            .select("a", "b").distinct())


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest member id of each vertex's component, by iterated min-label propagation.

    ``vertices`` has ``id``; ``edges`` has ``a`` and ``b``.  Each round every
    vertex takes the smallest label among itself and its neighbours; a second
    hop through the new labels (pointer jumping) shortens long chains.  Labels
    are checkpointed every round, so lineage stays short and a lost executor
    only repeats the current round.  What a vertex learns also
    goes to the vertex that its old label names, so that groups join as a whole
    and long chains take few rounds.  The joins are merge joins: a broadcast of all
    labels would pass through the driver several times a round.
    """
    both = edges.select("a", "b").unionByName(
        edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).cache()
    labels = vertices.select("id", F.col("id").alias("label")).checkpoint()
    while True:
        via = (both.join(labels.withColumnRenamed("id", "b").hint("merge"), "b")
               .groupBy("a").agg(F.min("label").alias("nl"))
               .withColumnRenamed("a", "id"))
        learned = (labels.join(via.hint("merge"), "id").where(F.col("nl") < F.col("label"))
                   .select(F.explode(F.array("id", "label")).alias("id"), "nl")
                   .groupBy("id").agg(F.min("nl").alias("nl")))
        step = (labels.join(learned.hint("merge"), "id", "left")
                .select("id", F.least("label", F.coalesce("nl", "label")).alias("label")))
        # Pointer jumping: adopt the label of one's label.
        jump = step.join(step.select(F.col("id").alias("label"), F.col("label").alias("ll"))
                         .hint("merge"), "label", "left")
        new = jump.select("id", F.least("label", F.coalesce("ll", "label")).alias("label")) \
            .checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old").hint("merge"), "id") \
            .where(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels


def proximity_groups(points: DataFrame, distance_km: float = 25.0) -> DataFrame:
    """Connected groups of stations linked by chains of short distances.

    Columns: station_id, group_id (smallest station id of its group) and
    group_size; an isolated station is a group of one.

    Pairs are not listed, as their number grows with the square of a city's
    stations.  Stations of one small cell are linked through its smallest id, and
    most close cells through the two stations that face each other.  Only where
    close cells are still apart are their stations compared one by one.
    """
    reach = chord_length(distance_km) * (1 + 1e-9)
    ids = points.select(F.col("station_id").alias("id")).distinct()
    members = _cell_members(points, distance_km).checkpoint()
    close = _close_cells(members, max(reach, 1e-12)).checkpoint()
    own = members.where(F.col("station_id") != F.col("cell")).select(
        F.col("station_id").alias("a"), F.col("cell").alias("b"))
    facing = _facing_links(members, close, distance_km).checkpoint()
    labels = connected_components(ids, own.unionByName(facing))
    links = _remaining_links(members, close, labels, distance_km, max(reach, 1e-12)).checkpoint()
    joined = connected_components(labels.select(F.col("label").alias("id")).distinct(), links)
    labels = labels.withColumnRenamed("label", "first").join(
        joined.withColumnRenamed("id", "first"), "first").select("id", "label")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("station_id"), F.col("label").alias("group_id"), "group_size")
