"""Great-circle helpers on a sphere, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def unit_vector(lat, lon) -> list[Column]:
    """Cartesian coordinates (x, y, z) of a point on the unit sphere."""
    phi, lmb = F.radians(_c(lat).cast("double")), F.radians(_c(lon).cast("double"))
    return [F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi)]


def chord_length(distance_km: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    """Straight-line chord, in units of the radius, for a great-circle distance.

    Chord length grows monotonically with great-circle distance, so a grid on
    the unit-sphere coordinates bounds great-circle neighbourhoods exactly.
    """
    import math

    return 2.0 * math.sin(min(math.pi, distance_km / radius_km) / 2.0)
