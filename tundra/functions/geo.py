"""Great-circle geometry as built-in column expressions (no Python workers).

Points are (latitude, longitude) in degrees. Distances use the haversine
formula on a sphere of radius 6371 km. For spatial bucketing a point is also
mapped to its unit vector; the straight-line (chord) distance between unit
vectors grows monotonically with the great-circle distance, so grid cells in
3-D space find neighbours without special cases at the poles or the date line.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """2 R asin(sqrt(sin^2(dlat/2) + cos lat1 cos lat2 sin^2(dlon/2))), inputs in degrees."""
    p1, p2 = F.radians(lat1.cast("double")), F.radians(lat2.cast("double"))
    dlat = p2 - p1
    dlon = F.radians(lon2.cast("double")) - F.radians(lon1.cast("double"))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(h))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Cartesian coordinates of the point on the unit sphere."""
    phi, lam = F.radians(lat.cast("double")), F.radians(lon.cast("double"))
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def chord_for_km(km: float) -> float:
    """Chord length on the unit sphere that matches a great-circle distance in km."""
    angle = min(km / EARTH_RADIUS_KM, math.pi)
    return 2.0 * math.sin(angle / 2.0)


def chord(x1: Column, y1: Column, z1: Column, x2: Column, y2: Column, z2: Column) -> Column:
    return F.sqrt(F.pow(x1 - x2, 2) + F.pow(y1 - y2, 2) + F.pow(z1 - z2, 2))


def coordinate_key(lat: Column, lon: Column) -> Column:
    """Text key ``"lat,lon"``; each part reads back as the same value."""
    return F.concat(lat.cast("string"), F.lit(","), lon.cast("string"))
