"""Geospatial functions on a spherical Earth. Points are ``lat``/``lng`` structs in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def distance_km(start_col: str, end_col: str) -> Column:
    """Return the haversine distance: exactly 0 for equal points, null if either is missing."""
    lat1 = F.radians(f"{start_col}.lat")
    lat2 = F.radians(f"{end_col}.lat")
    sin_half_dlat = F.sin((lat2 - lat1) / 2)
    sin_half_dlng = F.sin(
        (F.radians(f"{end_col}.lng") - F.radians(f"{start_col}.lng")) / 2
    )
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(lat1) * F.cos(lat2) * sin_half_dlng * sin_half_dlng
    )
    # Floating-point error can push the sum just above 1 for antipodal points.
    angle = 2 * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
    return F.when(lat1.isNotNull() & lat2.isNotNull(), angle * EARTH_RADIUS_KM)


def to_cartesian(point_col: str) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred (x, y, z) in km; poles and the date line need no special cases."""
    lat = F.radians(f"{point_col}.lat")
    lng = F.radians(f"{point_col}.lng")
    xy_radius = F.cos(lat) * EARTH_RADIUS_KM
    return xy_radius * F.cos(lng), xy_radius * F.sin(lng), F.sin(lat) * EARTH_RADIUS_KM
