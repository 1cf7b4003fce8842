"""Cartesian coordinate conversions and great-circle distances, all in kilometres.

Neighbour searches use Cartesian coordinates (x, y, z). Chord length increases monotonically with
great-circle distance, so the searches stay exact and need no special handling at the poles or the
antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, atan2, col, cos, expr, lit, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0088

# WGS-84 ellipsoid parameters.
EQUATOR_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563
ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)

# Scale factors for the city's local planar projection.
KM_PER_DEGREE_LAT = 110.9
KM_PER_DEGREE_LON = 92.3


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Compute the haversine distance between two points given in degrees."""
    lat_term = F.pow(sin(radians(lat2 - lat1) / 2), 2)
    lon_term = (
        cos(radians(lat1))
        * cos(radians(lat2))
        * F.pow(sin(radians(lon2 - lon1) / 2), 2)
    )
    haversine = lat_term + lon_term
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))


def arc_to_chord(arc_km: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def chord_to_arc(chord: Column, radius: float = EARTH_RADIUS_KM) -> Column:
    """Convert a chord length to its arc length, or NaN if the chord exceeds the diameter."""
    return 2 * radius * asin(chord / (2 * radius))


def to_sphere_xyz(lat: str = "lat", lon: str = "lon") -> dict[str, Column]:
    """Convert latitude and longitude to x, y and z columns on a spherical earth."""
    return _to_cartesian(lat, lon, f"{EARTH_RADIUS_KM}D", polar_scale=1.0)


def to_ellipsoid_xyz(lat: str = "lat", lon: str = "lon") -> dict[str, Column]:
    """Convert latitude and longitude to x, y and z columns on the WGS-84 ellipsoid."""
    prime_vertical_radius = f"{EQUATOR_RADIUS_KM}D / sqrt(1 - {ECCENTRICITY_SQUARED}D * pow(sin(radians({lat})), 2))"
    return _to_cartesian(
        lat, lon, prime_vertical_radius, polar_scale=1 - ECCENTRICITY_SQUARED
    )


def to_city_plane_xyz(lat: str = "lat", lon: str = "lon") -> dict[str, Column]:
    """Convert latitude and longitude to x, y and z columns in the city's planar projection, where z is 0."""
    return {
        "x": col(lon) * KM_PER_DEGREE_LON,
        "y": col(lat) * KM_PER_DEGREE_LAT,
        "z": lit(0.0),
    }


def _to_cartesian(
    lat: str, lon: str, radius_sql: str, polar_scale: float
) -> dict[str, Column]:
    return {
        "x": expr(f"{radius_sql} * cos(radians({lat})) * cos(radians({lon}))"),
        "y": expr(f"{radius_sql} * cos(radians({lat})) * sin(radians({lon}))"),
        "z": expr(f"{radius_sql} * {polar_scale}D * sin(radians({lat}))"),
    }
