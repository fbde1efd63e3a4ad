"""Coordinate and distance expressions for a spherical Earth model.

A position is a Cartesian struct (x, y, z) in kilometres from the Earth's centre. Using three dimensions means that
spatial searches need no special handling for the poles or the antimeridian.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt, struct

from skyledger.functions.expressions import as_column

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

# Floating-point tolerance, so that points exactly on an inclusive radius are not excluded by rounding.
_TOLERANCE_KM = 1e-9


def to_cartesian(latitude: Column | str, longitude: Column | str) -> Column:
    """Convert latitude and longitude in degrees to a Cartesian position."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    xy_radius = cos(lat_rad) * EARTH_RADIUS_KM
    return struct(
        (xy_radius * cos(lon_rad)).alias("x"),
        (xy_radius * sin(lon_rad)).alias("y"),
        (sin(lat_rad) * EARTH_RADIUS_KM).alias("z"),
    )


def arc_to_chord(arc_km: float) -> float:
    """Return the maximum chord length, plus tolerance, between points within a great-circle distance of ``arc_km``."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
        + _TOLERANCE_KM
    )


def squared_chord(a: Column | str, b: Column | str) -> Column:
    """Return the squared Euclidean distance between two positions."""
    dx, dy, dz = (as_column(a)[axis] - as_column(b)[axis] for axis in AXES)
    return dx * dx + dy * dy + dz * dz


def is_within_distance(a: Column | str, b: Column | str, radius_km: float) -> Column:
    """Check whether the great-circle distance is at most ``radius_km``, without per-pair trigonometry."""
    return squared_chord(a, b) <= arc_to_chord(radius_km) ** 2


def distance_km(a: Column | str, b: Column | str) -> Column:
    """Return the great-circle distance between two positions."""
    half_chord = sqrt(squared_chord(a, b)) / (2 * EARTH_RADIUS_KM)
    return asin(least(half_chord, lit(1.0))) * (2 * EARTH_RADIUS_KM)
