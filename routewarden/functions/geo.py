"""Positions and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import atan2, cos, radians, sin, sqrt, struct

EARTH_RADIUS_KM = 6371.0
UTC_OFFSET_RANGE = (-12, 14)
AXES = ("x", "y", "z")


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Return whether the coordinates (in degrees) are in range and not the (0, 0) placeholder."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def unit_vector(latitude: Column, longitude: Column) -> Column:
    """Convert coordinates to an (x, y, z) struct on the unit sphere.

    This representation avoids special cases at the date line and the poles.
    """
    lat_rad = radians(latitude.cast("double"))
    lon_rad = radians(longitude.cast("double"))
    return struct(
        (cos(lat_rad) * cos(lon_rad)).alias("x"),
        (cos(lat_rad) * sin(lon_rad)).alias("y"),
        sin(lat_rad).alias("z"),
    )


def euclidean_norm(*components: Column) -> Column:
    """Return the Euclidean norm of a vector."""
    return sqrt(sum(component * component for component in components))


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the great-circle distance in kilometres between two unit vectors.

    Numerically stable for both nearby and antipodal points.
    """
    diff_norm = euclidean_norm(*(start[axis] - end[axis] for axis in AXES))
    sum_norm = euclidean_norm(*(start[axis] + end[axis] for axis in AXES))
    return 2 * EARTH_RADIUS_KM * atan2(diff_norm, sum_norm)


def chord_length(distance_km: float) -> float:
    """Convert a great-circle distance to a chord length on the unit sphere."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
