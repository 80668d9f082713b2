"""Geospatial helpers for coordinates and distances."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    cos,
    isnotnull,
    lit,
    named_struct,
    radians,
    sin,
    sqrt,
    when,
)

from venuelake.functions.columns import ColumnOrName

EARTH_RADIUS_M = 6_371_000.0


def has_coordinates(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    return isnotnull(latitude) & isnotnull(longitude)


def location(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Build the point struct used for storage, where x is the latitude and y is the longitude."""
    return when(
        has_coordinates(latitude, longitude),
        named_struct(lit("x"), latitude, lit("y"), longitude),
    )


def distance_m(
    latitude: ColumnOrName,
    longitude: ColumnOrName,
    other_latitude: ColumnOrName,
    other_longitude: ColumnOrName,
) -> Column:
    """Return the great-circle (haversine) distance in metres, or null if any coordinate is null."""
    lat_rad = radians(latitude)
    other_lat_rad = radians(other_latitude)
    lat_term = sin((other_lat_rad - lat_rad) / 2) ** 2
    lon_term = sin((radians(other_longitude) - radians(longitude)) / 2) ** 2
    haversine = F.abs(lat_term + cos(lat_rad) * cos(other_lat_rad) * lon_term)
    return atan2(sqrt(haversine), sqrt(F.abs(1 - haversine))) * (2 * EARTH_RADIUS_M)


def chord_length_m(distance: float) -> float:
    """Convert a great-circle distance to a straight-line chord length, both in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(distance / (2 * EARTH_RADIUS_M))


def to_cartesian(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> dict[str, Column]:
    """Return Earth-centred x, y and z columns in metres, which avoid grid edge cases at the poles and antimeridian."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    xy_radius = cos(lat_rad) * EARTH_RADIUS_M
    return {
        "x": xy_radius * cos(lon_rad),
        "y": xy_radius * sin(lon_rad),
        "z": sin(lat_rad) * EARTH_RADIUS_M,
    }
