"""Geospatial functions based on a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")


def has_valid_position() -> Column:
    """Check whether ``latitude`` is in [-90, 90] and ``longitude`` in [-180, 180]. False for null and NaN."""
    return F.coalesce(
        (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180), F.lit(False)
    )


def distance_m(
    latitude_a: str, longitude_a: str, latitude_b: str, longitude_b: str
) -> Column:
    """Return the great-circle (haversine) distance between two points, rounded to the nearest metre."""
    sin_half_dlat = F.sin(F.radians(F.col(latitude_b) - F.col(latitude_a)) / 2)
    sin_half_dlon = F.sin(F.radians(F.col(longitude_b) - F.col(longitude_a)) / 2)
    haversine = sin_half_dlat * sin_half_dlat + F.cos(F.radians(latitude_a)) * F.cos(
        F.radians(latitude_b)
    ) * (sin_half_dlon * sin_half_dlon)
    return F.floor(
        2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(haversine, F.lit(1.0)))) + 0.5
    ).cast("int")


def to_cartesian() -> Column:
    """Convert ``latitude`` and ``longitude`` to Earth-centred x, y and z coordinates in metres.

    A 3D grid over these axes has no discontinuity at the antimeridian and needs no special case at the poles.
    """
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    unit_vector = (
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    )
    return F.struct(
        *[
            (EARTH_RADIUS_M * component).alias(axis)
            for axis, component in zip(AXES, unit_vector)
        ]
    )


def chord_length_m(arc_m: float) -> float:
    """Return the chord length between two points whose great-circle distance is ``arc_m``."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))
