"""Geospatial expressions for a spherical Earth model. Coordinates are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)

_NUMBER_PATTERN = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def parse_degrees(text: Column) -> Column:
    """Parse a coordinate in decimal degrees, returning null for non-numeric text."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check that latitude and longitude are both within their valid ranges."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * sin_half_dlon
        * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(haversine), F.lit(1.0)))


def max_longitude_delta(latitude: Column, radius_degrees: Column) -> Column:
    """Return a circle's maximum longitude offset from its center, or 180 if it contains a pole."""
    delta = F.degrees(
        F.asin(F.sin(F.radians(radius_degrees)) / F.cos(F.radians(latitude)))
    )
    return F.when(F.abs(latitude) + radius_degrees < 90, delta).otherwise(180.0)
