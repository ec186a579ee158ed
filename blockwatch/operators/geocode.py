"""Incident points: projection and removal of unusable geocodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.projection import project_columns

# Projected easting (UTM 16N metres) of the known bad geocode (-91.686565684, 36.619446395).
BAD_GEOCODE_EASTING = 80803.16843219422
# Our series lands within nanometres of that constant; equality is tested to a millimetre.
BAD_GEOCODE_TOLERANCE = 1e-3


def project_points(current: DataFrame) -> DataFrame:
    """``incident_id``, ``x``, ``y``: (longitude, latitude) projected to planar metres."""
    return project_columns(current.select("incident_id", "longitude", "latitude")).select("incident_id", "x", "y")


def has_point(lon: str = "longitude", lat: str = "latitude"):
    return F.col(lon).isNotNull() & F.col(lat).isNotNull() & ~F.isnan(lon) & ~F.isnan(lat)


def is_bad_geocode(x: str = "x"):
    return F.abs(F.col(x) - F.lit(BAD_GEOCODE_EASTING)) <= F.lit(BAD_GEOCODE_TOLERANCE)


def with_valid_points(df: DataFrame) -> DataFrame:
    """Rows of ``df`` with a usable point, with projected ``x``, ``y`` added.

    Missing points are dropped before projecting; the bad geocode is dropped after.
    """
    return project_columns(df.where(has_point())).where(~is_bad_geocode())


def valid_geocodes(current: DataFrame) -> DataFrame:
    """``incident_id``, ``x``, ``y`` of incidents with a usable projected point."""
    return with_valid_points(current.select("incident_id", "longitude", "latitude")).select("incident_id", "x", "y")
