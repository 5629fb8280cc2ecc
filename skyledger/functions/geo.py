"""Geospatial helpers for a spherical Earth. A point is a struct with ``latitude`` and ``longitude`` in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    col,
    cos,
    degrees,
    floor,
    hypot,
    least,
    lit,
    radians,
    signum,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_KM = 6371.0


def has_position() -> Column:
    """Check that the row's latitude and longitude are in range. Null and NaN do not pass."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def point() -> Column:
    """Build a point from the row's ``latitude`` and ``longitude`` columns."""
    return struct("latitude", "longitude")


def distance_km(start: Column, end: Column) -> Column:
    """Return the great-circle (haversine) distance between two points, or null if either is null."""

    def haversine(axis: str) -> Column:
        half_chord = sin(radians(end[axis] - start[axis]) / 2)
        return half_chord * half_chord

    cos_lat_product = cos(radians(start["latitude"])) * cos(radians(end["latitude"]))
    angle_haversine = haversine("latitude") + cos_lat_product * haversine("longitude")
    central_angle = 2 * asin(sqrt(least(angle_haversine, lit(1.0))))
    return when(start.isNotNull() & end.isNotNull(), EARTH_RADIUS_KM * central_angle)


def cartesian_km(position: Column) -> tuple[Column, Column, Column]:
    """Convert a point to Earth-centred Cartesian coordinates, which are continuous at the antimeridian and poles."""
    latitude = radians(position["latitude"])
    longitude = radians(position["longitude"])
    xy_radius = EARTH_RADIUS_KM * cos(latitude)
    return (
        xy_radius * cos(longitude),
        xy_radius * sin(longitude),
        EARTH_RADIUS_KM * sin(latitude),
    )


def cartesian_to_position(x: Column, y: Column, z: Column) -> Column:
    """Project an Earth-centred Cartesian vector to a point on the surface."""
    return struct(
        degrees(atan2(z, hypot(x, y))).alias("latitude"),
        degrees(atan2(y, x)).alias("longitude"),
    )


def interpolate(start: Column, end: Column, fraction: Column) -> Column:
    """Linearly interpolate both coordinates at ``fraction`` of the way from ``start`` to ``end``.

    Longitude follows the shorter arc, crossing the antimeridian if necessary.
    """
    delta_lon = end["longitude"] - start["longitude"]
    unwrapped_lon = (
        start["longitude"] + (delta_lon - 360 * signum(delta_lon)) * fraction
    )
    longitude = (
        when(F.abs(delta_lon) <= 180, start["longitude"] + delta_lon * fraction)
        .when(unwrapped_lon >= 180, unwrapped_lon - 360)
        .when(unwrapped_lon < -180, unwrapped_lon + 360)
        .otherwise(unwrapped_lon)
    )
    latitude = start["latitude"] + (end["latitude"] - start["latitude"]) * fraction
    return struct(latitude.alias("latitude"), longitude.alias("longitude"))


def grid_cell(position: Column, cells_per_degree: int = 1) -> Column:
    """Return the grid cell containing a point, as a struct of ``lat_cell`` and ``lon_cell``."""
    return struct(
        floor(position["latitude"] * cells_per_degree).cast("int").alias("lat_cell"),
        floor(position["longitude"] * cells_per_degree).cast("int").alias("lon_cell"),
    )
