"""Coordinate and distance expressions on a spherical Earth.

Spatial searches use Earth-centered Cartesian coordinates ``x``, ``y`` and ``z`` in miles. Grid cells in that space
are the same size everywhere, so the poles and the antimeridian need no special handling.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8
AXES = ("x", "y", "z")
COORDINATE_COLUMNS = ("latitude", "longitude")


def has_valid_coordinates(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check that the columns hold valid coordinates. Null, NaN and out-of-range values are invalid."""
    return F.expr(f"{latitude} BETWEEN -90 AND 90 AND {longitude} BETWEEN -180 AND 180")


def to_cartesian(radius: float = EARTH_RADIUS_MILES) -> dict[str, Column]:
    """Convert ``latitude`` and ``longitude`` to Cartesian ``x``, ``y`` and ``z`` columns."""
    return {
        "x": F.expr(f"{radius}D * cos(radians(latitude)) * cos(radians(longitude))"),
        "y": F.expr(f"{radius}D * cos(radians(latitude)) * sin(radians(longitude))"),
        "z": F.expr(f"{radius}D * sin(radians(latitude))"),
    }


def haversine_miles(
    latitude: str, longitude: str, other_latitude: str, other_longitude: str
) -> Column:
    """Return the great-circle distance between two points, given the names of their coordinate columns (degrees)."""
    lat_term = f"pow(sin(radians({other_latitude} - {latitude}) / 2), 2)"
    lon_term = f"pow(sin(radians({other_longitude} - {longitude}) / 2), 2)"
    haversine = f"{lat_term} + cos(radians({latitude})) * cos(radians({other_latitude})) * {lon_term}"
    # For antipodal points, rounding error can push the square root slightly above 1, where asin returns NaN.
    return F.expr(
        f"2 * {EARTH_RADIUS_MILES}D * nanvl(asin(sqrt({haversine})), pi() / 2)"
    )


def chord_miles(surface_miles: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return (
        2
        * EARTH_RADIUS_MILES
        * math.sin(min(surface_miles / EARTH_RADIUS_MILES, math.pi) / 2)
    )


def bounding_box() -> Column:
    """Aggregate points into a bounding box: a struct with the minimum and maximum on each axis."""
    return F.expr(
        f"struct({', '.join(f'min({axis}) AS {axis}_low, max({axis}) AS {axis}_high' for axis in AXES)})"
    )


def point_box() -> Column:
    """Return the zero-size bounding box of a single point."""
    return F.expr(
        f"struct({', '.join(f'{axis} AS {axis}_low, {axis} AS {axis}_high' for axis in AXES)})"
    )


def min_box_distance(a: str, b: str) -> Column:
    """Return the minimum Euclidean distance between points in bounding boxes ``a`` and ``b``."""
    return _euclidean_norm(
        f"greatest({a}.{axis}_low - {b}.{axis}_high, {b}.{axis}_low - {a}.{axis}_high, 0D)"
        for axis in AXES
    )


def max_box_distance(a: str, b: str) -> Column:
    """Return the maximum Euclidean distance between points in bounding boxes ``a`` and ``b``."""
    return _euclidean_norm(
        f"greatest({a}.{axis}_high - {b}.{axis}_low, {b}.{axis}_high - {a}.{axis}_low)"
        for axis in AXES
    )


def _euclidean_norm(components: Iterable[str]) -> Column:
    return F.expr(
        f"sqrt({' + '.join(f'pow({component}, 2)' for component in components)})"
    )
