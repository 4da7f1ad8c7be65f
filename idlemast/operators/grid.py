"""Spatial distance join, implemented as an equi-join on the cells of a 3D grid."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlemast.functions.geo import (
    AXES,
    to_cartesian,
    chord_miles,
    has_valid_coordinates,
    haversine_miles,
)
from idlemast.operators.keyed import two_sided_salted_join

CELL_COLUMNS = ("cell_x", "cell_y", "cell_z")

# Added to the search radius so that floating-point error never drops a pair.
TOLERANCE_MILES = 1e-9

# With cells four radii wide, a search overlaps 3.4 cells on average and at most 8.
_RADII_PER_CUBE = 4
_RADII_PER_TILE = 256
_CELL_SLICE_ROWS = 5_000


def with_cartesian_coords(points: DataFrame) -> DataFrame:
    """Filter to points with valid coordinates and add the ``x``, ``y`` and ``z`` columns."""
    return points.filter(has_valid_coordinates()).withColumns(to_cartesian())


def tile(radius_miles: float) -> Column:
    """Hash a point's Cartesian coordinates to a coarse region id, used to colocate neighbors in one partition."""
    tile_size = _RADII_PER_TILE * radius_miles
    return F.expr(
        f"xxhash64({', '.join(f'floor({axis} / {tile_size}D)' for axis in AXES)})"
    )


def with_cell(points: DataFrame, cell_size: float) -> DataFrame:
    """Add the grid cell columns to points that have Cartesian coordinates."""
    return points.withColumns(
        {
            cell: F.expr(f"floor({axis} / {cell_size}D)")
            for cell, axis in zip(CELL_COLUMNS, AXES)
        }
    )


def with_cells_in_reach(points: DataFrame, cell_size: str, reach: str) -> DataFrame:
    """Explode each Cartesian point into one row per cell within ``reach``. ``cell_size`` and ``reach`` are SQL expressions."""
    for cell, axis in zip(CELL_COLUMNS, AXES):
        cell_range = f"sequence(floor(({axis} - {reach}) / {cell_size}), floor(({axis} + {reach}) / {cell_size}))"
        points = points.selectExpr("*", f"explode({cell_range}) AS {cell}")
    return points


def explode_probe_cells(probes: DataFrame, radius_miles: float) -> DataFrame:
    """Explode each probe into one row per cell that its search range overlaps."""
    reach = chord_miles(radius_miles) + TOLERANCE_MILES
    return with_cells_in_reach(
        with_cartesian_coords(probes), f"{_RADII_PER_CUBE * radius_miles}D", f"{reach}D"
    ).drop(*AXES)


def assign_target_cells(targets: DataFrame, radius_miles: float) -> DataFrame:
    """Assign each target to a single cell to avoid duplicate pairs, and rename its coordinates to ``other_*``."""
    target_cells = with_cell(
        with_cartesian_coords(targets), _RADII_PER_CUBE * radius_miles
    ).drop(*AXES)
    return target_cells.withColumnsRenamed(
        {"latitude": "other_latitude", "longitude": "other_longitude"}
    )


def filter_within_radius(candidates: DataFrame, radius_miles: float) -> DataFrame:
    """Add ``distance`` to joined probe and target cells, and keep the pairs within the radius."""
    distance = haversine_miles(
        "latitude", "longitude", "other_latitude", "other_longitude"
    )
    pairs = candidates.withColumn("distance", distance).filter(
        f"distance <= {radius_miles}D"
    )
    return pairs.drop(*CELL_COLUMNS, "other_latitude", "other_longitude")


def join_cells(
    probe_cells: DataFrame, target_cells: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join the outputs of ``explode_probe_cells`` and ``assign_target_cells``, salting cells that are hot on either side."""
    return two_sided_salted_join(
        probe_cells, target_cells, [*by, *CELL_COLUMNS], _CELL_SLICE_ROWS
    )


def pairs_within(
    probes: DataFrame, targets: DataFrame, radius_miles: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return all probe-target pairs at most ``radius_miles`` apart, with their great-circle ``distance``.

    Both tables must have ``latitude`` and ``longitude``, and share no other column names except the additional join
    keys in ``by``. The result keeps the probe's coordinates. Points without valid coordinates match nothing. Both
    tables are read twice.
    """
    candidates = join_cells(
        explode_probe_cells(probes, radius_miles),
        assign_target_cells(targets, radius_miles),
        by,
    )
    return filter_within_radius(candidates, radius_miles)
