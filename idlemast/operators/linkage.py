"""Single-linkage clustering of points by distance, without enumerating all pairs in dense areas.

Space is divided into grid cells small enough that any two points in the same cell are linked. Only the links between
neighboring cells remain to be found, and a cell has a bounded number of neighbors however many points it contains.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlemast.functions.geo import (
    AXES,
    bounding_box,
    min_box_distance,
    chord_miles,
    has_valid_coordinates,
    point_box,
)
from idlemast.operators.graph import connected_components
from idlemast.operators.grid import (
    CELL_COLUMNS,
    TOLERANCE_MILES,
    with_cartesian_coords,
    tile,
    with_cell,
    with_cells_in_reach,
)
from idlemast.operators.keyed import salted_join
from idlemast.workspace import materialize

# Two cells are compared point by point only if that takes at most this many comparisons.
DIRECT_COMPARISONS = 1024


def with_linked_group(
    points: DataFrame, key: str, radius_miles: float, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``linked_group``, a cluster id shared by points connected through hops of at most ``radius_miles``.

    ``key`` is a unique bigint column, and each cluster is labelled with the key of one of its points. Only points
    with equal ``by`` values are linked. A point with invalid coordinates or a null in ``by`` forms its own cluster.
    """
    is_linkable = reduce(
        lambda acc, column: acc & F.isnotnull(column), by, has_valid_coordinates()
    ).eqNullSafe(True)
    reach = chord_miles(radius_miles)
    cell_size = reach / math.sqrt(3)
    linkable_points = with_cartesian_coords(points.filter(is_linkable))
    distinct_points = materialize(
        linkable_points.groupBy(*by, *AXES).agg(F.min(key).alias("node"))
    )
    cells = materialize(_summarize_cells(distinct_points, cell_size, by))
    components = connected_components(
        _find_linked_cells(cells, distinct_points, cell_size, reach, by)
    )
    groups = cells.join(components, "node", "left").selectExpr(
        *by, "cube", "coalesce(component, node) AS linked_group"
    )
    clustered = salted_join(
        linkable_points.selectExpr("*", f"{_cube(cell_size)} AS cube"),
        groups,
        [*by, "cube"],
        spread_by=[key],
    )
    singletons = points.filter(~is_linkable).withColumn("linked_group", F.col(key))
    return singletons.unionByName(clustered.drop("cube", *AXES))


def _cube(cell_size: float) -> str:
    return f"struct({', '.join(f'floor({axis} / {cell_size}D) AS {axis}' for axis in AXES)})"


def _summarize_cells(
    points: DataFrame, cell_size: float, by: Sequence[str]
) -> DataFrame:
    """Return each occupied cell with its point count, its points' bounding box, and its first point as a zero-size box."""
    first_point_sql = ", ".join(
        f"min_by({axis}, node) AS {axis}_{bound}"
        for axis in AXES
        for bound in ("low", "high")
    )
    return points.groupBy(*by, F.expr(f"{_cube(cell_size)} AS cube")).agg(
        F.expr("min(node) AS node"),
        F.expr("count(*) AS size"),
        bounding_box().alias("box"),
        F.expr(f"struct({first_point_sql}) AS first"),
    )


def _alias_endpoint_columns(endpoint: str) -> list[str]:
    return [f"{name} AS {endpoint}_{name}" for name in ("cube", "size", "box", "first")]


def _find_linked_cells(
    cells: DataFrame,
    points: DataFrame,
    cell_size: float,
    reach: float,
    by: Sequence[str],
) -> DataFrame:
    """Return the pairs of cells that contain two points within ``reach`` of each other.

    Most pairs are rejected because their bounding boxes are too far apart, or accepted because their first points
    are close enough. Of the rest, small pairs are compared point by point, and dense pairs are subdivided until
    one of these checks applies.
    """
    is_undecided = f"first_gap > {reach}D"
    needs_subdivision = (
        f"{is_undecided} AND double(a_size) * b_size > {DIRECT_COMPARISONS}"
    )
    pairs = _find_neighboring_cells(cells, reach, by)
    edge_dfs = []
    while True:
        candidates = pairs.filter(min_box_distance("a_box", "b_box") <= reach)
        candidates = candidates.withColumn(
            "first_gap", min_box_distance("a_first", "b_first")
        )
        pairs = materialize(candidates.drop("a_box", "b_box", "a_first", "b_first"))
        edge_dfs.append(pairs.filter(f"NOT {is_undecided}").select("a", "b", "tile"))
        edge_dfs.append(
            _link_by_point_distance(
                pairs.filter(f"{is_undecided} AND NOT ({needs_subdivision})"),
                points,
                cell_size,
                reach,
                by,
            )
        )
        edges = reduce(DataFrame.union, edge_dfs)
        pairs = pairs.filter(needs_subdivision)
        if pairs.isEmpty():
            return edges
        edge_dfs = [materialize(edges.distinct())]
        pairs = pairs.join(edge_dfs[0], ["a", "b"], "left_anti")
        pending_cells = pairs.selectExpr(
            *by, "explode(array(a_cube, b_cube)) AS cube"
        ).distinct()
        cell_points = points.withColumn("cube", F.expr(_cube(cell_size)))
        points = materialize(
            salted_join(
                cell_points, pending_cells, [*by, "cube"], "left_semi", ["node"]
            ).drop("cube")
        )
        cell_size /= 2
        pairs = _subdivide_cell_pairs(pairs, points, cell_size, by)


def _find_neighboring_cells(
    cells: DataFrame, reach: float, by: Sequence[str]
) -> DataFrame:
    """Return candidate cell pairs. The low box corners of linked cells are less than ``2 * reach`` apart on every axis."""
    low_corner = [f"box.{axis}_low AS {axis}" for axis in AXES]
    a, b = (
        cells.selectExpr(
            *by, f"node AS {endpoint}", *_alias_endpoint_columns(endpoint), *low_corner
        )
        for endpoint in "ab"
    )
    probe_cells = with_cells_in_reach(
        a.withColumn("tile", tile(reach)),
        f"{8 * reach}D",
        f"{2 * reach + TOLERANCE_MILES}D",
    )
    return (
        probe_cells.drop(*AXES)
        .join(with_cell(b, 8 * reach).drop(*AXES), [*by, *CELL_COLUMNS])
        .filter("a < b")
        .drop(*CELL_COLUMNS)
    )


def _link_by_point_distance(
    pairs: DataFrame,
    points: DataFrame,
    cell_size: float,
    reach: float,
    by: Sequence[str],
) -> DataFrame:
    for endpoint in "ab":
        cell_points = points.select(
            *by,
            F.expr(f"{_cube(cell_size)} AS {endpoint}_cube"),
            point_box().alias(f"{endpoint}_point"),
        )
        pairs = pairs.join(cell_points, [*by, f"{endpoint}_cube"])
    return (
        pairs.filter(min_box_distance("a_point", "b_point") <= reach)
        .select("a", "b", "tile")
        .distinct()
    )


def _subdivide_cell_pairs(
    pairs: DataFrame, points: DataFrame, cell_size: float, by: Sequence[str]
) -> DataFrame:
    """Replace each pair of cells with the pairs of their occupied octants, whose edge length is ``cell_size``."""
    parent_sql = f"struct({', '.join(f'shiftright(cube.{axis}, 1) AS {axis}' for axis in AXES)}) AS parent"
    octants = _summarize_cells(points, cell_size, by)
    pairs = pairs.select(*by, "a", "b", "tile", "a_cube", "b_cube")
    for endpoint in "ab":
        child_cells = octants.selectExpr(
            *by, parent_sql, *_alias_endpoint_columns(endpoint)
        )
        pairs = (
            pairs.withColumnRenamed(f"{endpoint}_cube", "parent")
            .join(child_cells, [*by, "parent"])
            .drop("parent")
        )
    return pairs
