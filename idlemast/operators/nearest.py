"""Exact k-nearest-neighbor search at any distance, without a cross join or a search radius.

Targets are counted in a tree of grid cells, each level four times finer on every axis than its parent. The
smallest cell that contains a probe and enough targets gives an upper bound on the distance to its neighbors. The
search descends through the cells within that bound, tightening it at each level, until only leaf cells remain. This
avoids joining a remote probe to a whole continent's targets, or a probe near a dense cluster to the whole cluster.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idlemast.functions.geo import (
    AXES,
    COORDINATE_COLUMNS,
    bounding_box,
    min_box_distance,
    max_box_distance,
    chord_miles,
    haversine_miles,
    point_box,
)
from idlemast.operators.grid import (
    CELL_COLUMNS,
    TOLERANCE_MILES,
    with_cartesian_coords,
    with_cells_in_reach,
)
from idlemast.operators.keyed import salted_join, top_n_per_group
from idlemast.workspace import materialize, run_concurrently

# Cells with at most this many targets are searched by brute force.
LEAF_SIZE = 48

_NODE_COLUMNS = ("level", *CELL_COLUMNS)
# Root cell size: a power of two above the Earth's diameter, so that cell sizes are exact at every level.
_ROOT_CELL_MILES = 8192
# Cells at this level are far smaller than the precision of any coordinate.
_MAX_DEPTH = 24
# Cells at this level are half a mile wide.
_TYPICAL_DEPTH = 7


def find_nearest_neighbors(
    probes: DataFrame, targets: DataFrame, count: int, probe_key: str, target_key: str
) -> DataFrame:
    """Return each probe's ``count`` nearest targets: both keys, the 1-based rank ``place`` and ``distance`` in miles.

    Keys must be unique. Distance ties are broken by the lower target key. Points without valid coordinates are
    ignored.
    """
    probes = with_cartesian_coords(probes.select(probe_key, *COORDINATE_COLUMNS))
    # Among colocated targets, only the first ``count`` by key can be nearest neighbors.
    targets = with_cartesian_coords(
        top_n_per_group(
            targets.select(target_key, *COORDINATE_COLUMNS),
            COORDINATE_COLUMNS,
            [target_key],
            count,
        ).drop("place")
    )
    probes, targets = run_concurrently(
        probes.sparkSession, partial(materialize, probes), partial(materialize, targets)
    )
    depth = _choose_tree_depth(targets)
    targets_by_level = _explode_levels(targets, 1, depth)
    nodes = materialize(
        targets_by_level.groupBy(*_NODE_COLUMNS).agg(
            F.count("*").alias("size"), bounding_box().alias("box")
        )
    )

    leaves = _descend_to_leaf_cells(
        _start(probes, nodes, depth, count, probe_key), nodes, depth, count, probe_key
    )
    node_targets = targets_by_level.select(
        *_NODE_COLUMNS, target_key, F.struct(*COORDINATE_COLUMNS, *AXES).alias("other")
    )
    candidates = (
        salted_join(leaves, node_targets, _NODE_COLUMNS, spread_by=[probe_key])
        .filter(
            f"{' + '.join(f'pow({axis} - other.{axis}, 2)' for axis in AXES)} <= reach * reach"
        )
        .withColumn(
            "distance",
            haversine_miles(
                "latitude", "longitude", "other.latitude", "other.longitude"
            ),
        )
    )
    nearest = top_n_per_group(candidates, [probe_key], ["distance", target_key], count)
    return nearest.select(probe_key, "place", target_key, "distance")


def sum_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    radius_miles: float,
    probe_key: str,
    value_col: str,
) -> DataFrame:
    """Sum ``value_col`` over the targets within the radius of each probe, omitting probes that have none.

    ``probe_key`` must be unique. Cells entirely inside the radius contribute one pre-aggregated row, so only targets
    in boundary cells are checked individually.
    """
    targets = materialize(
        with_cartesian_coords(targets.select(value_col, *COORDINATE_COLUMNS))
    )
    depth = _choose_tree_depth(targets)
    chord = chord_miles(radius_miles)
    start_level = max(
        [level for level in range(depth) if _ROOT_CELL_MILES / 4**level > 2 * chord],
        default=0,
    )
    targets_by_level = _explode_levels(targets, start_level + 1, depth)
    aggregations = [
        F.count("*").alias("size"),
        bounding_box().alias("box"),
        F.sum(value_col).alias(value_col),
    ]
    nodes = materialize(targets_by_level.groupBy(*_NODE_COLUMNS).agg(*aggregations))

    initial_probes = with_cartesian_coords(
        probes.selectExpr(
            probe_key,
            *COORDINATE_COLUMNS,
            f"{start_level} AS level",
            f"{chord + TOLERANCE_MILES}D AS reach",
        )
    )
    frontier = with_cells_in_reach(initial_probes, _cell_size_sql("level"), "reach")
    level_results = []
    should_descend = f"NOT inside AND size > {LEAF_SIZE} AND level < {depth}"
    while not level_results or not frontier.isEmpty():
        is_inside = (max_box_distance("point", "box") <= chord - TOLERANCE_MILES).alias(
            "inside"
        )
        children = _find_child_cells_in_range(frontier, nodes, probe_key)
        level_results.append(
            materialize(
                children.select(
                    probe_key,
                    *COORDINATE_COLUMNS,
                    *AXES,
                    "reach",
                    "part.*",
                    "size",
                    value_col,
                    is_inside,
                )
            )
        )
        frontier = (
            level_results[-1].filter(should_descend).drop("size", value_col, "inside")
        )

    visited = reduce(DataFrame.union, level_results)
    boundary_cells = visited.filter(f"NOT inside AND NOT ({should_descend})").select(
        probe_key, *COORDINATE_COLUMNS, *_NODE_COLUMNS
    )
    node_targets = targets_by_level.select(
        *_NODE_COLUMNS, value_col, F.struct(*COORDINATE_COLUMNS).alias("other")
    )
    distance = haversine_miles(
        "latitude", "longitude", "other.latitude", "other.longitude"
    )
    boundary_matches = salted_join(
        boundary_cells, node_targets, _NODE_COLUMNS, spread_by=[probe_key]
    ).filter(distance <= radius_miles)
    contributions = (
        visited.filter("inside")
        .select(probe_key, value_col)
        .union(boundary_matches.select(probe_key, value_col))
    )
    return contributions.groupBy(probe_key).agg(F.sum(value_col).alias(value_col))


def _cell_size_sql(level: str) -> str:
    return f"({_ROOT_CELL_MILES}D / shiftleft(1L, 2 * {level}))"


def _explode_levels(points: DataFrame, first: int, last: int) -> DataFrame:
    cell_exprs = [
        f"floor({axis} / {_cell_size_sql('level')}) AS {cell}"
        for axis, cell in zip(AXES, CELL_COLUMNS)
    ]
    return points.selectExpr(
        "*", f"explode(sequence({first}, {last})) AS level"
    ).selectExpr("*", *cell_exprs)


def _choose_tree_depth(targets: DataFrame) -> int:
    """Return a level at which no cell exceeds ``LEAF_SIZE`` targets, capped at ``_MAX_DEPTH``."""
    for level in range(_TYPICAL_DEPTH, _MAX_DEPTH, 2):
        if (
            _explode_levels(targets, level, level)
            .groupBy(*CELL_COLUMNS)
            .count()
            .filter(f"count > {LEAF_SIZE}")
            .isEmpty()
        ):
            return level
    return _MAX_DEPTH


def _start(
    probes: DataFrame, nodes: DataFrame, depth: int, count: int, probe_key: str
) -> DataFrame:
    """Assign each probe an initial distance bound, ``reach``, and up to eight cells wider than twice that bound."""
    probes_by_level = _explode_levels(probes.drop(*COORDINATE_COLUMNS), 1, depth)
    bounds = (
        salted_join(
            probes_by_level,
            nodes.filter(f"size >= {count}"),
            _NODE_COLUMNS,
            spread_by=[probe_key],
        )
        .withColumn("point", point_box())
        .groupBy(probe_key)
        .agg(
            (F.min(max_box_distance("point", "box")) + TOLERANCE_MILES).alias("reach"),
            F.expr("max(level) - 1 AS level"),
        )
    )
    bounded_probes = probes.join(bounds, probe_key, "left").fillna(
        {"reach": _ROOT_CELL_MILES, "level": 0}
    )
    return with_cells_in_reach(
        materialize(bounded_probes), _cell_size_sql("level"), "reach"
    )


def _find_child_cells_in_range(
    frontier: DataFrame, nodes: DataFrame, probe_key: str
) -> DataFrame:
    """Join each frontier row to its child cells (``part``) whose minimum distance (``gap``) is within ``reach``."""
    parent_exprs = [
        "level - 1 AS level",
        *[f"shiftright({cell}, 2) AS {cell}" for cell in CELL_COLUMNS],
    ]
    children = nodes.selectExpr(
        *parent_exprs,
        f"struct({', '.join(_NODE_COLUMNS)}) AS part",
        f"* EXCEPT ({', '.join(_NODE_COLUMNS)})",
    )
    return (
        salted_join(frontier, children, _NODE_COLUMNS, spread_by=[probe_key])
        .withColumn("point", point_box())
        .withColumn("gap", min_box_distance("point", "box"))
        .filter("gap <= reach")
    )


def _descend_to_leaf_cells(
    frontier: DataFrame, nodes: DataFrame, depth: int, count: int, probe_key: str
) -> DataFrame:
    """Replace cells with their children within the distance bound until only leaf cells remain."""
    cell_bound = F.when(
        F.col("size") >= count, max_box_distance("point", "box") + TOLERANCE_MILES
    )
    tightened_bound = F.least(
        "reach", F.min(cell_bound).over(Window.partitionBy(probe_key))
    )
    should_descend = f"size > {LEAF_SIZE} AND level < {depth}"
    leaves = []
    while True:
        children = materialize(
            _find_child_cells_in_range(frontier, nodes, probe_key)
            .withColumn("reach", tightened_bound)
            .filter("gap <= reach")
            .selectExpr(
                probe_key, *COORDINATE_COLUMNS, *AXES, "reach", "size", "part.*"
            )
        )
        leaves.append(children.filter(f"NOT ({should_descend})").drop("size"))
        frontier = children.filter(should_descend).drop("size")
        if frontier.isEmpty():
            return reduce(DataFrame.union, leaves)
