"""Greedy one-to-one matching of two point sets, closest unmatched pair first, without enumerating all pairs.

Mutual nearest neighbors are always matched, regardless of the other points. Each task finds them with a
nearest-neighbor chain that alternates between the two sides, using bounding boxes to prune each neighbor search.

A group that is too large for one task is matched iteratively from its frontier. Pairs of progressively smaller boxes,
one from each side, are pruned by their minimum and maximum distance until the boxes that can contain the closest pairs
fit in one task. Those members are matched, and the search repeats on the remainder.
"""

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idlemast.functions.geo import (
    AXES,
    EARTH_RADIUS_MILES,
    COORDINATE_COLUMNS,
    bounding_box,
    min_box_distance,
    max_box_distance,
    chord_miles,
)
from idlemast.operators.grid import (
    CELL_COLUMNS,
    with_cartesian_coords,
    with_cells_in_reach,
)
from idlemast.operators.keyed import lookup_join, semi_join
from idlemast.operators.ordered import with_row_number
from idlemast.workspace import materialize, replace_materialized, get_parallelism

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Distances in miles are rounded to this many decimal places before comparison.
DISTANCE_DECIMALS = 6
MEMBERS_PER_TASK = 2**18

_MAX_POINTS_PER_BOX = 32
# Two distances that round to the same value differ by less than this.
_ROUNDING_TOLERANCE = 2 * 10**-DISTANCE_DECIMALS
_SIDE_FILTERS = {"left": "is_left", "right": "NOT is_left"}


def match_closest_pairs(
    left: DataFrame, right: DataFrame, max_distance: float, radius: float
) -> DataFrame:
    """Return the greedy matching within each ``group`` as ``group``, ``left``, ``right`` and ``distance``.

    Each input has a ``group``, coordinates, and a key column named after its side that is unique within the group.
    Pairs are matched in order of rounded distance, with ties broken by key. A pair must be within ``radius``, and its
    rounded distance must not exceed ``max_distance``.
    """
    sides = [df.withColumn("is_left", F.lit(df is left)) for df in (left, right)]
    members = materialize(
        with_cartesian_coords(sides[0].unionByName(sides[1], allowMissingColumns=True))
    )
    matches = []
    while True:
        large_groups = materialize(
            members.groupBy("group").count().filter(f"count > {MEMBERS_PER_TASK}")
        )
        with_counts = lookup_join(
            members, large_groups, ["group"], [*_SIDE_FILTERS]
        ).withColumn("bound", F.lit(chord_miles(max_distance) + _ROUNDING_TOLERANCE))
        matches.append(
            _match_groups(with_counts.filter("count IS NULL"), max_distance, radius)
        )
        if large_groups.isEmpty():
            return reduce(DataFrame.union, matches)
        remaining = with_counts.filter("count IS NOT NULL")
        matches.append(
            _match_groups(
                _select_frontier_members(
                    remaining, chord_miles(max_distance) + _ROUNDING_TOLERANCE
                ),
                max_distance,
                radius,
            )
        )
        # The frontier contains its group's closest pair, so a group with no new matches has no eligible pairs left.
        remaining = semi_join(
            remaining.select(*members.columns),
            matches[-1].select("group").distinct(),
            [*_SIDE_FILTERS],
        )
        unmatched = [
            remaining.filter(side_filter).join(
                matches[-1], ["group", side], "left_anti"
            )
            for side, side_filter in _SIDE_FILTERS.items()
        ]
        members = replace_materialized(members, unmatched[0].unionByName(unmatched[1]))


def _select_frontier_members(members: DataFrame, reach: float) -> DataFrame:
    """Select a task-sized subset of each group that includes all pairs within the chord distance ``bound``."""
    width, frontiers = 4 * reach, []
    neighbor_cells = with_cells_in_reach(
        members.filter("is_left"), f"{width}D", f"{reach}D"
    )
    cell_pairs = neighbor_cells.select(
        "group",
        "bound",
        _cube(width).alias("left"),
        F.array(*CELL_COLUMNS).alias("right"),
    ).distinct()
    while True:
        width /= 4
        binned_members = members.drop("bound").withColumn("cube", _cube(width))
        box_pairs = materialize(_expand_box_pairs(cell_pairs, binned_members))
        endpoints = box_pairs.selectExpr("*", "inline(array(left, right))")
        min_distances = [F.min(name).alias(name) for name in ("gap", "span")]
        boxes = endpoints.groupBy("group", "bound", "is_left", "cube", "points").agg(
            *min_distances
        )
        bounds = materialize(_compute_distance_bounds(boxes, width))
        final_flags = {
            is_final for (is_final,) in bounds.select("is_final").distinct().collect()
        }
        if True in final_flags:
            frontier = materialize(
                _filter_within_bound(boxes, bounds)
                .filter("is_final")
                .select("group", "is_left", "cube", "bound")
            )
            frontiers.append(
                lookup_join(
                    binned_members,
                    frontier,
                    ["group", "is_left", "cube"],
                    [*_SIDE_FILTERS],
                ).filter("bound IS NOT NULL")
            )
        if False not in final_flags:
            break
        cell_pairs = _filter_within_bound(box_pairs, bounds).filter("NOT is_final")
        cell_pairs = cell_pairs.selectExpr(
            "group", "bound", "left.cube AS left", "right.cube AS right"
        )
    # Co-located members are matched in key order and matches per task are capped, so only the first ones are needed.
    candidates = reduce(
        DataFrame.union,
        [frontier.select(*members.columns) for frontier in frontiers],
        members.limit(0),
    )
    return with_row_number(
        candidates, ["group", "is_left", *COORDINATE_COLUMNS], [*_SIDE_FILTERS]
    ).filter(f"place <= {MEMBERS_PER_TASK}")


def _filter_within_bound(df: DataFrame, bounds: DataFrame) -> DataFrame:
    return lookup_join(df.drop("bound"), bounds, ["group"], ["gap", "span"]).filter(
        "gap <= bound"
    )


def _cube(width: float) -> Column:
    return F.expr(f"array({', '.join(f'floor({axis} / {width}D)' for axis in AXES)})")


def _expand_box_pairs(cell_pairs: DataFrame, binned_members: DataFrame) -> DataFrame:
    """Expand cell pairs into child box pairs within ``bound``, with min (``gap``) and max (``span``) distance."""
    points = binned_members.select("group", "is_left", "cube", *AXES).distinct()
    boxes = points.groupBy("group", "is_left", "cube").agg(
        bounding_box().alias("box"), F.count("*").alias("points")
    )
    for side, side_filter in _SIDE_FILTERS.items():
        parent_cell = f"transform(cube, cell -> shiftright(cell, 2)) AS {side}"
        children = boxes.filter(side_filter).selectExpr(
            "group", parent_cell, f"struct(is_left, cube, points) AS {side}_part", "box"
        )
        cell_pairs = cell_pairs.join(
            children.withColumnRenamed("box", f"{side}_box"), ["group", side]
        )
    min_distance = min_box_distance("left_box", "right_box").alias("gap")
    max_distance = max_box_distance("left_box", "right_box").alias("span")
    children = [F.col(f"{side}_part").alias(side) for side in _SIDE_FILTERS]
    return cell_pairs.select(
        "group", "bound", *children, min_distance, max_distance
    ).filter("gap <= bound")


def _compute_distance_bounds(boxes: DataFrame, width: float) -> DataFrame:
    """Compute, per group, the ``bound`` within which enough points are guaranteed a neighbor on the other side.

    ``is_final`` is true if the points that may have such a neighbor fit in one task, or if the cell width is below the
    rounding tolerance. The windows run over a histogram of the distances.
    """
    bin_width = f"{width / 16}D"
    guaranteed_bin = f"struct(ceil(span / {bin_width}) * {bin_width} + {_ROUNDING_TOLERANCE}D AS miles, points AS sure, 0L AS maybe)"
    possible_bin = f"struct(floor(gap / {bin_width}) * {bin_width} AS miles, 0L AS sure, points AS maybe)"
    histogram = boxes.selectExpr(
        "group", "bound", f"inline(array({guaranteed_bin}, {possible_bin}))"
    ).groupBy("group", "bound", "miles")
    cumulative_window = Window.partitionBy("group").orderBy("miles")
    cumulative_counts = histogram.agg(
        *[
            F.sum(F.sum(name)).over(cumulative_window).alias(name)
            for name in ("sure", "maybe")
        ]
    )
    threshold_filter = f"FILTER (WHERE sure >= {MEMBERS_PER_TASK // 4})"
    is_final = f"coalesce(min(maybe) {threshold_filter}, max(maybe)) <= {MEMBERS_PER_TASK} OR {width < _ROUNDING_TOLERANCE} AS is_final"
    return cumulative_counts.groupBy("group").agg(
        F.expr(f"least(min(bound), min(miles) {threshold_filter}) AS bound"),
        F.expr(is_final),
    )


def _match_groups(members: DataFrame, max_distance: float, radius: float) -> DataFrame:
    """Match each group in one task, up to the distance within which its members are known to include all pairs."""
    max_matches = MEMBERS_PER_TASK

    def match_group(group: pa.Table) -> pa.Table:
        left, right = (
            group.filter(pc.field("is_left") == (side == "left")).sort_by(side)
            for side in _SIDE_FILTERS
        )
        pairs = _find_mutual_nearest_pairs(
            _PointIndex(left), _PointIndex(right), group["limit"][0].as_py(), radius
        )
        matches = np.array(
            [pair for _, pair in zip(range(max_matches), pairs)], "i8, i8, f8"
        )
        matched_left = left.take(matches["f0"]).select(["group", "left"])
        return matched_left.append_column(
            "right", right["right"].take(matches["f1"])
        ).append_column("distance", [matches["f2"]])

    great_circle_bound = F.expr(
        f"2 * {EARTH_RADIUS_MILES}D * asin(least(bound / 2 / {EARTH_RADIUS_MILES}D, 1))"
    )
    with_limit = members.withColumn(
        "limit",
        F.least(
            F.round(F.lit(max_distance), DISTANCE_DECIMALS) + 1e-12,
            great_circle_bound - _ROUNDING_TOLERANCE / 2,
        ),
    )
    schema = f"{members.select('group', *_SIDE_FILTERS).schema.toNullable().toDDL()}, distance double"
    repartitioned = with_limit.repartition(
        get_parallelism(members.sparkSession), "group"
    )
    return materialize(repartitioned.groupBy("group").applyInArrow(match_group, schema))


class _PointIndex:
    """Bounding-box index of one side's distinct points. Members that share a point are matched in key order."""

    def __init__(self, members: pa.Table) -> None:
        coords = (
            np.column_stack(
                [members[name].to_numpy() for name in (*COORDINATE_COLUMNS, *AXES)]
            )
            + 0.0
        )
        points, point_ids, counts = np.unique(
            coords, axis=0, return_inverse=True, return_counts=True
        )
        boxes = list(_split_into_boxes(points[:, 2:], np.arange(len(points))))
        padded_ids = np.concatenate(
            [np.resize(box, _MAX_POINTS_PER_BOX) for box in boxes] or [np.empty(0, int)]
        )
        is_padding = (
            np.arange(_MAX_POINTS_PER_BOX)
            >= np.array([len(box) for box in boxes])[:, None]
        ).ravel()
        self._queue = point_ids.ravel().argsort(kind="stable")
        self._end = np.cumsum(counts)[padded_ids]
        self.free = np.where(is_padding, 0, counts[padded_ids])
        self.degrees = points[padded_ids, :2]
        self.spots = points[padded_ids, 2:]
        self._boxed = self.spots.reshape(-1, _MAX_POINTS_PER_BOX, 3)
        self._low, self._high = self._boxed.min(1), self._boxed.max(1)
        self.spots[is_padding] = np.inf

    def nearest(
        self, lat_lon: np.ndarray, xyz: np.ndarray, max_distance: float, radius: float
    ) -> tuple[int, float] | None:
        """Return the nearest available point and its distance, or None if there is none in range.

        Points are compared by rounded distance, with ties broken by key.
        """
        box_distances = _vector_norms(
            np.maximum(np.maximum(self._low - xyz, xyz - self._high), 0)
        )
        if box_distances.min(initial=np.inf) > max_distance + _ROUNDING_TOLERANCE:
            return None
        boxes = np.flatnonzero(
            box_distances
            <= _vector_norms(self._boxed[box_distances.argmin()] - xyz).min()
            + _ROUNDING_TOLERANCE
        )
        chord_distances = _vector_norms(self._boxed[boxes] - xyz)
        box, slot = np.nonzero(
            chord_distances <= chord_distances.min() + _ROUNDING_TOLERANCE
        )
        candidates = boxes[box] * _MAX_POINTS_PER_BOX + slot
        miles = _haversine_miles(lat_lon, self.degrees[candidates])
        rounded = np.where(miles <= radius, miles.round(DISTANCE_DECIMALS), np.inf)
        best = np.lexsort((self.member(candidates), rounded))[0]
        return (
            (candidates[best], miles[best]) if rounded[best] <= max_distance else None
        )

    def member(self, points: np.ndarray | int) -> np.ndarray:
        """Return the row index of each point's first unmatched member."""
        return self._queue[self._end[points] - self.free[points]]

    def take(self, point: int, count: int) -> None:
        """Remove ``count`` members from a point, and recompute its bounding box once the point has none left."""
        self.free[point] -= count
        if not self.free[point]:
            self.spots[point], box = np.inf, point // _MAX_POINTS_PER_BOX
            remaining = self._boxed[box][self._boxed[box, :, 0] < np.inf]
            self._low[box], self._high[box] = remaining.min(
                0, initial=np.inf
            ), remaining.max(0, initial=-np.inf)


def _find_mutual_nearest_pairs(
    left: _PointIndex, right: _PointIndex, max_distance: float, radius: float
) -> Iterator[tuple[int, int, float]]:
    """Yield pairs by extending a nearest-neighbor chain until its last two points are mutual nearest neighbors.

    After each match, the search resumes from the rest of the chain.
    """
    for start in range(len(left.free)):
        chain = []
        while left.free[start]:
            chain = chain or [start]
            source, target = (left, right) if len(chain) % 2 else (right, left)
            if not (
                neighbor := target.nearest(
                    source.degrees[chain[-1]],
                    source.spots[chain[-1]],
                    max_distance,
                    radius,
                )
            ):
                source.take(chain[-1], source.free[chain.pop()])
            elif chain[-2:-1] == [neighbor[0]]:
                left_point, right_point = (chain.pop(), chain.pop())[
                    :: 1 if source is left else -1
                ]
                yield left.member(left_point), right.member(right_point), neighbor[1]
                left.take(left_point, 1)
                right.take(right_point, 1)
            else:
                chain.append(neighbor[0])


def _split_into_boxes(
    coords: np.ndarray, point_ids: np.ndarray
) -> Iterator[np.ndarray]:
    """Recursively split the points at the median of their widest axis until each subset fits in one box."""
    if len(point_ids) > _MAX_POINTS_PER_BOX:
        axis_values = coords[point_ids, np.ptp(coords[point_ids], axis=0).argmax()]
        for half in np.array_split(point_ids[axis_values.argsort()], 2):
            yield from _split_into_boxes(coords, half)
    elif len(point_ids):
        yield point_ids


def _vector_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("...i,...i", vectors, vectors))


def _haversine_miles(origin: np.ndarray, destinations: np.ndarray) -> np.ndarray:
    lat_term, lon_term = (np.sin(np.radians(destinations - origin) / 2) ** 2).T
    haversine = (
        lat_term
        + np.cos(np.radians(origin[0]))
        * np.cos(np.radians(destinations[:, 0]))
        * lon_term
    )
    return 2 * EARTH_RADIUS_MILES * np.arcsin(np.minimum(np.sqrt(haversine), 1))
