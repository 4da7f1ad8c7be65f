"""Parallel greedy algorithms that produce exactly the same result as a sequential scan.

Each pass partitions the candidates by region and sorts them in greedy order, with bounded information about their
higher-priority competitors. A task accepts a candidate only after it has seen all of those competitors rejected.
Undecided candidates are deferred to the next pass, which starts from those not ruled out by an accepted candidate.
The first remaining candidate has no competitor, so every pass makes progress; most inputs need one or two passes.
"""

import sys
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlemast.functions.geo import COORDINATE_COLUMNS, has_valid_coordinates
from idlemast.operators.grid import (
    CELL_COLUMNS,
    with_cartesian_coords,
    pairs_within,
    tile,
    with_cell,
)
from idlemast.operators.keyed import top_n_per_group
from idlemast.workspace import materialize, replace_materialized

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

# Per-pass limits. Candidates beyond these limits are deferred to a later pass.
POINTS_PER_CUBE = 16
RIVALS_PER_POINT = 64
PAIRS_PER_END = 512

_PAIR_SIDES = ("left", "right")


def greedy_cover(points: DataFrame, key: str, radius_miles: float) -> DataFrame:
    """Scan points by ``priority``, then by ``key``, and keep each one unless a kept point is within the radius.

    Returns the unique ``key``, a ``kept`` flag and, for points that are not kept, ``covered_by``: the key of the
    first kept point within the radius. Points without valid coordinates are kept.
    """
    points = materialize(
        points.selectExpr(f"{key} AS key", "priority", *COORDINATE_COLUMNS)
    )
    undecided = materialize(points.filter(has_valid_coordinates()))
    coverage_dfs = []
    while True:
        selected = _run_greedy_pass(
            _with_competing_neighbors(undecided, radius_miles),
            ["priority", "key"],
            _select_cover_points,
        )
        centers = selected.selectExpr(
            "struct(priority, key) AS keeper", *COORDINATE_COLUMNS
        )
        # Centers are more than a radius apart, so only a few of them can cover any one point.
        covered = pairs_within(centers, points, radius_miles).select("key", "keeper")
        coverage_dfs.append(materialize(covered))
        undecided = replace_materialized(
            undecided, undecided.join(coverage_dfs[-1], "key", "left_anti")
        )
        if undecided.isEmpty():
            break
    first_centers = (
        reduce(DataFrame.union, coverage_dfs)
        .groupBy("key")
        .agg(F.expr("min(keeper).key AS keeper"))
    )
    return points.join(first_centers, "key", "left").selectExpr(
        f"key AS {key}",
        "nullif(keeper, key) IS NULL AS kept",
        "nullif(keeper, key) AS covered_by",
    )


def greedy_matching(pairs: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Scan pairs in ``order``, allocating to each the smaller remaining capacity of its ``left`` and ``right`` endpoints.

    Capacities come from ``left_free`` and ``right_free``, and default to one if the column is missing. ``order`` must
    have no ties, and pairs must be unique. ``tile`` should be equal for pairs that are likely to compete; it affects
    only the number of passes. Returns the pairs with a nonzero allocation (``taken``), along with the capacities
    that remained just before that allocation.
    """
    default_capacities = {
        f"{side}_free": F.lit(1)
        for side in _PAIR_SIDES
        if f"{side}_free" not in pairs.columns
    }
    pairs, matches = (
        materialize(
            pairs.withColumns({**default_capacities, "taken": F.lit(0).cast("bigint")})
        ),
        [],
    )
    while True:
        left_ranked = top_n_per_group(
            pairs, ["left"], order, PAIRS_PER_END, "left_place"
        )
        right_ranked = top_n_per_group(
            pairs, ["right"], order, PAIRS_PER_END, "right_place"
        )
        ranked = left_ranked.join(
            right_ranked.select("left", "right", "right_place"), ["left", "right"]
        )
        matches.append(
            _run_greedy_pass(ranked, order, _accept_pairs).drop(
                "left_place", "right_place"
            )
        )
        remaining = pairs
        for side in _PAIR_SIDES:
            used_capacity = matches[-1].groupBy(side).agg(F.sum("taken").alias("used"))
            free_capacity = F.expr(f"{side}_free - coalesce(used, 0)")
            remaining = (
                remaining.join(used_capacity, side, "left")
                .filter(free_capacity > 0)
                .withColumn(f"{side}_free", free_capacity)
                .drop("used")
            )
        pairs = replace_materialized(pairs, remaining)
        if pairs.isEmpty():
            return reduce(DataFrame.unionByName, matches)


def _run_greedy_pass(
    candidates: DataFrame,
    order: Sequence[str | Column],
    select_fn: Callable[[Batches], Batches],
) -> DataFrame:
    """Apply ``select_fn`` to each sorted partition. Rebalancing splits large tiles and merges small ones to bound task size."""
    sorted_candidates = candidates.hint("rebalance", "tile").sortWithinPartitions(
        *order
    )
    return materialize(sorted_candidates.mapInArrow(select_fn, candidates.schema))


def _with_competing_neighbors(undecided: DataFrame, radius_miles: float) -> DataFrame:
    """Return each cell's top-priority points, with their top-priority competitors in ``rivals``.

    A ``rivals`` list that was not truncated ends with the point's own key.
    """
    cell_points = with_cell(with_cartesian_coords(undecided), radius_miles).withColumn(
        "tile", tile(radius_miles)
    )
    columns = ["key", "priority", *COORDINATE_COLUMNS, "tile"]
    candidates = top_n_per_group(
        cell_points, CELL_COLUMNS, ["priority", "key"], POINTS_PER_CUBE
    ).select(*columns)
    competitors = undecided.selectExpr(
        "struct(priority, key) AS rival", *COORDINATE_COLUMNS
    )
    competing_pairs = pairs_within(candidates, competitors, radius_miles).filter(
        "rival <= struct(priority, key)"
    )
    top_competitors = top_n_per_group(
        competing_pairs, ["key"], ["rival"], RIVALS_PER_POINT
    )
    return top_competitors.groupBy(*columns).agg(
        F.expr("sort_array(collect_list(rival)).key AS rivals")
    )


def _select_cover_points(batches: Batches) -> Iterator[pa.RecordBatch]:
    accepted, rejected = set(), set()
    for batch in batches:
        keys = batch["key"].to_pylist()
        for key, competitors in zip(keys, batch["rivals"].to_pylist()):
            if not accepted.isdisjoint(competitors):
                rejected.add(key)
            elif competitors[-1] == key and rejected.issuperset(competitors[:-1]):
                accepted.add(key)
        yield batch.filter(pa.array([key in accepted for key in keys], pa.bool_()))


def _accept_pairs(batches: Batches) -> Iterator[pa.RecordBatch]:
    used_capacity = Counter()
    decided_counts = Counter()
    for batch in batches:
        accepted = []
        for pair in batch.to_pylist():
            endpoints = [(side, pair[side]) for side in _PAIR_SIDES]
            free_capacity = {
                f"{side}_free": pair[f"{side}_free"] - used_capacity[side, key]
                for side, key in endpoints
            }
            allocation = min(free_capacity.values())
            if not allocation:
                decided_counts.update(endpoints)
            elif all(
                decided_counts[side, key] == pair[f"{side}_place"] - 1
                for side, key in endpoints
            ):
                decided_counts.update(endpoints)
                used_capacity.update(dict.fromkeys(endpoints, allocation))
                accepted.append({**pair, **free_capacity, "taken": allocation})
        yield pa.RecordBatch.from_pylist(accepted, batch.schema)
