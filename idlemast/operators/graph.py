"""Root resolution and connected components, in a number of passes that is logarithmic in the path length."""

import sys
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlemast.operators.keyed import salted_join
from idlemast.workspace import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JUMPS_PER_PASS = 3
# Multiplying by this odd number permutes the 64-bit integers, so the choice of union-find roots doesn't follow id order.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def resolve_roots(edges: DataFrame, node: str, parent: str) -> DataFrame:
    """Follow each ``node``'s ``parent`` to any depth, by pointer jumping. Nodes must be unique and not null.

    Adds ``outcome``: ``rooted`` if the path ends at a node that is its own parent, ``dangling`` if it ends at a
    node whose parent is null or unknown, and ``cycle`` if it never ends. ``last`` is the terminal node and
    ``depth`` is the number of edges to it.

    Each pass reads only the paths that were unresolved before the previous pass. Both sides of its joins come
    directly from a shuffle, so adaptive query execution can split the skew from a node that many paths lead to.
    """
    outcome = f"CASE WHEN {parent} = {node} THEN 'rooted' WHEN {parent} IS NULL THEN 'dangling' END"
    paths = materialize(
        edges.withColumn(
            "_path", F.expr(_path(outcome, node, "0L", f"coalesce({parent}, {node})"))
        )
    )
    resolved_dfs, previous_count = [], None
    # If any unresolved path terminates, the shortest one resolves in the next pass, so no progress means only cycles remain.
    while (unresolved_count := paths.filter("_path.outcome IS NULL").count()) not in (
        0,
        previous_count,
    ):
        next_paths = paths.selectExpr(f"{node} AS _next", "_path AS _onward")
        resolved_dfs.append(paths.filter("_path.outcome IS NOT NULL"))
        paths = paths.filter("_path.outcome IS NULL")
        previous_count = unresolved_count
        for _ in range(_JUMPS_PER_PASS):
            paths = _advance(paths, next_paths, node, jump=True)
        # A final step without a jump ensures that every unresolved path points to a node in the table materialized here.
        paths = materialize(_advance(paths, next_paths, node, jump=False))
    return reduce(DataFrame.union, resolved_dfs, paths).selectExpr(
        "* EXCEPT (_path)",
        "coalesce(_path.outcome, 'cycle') AS outcome",
        "if(_path.outcome IS NULL, NULL, _path.last) AS last",
        "if(_path.outcome IS NULL, NULL, _path.depth) AS depth",
    )


def _path(outcome: str, last: str, depth: str, next_node: str) -> str:
    return f"struct({outcome} AS outcome, {last} AS last, {depth} AS depth, {next_node} AS next)"


def _advance(
    paths: DataFrame, next_paths: DataFrame, node: str, jump: bool
) -> DataFrame:
    """Extend each unresolved path with its next node's path. Resolved paths point to their own node to avoid join skew."""
    depth = "_path.depth + 1 + _onward.depth"
    extended_path_sql = f"""
        CASE WHEN _path.outcome IS NOT NULL THEN _path
             WHEN _onward IS NULL THEN {_path("'dangling'", "_path.last", "_path.depth", node)}
             WHEN _onward.outcome IS NOT NULL THEN {_path("_onward.outcome", "_onward.last", depth, node)}
             ELSE {_path("NULL", "_onward.last", depth, "_onward.next") if jump else "_path"} END
    """
    joined = paths.withColumn("_next", F.col("_path.next")).join(
        next_paths, "_next", "left"
    )
    return joined.withColumn("_path", F.expr(extended_path_sql)).drop(
        "_next", "_onward"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with a ``component``, which is the id of one of that component's nodes.

    Edges have bigint endpoints ``a`` and ``b``, and a ``tile`` partition key that should be equal for edges likely
    to share a node. In each pass, every task runs union-find on its partition. A node that appears in several
    partitions links their local components, and those links become the next pass's edges. Tiles affect only the
    number of passes, and large tiles are split.
    """
    mappings = []
    while True:
        local_roots = edges.hint("rebalance", "tile").mapInArrow(
            _union_find_edges, "node bigint, leader bigint"
        )
        # A node has at most one root per task.
        roots = materialize(
            local_roots.groupBy("node").agg(
                F.expr("sort_array(collect_set(leader)) AS leaders")
            )
        )
        mappings.append(roots.selectExpr("node", "leaders[0] AS component"))
        if roots.filter("size(leaders) > 1").isEmpty():
            return reduce(_relabel_components, reversed(mappings))
        edges = roots.selectExpr(
            "leaders[0] AS a", "explode(leaders) AS b", "leaders[0] AS tile"
        ).filter("a <> b")


def _relabel_components(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = salted_join(
        earlier,
        later.toDF("component", "merged"),
        ["component"],
        "left",
        spread_by=["node"],
    )
    return joined.selectExpr("node", "coalesce(merged, component) AS component")


def _union_find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition's edges, and yield each node with the root (``leader``) of its local component."""
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    ids = np.concatenate(endpoints, axis=1).ravel()
    _, first_indices, dense_ids = np.unique(
        ids.view(np.uint64) * _HASH_MULTIPLIER, return_index=True, return_inverse=True
    )
    nodes, (a, b) = ids[first_indices], dense_ids.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    yield pa.record_batch({"node": nodes, "leader": nodes[parent]})
