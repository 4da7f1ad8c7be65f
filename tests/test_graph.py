"""Test pointer jumping and connected components against sequential reference implementations."""

import random

import pytest

from idlemast.operators import graph
from idlemast.operators.graph import connected_components, resolve_roots
from tests.brute_force import components, group_by_label
from tests.comparing import assert_rows_equal, get_physical_plan, rows_of

pytestmark = pytest.mark.usefixtures("many_tasks")


def walk_to_root(node: int, parents: dict[int, int | None]) -> tuple:
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    if parents[path[-1]] in path[:-1]:
        return "cycle", None, None
    return (
        "rooted" if parents[path[-1]] == path[-1] else "dangling",
        path[-1],
        len(path) - 1,
    )


def test_resolve_roots_handles_long_chains_branches_cycles_and_dangling_parents(spark):
    rng = random.Random(2)
    parents = {node: max(node - 1, 0) for node in range(300)}
    parents |= {node: node + 1 for node in range(300, 370)} | {
        370: 330,
        371: None,
        372: -1,
    }
    parents |= {
        node: rng.choice([150, *rng.sample(range(300, 700), 2)])
        for node in range(373, 700)
    }
    edges_df = spark.createDataFrame(
        list(parents.items()), "node bigint, parent bigint"
    )
    expected = [
        (node, parent, *walk_to_root(node, parents)) for node, parent in parents.items()
    ]
    assert {row[2] for row in expected} == {"rooted", "dangling", "cycle"}
    assert_rows_equal(resolve_roots(edges_df, "node", "parent"), expected)


def test_resolve_roots_uses_skew_join_for_hot_parent_key(spark, configure, monkeypatch):
    configure({"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k"})
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"})
    original_materialize = graph.materialize
    plans = []

    def materialize_and_record_plan(df):
        df.toArrow()
        plans.append(get_physical_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(graph, "materialize", materialize_and_record_plan)
    resolve_roots(
        spark.range(20_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS parent"),
        "id",
        "parent",
    )
    assert any("skew=true" in plan for plan in plans)


def test_connected_components_with_edges_randomly_assigned_to_tiles(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(400)] + [
        (-5, -node) for node in range(6, 200)
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)
    ]
    edges_df = spark.createDataFrame(
        [(*edge, rng.randrange(99)) for edge in edges], ["a", "b", "tile"]
    )
    assert group_by_label(rows_of(connected_components(edges_df))) == components(
        {n for edge in edges for n in edge}, edges
    )
