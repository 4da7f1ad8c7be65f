"""Test the prefix trie against a reference dictionary of all prefixes. The conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from idlemast.llm import prefix_trie
from idlemast.llm.prefix_trie import (
    build_trie,
    build_conversation_trie,
    number_turns,
    with_end_digests,
)
from idlemast.operators import keyed
from tests.comparing import assert_rows_equal, records_of, rows_of
from tests.llm.corpora import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.llm.plain import group_conversations, sha256, build_reference_trie
from tests.work_done import rows_made

CONVERSATION_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
COMPARED_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)


def generate_branching_conversations(count: int, max_turns: int) -> list[tuple]:
    """Generate turn rows for conversations that each extend a random prefix of an earlier one."""
    rng = random.Random(0)
    chats = [["hello"] * max_turns]
    while len(chats) < count:
        prefix = rng.choice(chats)[: rng.randint(0, max_turns)]
        chats.append(
            (
                prefix
                + rng.choices(["yes", "no", "größer"], k=rng.randint(not prefix, 9))
            )[:max_turns]
        )
    conv_ids = rng.sample(range(-50, 1000), count)
    return [
        (conv_id, 3 * turn, "user", text)
        for conv_id, chat in zip(conv_ids, chats)
        for turn, text in enumerate(chat)
    ]


def assert_trie(conversations_df, rows: list[tuple]) -> None:
    assert_rows_equal(
        with_end_digests(build_conversation_trie(conversations_df)).select(
            *COMPARED_COLUMNS
        ),
        build_reference_trie(group_conversations(rows)),
    )


def test_trie_matches_hand_computed_example(spark):
    chats = {
        10: ["hi", "né"],
        9: ["hi", "né"],
        7: ["hi", "bye", "x"],
        8: ["hi"],
        3: ["other"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, chat in chats.items()
        for turn, text in enumerate(chat)
    ]
    trie = build_conversation_trie(table(spark, rows, CONVERSATION_SCHEMA))
    expected = [
        (3, 0, None, 5, 2, 3, 9, sha256("")),
        (3, 1, 3, 1, 0, 1, 0, sha256("3")),
        (7, 1, 3, 4, 2, 2, 9, sha256("8")),
        (7, 2, 7, 1, 1, 1, 0, sha256("")),
        (9, 2, 7, 2, 0, 1, 3, sha256("9,10")),
        (7, 3, 7, 1, 0, 1, 0, sha256("7")),
    ]
    assert_rows_equal(with_end_digests(trie).select(*COMPARED_COLUMNS), expected)
    terminal_nodes_df = trie.members.filter("ends").join(
        trie.nodes.selectExpr("node", "conv_id AS first"), "node"
    )
    assert_rows_equal(
        terminal_nodes_df.select("conv_id", "depth", "first"),
        [(10, 2, 9), (9, 2, 9), (7, 3, 7), (8, 1, 7), (3, 1, 3)],
    )


@pytest.mark.parametrize("longest", [7, 63, 130])
def test_branching_conversations_match_reference(spark, longest):
    rows = generate_branching_conversations(80, longest)
    assert_trie(table(spark, rows, CONVERSATION_SCHEMA), rows)


def test_handles_deep_subtries_and_skewed_nodes_without_broadcast(
    spark, many_tasks, monkeypatch
):
    for module, name, value in [
        (prefix_trie, "BLOCK_TURNS", 2),
        (prefix_trie, "GRAFT_TURNS", 4),
    ]:
        monkeypatch.setattr(module, name, value)
    monkeypatch.setattr(keyed, "SLICE_ROWS", 5)
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", -1)
    rows = generate_branching_conversations(60, 20) + [
        (2000 + n, turn, "user", f"{turn * n}") for n in range(40) for turn in range(2)
    ]
    assert_trie(table(spark, rows, CONVERSATION_SCHEMA), rows)


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "y" * 2_000_000]
    roles = [None, "", "user", "1:a"]
    rows = [
        (
            rng.choice([None, *range(30)]),
            rng.choice([None, 0, 1]),
            rng.choice(roles),
            None,
        )
        for _ in range(90)
    ]
    rows = [(*row[:3], rng.choice(texts[:-1])) for row in rows]
    rows += [
        *rows[:20],
        (40, 0, "a", "b:c"),
        (41, 0, "a:b", "c"),
        (42, 0, "a", texts[-1]),
        (43, 5, "a", texts[-1]),
    ]
    assert_trie(
        with_conflicting_columns(
            table(spark, rows, CONVERSATION_SCHEMA),
            "depth",
            "symbol",
            "slot",
            "count",
            "place",
        ),
        rows,
    )


def test_very_long_conversation_is_split_across_rows(spark):
    turns_df = spark.range(10_000).selectExpr(
        "id % 2 AS conv_id", "id div 2 AS turn", "'user' AS role", "'ab' AS text"
    )
    nodes_df = build_conversation_trie(
        turns_df.filter("conv_id = 1 OR turn < 4000")
    ).nodes
    expected = [
        (depth, 1 + (depth <= 4000), 1, 2 * max(4001 - max(depth, 1), 0))
        for depth in range(5001)
    ]
    assert_rows_equal(
        nodes_df.select("depth", "n_convs", "n_leaves", "saved_tokens"), expected
    )


def test_supports_empty_conversations_and_custom_token_counts(spark):
    rows = [(conv_id, 0, "user", "three short words") for conv_id in (1, 2, 3)]
    turns_df = number_turns(
        table(spark, rows, CONVERSATION_SCHEMA), tokens=F.size(F.split("text", " "))
    )
    nodes = records_of(
        with_end_digests(
            build_trie(turns_df.filter("conv_id > 1 OR depth = 0"))
        ).orderBy("depth")
    )
    assert [
        (node["n_convs"], node["saved_tokens"], node["ends_sha256"]) for node in nodes
    ] == [
        (3, 3, sha256("1")),
        (2, 3, sha256("2,3")),
    ]


def test_preaggregates_ids_ending_at_skewed_node(spark, many_tasks, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    conv_ids = [(i - 3000) * 10**12 for i in range(9000)]
    turn_exprs = ("0 AS turn", "'user' AS role", "if(id % 3 = 0, 'bye', 'hi') AS text")
    trie = build_conversation_trie(
        spark.range(9000).selectExpr(f"(id - 3000) * {10**12} AS conv_id", *turn_exprs)
    )
    with rows_made(spark, "MapInArrow") as output_row_counts:
        digests = rows_of(
            with_end_digests(trie).filter("depth = 1").select("conv_id", "ends_sha256")
        )
    groups = conv_ids[::3], [conv_id for i, conv_id in enumerate(conv_ids) if i % 3]
    assert sorted(digests) == [
        (group[0], sha256(",".join(map(str, group)))) for group in groups
    ]
    assert 9000 / 500 <= max(output_row_counts) < 40


def test_long_conversation_does_not_trigger_rescan_of_short_ones(spark):
    def count_scanned_rows(max_turns: int) -> int:
        short_turns_df = spark.range(21_000).selectExpr(
            "id div 7 AS conv_id", "id AS turn"
        )
        turns_df = short_turns_df.union(spark.range(max_turns).selectExpr("-1L", "id"))
        with rows_made(spark, "Scan parquet") as scan_row_counts:
            build_conversation_trie(
                turns_df.selectExpr("*", "'user' AS role", "string(turn) AS text")
            )
        return sum(scan_row_counts)

    assert count_scanned_rows(60) < 1.05 * count_scanned_rows(15)


def test_handles_empty_input(spark):
    assert (
        rows_of(
            with_end_digests(
                build_conversation_trie(table(spark, [], CONVERSATION_SCHEMA))
            )
        )
        == []
    )
