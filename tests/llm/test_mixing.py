"""Test source mixing against a Python reference that iteratively redistributes the word budget."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from idlemast.llm import queries
from idlemast.llm.mixing import MixtureConfig, mix_sources, plan_mix
from idlemast.operators import keyed
from tests.comparing import assert_rows_equal, records_of, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def compute_expected_targets(
    source_sizes: Counter, mixture: MixtureConfig
) -> dict[str | None, Fraction]:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = (
        mixture.weights
        if isinstance(mixture.weights, dict)
        else dict(zip(sorted_sources, cycle(mixture.weights)))
    )
    targets = dict.fromkeys(source_sizes, 0)
    remaining = Fraction(mixture.scale) * source_sizes.total()
    uncapped_sources = [source for source in source_sizes if weights.get(source)]
    while uncapped_sources and remaining:
        words_per_weight = remaining / sum(map(weights.get, uncapped_sources))
        remaining = 0
        for source in list(uncapped_sources):
            targets[source] += words_per_weight * weights[source]
            if (
                excess := targets[source] - mixture.max_epochs * source_sizes[source]
            ) > 0:
                targets[source], remaining = (
                    targets[source] - excess,
                    remaining + excess,
                )
                uncapped_sources.remove(source)
    return targets


def assert_mixing_plan(
    plan: list[dict], rows: list[tuple], mixture: MixtureConfig
) -> None:
    source_sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    for row in plan:
        rows_by_source[row["source"]].append(row)
    planned_docs = Counter((row["doc_id"], row["size"], row["source"]) for row in plan)
    assert planned_docs == Counter(
        (doc_id, len(split_words(text)), source) for doc_id, text, source in rows
    )
    for source, target in compute_expected_targets(source_sizes, mixture).items():
        source_rows = rows_by_source[source]
        assert all(
            row["source_size"] == source_sizes[source]
            and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        assert abs(sum(row["taken"] for row in source_rows) - target) <= 0.5
        assert all(
            0 <= row["taken"] <= mixture.max_epochs * row["size"] for row in source_rows
        )
        epochs = [row["taken"] / row["size"] for row in source_rows if row["size"]] or [
            0
        ]
        assert (
            max(epochs) - min(epochs) <= 1
            and sum(epoch % 1 > 0 for epoch in epochs) <= 1
        )


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["B", "a", "é", "😀", "\uffff", "", None]
    texts = [
        generate_text(rng, rng.randint(1, 40)).replace(" ", "\n ", 2) + " "
        for _ in range(300)
    ]
    rows = [(doc_id, text, rng.choice(sources)) for doc_id, text in enumerate(texts)]
    return (
        rows
        + rows[:5]
        + [(None, text, "a") for text in EDGE_CASE_TEXTS]
        + [(7, "", "void"), *[(8, "x y z", "c")] * 50]
    )


def test_query_meets_all_source_targets(spark, sample_tables, documents):
    plan_df = queries.source_mix(spark, sample_tables).join(
        documents.select("doc_id", "source"), "doc_id"
    )
    assert_mixing_plan(
        records_of(plan_df),
        rows_of(documents.select("doc_id", "text", "source")),
        queries.MIXTURE,
    )


@pytest.mark.parametrize(
    "mixture",
    [
        queries.MIXTURE,
        MixtureConfig({"hot": 5, None: 1, "c": 0, "absent": 9}, scale=0.3),
        MixtureConfig((1, 0, 4), scale=9, max_epochs=3),
    ],
)
def test_plan_meets_budgets_to_nearest_word(spark, many_tasks, monkeypatch, mixture):
    monkeypatch.setattr(keyed, "SLICE_ROWS", 30)
    docs_df = with_conflicting_columns(
        table(spark, make_edge_case_corpus(), DOCUMENT_SCHEMA),
        "size",
        "taken",
        "draw",
        "row",
    )
    assert_mixing_plan(
        records_of(plan_mix(docs_df, mixture)), make_edge_case_corpus(), mixture
    )


def test_plan_is_independent_of_partitioning(spark):
    docs_df = table(spark, make_edge_case_corpus(), DOCUMENT_SCHEMA)
    assert_rows_equal(
        plan_mix(docs_df.repartition(5), queries.MIXTURE),
        rows_of(plan_mix(docs_df, queries.MIXTURE)),
    )


def test_mixed_word_counts_match_plan(spark):
    rows = make_edge_case_corpus()
    docs_df = with_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA), "epoch", "size", "doc", "identity"
    )
    planned_counts = Counter()
    mixed_counts = Counter()
    for row in records_of(plan_mix(docs_df, queries.MIXTURE)):
        planned_counts[row["doc_id"], row["source"]] += row["taken"]
    for row in records_of(mix_sources(docs_df, queries.MIXTURE)):
        mixed_counts[row["doc_id"], row["source"]] += len(split_words(row["text"]))
        assert any(
            doc_id == row["doc_id"] and (text or "").startswith(row["text"])
            for doc_id, text, _ in rows
        )
        assert (
            list(row) == docs_df.columns and row["size"] == "mine" and row["epoch"] >= 0
        )
    assert mixed_counts == planned_counts


def test_handles_empty_input(spark):
    docs_df = table(spark, [], DOCUMENT_SCHEMA)
    assert (
        plan_mix(docs_df, queries.MIXTURE).count()
        == mix_sources(docs_df, queries.MIXTURE).count()
        == 0
    )


def test_plan_matches_sequential_allocation_in_hash_order(spark, many_tasks):
    rng = random.Random(1)
    rows = [
        (
            doc_id,
            generate_text(rng, rng.randint(0, 40)),
            rng.choice(["a", "a", "b", None]),
        )
        for doc_id in range(300)
    ]
    rows += [(300, generate_text(rng, 200_000), "long"), (301, "short", "long")]
    docs_df = table(spark, rows, DOCUMENT_SCHEMA)
    mixture = MixtureConfig((2, 1, 150, 1), scale=1.3, max_epochs=3)
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    remaining = {
        source: int(target + Fraction(1, 2))
        for source, target in compute_expected_targets(source_sizes, mixture).items()
    }
    expected_counts = Counter()
    for row in (
        records_of(docs_df.orderBy(F.xxhash64(F.lit(mixture.seed), "doc_id", "text")))
        * mixture.max_epochs
    ):
        word_count = min(len(split_words(row["text"])), remaining[row["source"]])
        expected_counts[row["doc_id"]] += word_count
        remaining[row["source"]] -= word_count
    assert_rows_equal(
        plan_mix(docs_df, mixture).select("doc_id", "taken"), expected_counts.items()
    )
