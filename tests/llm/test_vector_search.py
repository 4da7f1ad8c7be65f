"""Test vector search against a brute-force inner product search."""

import math

import numpy as np
import pytest

from idlemast.llm import queries, vector_search
from idlemast.llm.vector_search import build_index, search
from tests.comparing import assert_rows_equal, rows_of
from tests.llm.corpora import table, with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_knn(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    matches = []
    for query_id in query_ids:
        scored = [
            (-math.fsum(np.multiply(vectors[query_id], candidate)), vec_id)
            for vec_id, candidate in vectors.items()
        ]
        top_k = [pair for pair in sorted(scored) if pair[1] != query_id][:k]
        matches += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return matches


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def generate_vectors(count: int, dimensions: int = 48) -> dict[int, list[float]]:
    """Generate random vectors with varying norms and a nonzero mean."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(count, dimensions)) * rng.uniform(0.5, 2, (count, 1)) + 1
    return dict(enumerate(vectors.astype(np.float32).tolist()))


def test_query_returns_nearest_neighbors_with_exact_scores(spark, sample_tables):
    vectors = dict(
        rows_of(
            spark.read.parquet(f"{sample_tables}/embeddings.parquet").select(
                "vec_id", "embedding"
            )
        )
    )
    result_df = queries.nearest_vectors(spark, sample_tables)
    actual = rows_of(result_df)
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert len(actual) == len(expected) and recall(actual, expected) > 0.98
    assert all(
        abs(score - np.dot(vectors[query_id], vectors[match_id])) < 1e-12
        for query_id, _, match_id, score in actual
    )


def test_handles_many_blocks_and_duplicate_vectors(spark, many_tasks):
    vectors = generate_vectors(900)
    vectors.update(dict.fromkeys(range(0, 900, 3), [4 * value for value in vectors[0]]))
    vectors_df = table(spark, vectors.items(), VECTOR_SCHEMA)
    result_df = search(
        build_index(vectors_df),
        vectors_df.filter("vec_id % 5 = 0"),
        10,
        confidence=6,
        block_bytes=150_000,
    )
    assert_rows_equal(result_df, brute_force_knn(vectors, list(range(0, 900, 5)), 10))


def test_estimates_are_unbiased_and_standard_errors_are_calibrated(spark):
    vectors = generate_vectors(4000)
    quantizer = build_index(table(spark, vectors.items(), VECTOR_SCHEMA)).quantizer
    embeddings = np.array(list(vectors.values()))
    unit_query = np.ones(48) / math.sqrt(48)
    codes, norms, alignment = quantizer.encode(embeddings)
    errors = (
        quantizer.estimate(unit_query[None], codes, norms, alignment)[0]
        - embeddings @ unit_query
    )
    z_scores = errors / quantizer.standard_error(norms, alignment)
    assert (
        codes.shape == (4000, 32)
        and abs(z_scores.mean()) < 0.1
        and 0.7 < z_scores.std() < 1.1
    )


def test_bounds_prune_most_exact_products_regardless_of_block_count(spark, monkeypatch):
    vectors = generate_vectors(4000)
    product_counter = spark.sparkContext.accumulator(0)
    original_products = vector_search._products
    monkeypatch.setattr(
        vector_search,
        "_products",
        lambda *args: product_counter.add(len(args[1])) or original_products(*args),
    )
    vectors_df = table(spark, vectors.items(), VECTOR_SCHEMA)
    index = build_index(vectors_df)
    single_block_rows = rows_of(search(index, vectors_df.filter("vec_id < 20"), 10))
    exact_products = product_counter.value
    assert (
        recall(single_block_rows, brute_force_knn(vectors, list(range(20)), 10)) > 0.98
        and 0 < exact_products < 0.1 * 20 * 4000
    )
    assert (
        rows_of(
            search(index, vectors_df.filter("vec_id < 20"), 10, block_bytes=200_000)
        )
        == single_block_rows
    )
    assert product_counter.value == 2 * exact_products


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (1, [5.0, 5.0]),
        (2, [3.0]),
        (3, [-1.0, 2.0]),
        (4, [2.0**100, 0.0, 1.0]),
    ]
    vectors_df = table(
        spark,
        [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)],
        VECTOR_SCHEMA,
    )
    vectors_df = with_conflicting_columns(
        vectors_df, "score", "rank", "code", "query_id"
    )
    result_df = search(
        build_index(vectors_df),
        vectors_df.filter("vec_id = 1 OR vec_id >= 10 OR vec_id IS NULL"),
        20,
    )
    assert_rows_equal(result_df, [(1, 1, 4, 2.0**100), (1, 2, 2, 3.0), (1, 3, 3, 3.0)])


@pytest.mark.parametrize("count", [0, 1, 50])
def test_handles_empty_table_and_single_distinct_vector(spark, count):
    vectors = dict.fromkeys(range(count), np.float32([0.1, 0.7, -0.3]).tolist())
    vectors_df = table(spark, vectors.items(), VECTOR_SCHEMA)
    assert_rows_equal(
        search(build_index(vectors_df), vectors_df, 3),
        brute_force_knn(vectors, list(vectors), 3),
    )
