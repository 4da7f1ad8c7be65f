"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from idlemast.llm import queries
from idlemast.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from idlemast.operators import keyed
from tests.comparing import assert_rows_equal, records_of, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)


def simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def close_groups(fingerprints, max_distance: int = 4) -> dict:
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints,
        [
            (left, right)
            for left, right in pairs
            if ((left ^ right) % 2**64).bit_count() <= max_distance
        ],
    )


def flip_random_bits(rng: random.Random, value: int, num_bits: int) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def test_query_matches_brute_force(spark, sample_tables, documents):
    fingerprints = {
        doc["doc_id"]: simhash(doc["text"]) for doc in records_of(documents)
    }
    groups = close_groups(fingerprints.values())
    min_id_by_fingerprint = {
        value: doc_id for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    expected = [
        (doc_id, f"{value:016x}", min(map(min_id_by_fingerprint.get, groups[value])))
        for doc_id, value in fingerprints.items()
    ]
    assert_rows_equal(queries.near_duplicates(spark, sample_tables), expected)
    assert any(len(group) > 1 for group in groups.values())


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(4, 1024), (4, 48), (2, 8), (0, 1)]
)
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, many_tasks, monkeypatch, distance, bucket_size
):
    monkeypatch.setattr(keyed, "SLICE_ROWS", 50)
    rng = random.Random(distance)
    chain = [rng.getrandbits(64)]
    for _ in range(150):
        chain.append(
            flip_random_bits(
                rng, chain[-1], rng.choice([distance, distance, distance + 1])
            )
        )
    dense_cluster = [
        flip_random_bits(rng, 2**64 - 1, rng.randint(0, 6)) for _ in range(500)
    ]
    fingerprints = set(map(signed, [*chain, *dense_cluster, 0, 2**63]))
    edges_df = find_spanning_edges(
        table(spark, [(value,) for value in fingerprints], "fingerprint bigint"),
        distance,
        bucket_size,
    )
    assert find_connected_components(fingerprints, rows_of(edges_df)) == close_groups(
        fingerprints, distance
    )


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    fingerprints = [(signed(1 << i | 1 << j),) for i, j in combinations(range(64), 2)]
    assert find_spanning_edges(
        table(spark, fingerprints, "fingerprint bigint")
    ).count() < 15 * len(fingerprints)


def test_handles_edge_case_rows_and_conflicting_columns(spark, many_tasks, monkeypatch):
    monkeypatch.setattr(keyed, "SLICE_ROWS", 10)
    long_text = generate_text(random.Random(0), 40_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 10),
        (5, long_text),
        (4, f"{long_text.upper()} end"),
        (None, long_text),
    ]
    rows += [
        (7, "said twice"),
        (7, "said twice"),
        (7, "another text"),
        *[(None, "no name")] * 40,
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows), "fingerprint", "component_id", "identity", "doc", "row"
    )
    fingerprints = {text: simhash(text) for text in {text for _, text in rows}}
    component_id_by_text = {None: 10, "": 10, " \t\n": 10, long_text: 4}
    expected = [
        (doc_id, signed(fingerprints[text]), component_id_by_text.get(text, doc_id))
        for doc_id, text in rows
    ]
    assert_rows_equal(find_near_duplicate_groups(docs_df), expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [
            (doc_id,)
            for doc_id in [4, 7, 7, None, 10, *range(13, 10 + len(EDGE_CASE_TEXTS))]
        ],
    )


def test_handles_empty_input(spark):
    assert (
        find_near_duplicate_groups(table(spark, [])).count()
        == drop_near_duplicates(table(spark, [])).count()
        == 0
    )
