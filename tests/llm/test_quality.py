"""Test the quality classifier on held-out labels and its word vectors against a Python reference."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from idlemast.llm import queries
from idlemast.llm.networks import sigmoid
from idlemast.llm.quality import fit_quality_model, fit_temperature, score_quality
from idlemast.llm.word_vectors import fit_word_vectors, pool, hash_words_to_buckets
from tests.comparing import assert_rows_equal, records_of, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_predicts_held_out_labels_without_leakage(
    spark, sample_tables, documents, tmp_path
):
    labels_df = spark.read.parquet(f"{sample_tables}/labels.parquet")
    scores = queries.quality_scores(spark, sample_tables).toArrow()
    true_labels = dict(rows_of(labels_df.select("doc_id", "quality")))
    rows = scores.to_pylist()
    assert len(rows) == documents.count()
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    negative_scores, positive_scores = (
        [
            r["score"]
            for r in rows
            if r["held_out"] and true_labels.get(r["doc_id"]) == label
        ]
        for label in (0, 1)
    )
    assert (
        np.mean(np.greater.outer(positive_scores, negative_scores)) > 0.95
        and np.mean(np.array(positive_scores) >= 0.3) > 0.97
    )

    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped_labels_df = labels_df.withColumn(
        "quality", F.when(is_held_out, 1 - F.col("quality")).otherwise(F.col("quality"))
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    documents.withColumns({"lang": F.lit("x"), "source": F.lit("y")}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows_equal(queries.quality_scores(spark, str(tmp_path)), rows_of(scores))


def test_identical_words_hash_to_same_bucket_at_any_position():
    texts = [
        generate_text(random.Random(0), 2000),
        "buy!! now\n\nbuy",
        "buy",
        *EDGE_CASE_TEXTS,
    ]
    token_pattern = rb"[0-9A-Za-z\x80-\xff]+|\n+|[^\s0-9A-Za-z\x80-\xff]+"
    words = [re.findall(token_pattern, (text or "").encode()) for text in texts]
    bucket_ids, offsets = hash_words_to_buckets(pa.array(texts), 2**30)
    assert np.diff(offsets).tolist() == list(map(len, words))
    word_bucket_pairs = set(zip(sum(words, []), bucket_ids.tolist()))
    assert (
        len(word_bucket_pairs)
        == len(dict(word_bucket_pairs))
        == len(set(bucket_ids.tolist()))
    )


def test_similar_contexts_yield_similar_vectors_regardless_of_partitioning(spark):
    rng = random.Random(0)
    texts = [
        "we feed the cat at noon",
        "we feed the dog at noon",
        "red or blue paint dries fast",
    ] * 5
    docs_df = table(
        spark,
        enumerate(
            [*texts, *[generate_text(rng, 50) for _ in range(30)], *EDGE_CASE_TEXTS]
        ),
    )
    vectors = fit_word_vectors(docs_df)
    cat, dog, paint = vectors[
        hash_words_to_buckets(pa.array(["cat dog paint"]), len(vectors))[0]
    ]
    assert cat @ dog > 0.7 > abs(cat @ paint)
    assert np.array_equal(vectors, fit_word_vectors(docs_df.repartition(2)))


def test_word_vectors_match_reference_random_indexing(spark):
    texts = [
        *[generate_text(random.Random(seed), seed) for seed in range(30)],
        *EDGE_CASE_TEXTS,
    ]
    # With no context, a word's vector is its index vector normalized to unit length.
    index_vectors = fit_word_vectors(table(spark, []), buckets=500).astype(float)
    context_vectors = np.zeros((500, 64))
    for text in texts:
        bucket_ids, _ = hash_words_to_buckets(pa.array([text], pa.string()), 500)
        for position, bucket_id in enumerate(bucket_ids):
            context_vectors[bucket_id] += (
                index_vectors[bucket_ids[max(position - 2, 0) : position + 3]].sum(0)
                - index_vectors[bucket_id]
            )
    mean_direction = context_vectors.sum(0) / np.linalg.norm(context_vectors.sum(0))
    context_vectors -= np.outer(context_vectors @ mean_direction, mean_direction)
    expected = index_vectors + context_vectors / np.maximum(
        np.linalg.norm(context_vectors, axis=1, keepdims=True), 1e-6
    )
    assert np.allclose(
        fit_word_vectors(table(spark, enumerate(texts)), buckets=500),
        expected,
        atol=1e-5,
    )


def test_score_matches_reference_forward_pass_on_pooled_vectors(spark):
    rng = random.Random(0)
    docs_df = table(
        spark,
        [
            (doc_id, generate_text(rng, 40, "ta re mi" if doc_id % 2 else "ta re zu"))
            for doc_id in range(40)
        ],
    )
    model = fit_quality_model(
        docs_df,
        table(spark, [(doc_id, doc_id % 2) for doc_id in range(30)], LABEL_SCHEMA),
        steps=20,
    )
    weights = model.network.weights
    for row in records_of(score_quality(docs_df, model)):
        bucket_ids, _ = hash_words_to_buckets(
            pa.array([row["text"]]), len(model.word_vectors)
        )
        pooled = model.word_vectors[bucket_ids].mean(
            0, dtype=float
        ), model.word_vectors[bucket_ids].std(0, dtype=float)
        count_features = np.log(
            [len(bucket_ids), len(set(bucket_ids)) / len(bucket_ids)]
        )
        features = (
            np.concatenate([*pooled, np.linalg.norm(pooled, axis=1), count_features])
            - model.center
        ) / model.scale
        hidden = np.maximum(weights["hidden"] @ features + weights["hidden_bias"], 0)
        logit = (
            weights["output"] @ hidden + weights["output_bias"][0]
        ) / model.temperature
        assert row["score"] == pytest.approx(1 / (1 + np.exp(-logit)), abs=1e-3)


def test_pooling_includes_every_word():
    vectors = np.random.default_rng(0).normal(size=(64, 3)).astype(np.float32)
    texts = pa.array([None, generate_text(random.Random(0), 150_000), "a b a"])
    bucket_ids, offsets = hash_words_to_buckets(texts, len(vectors))
    pooled = pool(vectors, texts)
    assert not pooled[0].any()
    for features, start, end in zip(pooled[1:], offsets[1:], offsets[2:]):
        text_vectors = vectors[bucket_ids[start:end]].astype(float)
        assert features[:6] == pytest.approx(
            [*text_vectors.mean(0), *text_vectors.std(0)], abs=1e-3
        )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, rng.random(len(logits)) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.1)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            (
                generate_text(rng, 60)
                if doc_id % 2
                else generate_text(rng, 60).replace(" ", "$$ ")
            ),
        )
        for doc_id in range(80)
    ]
    rows += [rows[70], rows[1], *[(None, text) for text in EDGE_CASE_TEXTS]]
    labels = [(doc_id, doc_id % 2) for doc_id in range(60)] + [
        (1, 1),
        (None, 0),
        (61, None),
        (62, 7),
        (999, 0),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows), "score", "label", "draw", "features"
    )
    model = fit_quality_model(
        docs_df,
        with_conflicting_columns(table(spark, labels, LABEL_SCHEMA), "text"),
        max_examples=50,
        steps=300,
    )
    scored_rows = records_of(score_quality(docs_df, model))
    assert len(scored_rows) == len(rows) and all(
        row["label"] == "mine" and 0 <= row["score"] <= 1 for row in scored_rows
    )
    assert all(
        row["predicted"] == row["doc_id"] % 2
        for row in scored_rows
        if row["doc_id"] is not None
    )
    assert len({(row["text"] or "", row["score"]) for row in scored_rows}) == len(
        {text or "" for _, text in rows}
    )


def test_falls_back_to_base_rate_when_a_class_is_missing(spark):
    docs_df = table(spark, [(1, "a b"), (2, None)])
    single_class_model = fit_quality_model(
        docs_df, table(spark, [(1, 1), (2, 1)], LABEL_SCHEMA)
    )
    assert_rows_equal(
        score_quality(docs_df, single_class_model).drop("text"),
        [(1, 0.75, 1), (2, 0.75, 1)],
    )
    empty_model = fit_quality_model(table(spark, []), table(spark, [], LABEL_SCHEMA))
    assert (
        empty_model.base_rate == 0.5
        and score_quality(table(spark, []), empty_model).count() == 0
    )
