"""Test the corpus pipeline end to end and stage by stage. All credentials in this file are fake."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.comparing import assert_rows_equal, records_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_credentials import find_high_confidence_spans

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def collect_stage_results(spark, data_dir, output_dir) -> list[list[dict]]:
    final_df = corpus_pipeline.run(spark, str(data_dir), str(output_dir))
    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    assert all(
        stage_df.dtypes == table(spark, [], DOCUMENT_SCHEMA).dtypes
        for stage_df in stage_dfs[:-1]
    )
    return [*map(records_of, stage_dfs[:-1]), records_of(final_df)]


def test_applies_every_stage(spark, sample_tables, documents, tmp_path):
    identified, deduplicated, redacted, mixed, packed = collect_stage_results(
        spark, sample_tables, tmp_path
    )
    assert len(identified) > 0.99 * documents.count()
    assert (
        0.8 * len(identified)
        < len(deduplicated)
        == len({doc["text"] for doc in deduplicated})
        < len(identified)
    )
    original_texts = {doc["doc_id"]: doc["text"] for doc in deduplicated}
    changed_ids = {
        doc["doc_id"]
        for doc in redacted
        if doc["text"] != original_texts[doc["doc_id"]]
    }
    assert len(redacted) == len(deduplicated) and changed_ids == {
        doc_id
        for doc_id in original_texts
        if find_high_confidence_spans(original_texts[doc_id])
    }
    assert changed_ids and not any(
        find_high_confidence_spans(doc["text"]) for doc in redacted
    )
    word_counts = [
        sum(len(split_words(doc["text"])) for doc in docs) for docs in (redacted, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=10)
    assert all(doc["n_chars"] == len(doc["text"]) for doc in redacted + mixed)
    packed_doc_counts = Counter(
        chunk["doc_id"] for chunk in packed if chunk["start"] == 0
    )
    assert packed_doc_counts == Counter(doc["doc_id"] for doc in mixed)


def test_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    rng = random.Random(0)
    long_text = generate_text(rng, 30_000)
    text_with_secret = f"{generate_text(rng, 30)} password=made-up-value"
    rows = [
        (1, long_text),
        (1, long_text),
        (2, f"{long_text} more"),
        (None, text_with_secret),
        (3, None),
        (4, "1 2 3"),
    ]
    docs_df = table(
        spark,
        [(*row, "xx" if row[0] else None, None, None) for row in rows],
        DOCUMENT_SCHEMA,
    )
    with_conflicting_columns(docs_df, "score", "doc", "row", "secrets").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    identified, deduplicated, redacted, mixed, packed = collect_stage_results(
        spark, tmp_path, tmp_path / "out"
    )
    assert Counter(doc["doc_id"] for doc in identified) == {1: 2, 2: 1, None: 1}
    assert {doc["doc_id"]: doc["text"] for doc in redacted} == {
        1: long_text,
        None: f"{text_with_secret[:-13]}[REDACTED]",
    }
    assert len(deduplicated) == 2 and {row["doc_id"] for row in mixed} == {
        row["doc_id"] for row in packed
    } == {1, None}


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    call_counts = Counter()
    output_dir = tmp_path / "out"

    def run_first_stage(spark, docs, data_dir):
        call_counts["first"] += 1
        return docs.filter("doc_id > 1")

    def run_second_stage(spark, docs, data_dir):
        call_counts["second"] += 1
        if call_counts["second"] == 1:
            (output_dir / "second").mkdir()
            (output_dir / "second" / "part-0.parquet").write_text("cut off on purpose")
            raise InterruptedError
        return docs.filter("doc_id < 4")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", run_first_stage), ("second", run_second_stage)],
    )
    docs_df = table(spark, [(doc_id, "text") for doc_id in range(6)])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    for _ in range(2):
        assert_rows_equal(
            corpus_pipeline.run(spark, str(tmp_path), str(output_dir)),
            [(2, "text"), (3, "text")],
        )
    assert (
        call_counts == {"first": 1, "second": 2}
        and (output_dir / "second" / "part-0.parquet").exists()
    )
    docs_df.write.mode("append").parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(ValueError, match="other documents"):
        corpus_pipeline.run(spark, str(tmp_path), str(output_dir))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_and_empty_input(spark, name, stage):
    edge_case_df = table(
        spark,
        [(None, text, None, None, None) for text in EDGE_CASE_TEXTS * 2],
        DOCUMENT_SCHEMA,
    )
    expected_counts = {
        "language_id": 0,
        "near_dedup": len(EDGE_CASE_TEXTS) - 2,
        "secret_scan": 2 * len(EDGE_CASE_TEXTS),
    }
    row_count = len(
        records_of(
            stage(spark, with_conflicting_columns(edge_case_df, "epoch", "ids"), "")
        )
    )
    assert (
        row_count == expected_counts[name]
        if name in expected_counts
        else row_count > len(EDGE_CASE_TEXTS)
    )
    assert records_of(stage(spark, table(spark, [], DOCUMENT_SCHEMA), "")) == []
