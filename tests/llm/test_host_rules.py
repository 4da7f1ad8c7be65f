"""Test text metrics against a Python reference and host filtering on synthetic hosts."""

import random
import re
from collections import Counter

import numpy as np

from idlemast.llm import queries
from idlemast.llm.host_rules import evaluate_host_quality, evaluate_document_quality
from idlemast.operators import keyed
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    records_of,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_text_metrics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b ", "\n", " \n", "é#<\t", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 120))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "w " * 8,
        "w " * 9,
        "w " * 100_000,
        f"{generate_text(rng, 50_000)}\n" * 2 + "end",
    ]
    evaluated_df = evaluate_document_quality(
        table(
            spark,
            [(doc_id, text, "s") for doc_id, text in enumerate(texts)],
            DOCUMENT_SCHEMA,
        )
    )
    assert_rows_equal(
        evaluated_df.select("doc_id", *METRIC_COLUMNS),
        [(doc_id, *compute_text_metrics(text)) for doc_id, text in enumerate(texts)],
    )


def test_query_keeps_good_documents_without_python_udfs(
    spark, sample_tables, documents
):
    result_df = queries.rule_verdicts(spark, sample_tables)
    metrics = [
        (doc["doc_id"], *compute_text_metrics(doc["text"]))
        for doc in records_of(documents)
    ]
    expected = [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in metrics]
    assert_rows_equal(
        result_df.select("doc_id", *METRIC_COLUMNS, "base_failed"), expected
    )
    assert_matches_sql(
        result_df, queries.get_reference_sql("rule_verdicts"), sample_tables
    )
    assert result_df.where("base_failed AND kept").isEmpty()
    good_labels_df = spark.read.parquet(f"{sample_tables}/labels.parquet").where(
        "quality = 1"
    )
    assert (
        result_df.join(good_labels_df, "doc_id")
        .where("NOT base_failed AND NOT kept")
        .isEmpty()
    )
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_physical_plan(result_df)
    )


def test_blocks_host_only_with_sufficient_evidence(spark, many_tasks, monkeypatch):
    monkeypatch.setattr(keyed, "SLICE_ROWS", 20)
    good_text = generate_text(random.Random(0), 40)
    host_counts = {
        "spam": (90, 10),
        "unlucky": (2, 1),
        None: (30, 1),
        **{f"fine{n}": (n % 4, 30) for n in range(20)},
    }
    rows = [
        (None, text, host)
        for host, (n_bad, n_good) in host_counts.items()
        for text in ["junk"] * n_bad + [good_text] * n_good
    ]
    evaluated_df = evaluate_document_quality(
        with_conflicting_columns(
            table(spark, rows, DOCUMENT_SCHEMA), "host", "kept", "n_words", "row"
        )
    )
    expected = [
        (host, n_bad + n_good, 0 if host == "spam" else n_good)
        for host, (n_bad, n_good) in host_counts.items()
    ]
    assert_rows_equal(
        evaluated_df.selectExpr("host", "1 AS one", "int(kept) AS kept")
        .groupBy("host")
        .sum("one", "kept"),
        expected,
    )


def test_query_matches_reference_sql_with_varying_host_quality(spark, tmp_path):
    rng = random.Random(0)
    failure_rates = {
        "spam": 0.9,
        "mixed": 0.5,
        None: 0.8,
        **{f"fine{i}": 0.1 for i in range(8)},
    }
    rows = [
        (
            i % 50 or None,
            (
                rng.choice(EDGE_CASE_TEXTS)
                if rng.random() < failure_rate
                else generate_text(rng, 30)
            ),
            host,
        )
        for host, failure_rate in failure_rates.items()
        for i in range(rng.randint(20, 80))
    ]
    table(spark, rows, DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.rule_verdicts(spark, str(tmp_path))
    assert_matches_sql(result_df, queries.get_reference_sql("rule_verdicts"), tmp_path)
    assert not result_df.where("NOT base_failed AND NOT kept").isEmpty()


def test_reports_failed_rule_names(spark):
    good_text = generate_text(random.Random(0), 40)
    texts = [
        good_text,
        "few words",
        f"{good_text} {good_text}",
        good_text.replace(" ", "| "),
        f"{good_text}\nx\nx\nx\nx",
    ]
    evaluated_df = evaluate_document_quality(
        table(
            spark,
            [(doc_id, text, None) for doc_id, text in enumerate(texts)],
            DOCUMENT_SCHEMA,
        )
    )
    expected_rules = [
        [],
        ["too_short"],
        ["repetitive"],
        ["symbol_heavy"],
        ["duplicate_lines"],
    ]
    assert_rows_equal(
        evaluated_df.select("doc_id", "failed_rules"), enumerate(expected_rules)
    )


def test_fitted_prior_approximates_true_prior(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 40, 2000)
    failure_counts = rng.binomial(doc_counts, rng.beta(3, 12, len(doc_counts)))
    rows = [
        (host, bool(i < failure_counts[host]))
        for host, doc_count in enumerate(doc_counts)
        for i in range(doc_count)
    ]
    for host in records_of(
        evaluate_host_quality(table(spark, rows, "host int, failed boolean"))
    ):
        assert (
            abs(
                host["host_failure_rate"]
                - (host["host_failures"] + 3) / (host["host_docs"] + 15)
            )
            < 0.03
        )


def test_handles_empty_input(spark):
    assert evaluate_document_quality(table(spark, [], DOCUMENT_SCHEMA)).count() == 0
