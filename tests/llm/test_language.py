"""Test language identification on held-out documents and on two synthetic languages."""

import random
import zlib

import numpy as np
import pytest

from idlemast.llm import queries
from idlemast.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_language,
    filter_by_language_score,
    with_language_spans,
)
from idlemast.llm.networks import ByteTagger
from tests.comparing import assert_rows_equal, get_physical_plan, records_of, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {"soft": "la le li lo ma me na no", "hard": "krz brö tsk drg pft ück"}


def generate_language_text(lang: str, num_words: int, seed: int = 0) -> str:
    return generate_text(random.Random(seed), num_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_language_text(lang, 40, doc_id), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 15, 1)
    ]
    rows += [
        (None, generate_language_text("soft", 9), "soft"),
        (0, generate_language_text("hard", 9), None),
        (0, None, "none"),
        (0, "12", "digits"),
    ]
    return fit_language_model(
        with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA), "draw", "place"),
        steps=40,
    )


def test_predicts_language_of_held_out_documents(spark, sample_tables, documents):
    result_df = queries.document_languages(spark, sample_tables)
    rows = records_of(result_df.join(documents, "doc_id"))
    assert len(rows) == documents.count()
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    is_correct = [row["lang_pred"] == row["lang"] for row in rows if row["held_out"]]
    assert sum(is_correct) / len(is_correct) > 0.98
    assert "Exchange" not in get_physical_plan(result_df)


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path):
    results = []
    for held_out_label in ("soft", "unheard of"):
        rows = [
            (doc_id, generate_language_text(lang, 20, doc_id), lang)
            for doc_id, lang in enumerate(list(SYLLABLES) * 20)
        ]
        rows = [
            (
                (*row[:2], held_out_label)
                if zlib.crc32(str(row[0]).encode()) % 4 == 2
                else row
            )
            for row in rows
        ]
        table(spark, rows, DOCUMENT_SCHEMA).write.parquet(
            f"{tmp_path}/{held_out_label}/documents.parquet"
        )
        results.append(
            queries.document_languages(spark, f"{tmp_path}/{held_out_label}")
        )
    assert_rows_equal(results[0], rows_of(results[1]))


def test_trains_on_all_segments_of_sampled_text(spark):
    segments_by_lang = {
        "one": ["ab " * 3000, "cd " * 3000, "ef " * 3000],
        "two": ["gh " * 3000, "ij " * 3000, "kl " * 3000],
    }
    train_df = table(
        spark,
        [(1, "".join(segments), lang) for lang, segments in segments_by_lang.items()],
        DOCUMENT_SCHEMA,
    )
    fitted_model = fit_language_model(train_df, steps=40)
    test_df = table(
        spark,
        [
            (1, segment[:60], lang)
            for lang, segments in segments_by_lang.items()
            for segment in segments
        ],
        DOCUMENT_SCHEMA,
    )
    assert (
        identify_language(test_df, fitted_model)
        .filter("lang_pred = lang AND score > 0.9")
        .count()
        == 6
    )


def test_tie_resolves_to_first_language(spark):
    tagger = ByteTagger(classes=2, hidden=3, rng=np.random.default_rng(0))
    tagger.weights["output"][:] = 0
    predictions_df = identify_language(
        table(spark, [(1, "word")]), LanguageModel(("aa", "bb"), tagger)
    )
    assert_rows_equal(predictions_df.select("lang_pred", "score"), [("aa", 0.5)])


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_language_text('soft', 20_000)} {generate_language_text('hard', 130_000)}"
    (row,) = records_of(
        identify_language(table(spark, [(1, text)]), model).drop("text")
    )
    soft_fraction = len(generate_language_text("soft", 20_000)) / len(text.encode())
    assert model.languages == ("hard", "soft") and row["lang_pred"] == "hard"
    assert row["probabilities"] == pytest.approx(
        [1 - soft_fraction, soft_fraction], abs=0.02
    )


def test_spans_mark_language_boundaries(spark, model):
    soft_text = generate_language_text("soft", 60)
    text = f"{soft_text} {generate_language_text('hard', 60)}"
    spans_df = with_language_spans(
        table(spark, [(1, text), (2, None), (3, "42")]), model
    )
    spans = {row["doc_id"]: row["lang_spans"] for row in records_of(spans_df)}
    assert spans[2] == spans[3] == []
    assert [span["start"] for span in spans[1]] == [
        0,
        *[span["end"] for span in spans[1][:-1]],
    ]
    assert (spans[1][0]["lang"], spans[1][-1]["lang"], spans[1][-1]["end"]) == (
        "soft",
        "hard",
        len(text.encode()),
    )
    assert abs(spans[1][0]["end"] - len(soft_text)) < 64


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    docs_df = with_conflicting_columns(
        table(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]), "SCORE", "doc"
    )
    rows = records_of(identify_language(docs_df, model))
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and all(
        row["doc"] == "mine" and "SCORE" not in row for row in rows
    )
    for row in rows:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in SYLLABLES and 0.5 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_drops_unidentified_documents_and_fills_null_languages(spark, model):
    soft_text = generate_language_text("soft", 50)
    mixed_text = (
        f"{generate_language_text('soft', 140)} {generate_language_text('hard', 100)}"
    )
    docs_df = table(
        spark,
        [
            (1, soft_text, None),
            (2, soft_text, "stated"),
            (3, "1 2", "soft"),
            (4, mixed_text, "soft"),
        ],
        DOCUMENT_SCHEMA,
    )
    assert_rows_equal(
        filter_by_language_score(docs_df, model, min_score=0.8),
        [(1, soft_text, "soft"), (2, soft_text, "stated")],
    )


def test_handles_empty_training_and_inference_input(spark, model):
    empty_model = fit_language_model(table(spark, [], DOCUMENT_SCHEMA))
    assert_rows_equal(
        identify_language(table(spark, [(1, "word")]), empty_model),
        [(1, "word", "und", 0.0, [])],
    )
    assert identify_language(table(spark, []), model).count() == 0
