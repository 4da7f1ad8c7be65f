"""Queries that run the corpus operators on the full tables in a data directory, with production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idlemast.llm.credentials import DETECTORS, find_secrets
from idlemast.llm.host_rules import evaluate_document_quality
from idlemast.llm.language import fit_language_model, identify_language
from idlemast.llm.mixing import MixtureConfig, plan_mix
from idlemast.llm.packing import pack_documents
from idlemast.llm.page_archives import archive_pages, read_page_records
from idlemast.llm.quality import fit_quality_model, score_quality
from idlemast.llm.simhash import find_near_duplicate_groups
from idlemast.llm.style_tree import extract_main_text
from idlemast.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    extract_alias_links,
)
from idlemast.llm.vector_search import build_index, search
from idlemast.sources.tables import Tables
from idlemast.workspace import resolve_output_dir

MIXTURE = MixtureConfig(weights=(3, 1, 2), scale=1.5, max_epochs=2)
TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strong finding counts by kind, a digest of their spans, and the spans of all findings."""
    strong_kinds = [detector.kind for detector in DETECTORS if detector.strong]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    return find_secrets(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the labels of the ``held_out`` fold (20%)."""
    docs = _read_documents(spark, data_dir)
    held_out = _validation_fold(5) == 0
    model = fit_quality_model(
        docs, Tables(spark, data_dir).read("labels").filter(~held_out)
    )
    scored = score_quality(docs.select("doc_id", "text"), model, threshold=0.3)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained without the ``held_out`` fold (25%)."""
    docs = _read_documents(spark, data_dir)
    held_out = _validation_fold(4) == 2
    predictions = identify_language(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum ID in its group of exact and near duplicates."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the pages with payload deduplication, then read back and summarize each page's record."""
    archive_dir = resolve_output_dir(spark, output_dir, "archived_pages")
    return read_page_records(
        spark,
        archive_pages(
            Tables(spark, data_dir).read("pages"), archive_dir, min_revisit_bytes=0
        ),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, whether it is too short or repetitive, and whether it and its source pass."""
    return evaluate_document_quality(
        _read_documents(spark, data_dir), host="source"
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        F.arrays_overlap("failed_rules", F.lit(["too_short", "repetitive"])).alias(
            "base_failed"
        ),
        "kept",
        "host_failure_rate",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences, with a checksum of its token IDs."""
    pieces = pack_documents(
        _read_documents(spark, data_dir),
        get_tokenizer_path(tokenizer_dir),
        EOS_TOKEN_ID,
        sequence_length=2048,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, with site boilerplate removed."""
    extracted = extract_main_text(
        Tables(spark, data_dir).read("pages").select("page_id", "url", "html")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that each document contributes to the training mix."""
    return plan_mix(_read_documents(spark, data_dir), MIXTURE).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbors by inner product for every 20th embedding, excluding the embedding itself."""
    vectors = Tables(spark, data_dir).read("embeddings")
    return search(build_index(vectors), vectors.filter("vec_id % 20 = 0"), count=20)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the rule that matches its URL, falling back to its aliases."""
    pages = Tables(spark, data_dir).read("pages")
    return filter_urls(
        pages.select("page_id", "url"), URL_RULES, extract_alias_links(pages)
    ).drop("url")


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )


def get_reference_sql(name: str) -> str | None:
    """Return the named query's reference DuckDB SQL over the input tables, or None if it has none."""
    sql_path = Path(__file__).with_name(f"{name}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.exists() else None


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("documents")


def _validation_fold(n_folds: int) -> Column:
    """Return a document's validation fold. A null ID maps to -1, so it is never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n_folds, F.lit(-1))
