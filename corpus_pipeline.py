"""Five-stage pipeline that turns raw documents into training sequences. Each stage consumes the previous one's output.

Every stage processes full texts regardless of length, ignores columns outside the ``documents`` schema, and returns
an empty DataFrame for empty input.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlemast.llm.credentials import redact_secrets
from idlemast.llm.language import fit_language_model, filter_by_language_score
from idlemast.llm.mixing import mix_sources
from idlemast.llm.packing import pack_documents
from idlemast.llm.queries import EOS_TOKEN_ID, MIXTURE, get_tokenizer_path
from idlemast.llm.simhash import drop_near_duplicates
from idlemast.sources import folders
from idlemast.sources.tables import Tables
from idlemast.workspace import resolve_output_dir, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match no language known to the model, and fill in missing language labels.

    The model is trained on the labeled documents. Texts that are null or contain no letters are dropped, as are all
    texts if no document is labeled. Duplicate rows and null IDs get no special handling.
    """
    _limit_arrow_batch_size(spark)
    docs = docs.select(*DOCUMENT_COLUMNS)
    return filter_by_language_score(docs, fit_language_model(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each cluster (nulls last).

    Identical rows count as duplicates, as do all texts that contain no words.
    """
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in every text. No rows are dropped, and null texts and texts without secrets are unchanged."""
    return _recompute_n_chars(redact_secrets(docs.select(*DOCUMENT_COLUMNS)))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so that each source reaches its target share of the word count.

    A document sampled twice appears twice with the same ID. Null counts as a source. Texts with no words are dropped.
    """
    return _recompute_n_chars(
        mix_sources(docs.select(*DOCUMENT_COLUMNS), MIXTURE).drop("epoch")
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each document's segments with their token IDs.

    Null text is treated as empty. ``row`` distinguishes repeated occurrences of a document.
    """
    _limit_arrow_batch_size(spark)
    return pack_documents(
        docs, get_tokenizer_path(), EOS_TOKEN_ID, sequence_length=2048
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES: list[tuple[str, Stage]] = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the output of the last stage.

    Each stage writes Parquet to a subdirectory of ``output_dir`` (by default a new directory on the cluster's shared
    storage), which the next stage reads. A stage's scratch tables are deleted when it ends.

    Rerunning with the same ``output_dir`` resumes after the last completed stage, and fails if the ``documents`` files
    have changed. An interrupted stage restarts in ``<name>-2``, leaving its partial output in place.
    """
    folder = resolve_output_dir(spark, output_dir, "corpus_pipeline")
    docs = Tables(spark, sf_dir).read("documents")
    _validate_input_fingerprint(docs, folder)
    for name, stage in STAGES:
        path = _resolve_stage_path(spark, f"{folder}/{name}")
        if not folders.is_complete(spark, path):
            with scratch_scope(spark), _restore_batch_config(spark):
                stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about 2 MB, unless the session already sets a limit. Larger texts are not split.

    The default allows 64 MB per batch, and both the executor and its Python worker hold copies of it.
    Stages are evaluated lazily, so the limit must stay set on the session after the stage function returns.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, 2**21)


@contextmanager
def _restore_batch_config(spark: SparkSession) -> Iterator[None]:
    """Unset the Arrow batch size limit on exit, unless it was already set on entry."""
    previous_limit = spark.conf.get(_BATCH_BYTES, None)
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(_BATCH_BYTES)


def _validate_input_fingerprint(input_df: DataFrame, folder: str) -> None:
    """Check a hash of the input files' paths, sizes and mtimes against the one in ``folder``, or store it if absent."""
    file_hash = F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    fingerprint = str(
        input_df.select(file_hash.alias("file"))
        .distinct()
        .agg(F.bit_xor("file"))
        .first()[0]
    )
    if not (
        stored_fingerprint := folders.read_metadata_file(
            input_df.sparkSession, f"{folder}/_input"
        )
    ):
        folders.write_metadata_file(
            input_df.sparkSession, f"{folder}/_input", fingerprint
        )
    elif stored_fingerprint != fingerprint:
        raise ValueError(
            f"{folder} was made from other documents, so choose a new output folder."
        )


def _resolve_stage_path(spark: SparkSession, path: str) -> str:
    candidates = chain([path], (f"{path}-{attempt}" for attempt in count(2)))
    return next(
        candidate
        for candidate in candidates
        if folders.is_complete(spark, candidate) or not folders.exists(spark, candidate)
    )


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))
