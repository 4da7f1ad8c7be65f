"""Language identification with a byte-level bidirectional gated recurrent network."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlemast.llm.batches import flat_bytes, release_unused_memory, slice_by_bytes
from idlemast.llm.frames import expand_struct
from idlemast.llm.networks import PADDING_BYTE, ByteTagger, optimize_with_adam
from idlemast.operators.keyed import join_summary

UNDETERMINED = "und"

# Backpropagation is truncated to this many bytes. Hidden state carries across windows in both training and inference.
_WINDOW_BYTES = 64
_TRAINING_BATCH_SIZE = 64
# Probability that a batch slot switches to another text after a window. Half of those slots also reset their state.
_LANGUAGE_SWITCH_RATE = 0.5
# Inference batch size, measured as the number of bytes times the number of languages.
_PROBABILITIES_PER_BATCH = 2**23


@dataclass(frozen=True)
class LanguageModel:
    """The language labels and the network that predicts them. ``tagger`` is None if there are no languages."""

    languages: tuple[str, ...]
    tagger: ByteTagger | None


def fit_language_model(
    docs: DataFrame,
    docs_per_language: int = 1000,
    max_docs: int = 50_000,
    hidden_size: int = 12,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on a bounded sample of ``docs``.

    The sample has about ``docs_per_language`` documents per language and at most ``max_docs`` in total, selected by a
    hash of ``doc_id`` and text. The full texts are collected to the driver, and each step trains on random windows from
    them. Rows with a null language or no letters are ignored, and empty input gives a model with no languages.
    Increase ``hidden_size`` and ``steps`` when training on dozens of languages.
    """
    sample = (
        _sample_by_language(
            docs.select("doc_id", "text", "lang"), docs_per_language, seed
        )
        .limit(max_docs)
        .toArrow()
    )
    if not sample.num_rows:
        return LanguageModel((), None)

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    data, offsets = flat_bytes(sample["bytes"].combine_chunks())
    sampling_probs = 1 / np.bincount(labels)[labels] / len(languages)
    rng = np.random.default_rng(seed)
    tagger = ByteTagger(len(languages), hidden_size, rng)
    batch_indices = rng.choice(len(labels), _TRAINING_BATCH_SIZE, p=sampling_probs)
    state = tagger.fresh_state(_TRAINING_BATCH_SIZE)

    def compute_batch_gradients() -> dict[str, np.ndarray]:
        # Carrying hidden state over to another text trains the network to detect language switches.
        draws = rng.random(_TRAINING_BATCH_SIZE)
        np.copyto(
            batch_indices,
            rng.choice(len(labels), _TRAINING_BATCH_SIZE, p=sampling_probs),
            where=draws < _LANGUAGE_SWITCH_RATE,
        )
        state[:, :, draws < _LANGUAGE_SWITCH_RATE / 2] = 0
        windows = _sample_windows(
            data, offsets[batch_indices], offsets[batch_indices + 1], rng
        )
        return tagger.gradients(
            windows, np.broadcast_to(labels[batch_indices], windows.shape), state
        )

    optimize_with_adam(tagger.weights, compute_batch_gradients, steps, rate=0.03)
    return LanguageModel(tuple(languages), tagger)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and ``probabilities`` in the order of ``model.languages``.

    The network processes the full ``text`` in both directions, without truncation, and classifies every byte. Document
    probabilities are the mean over all bytes, and ties go to the first language in code point order. Text that is null
    or has no letters is labeled ``und`` with score 0, as is all text if the model has no languages. Rows are scored
    independently, including duplicates, and empty input gives empty output. Existing columns with these three names
    are replaced. No shuffle is needed.
    """
    class_names = np.array([UNDETERMINED, *model.languages], object)

    @F.arrow_udf(
        "struct<lang_pred: string, score: double, probabilities: array<double>>"
    )
    def predict(texts: pa.Array) -> pa.Array:
        pooled = _mean_pool_probabilities(model, texts)
        class_scores = np.column_stack([np.zeros(len(pooled)), pooled])
        probability_lists = pa.ListArray.from_arrays(
            np.arange(len(pooled) + 1) * pooled.shape[1], pooled.ravel()
        )
        fields = [
            pa.array(class_names[class_scores.argmax(1)], pa.string()),
            pa.array(class_scores.max(1)),
            probability_lists,
        ]
        return pa.StructArray.from_arrays(
            fields, ["lang_pred", "score", "probabilities"]
        )

    return expand_struct(docs, predict(F.when(_has_letter(), F.col("text"))))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep documents whose language is identified with at least ``min_score``. Fill null ``lang`` with the prediction."""
    predictions = identify_language(
        docs.select("text", F.struct("*").alias("doc")), model
    )
    accepted = predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )
    doc_with_lang = F.col("doc").withField("lang", F.coalesce("doc.lang", "lang_pred"))
    return accepted.select(doc_with_lang.alias("doc")).select("doc.*")


def with_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_spans``, the runs of bytes with the same label, which show where a mixed text switches language.

    Offsets are in UTF-8 bytes and ends are exclusive. Text that ``identify_language`` labels ``und`` has no spans.
    """
    span_type = pa.struct(
        [("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    )

    @F.arrow_udf("array<struct<lang: string, start: bigint, end: bigint>>")
    def predict_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(
                _predict_and_summarize(
                    model, texts, partial(_extract_language_spans, model)
                )
            ),
            pa.list_(span_type),
        )

    return docs.withColumn(
        "lang_spans", predict_spans(F.when(_has_letter(), F.col("text")))
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_by_language(
    docs: DataFrame, docs_per_language: int, seed: int
) -> DataFrame:
    """Return a stratified sample of full texts, sorted by random position per language so any prefix is balanced."""
    labeled = docs.filter("lang IS NOT NULL")
    sampling_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    with_counts = join_summary(
        labeled,
        labeled.groupBy("lang").count(),
        "lang",
        "count",
        labeled.count(),
        sampling_hash,
    )
    sampled = with_counts.withColumn("place", F.pmod(sampling_hash, "count")).filter(
        (F.col("place") < docs_per_language) & _has_letter()
    )
    return sampled.select(
        "place", "lang", F.col("text").cast("binary").alias("bytes")
    ).orderBy("place", "lang", "bytes")


def _sample_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample one window from each text. About a quarter are truncated to simulate short texts."""
    window_starts = rng.integers(starts, np.maximum(ends - _WINDOW_BYTES, starts) + 1)
    ends = np.minimum(
        ends, window_starts + rng.integers(1, 4 * _WINDOW_BYTES, len(window_starts))
    )
    positions = window_starts + np.arange(_WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.uint8(PADDING_BYTE)
    )


def _predict_and_summarize(
    model: LanguageModel, texts: pa.Array, summarize: Callable[[np.ndarray], list]
) -> Iterator[list]:
    """Apply ``summarize`` to each text's (language, byte) probability matrix, which is empty if there is no tagger.

    Only the summaries are yielded, so each batch's probabilities are freed before the next batch is processed.
    """
    for batch in slice_by_bytes(
        texts, _PROBABILITIES_PER_BATCH // max(len(model.languages), 1)
    ):
        data, offsets = flat_bytes(batch)
        probabilities = (
            model.tagger.read_texts(data, offsets) if model.tagger else np.empty((0, 0))
        )
        for start, end in pairwise(offsets.tolist()):
            yield summarize(probabilities[:, start:end])
        del probabilities
        release_unused_memory()


def _mean_pool_probabilities(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Return each text's language probabilities averaged over its bytes, or zeros for empty text."""
    totals = np.zeros((len(texts), len(model.languages)))
    for row, sums in enumerate(
        _predict_and_summarize(
            model,
            texts,
            lambda probs: [lang_probs.sum(dtype=np.float64) for lang_probs in probs],
        )
    ):
        totals[row] = sums
    return totals / np.maximum(totals.sum(1, keepdims=True), 1e-9)


def _extract_language_spans(
    model: LanguageModel, probabilities: np.ndarray
) -> list[tuple[str, int, int]]:
    labels = probabilities.argmax(0) if probabilities.size else np.empty(0, int)
    boundaries = [*np.flatnonzero(np.diff(labels, prepend=-1)), len(labels)]
    return [
        (model.languages[labels[start]], start, end)
        for start, end in pairwise(boundaries)
    ]
