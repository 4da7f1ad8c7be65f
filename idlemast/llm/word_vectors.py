"""Train word vectors by random indexing and pool them into document vectors.

Every word has a sparse random index vector. Its context vector is the sum of the index vectors of its neighboring
words across the corpus. Words are hashed into a fixed number of buckets, so there are no out-of-vocabulary words and
the embedding table has the same size for every corpus.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from idlemast.llm.batches import flat_bytes, share, slice_by_bytes

# Features appended to the pooled mean and standard deviation. Unlike those, they don't depend on which words repeat.
SUMMARY_FEATURES = (
    "length of the mean",
    "length of the spread",
    "log of the number of words",
    "log of the distinct share",
)

_SLICE_BYTES = 2**19
_INDEX_SIGNS = (1, -1, 1, -1)

# Byte classes for tokenization. A word is a run of bytes of one non-blank class, so "buy!!" is two words.
_BLANK, _LETTER, _SYMBOL, _LINE_END = range(4)
_BYTE_CLASSES = np.array(
    [_LETTER if byte > 127 or chr(byte).isalnum() else _SYMBOL for byte in range(256)],
    np.uint8,
)
_BYTE_CLASSES[list(b" \t\v\f\r")] = _BLANK
_BYTE_CLASSES[ord("\n")] = _LINE_END

_HASH_BASE = 0x9E3779B1


def fit_word_vectors(
    docs: DataFrame,
    buckets: int = 2**15,
    dimensions: int = 64,
    window: int = 2,
    seed: int = 0,
) -> np.ndarray:
    """Fit one vector for each of ``buckets`` hash buckets, using the full ``text`` of every document.

    Each vector is the sum of two L2-normalized parts: the context vector (``window`` words on each side) with the
    component common to all contexts removed, and the word's own index vector. Tasks pre-aggregate contexts as integers
    before the shuffle, so the result is independent of partitioning. At most ``buckets`` rows are collected.
    """
    nonzero_dims = (
        np.random.default_rng(seed)
        .random((buckets, dimensions))
        .argsort(1)[:, : len(_INDEX_SIGNS)]
    )
    nonzero_dims_bc = share(
        docs.sparkSession, np.ascontiguousarray(nonzero_dims.T, np.int16)
    )
    dim_columns = [f"d{dimension}" for dimension in range(dimensions)]

    def sum_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((buckets, dimensions), np.int64)
        for batch in batches:
            for texts in slice_by_bytes(batch["text"], _SLICE_BYTES):
                _accumulate_contexts(sums, nonzero_dims_bc.value, texts, window)
        nonzero_buckets = np.flatnonzero(sums.any(1))
        yield pa.record_batch(
            [nonzero_buckets, *sums[nonzero_buckets].T], ["bucket", *dim_columns]
        )

    schema = ", ".join(f"{name} bigint" for name in ["bucket", *dim_columns])
    totals = (
        docs.select("text")
        .mapInArrow(sum_contexts, schema)
        .groupBy("bucket")
        .sum(*dim_columns)
        .toArrow()
    )
    contexts = np.zeros((buckets, dimensions))
    contexts[totals["bucket"].to_numpy()] = np.column_stack(
        [total.to_numpy() for total in totals.columns[1:]]
    )
    common_direction = _l2_normalize(contexts.sum(0))
    index_vectors = np.zeros((buckets, dimensions))
    np.put_along_axis(index_vectors, nonzero_dims, _INDEX_SIGNS, 1)
    return (
        _l2_normalize(
            contexts - np.outer(contexts @ common_direction, common_direction)
        )
        + _l2_normalize(index_vectors)
    ).astype(np.float32)


def pool(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return each text's word vector mean, standard deviation and ``SUMMARY_FEATURES``, or zeros if it has no words."""
    means, mean_squares = np.zeros((2, len(texts), vectors.shape[1]))
    word_counts = np.ones((len(texts), 2))
    output_rows = zip(means, mean_squares, word_counts)
    for chunk in slice_by_bytes(texts, _SLICE_BYTES):
        bucket_ids, offsets = hash_words_to_buckets(chunk, len(vectors))
        for (start, end), (mean, mean_square, word_count) in zip(
            pairwise(offsets.tolist()), output_rows
        ):
            if end > start:
                distinct_ids, frequencies = np.unique(
                    bucket_ids[start:end], return_counts=True
                )
                embeddings = vectors.take(distinct_ids, axis=0)
                weights = (frequencies / (end - start)).astype(np.float32)
                mean[:], mean_square[:], word_count[:] = (
                    weights @ embeddings,
                    weights @ (embeddings * embeddings),
                    (end - start, len(distinct_ids)),
                )
    stddevs = np.sqrt(np.maximum(mean_squares - means**2, 0))
    norms = [np.linalg.norm(pooled, axis=1) for pooled in (means, stddevs)]
    return np.column_stack(
        [
            means,
            stddevs,
            *norms,
            np.log(word_counts[:, 0]),
            np.log(word_counts[:, 1] / word_counts[:, 0]),
        ]
    )


def hash_words_to_buckets(
    texts: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return a flat array of word bucket ids, along with the offsets that delimit each text."""
    data, offsets = flat_bytes(texts)
    byte_classes = _BYTE_CLASSES.take(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1])
    # Vectorized polynomial hash: weight each byte by a power of the base, then divide each run's sum by its first power.
    hashes = np.add.reduceat(
        data * _modular_powers(_HASH_BASE, len(data)), starts, dtype=np.uint32
    )
    hashes *= _modular_powers(pow(_HASH_BASE, -1, 2**32), len(data)).take(starts)
    is_word = byte_classes.take(starts) != _BLANK
    mixed_hashes = (hashes[is_word] * np.uint32(0x85EBCA6B)).astype(np.int64)
    return (mixed_hashes * buckets >> 32).astype(np.int32), np.searchsorted(
        starts[is_word], offsets
    )


def _accumulate_contexts(
    sums: np.ndarray, nonzero_dims: np.ndarray, texts: pa.Array, window: int
) -> None:
    bucket_ids, offsets = hash_words_to_buckets(texts, len(sums))
    text_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))
    flat_sums = sums.reshape(-1)
    row_offsets = bucket_ids.astype(np.int64) * sums.shape[1]
    word_dims = nonzero_dims.take(bucket_ids, axis=1)
    for distance in range(1, window + 1):
        same_text = (text_idx[distance:] == text_idx[:-distance]).astype(np.int64)
        for dims, sign in zip(word_dims, _INDEX_SIGNS):
            accumulate = np.add.at if sign > 0 else np.subtract.at
            accumulate(flat_sums, row_offsets[distance:] + dims[:-distance], same_text)
            accumulate(flat_sums, row_offsets[:-distance] + dims[distance:], same_text)


def _modular_powers(base: int, count: int) -> np.ndarray:
    """Return ``base`` raised to the powers 1 through ``count``, modulo 2**32."""
    low_powers = np.full(1024, base, np.uint32).cumprod(dtype=np.uint32)
    high_powers = np.append(
        np.uint32(1), np.full(count // 1024, low_powers[-1]).cumprod(dtype=np.uint32)
    )
    return np.outer(high_powers, low_powers).ravel()[:count]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-6)
