"""Approximate maximum inner product search using random rotation and binary quantization.

Each vector is centered, randomly rotated and stored as sign bits with two correction factors: the norm of the residual
and its cosine similarity to the sign vector. These give an unbiased estimate of any inner product and an error bound.
Queries scan only the binary codes. The original vectors stay in their blocks and are used to rerank only the
candidates whose upper bound reaches the query's global top-k score threshold.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlemast.llm.batches import to_binary_array, lengths_to_offsets, flat_bytes, share
from idlemast.operators.keyed import first_per_group, top_n_per_group
from idlemast.workspace import materialize, replace_materialized, get_parallelism

# Query and code batches are sized so that their partial sums fit in the CPU cache.
_QUERIES_PER_BATCH = 64
_CODES_PER_BATCH = 1024
_COMPONENTS_PER_BATCH = 2**17
_PAIRS_PER_BATCH = 2**18
_ESTIMATES_PER_TASK = 2**25

# Builds candidate rows from a query batch, the ids in an index block, and a (query, id) matrix of score upper bounds.
CandidateSelector = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch]


@dataclass(frozen=True)
class Quantizer:
    """Binary quantizer defined by a center and a matrix with orthonormal rows that rotates vectors into code space."""

    center: np.ndarray
    rotation: np.ndarray

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's packed sign bits, residual norm, and cosine similarity between residual and signs."""
        rotated = (vectors - self.center) @ self.rotation
        length = np.linalg.norm(rotated, axis=1)
        projection = np.abs(rotated).sum(1) / np.sqrt(rotated.shape[1])
        return (
            np.packbits(rotated > 0, 1),
            length,
            np.divide(projection, length, np.ones(len(length)), where=length > 0),
        )

    def estimate(
        self,
        queries: np.ndarray,
        codes: np.ndarray,
        length: np.ndarray,
        alignment: np.ndarray,
    ) -> np.ndarray:
        """Return a (query, code) matrix of unbiased inner product estimates for unit-norm queries.

        Codes stay packed: each byte indexes a lookup table of signed sums of eight components of the rotated query.
        """
        signs = (
            np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
            * np.float32(2)
            - 1
        )
        lookup_tables = signs @ (self.rotation.T @ queries.T).astype(
            np.float32
        ).reshape(-1, 8, len(queries))
        sums = np.zeros((len(codes), len(queries)), np.float32)
        for start in range(0, len(codes), _CODES_PER_BATCH):
            batch_sums = sums[start : start + _CODES_PER_BATCH]
            for table, code_bytes in zip(
                lookup_tables, codes[start : start + _CODES_PER_BATCH].T
            ):
                batch_sums += table.take(code_bytes, axis=0)
        estimates = np.multiply(
            sums.T, length / alignment / np.sqrt(self.rotation.shape[1]), order="C"
        )
        estimates += (queries @ self.center)[:, None]
        return estimates

    def standard_error(self, length: np.ndarray, alignment: np.ndarray) -> np.ndarray:
        """Return an upper bound on the standard deviation of the estimates for a unit-norm query."""
        return length * np.sqrt(
            np.maximum(1 / alignment**2 - 1, 0) / (self.rotation.shape[1] - 1)
        )


@dataclass(frozen=True)
class QuantizedIndex:
    """An index of ``size`` rows with columns ``vec_id``, ``embedding``, ``code``, ``length`` and ``alignment``."""

    entries: DataFrame
    size: int
    quantizer: Quantizer


def build_index(
    vectors: DataFrame, min_bits: int = 256, center_sample: int = 4096, seed: int = 0
) -> QuantizedIndex:
    """Quantize the ``embedding`` of every ``vec_id``, using one bit per dimension and at least ``min_bits`` bits.

    Only the center is fitted on a sample, as the median of ``center_sample`` vectors. Rows are dropped if the id is
    null, or if the vector is null, all zeros, or has a null or non-finite component. Duplicate ids keep the vector
    that sorts first. Shorter vectors are zero-padded and other columns are ignored. An empty input produces an empty
    index, which returns no matches.
    """
    valid_df = materialize(_clean_vectors(vectors))
    size, dimensions = valid_df.agg(
        F.count("*"), F.expr("coalesce(max(size(embedding)), 1)")
    ).first()
    sample = (
        valid_df.orderBy(F.xxhash64(F.lit(seed), "vec_id"))
        .limit(center_sample)
        .toArrow()
    )
    center = (
        np.median(_to_matrix(sample["embedding"].combine_chunks(), dimensions), 0)
        if size
        else np.zeros(1)
    )
    num_bits = -(-max(min_bits, dimensions) // 64) * 64
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(num_bits, dimensions))
    )
    quantizer = Quantizer(center, rotation.T.copy())
    quantizer_bc = share(vectors.sparkSession, quantizer)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, length, alignment = quantizer_bc.value.encode(
                _to_matrix(batch["embedding"], dimensions)
            )
            packed = to_binary_array(
                codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
            )
            column_names = [*batch.schema.names, "code", "length", "alignment"]
            yield pa.record_batch(
                [*batch.columns, packed, length, alignment], column_names
            )

    schema = f"{valid_df.schema.toDDL()}, code binary, length double, alignment double"
    return QuantizedIndex(
        replace_materialized(valid_df, valid_df.mapInArrow(encode_batches, schema)),
        size,
        quantizer,
    )


def search(
    index: QuantizedIndex,
    queries: DataFrame,
    count: int = 10,
    confidence: float = 2.5,
    block_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Return each query's top ``count`` matches as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Queries have a ``vec_id`` and an ``embedding``, are cleaned as in ``build_index``, and never match their own id.
    The score is the double-precision inner product of the original vectors. Ties are broken by the smaller id, and a
    query with fewer than ``count`` candidates returns all of them. Error bounds are ``confidence`` standard errors
    wide, so by default a true match is missed with a probability of at most 0.6%.

    Every query block is scanned against every code block twice, in tasks of about ``block_bytes``. The first pass finds
    each query's top candidates, whose exact scores set a global score threshold for that query. The second selects the
    entries whose upper bound reaches it. Among duplicate vectors only the lowest ids can match, so the rest are skipped.
    """
    spark = queries.sparkSession
    query_df = materialize(_clean_vectors(queries)).withColumnRenamed(
        "vec_id", "query_id"
    )
    dimensions = len(index.quantizer.center)
    quantizer_bc = share(spark, index.quantizer)
    num_blocks = index.size * 16 * (dimensions + _QUERIES_PER_BATCH) // block_bytes + 1
    query_count = query_df.count()
    target_tasks = min(
        query_count * index.size // _ESTIMATES_PER_TASK, get_parallelism(spark)
    )
    num_query_blocks = max(
        query_count * 16 * dimensions // block_bytes + 1, target_tasks // num_blocks
    )
    entries = index.entries.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
    )
    codes = entries.withColumn("hash", F.xxhash64("embedding")).drop("embedding")
    codes = materialize(
        top_n_per_group(codes, ["hash", "code"], ["vec_id"], count + 1).drop(
            "hash", "place"
        )
    )

    def scan_codes(df: DataFrame, choose: CandidateSelector, schema: str) -> DataFrame:
        block_expr = f"pmod(xxhash64(query_id), {num_query_blocks})"
        explode_template = "explode(sequence(0L, {} - 1))"
        replicated_queries = df.selectExpr(
            "*",
            f"{block_expr} AS query_block",
            f"{explode_template.format(num_blocks)} AS block",
        )
        replicated_codes = codes.selectExpr(
            "*", f"{explode_template.format(num_query_blocks)} AS query_block"
        )
        return _cogroup_by_block(
            replicated_codes,
            replicated_queries,
            ["block", "query_block"],
            partial(_select_by_upper_bound, quantizer_bc, confidence, choose),
            schema,
        )

    def rerank(requests: DataFrame) -> DataFrame:
        embeddings = entries.select("block", "vec_id", "embedding")
        rerank_block = partial(_rerank_exact, dimensions, count)
        scored_df = _cogroup_by_block(
            embeddings,
            requests,
            ["block"],
            rerank_block,
            "query_id bigint, vec_id bigint, score double",
        )
        return top_n_per_group(
            scored_df, ["query_id"], [F.desc("score"), "vec_id"], count, "rank"
        )

    candidates = scan_codes(
        query_df,
        partial(_select_top_candidates, 2 * count),
        "query_id bigint, block bigint, vec_id bigint, upper double",
    )
    candidates = top_n_per_group(
        candidates, ["query_id"], [F.desc("upper"), "vec_id"], 2 * count
    )
    probes = (
        candidates.groupBy("query_id", "block")
        .agg(F.collect_list("vec_id").alias("wanted"))
        .join(query_df, "query_id")
    )
    thresholds = (
        rerank(probes)
        .filter(F.col("rank") == count)
        .selectExpr("query_id", "score AS bar")
    )
    request_schema = (
        f"{query_df.schema.toNullable().toDDL()}, block bigint, wanted array<bigint>"
    )
    top_matches = rerank(
        scan_codes(
            query_df.join(thresholds, "query_id", "left"),
            _prune_candidates,
            request_schema,
        )
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, part -> part IS NOT NULL AND abs(double(part)) < double('inf'))"
    valid_df = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, part -> part <> 0)"
    )
    return first_per_group(
        valid_df.selectExpr("bigint(vec_id) AS vec_id", "embedding"),
        ["vec_id"],
        ["embedding"],
    )


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding or truncating each row to ``dimensions``."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _cogroup_by_block(
    entries: DataFrame, queries: DataFrame, keys: list[str], func: Callable, schema: str
) -> DataFrame:
    """Cogroup by ``keys`` and call ``func`` with each block's entries as a table and its queries as a batch iterator."""

    def split_by_key(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            key_values = np.column_stack(
                [batch[name].to_numpy() for name in (*keys, "asks")]
            )
            for start, end in pairwise(
                [
                    0,
                    *np.flatnonzero(np.diff(key_values, axis=0).any(1)) + 1,
                    len(key_values),
                ]
            ):
                yield tuple(key_values[start]), batch[start:end]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered_entries = {}
        for (*block_key, is_query), chunks in groupby(
            split_by_key(batches), lambda item: item[0]
        ):
            if not is_query:
                buffered_entries = {
                    tuple(block_key): pa.Table.from_batches(
                        [chunk for _, chunk in chunks]
                    ).sort_by("vec_id")
                }
            elif tuple(block_key) in buffered_entries:
                yield from func(
                    buffered_entries[tuple(block_key)], (chunk for _, chunk in chunks)
                )

    tagged_dfs = entries.withColumn("asks", F.lit(0)), queries.withColumn(
        "asks", F.lit(1)
    )
    combined_df = DataFrame.unionByName(
        *tagged_dfs, allowMissingColumns=True
    ).repartition(get_parallelism(queries.sparkSession), *keys)
    return combined_df.sortWithinPartitions(*keys, "asks").mapInArrow(
        process_partition, schema
    )


def _select_by_upper_bound(
    shared: Broadcast,
    confidence: float,
    choose: CandidateSelector,
    entries: pa.Table,
    queries: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute upper bounds for all inner products and apply ``choose`` to them. Self-matches get a bound of NaN."""
    quantizer = shared.value
    ids = entries["vec_id"].to_numpy()
    length = entries["length"].to_numpy()
    alignment = entries["alignment"].to_numpy()
    codes = flat_bytes(entries["code"].combine_chunks())[0].reshape(len(ids), -1)
    rounding_tolerance = 1e-12 * np.linalg.norm(quantizer.center) + 1e-5 * length
    margin = (
        confidence * quantizer.standard_error(length, alignment) + rounding_tolerance
    )
    for query_batch in (
        chunk
        for batch in queries
        for chunk in pa.table(batch).to_batches(_QUERIES_PER_BATCH)
    ):
        vectors = _to_matrix(query_batch["embedding"], len(quantizer.center))
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        upper = quantizer.estimate(
            vectors / np.where(norms > 0, norms, 1), codes, length, alignment
        )
        upper += margin
        upper *= norms
        upper[query_batch["query_id"].to_numpy()[:, None] == ids] = np.nan
        yield choose(query_batch, ids, upper)


def _select_top_candidates(
    count: int, queries: pa.RecordBatch, ids: np.ndarray, upper: np.ndarray
) -> pa.RecordBatch:
    count = min(count, len(ids))
    query_idx = np.arange(len(upper)).repeat(count)
    entry_idx = (-upper).argpartition(count - 1)[:, :count].ravel()
    candidates = (
        queries.select(["query_id", "block"])
        .take(query_idx)
        .append_column("vec_id", pa.array(ids[entry_idx]))
    )
    return candidates.append_column(
        "upper", pa.array(upper[query_idx, entry_idx])
    ).filter(~np.isnan(upper[query_idx, entry_idx]))


def _prune_candidates(
    queries: pa.RecordBatch, ids: np.ndarray, upper: np.ndarray
) -> pa.RecordBatch:
    meets_threshold = upper >= queries["bar"].fill_null(-np.inf).to_numpy()[:, None]
    candidate_ids = pa.ListArray.from_arrays(
        lengths_to_offsets(meets_threshold.sum(1)), ids[meets_threshold.nonzero()[1]]
    )
    return (
        queries.select(["query_id", "embedding", "block"])
        .append_column("wanted", candidate_ids)
        .filter(meets_threshold.any(1))
    )


def _rerank_exact(
    dimensions: int, count: int, entries: pa.Table, requests: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score each request's ``wanted`` candidates by exact inner product and keep the top ``count``."""
    ids = entries["vec_id"].to_numpy()
    embeddings = _to_matrix(entries["embedding"].combine_chunks(), dimensions)
    for batch in requests:
        max_candidates = batch["wanted"].value_lengths().to_numpy().max()
        for chunk in pa.table(batch).to_batches(_PAIRS_PER_BATCH // max_candidates + 1):
            query_idx = np.arange(len(chunk)).repeat(
                chunk["wanted"].value_lengths().to_numpy()
            )
            entry_idx = np.searchsorted(ids, chunk["wanted"].flatten().to_numpy())
            scores = _products(
                _to_matrix(chunk["embedding"], dimensions),
                query_idx,
                embeddings,
                entry_idx,
            )
            top_idx = np.lexsort((entry_idx, -scores, query_idx))[
                np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
                < count
            ]
            matches = {
                "query_id": chunk["query_id"].take(query_idx[top_idx]),
                "vec_id": ids[entry_idx[top_idx]],
                "score": scores[top_idx],
            }
            yield pa.record_batch(matches)


def _products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner products of row pairs. The summation order is fixed so that identical vectors tie exactly."""
    products = np.empty(len(left_rows))
    batch_size = max(_COMPONENTS_PER_BATCH // left.shape[1], 1)
    for start in range(0, len(products), batch_size):
        batch_slice = slice(start, start + batch_size)
        products[batch_slice] = (
            left[left_rows[batch_slice]] * right[right_rows[batch_slice]]
        ).sum(1)
    return products
