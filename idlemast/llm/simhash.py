"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

If two fingerprints within Hamming distance ``d`` are split into ``d + 2`` blocks, at least two blocks match exactly.
Distinct fingerprints are therefore bucketed on every pair of blocks and compared only within a bucket. Oversized
buckets are split recursively in the same way, on the bits that still vary, until all are small. No match is missed.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlemast.llm.batches import lengths_to_offsets
from idlemast.llm.frames import pack_document_columns
from idlemast.operators.bloom import KeyBloomFilter
from idlemast.operators.graph import connected_components
from idlemast.operators.keyed import first_per_group, join_summary
from idlemast.workspace import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of the full text, as a bigint.

    The text is split on ASCII whitespace, with A to Z lowercased. Each shingle of ``shingle_words`` words is joined by
    spaces and hashed with XXH64, and a fingerprint bit is set if it is set in more than half of the hashes. A shorter
    text forms a single shingle, and a text that is null or has no words gives zero.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        hashes = [
            _simhash(text.as_py() or b"", shingle_words)
            for text in texts.cast(pa.large_binary())
        ]
        return pa.array(np.frombuffer(b"".join(hashes), "<i8"))

    return simhash(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_bucket_size: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    minimum ID in the connected component. ``max_bucket_size`` controls bucket splitting and never affects the result.

    Texts without words have fingerprint zero and are linked like any others. Duplicate rows are preserved. A row with
    a null ID is grouped as usual, but ``component_id`` is null only if all IDs in the group are. Columns other than
    ``doc_id`` and ``text`` are ignored. Long texts are hashed in full, and empty input gives empty output.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    total_rows = fingerprints.count()
    clustered = materialize(
        _cluster_fingerprints(fingerprints, max_distance, max_bucket_size)
    )
    groups = clustered.groupBy("group").agg(
        F.min("first.doc_id").alias("component_id"), F.count("*").alias("prints")
    )
    with_component_ids = join_summary(
        clustered, groups, "group", "prints", total_rows, F.xxhash64("fingerprint")
    )
    labels = with_component_ids.select("fingerprint", "copies", "component_id")
    labelled = join_summary(
        fingerprints, labels, "fingerprint", "copies", total_rows, F.col("row")
    )
    return labelled.select("identity.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_bucket_size: int = 1024,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``find_near_duplicate_groups``.

    The row with the minimum ``doc_id`` is kept, nulls last, with ties broken by a hash of the other values. A Bloom
    filter on the keys limits the shuffle to texts that may need to be dropped, plus any false positives.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    clustered = _cluster_fingerprints(fingerprints, max_distance, max_bucket_size)
    retained_keys = materialize(
        clustered.groupBy("group").agg(F.min("first").cast("string").alias("key"))
    )
    key_counts = (
        fingerprints.groupBy(F.col("identity").cast("string").alias("key"))
        .count()
        .join(retained_keys, "key", "left")
    )
    duplicate_filter = KeyBloomFilter(
        key_counts.filter("count > 1 OR group IS NULL"), ["key"]
    )
    keyed_docs = docs.select(
        _document_sort_key().cast("string").alias("key"), *pack_document_columns(docs)
    )
    # A plain string key lets the join reuse the existing partitioning, so no text is shuffled twice.
    deduplicated = first_per_group(
        duplicate_filter.narrow(keyed_docs), ["key"], ["tie"]
    ).join(retained_keys, "key")
    return deduplicated.select("doc.*").union(
        duplicate_filter.rest(keyed_docs).select("doc.*")
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = 4, max_bucket_size: int = 1024
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints that give the same components as all matching pairs.

    Each bucket emits fewer edges than it has members, regardless of how many pairs are within ``max_distance``.
    """
    if not 0 <= max_distance <= 16 or max_bucket_size < 2**max_distance:
        raise ValueError(
            "The distance must be 0 to 16 bits, and a bucket must hold 2 ** distance fingerprints."
        )
    masks = _block_pair_masks(max_distance + 2)
    entries = fingerprints.select(
        "fingerprint", F.explode(F.lit(masks).cast("array<bigint>")).alias("mask")
    )
    finalized_entries = []
    while True:
        entries = entries.selectExpr(
            "fingerprint", "struct(mask, fingerprint & mask AS bits) AS bucket"
        )
        bucket_stats = entries.groupBy("bucket.mask", "bucket.bits").agg(
            F.count("*").alias("members"),
            F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
        )
        oversized_buckets = materialize(
            bucket_stats.filter(F.col("members") > max_bucket_size).select(
                F.struct("mask", "bits").alias("bucket"),
                "members",
                _refine_masks(max_distance + 1).alias("finer"),
            )
        )
        if not (
            n_entries_to_split := oversized_buckets.agg(F.sum("members")).first()[0]
        ):
            break
        with_refined_masks = join_summary(
            entries,
            oversized_buckets,
            "bucket",
            "members",
            n_entries_to_split,
            F.xxhash64("fingerprint"),
        )
        finalized_entries.append(
            with_refined_masks.filter("finer IS NULL").select("fingerprint", "bucket")
        )
        entries = materialize(
            with_refined_masks.select(
                "fingerprint", F.explode("finer").alias("mask")
            ).distinct()
        )

    def generate_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _find_edges_in_buckets(batch["members"], max_distance)

    buckets = (
        reduce(DataFrame.union, finalized_entries, entries)
        .repartition("bucket")
        .groupBy("bucket")
    )
    candidate_buckets = buckets.agg(
        F.collect_list("fingerprint").alias("members")
    ).filter("size(members) > 1")
    return candidate_buckets.selectExpr("sort_array(members) AS members").mapInArrow(
        generate_edges, "a bigint, b bigint"
    )


def _document_sort_key() -> Column:
    """Return a key that identifies a document and sorts the preferred duplicate first."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprints = docs.select(
        _document_sort_key().alias("identity"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    return materialize(fingerprints.withColumn("row", F.monotonically_increasing_id()))


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return each distinct fingerprint with its row count (``copies``), minimum sort key (``first``) and ``group``."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.count("*").alias("copies"), F.min("identity").alias("first")
        )
    )
    edges = find_spanning_edges(
        distinct_fingerprints, max_distance, max_bucket_size
    ).selectExpr("a", "b", "a AS tile")
    components = connected_components(edges).selectExpr(
        "node AS fingerprint", "component"
    )
    with_components = distinct_fingerprints.join(components, "fingerprint", "left")
    return with_components.selectExpr(
        "fingerprint", "copies", "first", "coalesce(component, fingerprint) AS group"
    )


def _block_pair_masks(n_blocks: int) -> list[int]:
    """Split the 64 bits into ``n_blocks`` blocks and return a signed bitmask for each pair of blocks."""
    masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return (
        np.array([left | right for left, right in combinations(masks, 2)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _refine_masks(n_blocks: int) -> Column:
    """Split a bucket's ``varying`` bits into ``n_blocks`` blocks and return its ``mask`` extended by each block."""
    varying_bits = "filter(sequence(0, 63), bit -> getbit(varying, bit) = 1)"
    block_bits = f"filter({varying_bits}, (bit, place) -> place % {n_blocks} = block)"
    extended_mask = (
        f"aggregate({block_bits}, mask, (so_far, bit) -> so_far | shiftleft(1L, bit))"
    )
    return F.expr(f"transform(sequence(0, {n_blocks - 1}), block -> {extended_mask})")


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *[
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    n_shingles = max(len(words) - shingle_words, 0) + bool(words)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLES_PER_BATCH):
        batch = np.fromiter(hashes, "<u8", min(_SHINGLES_PER_BATCH, n_shingles - start))
        bit_counts += (
            np.unpackbits(batch.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _find_edges_in_buckets(buckets: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Verify each bucket's candidate pairs, then use union-find to link each member to the first in its component."""
    fingerprints = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bits = fingerprints.view(np.uint64)
    bucket_ends = np.repeat(lengths_to_offsets(sizes)[1:], sizes)
    parent = np.arange(len(fingerprints))
    active = np.arange(len(fingerprints))
    for offset in range(1, sizes.max(initial=0)):
        active = active[active + offset < bucket_ends[active]]
        matches = active[
            np.bitwise_count(bits[active] ^ bits[active + offset]) <= max_distance
        ]
        while len(matches := matches[parent[matches] != parent[matches + offset]]):
            left_roots = parent[matches]
            right_roots = parent[matches + offset]
            np.minimum.at(
                parent,
                np.maximum(left_roots, right_roots),
                np.minimum(left_roots, right_roots),
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
    non_roots = np.flatnonzero(parent != np.arange(len(fingerprints)))
    return pa.record_batch(
        {"a": fingerprints[parent[non_roots]], "b": fingerprints[non_roots]}
    )
