"""Pack documents into training sequences so that each sequence contains lexically related text.

The corpus is tokenized once and partitioned into shards of bounded size. Documents are assigned to shards by the
MinHash of their token bigrams, so documents with similar wording tend to land in the same shard. Each shard is a BM25
inverted index. A sequence starts with a seed document and is filled with the seed's highest-scoring unused neighbors.
The last one is split at the sequence boundary, and its remainder seeds the next sequence. Only the last sequence of
each shard needs padding.
"""

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idlemast.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flat_bytes,
    release_unused_memory,
    share,
    slice_by_bytes,
)
from idlemast.llm.bm25 import CorpusStatistics, BM25Shard, term_counts
from idlemast.llm.tokens import Encoder
from idlemast.operators.keyed import lookup_join
from idlemast.operators.ordered import with_row_number
from idlemast.workspace import materialize

_NUM_TOPICS = 2**16
# Selecting each neighbor scans the whole shard, so limit how many very short documents one shard can hold.
_DOCS_PER_SHARD = 2**13
_DUPLICATE_GROUPS_PER_SHARD = 16
_SLICE_BYTES = 2**19
_BATCH_TOKENS = 2**19
_PIECE_SCHEMA = "row bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 2048,
    shard_tokens: int = 2**22,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split it into pieces that fill sequences of ``sequence_length``.

    Each piece has its ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, its
    ``sequence_id`` and ``offset`` in that sequence, and its token ``ids`` as little-endian 32-bit integers. Sequence
    ids are unique but not consecutive. The BM25 query contains all terms of the seed document, and ties go to the
    smaller id. The sequences do not depend on input order or partitioning.

    A null or empty text becomes the single token ``end_id``. Documents longer than a sequence span several sequences.
    Rows with null or duplicate ids are packed too: ``row`` distinguishes them, and rows with the same id share a
    sequence only when no other documents remain. Other columns are ignored, and empty input produces no pieces.
    ``tokenizer_file`` only needs to exist on the driver.
    """
    if min(sequence_length, shard_tokens) < 1:
        raise ValueError("The sequence length and the shard size must be positive.")
    encoder = Encoder(Path(tokenizer_file).read_text(encoding="utf-8"), end_id)
    dtype = encoder.dtype
    tokenized = materialize(_tokenize_documents(docs, encoder))
    statistics = _compute_corpus_statistics(tokenized, dtype, encoder.vocabulary_size)
    broadcast_statistics = share(docs.sparkSession, statistics)

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _pieces(batches, broadcast_statistics.value, dtype, sequence_length)
        release_unused_memory()

    schema = f"doc_id {dict(tokenized.dtypes)['doc_id']}, {_PIECE_SCHEMA}"
    shards = _assign_shards(tokenized, shard_tokens).repartitionById(
        _estimate_shard_count(statistics, shard_tokens), "shard"
    )
    return shards.groupBy("shard").applyInArrow(pack_shard, schema)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its unpadded ``ids`` and its pieces' ``doc_ids`` and ``lengths`` in order."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def fill(
    shard: BM25Shard,
    doc_lengths: np.ndarray,
    doc_keys: np.ndarray,
    sequence_length: int,
) -> Iterator[tuple[int, int, int]]:
    """Greedily pack a shard, yielding (document index, start, length) for each piece in sequence order."""
    used = np.zeros(shard.size, bool)
    doc = 0
    free_tokens = sequence_length
    scores = None
    for num_unused in reversed(range(shard.size)):
        used[doc] = True
        if 4 * num_unused < 3 * len(shard.candidates):
            shard.retire(used)
        start, doc_length = 0, int(doc_lengths[doc])
        while doc_length - start >= free_tokens:
            yield doc, start, free_tokens
            start = start + free_tokens
            free_tokens = sequence_length
            scores = None
        if start == doc_length:
            doc = int(used.argmin())
            continue
        yield doc, start, doc_length - start
        free_tokens -= doc_length - start
        if scores is None:
            scores = shard.scores(doc)
        scores[doc_keys == doc_keys[doc]] = -1
        doc = int(np.where(used, -2, scores).argmax())


def _pieces(
    batches: Iterable[pa.RecordBatch],
    statistics: CorpusStatistics,
    dtype: np.dtype,
    sequence_length: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one shard's pieces in small batches. The BM25 index is freed before the token ids are copied."""
    docs = pa.Table.from_batches(batches).sort_by(
        [(name, "ascending") for name in ("doc_id", "fingerprint", "row")]
    )
    data, offsets = flat_bytes(docs["ids"].combine_chunks())
    ids = data.view(dtype)
    offsets = offsets // dtype.itemsize
    docs = docs.drop_columns("ids")
    release_unused_memory()
    doc_keys = (
        docs["doc_id"]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy(zero_copy_only=False)
    )
    doc, start, length = np.array(
        list(
            fill(
                BM25Shard(ids, offsets, statistics),
                np.diff(offsets),
                doc_keys,
                sequence_length,
            )
        )
    ).T
    source_offsets = offsets[doc] + start
    packed_offsets = lengths_to_offsets(length)[:-1]
    pieces = pa.record_batch(
        {
            "doc_id": docs["doc_id"].combine_chunks().take(doc),
            "row": docs["row"].combine_chunks().take(doc),
            "start": start,
            "length": length,
            "doc_tokens": np.diff(offsets)[doc],
            "sequence_id": (docs["shard"][0].as_py() << 32)
            + packed_offsets // sequence_length,
            "offset": packed_offsets % sequence_length,
        }
    )
    batch_size = max(_BATCH_TOKENS // sequence_length, 1)
    for batch_start in range(0, len(pieces), batch_size):
        rows = slice(batch_start, batch_start + batch_size)
        spans = [
            ids[offset : offset + count]
            for offset, count in zip(
                source_offsets[rows].tolist(), length[rows].tolist()
            )
        ]
        yield pieces[rows].append_column(
            "ids",
            to_binary_array(
                np.concatenate(spans, dtype="<u4"), lengths_to_offsets(length[rows])
            ),
        )


def _tokenize_documents(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Return each document's token ``ids``, token count, ``topic``, ``fingerprint`` and a unique ``row`` id."""
    # Each worker deserializes a broadcast once, so all of its tasks reuse the same encoder.
    broadcast_encoder = share(docs.sparkSession, encoder)

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task gets one core, but by default the tokenizer starts a thread per machine core, each with its own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in batches:
            row_offset = 0
            for ids, offsets in broadcast_encoder.value.encode(batch["text"]):
                doc_ids = batch["doc_id"].slice(row_offset, len(offsets) - 1)
                columns = [
                    doc_ids,
                    to_binary_array(ids, offsets),
                    np.diff(offsets),
                    _compute_minhash_topics(ids, offsets),
                ]
                yield pa.record_batch(columns, ["doc_id", "ids", "tokens", "topic"])
                row_offset += len(doc_ids)
            release_unused_memory()

    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    schema = (
        f"doc_id {dict(texts.dtypes)['doc_id']}, ids binary, tokens bigint, topic int"
    )
    id_columns = {
        "fingerprint": F.xxhash64("doc_id", "ids"),
        "row": F.monotonically_increasing_id(),
    }
    return texts.mapInArrow(tokenize, schema).withColumns(id_columns)


def _compute_minhash_topics(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the MinHash of each document's token bigrams, modulo ``_NUM_TOPICS``."""
    bigram_hashes = np.roll(ids, 1) * np.uint32(0x9E3779B1)
    bigram_hashes[offsets[:-1]] = 0
    bigram_hashes += ids
    bigram_hashes ^= np.uint32(0x5BD1E995)
    bigram_hashes *= np.uint32(0x85EBCA6B)
    return (np.minimum.reduceat(bigram_hashes, offsets[:-1]) % _NUM_TOPICS).astype(
        np.int32
    )


def _compute_corpus_statistics(
    tokenized: DataFrame, dtype: np.dtype, vocabulary_size: int
) -> CorpusStatistics:
    """Compute document frequencies and corpus size. Per-task and collected counts have at most one row per token id."""

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            for data, offsets in map(
                flat_bytes, slice_by_bytes(batch["ids"], _SLICE_BYTES)
            ):
                _, terms, _ = term_counts(data.view(dtype), offsets // dtype.itemsize)
                doc_counts += np.bincount(terms, minlength=vocabulary_size)
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_counts), "docs": doc_counts[doc_counts > 0]}
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_terms, "term bigint, docs bigint"
    )
    terms, doc_counts = partial_counts.groupBy("term").sum("docs").toArrow().columns
    doc_frequencies = np.zeros(vocabulary_size, np.int64)
    doc_frequencies[terms.to_numpy()] = doc_counts.to_numpy()
    return CorpusStatistics(
        doc_frequencies,
        *tokenized.agg(F.count("*"), F.zeroifnull(F.sum("tokens"))).first(),
    )


def _assign_shards(tokenized: DataFrame, shard_tokens: int) -> DataFrame:
    """Range-partition topics into equal shards by cumulative token count, hashing each document into its topic's range.

    Small topics share a shard, and large topics span many. The window and the broadcast cover at most ``_NUM_TOPICS`` rows.
    """
    topic_window = Window.partitionBy(F.lit(0)).orderBy("topic")
    weight = F.greatest("tokens", F.lit(shard_tokens // _DOCS_PER_SHARD))
    topic_sizes = tokenized.groupBy("topic").agg(F.sum(weight).alias("extent"))
    topic_ranges = topic_sizes.withColumn(
        "origin", F.sum("extent").over(topic_window) - F.col("extent")
    )
    shard = F.expr(
        f"int((origin + pmod(xxhash64(fingerprint, repeat), extent)) div {shard_tokens:d}) AS shard"
    )
    salted = _with_duplicate_index(
        tokenized, weight, shard_tokens // _DUPLICATE_GROUPS_PER_SHARD
    )
    return salted.join(F.broadcast(topic_ranges), "topic").select(
        shard, "doc_id", "fingerprint", "row", "ids"
    )


def _with_duplicate_index(
    tokenized: DataFrame, weight: Column, max_weight: int
) -> DataFrame:
    """Add ``repeat``, a salt that numbers duplicate rows whose total weight exceeds ``max_weight`` and is otherwise null."""
    group_sizes = tokenized.groupBy("fingerprint").agg(
        F.count("*").alias("repeats"), F.sum(weight).alias("width")
    )
    skewed_groups = materialize(
        group_sizes.filter(f"repeats > 1 AND width > {max_weight:d}").drop("width")
    )
    null_index = F.lit(None).cast("bigint")
    if skewed_groups.isEmpty():
        return tokenized.withColumn("repeat", null_index)
    joined = lookup_join(tokenized, skewed_groups, ["fingerprint"], ["row"])
    numbered = with_row_number(
        joined.filter("repeats > 1"), ["fingerprint"], ["row"]
    ).select(*joined.columns, "place")
    return (
        joined.filter("repeats IS NULL")
        .withColumn("repeat", null_index)
        .union(numbered)
    )


def _estimate_shard_count(statistics: CorpusStatistics, shard_tokens: int) -> int:
    """Return an upper bound on the number of shards. The actual count is at least half of this bound."""
    return statistics.tokens // shard_tokens + statistics.docs // _DOCS_PER_SHARD + 2
