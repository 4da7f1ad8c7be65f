"""One shard of a BM25 inverted index over token ids, scored with corpus-wide statistics."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from idlemast.llm.batches import lengths_to_offsets, concat_ranges

_BM25_K1 = 1.2
_BM25_B = 0.75
# Terms that occur in at least 1 in N documents are stored as dense rows, up to _MAX_DENSE_CELLS cells in total.
_DENSE_MAX_INVERSE_DOC_FREQ = 32
_MAX_DENSE_CELLS = 2**24
_CACHE_BLOCK_CELLS = 2**17
_TOKENS_PER_BATCH = 2**18


@dataclass(frozen=True)
class CorpusStatistics:
    """Per-term document frequencies and the total document and token counts of the corpus."""

    term_docs: np.ndarray
    docs: int
    tokens: int

    def rarity(self) -> np.ndarray:
        """Return each term's inverse document frequency (IDF), using the non-negative variant."""
        return np.log1p(
            (self.docs - self.term_docs + 0.5) / (self.term_docs + 0.5)
        ).astype(np.float32)


def term_counts(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of document index, term and term frequency, sorted by document and term."""
    split_points = (
        np.flatnonzero(np.diff(offsets[:-1] // _TOKENS_PER_BATCH)) + 1
    ).tolist()
    batches = [
        _count_terms_in_range(ids, offsets, start, end)
        for start, end in pairwise([0, *split_points, len(offsets) - 1])
    ]
    return tuple(map(np.concatenate, zip(*batches)))


def _count_terms_in_range(
    ids: np.ndarray, offsets: np.ndarray, start: int, end: int
) -> tuple[np.ndarray, ...]:
    """Count terms in one batch of documents, since sorting needs many times the memory of the token ids."""
    shift = 8 * ids.itemsize
    doc_indices = np.arange(
        start, end, dtype=np.uint32 if end << shift < 2**32 else np.uint64
    )
    packed_keys = np.repeat(doc_indices << shift, np.diff(offsets[start : end + 1]))
    packed_keys |= ids[offsets[start] : offsets[end]]
    unique_keys, counts = np.unique(packed_keys, return_counts=True)
    return (
        (unique_keys >> shift).astype(np.int32),
        unique_keys.astype(ids.dtype),
        counts.astype(np.float32),
    )


class BM25Shard:
    """An inverted index over the documents whose token ids are delimited by ``offsets``.

    Each query is a whole document, so it touches most postings of the frequent terms. Those terms are stored as dense
    rows with one cell per document, which are much faster to sum than posting lists. Most long documents are split and
    used as seeds, so their dense scores are precomputed in one matrix product. Neither optimization changes a score.
    """

    def __init__(
        self, ids: np.ndarray, offsets: np.ndarray, corpus_stats: CorpusStatistics
    ) -> None:
        self.size = len(offsets) - 1
        doc_indices, self._terms, term_freqs = term_counts(ids, offsets)
        relative_length = np.diff(offsets) * (corpus_stats.docs / corpus_stats.tokens)
        length_norm = (_BM25_K1 * (1 - _BM25_B + _BM25_B * relative_length)).astype(
            np.float32
        )
        weights = (
            corpus_stats.rarity().take(self._terms)
            * term_freqs
            * (_BM25_K1 + 1)
            / (term_freqs + length_norm.take(doc_indices))
        )
        self._doc_bounds = np.searchsorted(
            doc_indices, np.arange(self.size + 1, dtype=doc_indices.dtype)
        )

        self._posting_counts = np.bincount(self._terms)
        dense_terms = np.argsort(-self._posting_counts, kind="stable")[
            : _MAX_DENSE_CELLS // self.size
        ]
        dense_terms = dense_terms[
            self._posting_counts[dense_terms] * _DENSE_MAX_INVERSE_DOC_FREQ >= self.size
        ]
        self._row_of = np.full(len(self._posting_counts), len(dense_terms), np.int32)
        self._row_of[dense_terms], self._posting_counts[dense_terms] = (
            np.arange(len(dense_terms)),
            0,
        )
        # The postings of all sparse terms are written to an extra sentinel row, which is never read.
        rows = self._row_of.take(self._terms)
        dense_matrix = np.zeros((len(dense_terms) + 1, self.size), np.float32)
        dense_matrix[rows, doc_indices] = weights
        self._rows, self.candidates = dense_matrix[:-1], np.arange(self.size)
        longest_docs = np.argsort(-np.diff(offsets), kind="stable")[
            : min(self.size, _MAX_DENSE_CELLS // self.size) // 2
        ]
        queries = (self._rows.take(longest_docs, axis=1) > 0).astype(np.float32)
        self._ready_sums = dict(zip(longest_docs.tolist(), queries.T @ self._rows))

        sparse_postings = np.flatnonzero(rows == len(dense_terms))
        term_order = sparse_postings[
            self._terms[sparse_postings].argsort(kind="stable")
        ]
        self._posting_docs = doc_indices.take(term_order)
        self._posting_weights = weights.take(term_order)
        self._posting_starts = lengths_to_offsets(self._posting_counts)

    def scores(self, query_doc: int) -> np.ndarray:
        """Return each document's BM25 score for the terms of ``query_doc``. Only ``candidates`` are fully scored."""
        terms = self._terms[
            self._doc_bounds[query_doc] : self._doc_bounds[query_doc + 1]
        ]
        postings = concat_ranges(
            self._posting_starts.take(terms), self._posting_counts.take(terms)
        )
        scores = np.bincount(
            self._posting_docs.take(postings),
            self._posting_weights.take(postings),
            self.size,
        )
        scores = scores.astype(np.float32)
        if query_doc in self._ready_sums:
            return scores + self._ready_sums[query_doc]
        rows = self._row_of.take(terms)
        dense_scores = np.zeros(len(self.candidates), np.float32)
        rows = rows[rows < len(self._rows)]
        block_size = _CACHE_BLOCK_CELLS // (len(dense_scores) + 1) + 1
        for start in range(0, len(rows), block_size):
            dense_scores += self._rows.take(
                rows[start : start + block_size], axis=0
            ).sum(0)
        scores[self.candidates] += dense_scores
        return scores

    def retire(self, used_mask: np.ndarray) -> None:
        """Remove the documents flagged in ``used_mask`` from the candidates to speed up later queries."""
        remaining = np.flatnonzero(~used_mask[self.candidates])
        self._rows, self.candidates = (
            self._rows.take(remaining, axis=1),
            self.candidates[remaining],
        )
