"""Find and collapse periodic runs (word-level tandem repeats), which are common in generated and scraped text.

Every run ends in a branching square: a repeat ``ww`` that the next word does not extend. The suffixes starting at its
two halves have exactly ``w`` as their longest common prefix, so they fall in different children of the LCP interval of
``w``, and at least one is outside the largest child. It is therefore enough to check, for each suffix in the smaller
children, whether the suffix starting ``len(w)`` positions later or earlier is in the same interval. Left-rotating each
such square yields its run. For a text of n words this takes O(n log n) work on flat arrays, regardless of the periods,
and requires no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlemast.llm.batches import lengths_to_offsets, concat_ranges, slice_by_bytes
from idlemast.llm.frames import expand_struct
from idlemast.llm.suffix_arrays import (
    ChildIntervals,
    find_child_intervals,
    build_lcp_array,
    compute_match_lengths,
    build_suffix_array,
)

# Bytes of text per suffix array, sized so the array fits in the CPU cache. A longer text gets its own, larger array.
_SLICE_BYTES = 2**18
_CANDIDATES_PER_BATCH = 2**20
_RUNS_RESULT_SCHEMA = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def find_periodic_runs(
    docs: DataFrame, min_length: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` (the text with each run reduced to one period) for each full ``text``.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Each run has a ``start``, a ``length`` and
    its smallest ``period``. Runs are maximal and span at least ``min_length`` words and ``min_repeats`` periods. They
    may overlap or nest, and are sorted by start, then period. ``collapsed`` drops every word that follows the first
    period within a run and joins the remaining words with single spaces.

    A null or blank text has no words, no runs and an empty ``collapsed``. Rows are processed independently, so
    duplicate rows and null ids are preserved, and empty input produces empty output. Very long texts are searched in
    full, using about 300 bytes of memory per word. Existing columns with the three output names are overwritten, and
    all others are preserved.
    """
    if min_repeats < 2:
        raise ValueError("A run repeats its period at least twice.")

    @F.arrow_udf(_RUNS_RESULT_SCHEMA)
    def find_runs_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _analyze_runs(chunk, min_length, min_repeats)
                for chunk in slice_by_bytes(texts, _SLICE_BYTES)
            ]
        )

    return expand_struct(docs, find_runs_udf(F.col("text")))


def collapse_periodic_runs(
    docs: DataFrame, min_length: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Replace each ``text`` that contains a run with its collapsed form. Other texts, including nulls, are unchanged."""
    docs_with_runs = find_periodic_runs(
        docs.select("text", F.struct("*").alias("doc")), min_length, min_repeats
    )
    cleaned_doc = F.col("doc").withField(
        "text", F.expr("if(size(runs) > 0, collapsed, text)")
    )
    return docs_with_runs.select(cleaned_doc.alias("doc")).select("doc.*")


def find_runs_in_symbols(
    symbols: np.ndarray, min_length: int, min_repeats: int
) -> np.ndarray:
    """Return run starts, lengths and periods as a (3, n) array. Each text in ``symbols`` must end in a unique sentinel."""
    suffixes, rank = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffixes, rank)
    # A run's last period occurs once per full period of the run, so intervals with fewer suffixes cannot end a run.
    children = find_child_intervals(
        lcp, np.maximum(min_length // np.maximum(lcp, 1), min_repeats)
    )
    squares = np.concatenate(
        [
            np.empty((2, 0), np.int64),
            *_find_branching_squares(suffixes, rank, children),
        ],
        axis=1,
    )
    runs = np.concatenate(
        [np.empty((3, 0), np.int64), *_merged(symbols, squares)], axis=1
    )
    runs = runs[:, runs[1] >= np.maximum(min_length, min_repeats * runs[2])]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _find_branching_squares(
    suffixes: np.ndarray, rank: np.ndarray, children: ChildIntervals
) -> Iterator[np.ndarray]:
    """Yield the periods and end positions of the squares that the next symbol does not extend, without duplicates."""
    sizes = children.high - children.low
    is_first_child = children.low == children.parent_low
    parent = np.cumsum(is_first_child) - 1
    largest = np.lexsort((-sizes, parent))[is_first_child][parent]
    smaller = np.flatnonzero(largest != np.arange(len(sizes)))
    for batch in np.split(
        smaller,
        np.flatnonzero(np.diff(np.cumsum(sizes[smaller]) // _CANDIDATES_PER_BATCH)) + 1,
    ):
        child = np.repeat(batch, sizes[batch])
        start = suffixes[concat_ranges(children.low[batch], sizes[batch])]
        depth = children.depth[child]
        rank_ahead = rank[start + depth]
        rank_behind = rank[start - depth]
        in_parent = (children.parent_low[child] <= rank_ahead) & (
            rank_ahead < children.parent_high[child]
        )
        is_first_half = in_parent & (
            (rank_ahead < children.low[child]) | (children.high[child] <= rank_ahead)
        )
        # Only look back into the largest child: the forward check already finds squares that start in a smaller one.
        is_second_half = (children.low[largest[child]] <= rank_behind) & (
            rank_behind < children.high[largest[child]]
        )
        yield np.stack([depth, start + 2 * depth])[:, is_first_half]
        yield np.stack([depth, start + depth])[:, is_second_half]


def _merged(symbols: np.ndarray, squares: np.ndarray) -> Iterator[np.ndarray]:
    """Extend the shortest square at each end position leftward into its run, and drop the longer squares it contains.

    The dropped squares' periods are multiples of the run's period. At most O(log n) runs share an end position, which
    bounds the number of passes.
    """
    period, end = squares[:, np.lexsort(squares)]
    while len(end):
        _, shortest, group = np.unique(end, return_index=True, return_inverse=True)
        start = end[shortest] - 2 * period[shortest]
        start -= compute_match_lengths(
            symbols, start - 1, start + period[shortest] - 1, -1
        )
        yield np.stack([start, end[shortest] - start, period[shortest]])
        starts_before_run = end - 2 * period < start[group]
        period = period[starts_before_run]
        end = end[starts_before_run]


def _analyze_runs(texts: pa.Array, min_length: int, min_repeats: int) -> pa.Array:
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.not_equal(token_lists.flatten(), "")
    words = token_lists.flatten().filter(is_word)
    text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    word_counts = np.bincount(text_indices, minlength=len(texts))
    text_offsets = lengths_to_offsets(word_counts + 1)
    word_positions = np.arange(len(words)) + text_indices
    # Give each text a disjoint symbol range, and use the first symbol of that range as its end sentinel.
    symbols = np.repeat(np.arange(len(texts)) * (len(words) + 1), word_counts + 1)
    symbols[word_positions] += words.dictionary_encode().indices.to_numpy() + 1

    start, length, period = find_runs_in_symbols(symbols, min_length, min_repeats)
    run_offsets = np.searchsorted(start, text_offsets)
    fields = [
        start - np.repeat(text_offsets[:-1], np.diff(run_offsets)),
        length,
        period,
    ]
    runs = pa.ListArray.from_arrays(
        run_offsets, pa.StructArray.from_arrays(fields, ["start", "length", "period"])
    )

    repeat_starts, repeat_ends = (
        np.bincount(start + offset, minlength=len(symbols))
        for offset in (period, length)
    )
    keep_mask = np.cumsum(repeat_starts - repeat_ends)[word_positions] == 0
    remaining_words = pa.ListArray.from_arrays(
        lengths_to_offsets(keep_mask)[lengths_to_offsets(word_counts)],
        words.filter(keep_mask),
    )
    collapsed = pc.binary_join(remaining_words, pa.scalar(" ", words.type))
    return pa.StructArray.from_arrays(
        [word_counts, runs, collapsed], ["n_words", "runs", "collapsed"]
    )
