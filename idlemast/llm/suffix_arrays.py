"""Enhanced suffix array for a batch of texts: the suffix array, its inverse, the LCP array and LCP intervals.

The texts are concatenated into one array of integer symbols. Each ends with a unique sentinel, so no match crosses a
text boundary. Every step is vectorized, and memory usage is linear in the number of symbols.
"""

from typing import NamedTuple

import numpy as np

_COMPARISONS_PER_BATCH = 2**20


class ChildIntervals(NamedTuple):
    """The child intervals ``[low, high)`` of LCP intervals, each with its parent's depth and bounds.

    Children of the same parent are contiguous and sorted.
    """

    low: np.ndarray
    high: np.ndarray
    depth: np.ndarray
    parent_low: np.ndarray
    parent_high: np.ndarray


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling. Each pass sorts only suffixes that are still tied."""
    size = len(symbols)
    suffixes = np.arange(size)
    rank = np.empty(size, np.int64)
    indices = np.arange(size)
    keys = symbols
    prefix_len = 1
    while len(indices):
        order = keys.argsort()
        tied = suffixes[indices] = suffixes[indices[order]]
        is_group_start = _value_change_mask(keys[order])
        rank[tied] = np.maximum.accumulate(indices * is_group_start)
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        indices = indices[still_tied]
        tied = tied[still_tied]
        keys = rank[tied] * size + rank[tied + prefix_len]
        prefix_len = 2 * prefix_len
    return suffixes, rank


def build_lcp_array(
    symbols: np.ndarray, suffixes: np.ndarray, rank: np.ndarray
) -> np.ndarray:
    """Compute the longest common prefix (LCP) length between each suffix array entry and its predecessor.

    If two adjacent suffixes are preceded by the same symbol, their LCP is one less than that of the suffixes starting
    at that symbol. Only the remaining (irreducible) pairs are compared, and their LCP values sum to O(n log n).
    """
    prev_starts = suffixes[rank - 1]
    starts = np.arange(len(symbols))
    irreducible = np.flatnonzero(
        (symbols[prev_starts] == symbols)
        & (symbols[prev_starts - 1] != np.roll(symbols, 1))
    )
    ends = starts.copy()
    ends[irreducible] += compute_match_lengths(
        symbols, irreducible, prev_starts[irreducible], 1
    )
    return (np.maximum.accumulate(ends) - starts)[suffixes]


def compute_match_lengths(
    symbols: np.ndarray, first: np.ndarray, second: np.ndarray, step: int
) -> np.ndarray:
    """Compute the match length at each pair of distinct positions: forward if ``step`` is 1, backward if it is -1."""
    lengths, active, width = np.zeros(len(first), np.int64), np.arange(len(first)), 2
    while len(active):
        offsets = (lengths[active, None] + np.arange(width)) * step
        left, right = (
            symbols.take(start[active, None] + offsets, mode="wrap")
            for start in (first, second)
        )
        mismatches = left != right
        has_mismatch = mismatches.any(1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(1), width)
        active = active[~has_mismatch]
        width = max(min(4 * width, _COMPARISONS_PER_BATCH // max(len(active), 1)), 1)
    return lengths


def find_child_intervals(lcp: np.ndarray, min_sizes: np.ndarray) -> ChildIntervals:
    """Find the children of all LCP intervals with positive depth and at least ``min_sizes`` suffixes.

    Each LCP entry is a split point between two children of the interval that extends to the nearest smaller entry on
    either side. ``min_sizes`` holds one value per entry, which must depend only on that entry's depth.
    """
    splits = np.flatnonzero(lcp)
    high = _find_next_smaller(lcp, splits)
    low = len(lcp) - 1 - _find_next_smaller(lcp[::-1], len(lcp) - 1 - splits)
    selected = np.flatnonzero(high - low >= min_sizes[splits])
    selected = selected[np.lexsort((high[selected], low[selected]))]
    splits = splits[selected]
    low = low[selected]
    high = high[selected]
    # An interval's first split point yields two children, one on each side. Each later one yields only one.
    split_idx = np.repeat(
        np.arange(len(splits)), 1 + (_value_change_mask(low) | _value_change_mask(high))
    )
    is_first = np.append(split_idx[1:], -1) == split_idx
    starts = np.where(is_first, low[split_idx], splits[split_idx])
    ends = np.where(np.roll(is_first, -1), high[split_idx], np.roll(starts, -1))
    return ChildIntervals(
        starts, ends, lcp[splits[split_idx]], low[split_idx], high[split_idx]
    )


def _value_change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first element is always True."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def _find_next_smaller(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the index of the next smaller value after each of ``indices``, or ``len(values)`` if there is none.

    The values at ``indices`` must be positive. Each query climbs a range-minimum segment tree until it reaches a node
    containing a smaller value, then descends into that node.
    """
    num_leaves = 1 << len(values).bit_length()
    min_tree = np.zeros(2 * num_leaves, values.dtype)
    min_tree[num_leaves : num_leaves + len(values)] = values
    for level_start in (
        num_leaves >> shift for shift in range(1, num_leaves.bit_length())
    ):
        children = min_tree[2 * level_start : 4 * level_start]
        min_tree[level_start : 2 * level_start] = np.minimum(
            children[::2], children[1::2]
        )
    query_values = values[indices]
    nodes = indices + num_leaves + 1
    active = np.flatnonzero(min_tree[nodes] >= query_values)
    while len(active):
        next_nodes = nodes[active] + 1
        nodes[active] = next_nodes = next_nodes >> (~next_nodes & 1)
        active = active[min_tree[next_nodes] >= query_values[active]]
    active = np.flatnonzero(nodes < num_leaves)
    while len(active):
        left = 2 * nodes[active]
        nodes[active] = left + (min_tree[left] >= query_values[active])
        active = active[left < num_leaves]
    return nodes - num_leaves
