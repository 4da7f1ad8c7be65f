"""Pure-Python reference implementations of the corpus operators, written directly from their definitions."""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Sequence

Turn = tuple[str, str]


def find_repeated_runs(
    words: Sequence, min_length: int = 24, min_repeats: int = 3
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for every repeated run by checking each period at each position."""
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for pos in range(len(words) - period + 1):
            if pos + period == len(words) or words[pos] != words[pos + period]:
                if (length := pos + period - start) >= max(
                    min_length, min_repeats * period
                ):
                    period_by_span.setdefault((start, length), period)
                start = pos + 1
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(words: Sequence[str], runs: Iterable[tuple[int, int, int]]) -> str:
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )


def group_conversations(rows: Iterable[tuple]) -> dict[int, list[Turn]]:
    """Group (conv_id, turn, role, text) rows into an ordered list of turns per conversation."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


def build_reference_trie(conversations: dict[int, list[Turn]]) -> list[tuple]:
    """Build a prefix trie of the conversations and return one row per node.

    Each row holds the node's minimum conversation ID, its depth, its parent's minimum conversation ID, the member,
    child and leaf counts, the bytes saved in its subtree, and a digest of the conversation IDs that end there.
    """
    members = defaultdict(list)
    children = defaultdict(list)
    subtree_totals = {}
    rows = []
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in sorted(members, key=len, reverse=True):
        conv_ids, child_totals = members[node], [
            subtree_totals[child] for child in children[node]
        ]
        saved_bytes = (len(conv_ids) - 1) * len(node[-1][1].encode()) if node else 0
        subtree_totals[node] = sum(t[0] for t in child_totals) or 1, saved_bytes + sum(
            t[1] for t in child_totals
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        parent_id = members[node[:-1]][0] if node else None
        rows.append(
            (
                conv_ids[0],
                len(node),
                parent_id,
                len(conv_ids),
                len(child_totals),
                *subtree_totals[node],
                sha256(terminal_ids),
            )
        )
        children[node[:-1]].append(node)
    return rows


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
