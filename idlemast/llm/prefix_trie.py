"""Build a prefix trie of conversation turns to estimate the savings from prefix sharing.

The trie is built by van Emde Boas recursion. All conversations are split at half the height, and the prefix at each
split gets an ID. The upper halves form one trie and the lower halves form a forest rooted at those IDs. The two are
independent, so they share one table and a single recursive call builds both. The totals of the lower tries are then
propagated to the ancestors of their roots. The number of passes is logarithmic in the longest conversation's length.

Texts are replaced by digests at scan time. Nodes are computed by partial aggregation and a row holds at most
``BLOCK_TURNS`` turns, so neither a common prefix nor a very long conversation causes task skew.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlemast.operators.keyed import join_summary, lookup_join
from idlemast.operators.ordered import with_row_number
from idlemast.workspace import materialize

# Both must be powers of two. GRAFT_TURNS caps the turns of one conversation that a task updates during a merge.
BLOCK_TURNS = 64
GRAFT_TURNS = 2**16

_NODE_ID_BYTES = 16
_TOTAL_COLUMNS = ("n_children", "n_leaves", "saved_tokens")


@dataclass(frozen=True)
class Trie:
    """A trie stored as two tables. A ``node`` ID is a 128-bit digest of its turns; the root has depth 0 and no turn.

    Attributes:
        nodes: One row per ``node``, with its ``parent``, ``depth`` and the ``tokens`` of its last turn; the number of
            conversations with this prefix (``n_convs``), their minimum ``conv_id`` and the parent's minimum
            (``parent_conv_id``); ``n_children``; and the subtree totals ``n_leaves`` and ``saved_tokens``, the tokens
            saved by processing each node once instead of once per conversation.
        members: One row per ``conv_id`` and ``depth``, with the ``node`` and whether the conversation ``ends`` there.
    """

    nodes: DataFrame
    members: DataFrame


@dataclass(frozen=True)
class _Forest:
    """Tries of equal height. A node's totals within its trie are the sums of its rows across all ``shares`` tables.

    The top node of each trie has a single row, in the last table, so a merge only needs to read that table.
    """

    steps: DataFrame
    nodes: DataFrame
    shares: tuple[DataFrame, ...]


def build_conversation_trie(
    conversations: DataFrame, tokens: Column | None = None
) -> Trie:
    """Build a trie from ``conv_id``, ``turn``, ``role`` and ``text`` columns. See ``number_turns`` for edge cases."""
    return build_trie(number_turns(conversations, tokens))


def number_turns(conversations: DataFrame, tokens: Column | None = None) -> DataFrame:
    """Return each turn as ``conv_id``, ``depth``, ``symbol`` (a digest of its role and text) and ``tokens``.

    Every conversation starts with a sentinel row at depth 0. Its turns are ordered by ``turn``, nulls first, with ties
    broken by role, then text. A duplicate row counts as another turn. A null role or text is treated as empty, and
    texts of any length are compared in full. Rows with a null ``conv_id`` are dropped, as are all other columns.
    ``tokens`` must depend only on the role and text, and defaults to the text's size in UTF-8 bytes.
    """
    turns = conversations.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
        "struct(conv_id, turn) AS slot",
    )
    token_count = F.octet_length("text") if tokens is None else tokens
    symbol = _truncated_sha256(F.concat_ws(":", F.octet_length("role"), "role", "text"))
    turns = turns.withColumns(
        {"symbol": symbol, "tokens": F.zeroifnull(token_count).cast("bigint")}
    )
    # Shuffle a text only when it is needed as a tiebreaker.
    ties = materialize(turns.groupBy("conv_id", "turn").count().filter("count > 1"))
    with_ties = lookup_join(
        turns,
        ties.selectExpr("struct(conv_id, turn) AS slot", "count"),
        ["slot"],
        ["symbol"],
    )
    projected = with_ties.selectExpr(
        "conv_id",
        "turn",
        "if(count > 1, struct(role, text), NULL) AS tie",
        "symbol",
        "tokens",
    )
    with_row_ids = materialize(
        projected.withColumn("row", F.monotonically_increasing_id())
    )
    turn_expr = "struct(bigint(place) AS depth, symbol, tokens)"
    with_root_expr = f"if(place = 1, array(struct(0L AS depth, X'' AS symbol, 0L AS tokens), {turn_expr}), array({turn_expr}))"
    return with_row_number(
        with_row_ids, ["conv_id"], ["turn", "tie", "row"]
    ).selectExpr("conv_id", f"inline({with_root_expr})")


def build_trie(turns: DataFrame) -> Trie:
    """Build a trie from the output of ``number_turns``. Each conversation's depths must be contiguous from 0.

    A conversation with only its depth-0 row ends at the root. Empty input gives an empty trie with no root.
    """
    sorted_turns = F.expr(
        "sort_array(collect_list(struct(depth, symbol, tokens))) AS turns"
    )
    blocks = materialize(
        turns.groupBy("conv_id", F.expr(f"depth - depth % {BLOCK_TURNS} AS top")).agg(
            sorted_turns
        )
    )
    max_length, total_turns = blocks.selectExpr(
        "max(top + size(turns))", "sum(size(turns))"
    ).first()
    height = 2 ** (max_length or 1).bit_length()
    # A single-block conversation is in the upper half of every larger split, so it enters the recursion at block level.
    blocks_by_conv = blocks.filter(f"top + size(turns) >= {BLOCK_TURNS}").groupBy(
        "conv_id"
    )
    long_convs = blocks_by_conv.agg(F.expr("max(top + size(turns)) AS length"))
    pieces = long_convs.selectExpr(
        "*", "0L AS top", "X'' AS root", "CAST(NULL AS binary) AS name"
    )
    if height <= BLOCK_TURNS:
        pieces = _blocks_to_pieces(pieces.limit(0), blocks)
    forest = _build_forest(
        pieces, height, blocks, _compute_band_digests(blocks, height)
    )

    totals = (
        reduce(DataFrame.unionByName, forest.shares).groupBy("node").agg(*_sum_totals())
    )
    nodes = materialize(forest.nodes.drop(*_TOTAL_COLUMNS).join(totals, "node"))
    parents = nodes.filter("n_children > 0").selectExpr(
        "node AS parent", "conv_id AS parent_conv_id", "n_children AS n"
    )
    with_parents = join_summary(
        nodes, parents, "parent", "n", total_turns or 0, F.xxhash64("node")
    )
    return Trie(
        with_parents.select(
            "node",
            "parent",
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            *_TOTAL_COLUMNS,
            "tokens",
        ),
        forest.steps.selectExpr(
            "conv_id", "depth", "node", "depth + 1 = length AS ends"
        ),
    )


def with_end_digests(trie: Trie) -> DataFrame:
    """Return the nodes with ``ends_sha256``: the SHA-256 of the sorted, comma-separated IDs that end at each node.

    Use it to check whether two tries group their conversations identically. The IDs are range-partitioned, sorted and
    concatenated, which spreads a skewed node across many tasks. The hash can't be computed in parallel, so one task
    then streams that node's concatenated lists in order, in constant memory.
    """
    end_members = trie.members.filter("ends").select("node", "conv_id")
    range_partitioned = end_members.repartitionByRange(
        "node", "conv_id"
    ).sortWithinPartitions("node", "conv_id")
    id_lists = range_partitioned.mapInArrow(
        _concat_ids_by_node, f"{end_members.schema.toNullable().toDDL()}, ids string"
    )
    sorted_lists = id_lists.repartition("node").sortWithinPartitions("node", "conv_id")
    digests = sorted_lists.mapInArrow(_hash_id_lists, "node binary, ends_sha256 string")
    return trie.nodes.join(digests, "node", "left").fillna(
        hashlib.sha256().hexdigest(), "ends_sha256"
    )


def _build_forest(
    pieces: DataFrame, height: int, blocks: DataFrame, digests: dict[int, DataFrame]
) -> _Forest:
    """Build one trie per ``root`` from conversation pieces that span at most ``height`` levels.

    A piece starts at depth ``top``, below the prefix with ID ``root``. For a full-height piece, ``name`` is the ID of
    the prefix that ends with it. A piece includes its ``turns`` unless it is longer than a block.
    """
    if height == 1:
        return _build_single_node_forest(pieces)
    half_height = height // 2
    halves = _split_pieces(pieces, half_height, digests.get(half_height))
    if half_height == BLOCK_TURNS:
        halves = _blocks_to_pieces(materialize(halves), blocks)
    return _merge_trie_halves(
        _build_forest(halves, half_height, blocks, digests), half_height
    )


def _split_pieces(
    pieces: DataFrame, half_height: int, digests: DataFrame | None
) -> DataFrame:
    """Split each piece into upper and lower halves. The prefix ID at the split becomes the lower half's root."""
    upper_fields = "top, root, cut AS name"
    lower_fields = f"top + {half_height} AS top, cut AS root, name"
    if digests is None:
        symbols = F.expr(
            f"aggregate(slice(turns, 1, {half_height}), root, (so_far, turn) -> concat(so_far, turn.symbol))"
        )
        with_split_id = pieces.withColumn(
            "cut", F.when(F.size("turns") >= half_height, _truncated_sha256(symbols))
        )
        upper_fields += f", slice(turns, 1, {half_height}) AS turns"
        lower_fields += f", slice(turns, {half_height + 1}, {half_height}) AS turns"
    else:
        with_split_id = pieces.join(digests, ["conv_id", "top"], "left").withColumn(
            "cut", _truncated_sha256(F.concat("root", "digest"))
        )
    halves_expr = f"if(length > top + {half_height}, array(struct({upper_fields}), struct({lower_fields})), array(struct({upper_fields})))"
    return with_split_id.selectExpr("conv_id", "length", f"inline({halves_expr})")


def _build_single_node_forest(pieces: DataFrame) -> _Forest:
    """Build single-node tries. A leaf counts itself, and a node saves its tokens for all but one conversation."""
    node_exprs = [
        "top AS depth",
        "name AS node",
        "nullif(root, X'') AS parent",
        "turns[0].tokens AS tokens",
    ]
    # Partition by the number of hex digits in the last depth, so merges of tall tries can prune short conversations.
    digits_expr = "length(hex(length - 1)) AS digits"
    steps = materialize(
        pieces.selectExpr("conv_id", "length", *node_exprs, digits_expr),
        partition_by=["digits"],
    )
    nodes = materialize(
        steps.groupBy("node", "parent", "depth", "tokens").agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.expr("0L AS n_children"),
            F.expr("bigint(max(length) = depth + 1) AS n_leaves"),
            F.expr("(count(*) - 1) * tokens AS saved_tokens"),
        )
    )
    return _Forest(
        steps, nodes, (nodes.select("node", "depth", "conv_id", *_TOTAL_COLUMNS),)
    )


def _merge_trie_halves(forest: _Forest, half_height: int) -> _Forest:
    """Merge tries of height ``half_height``, adding each lower trie's totals to its ancestors in the upper trie.

    Those ancestors are on the path of every conversation in the lower trie, so its minimum ``conv_id`` is the join key.
    """
    height = 2 * half_height
    chunk_size = min(half_height, GRAFT_TURNS)
    *earlier_totals, latest_totals = forest.shares
    chunks_expr = f"explode(sequence((depth - {half_height}) div {chunk_size}, depth div {chunk_size} - 1)) AS stretch"
    lower_totals = latest_totals.filter(f"depth % {height} = {half_height}").selectExpr(
        "conv_id", chunks_expr, *_TOTAL_COLUMNS[1:]
    )
    candidate_steps = forest.steps.filter(F.col("digits") >= len(f"{half_height:x}"))
    upper_steps = candidate_steps.filter(
        f"depth % {height} < {half_height} AND length > depth - depth % {height} + {half_height}"
    )
    is_parent = f"bigint(depth % {height} = {half_height - 1}) AS n_children"
    paths = upper_steps.selectExpr(
        "conv_id", f"depth div {chunk_size} AS stretch", "node", "depth", is_parent
    )
    increments = paths.join(lower_totals, ["conv_id", "stretch"]).drop("stretch")
    is_top_node = F.expr(f"depth % {height} = 0")
    totals_by_node = increments.unionByName(latest_totals.filter(is_top_node)).groupBy(
        "node", "depth"
    )
    merged_totals = materialize(
        totals_by_node.agg(F.min("conv_id").alias("conv_id"), *_sum_totals())
    )
    return replace(
        forest,
        shares=(*earlier_totals, latest_totals.filter(~is_top_node), merged_totals),
    )


def _compute_band_digests(blocks: DataFrame, height: int) -> dict[int, DataFrame]:
    """Compute the ``digest`` of every full band of turns, keyed by band size, from one block to half the height."""
    symbols = F.expr(
        "aggregate(turns, X'', (so_far, turn) -> concat(so_far, turn.symbol))"
    )
    bands = blocks.filter(F.size("turns") == BLOCK_TURNS).select(
        "conv_id", "top", _truncated_sha256(symbols).alias("digest")
    )
    digests, band_size = {}, BLOCK_TURNS
    while band_size < height:
        digests[band_size] = materialize(bands)
        pairs = digests[band_size].groupBy(
            "conv_id", F.expr(f"top - top % {2 * band_size} AS top")
        )
        pair_digest = _truncated_sha256(
            F.concat(F.min_by("digest", "top"), F.max_by("digest", "top"))
        ).alias("digest")
        bands = (
            pairs.agg(pair_digest, F.count("*").alias("halves"))
            .filter("halves = 2")
            .drop("halves")
        )
        band_size = 2 * band_size
    return digests


def _blocks_to_pieces(split_pieces: DataFrame, blocks: DataFrame) -> DataFrame:
    """Convert all blocks to pieces. A block with no match in ``split_pieces`` is a complete conversation."""
    defaults = {
        "root": F.expr("coalesce(root, X'')"),
        "length": F.expr("coalesce(length, size(turns))"),
    }
    return blocks.join(split_pieces, ["conv_id", "top"], "left").withColumns(defaults)


def _sum_totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in _TOTAL_COLUMNS]


def _truncated_sha256(content: Column) -> Column:
    return F.unhex(F.substring(F.sha2(content, 256), 1, 2 * _NODE_ID_BYTES))


def _concat_ids_by_node(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each sorted batch to one row per node, with its first ``conv_id`` and its comma-separated ``ids``."""
    for batch in batches:
        offsets = np.append(0, pc.run_end_encode(batch["node"]).run_ends)
        id_lists = pa.ListArray.from_arrays(offsets, batch["conv_id"].cast(pa.string()))
        yield batch.take(offsets[:-1]).append_column(
            "ids", pc.binary_join(id_lists, ",")
        )


def _hash_id_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_node_ids(node: bytes, id_lists: Iterator[tuple]) -> dict:
        hasher = hashlib.sha256(next(id_lists)[1].encode())
        for _, ids in id_lists:
            hasher.update(f",{ids}".encode())
        return {"node": node, "ends_sha256": hasher.hexdigest()}

    rows = chain.from_iterable(
        zip(batch["node"].tolist(), batch["ids"].tolist()) for batch in batches
    )
    for chunk in batched(
        (hash_node_ids(*group) for group in groupby(rows, itemgetter(0))), 10_000
    ):
        yield pa.RecordBatch.from_pylist(list(chunk))
