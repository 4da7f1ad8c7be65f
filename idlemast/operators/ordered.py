"""Skew-tolerant running totals, previous-value lookups and as-of joins.

A plain window processes each group in a single task. Here rows are range-partitioned into consecutive blocks, so
a large group spans many blocks. A window runs within each block, and a summary with one row per group and block
carries the result across block boundaries. The blocks are materialized so that the boundaries stay fixed when a
task is retried.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from idlemast.operators.keyed import (
    SALT_COLUMN,
    find_hot_keys,
    drop_null_keys,
    with_salt,
)
from idlemast.workspace import materialize

SortOrder = Sequence[str | Column]


def with_running_sums(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, sums: Mapping[str, Column]
) -> DataFrame:
    """For each entry in ``sums``, add the inclusive running sum ``<name>`` and the group total ``<name>_total``.

    ``order_by`` must have no ties within a group. If ``keys`` is empty, all rows form one group.
    """
    blocks = _partition_into_blocks(df, keys, order_by)
    block_sums = blocks.groupBy("_block", *keys).agg(
        *[F.sum(value).alias(name) for name, value in sums.items()]
    )
    block_offsets = block_sums.select(
        _part(keys),
        *[
            F.zeroifnull(F.sum(name).over(_preceding_blocks_window(keys))).alias(
                f"_{name}_before"
            )
            for name in sums
        ],
        *[
            F.sum(name).over(Window.partitionBy(*keys)).alias(f"{name}_total")
            for name in sums
        ],
    )
    running_window = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        blocks.select("*", _part(keys))
        .join(block_offsets, "_part")
        .withColumns(
            {
                name: F.sum(value).over(running_window) + F.col(f"_{name}_before")
                for name, value in sums.items()
            }
        )
        .drop("_block", "_part", *[f"_{name}_before" for name in sums])
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add ``place``, the 1-based row number within the group, and ``place_total``, the group size."""
    return with_running_sums(df, keys, order_by, {"place": F.lit(1)})


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the last non-null ``value_col`` among the preceding rows of the same group."""
    blocks = _partition_into_blocks(df, keys, order_by, numbered=True)
    last_in_block = (
        drop_null_keys(blocks, value_col)
        .groupBy("_block", *keys)
        .agg(F.max_by(value_col, "_row").alias("_last"))
    )
    # Only a group that spans a block boundary carries a value into the next block: at most one row per block.
    carryover = (
        blocks.filter("_row = 0")
        .select("_block", *keys, F.lit(True).alias("_opens_block"))
        .unionByName(last_in_block, allowMissingColumns=True)
        .withColumn(
            "_carried",
            F.last("_last", ignorenulls=True).over(_preceding_blocks_window(keys)),
        )
        .filter("_opens_block")
        .select(_part(keys), "_carried")
    )
    preceding_window = (
        Window.partitionBy("_block", *keys)
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        blocks.select("*", _part(keys))
        .join(F.broadcast(carryover), "_part", "left")
        .withColumn(
            output_col,
            F.coalesce(
                F.last(value_col, ignorenulls=True).over(preceding_window), "_carried"
            ),
        )
        .drop("_block", "_row", "_part", "_carried")
    )


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_col: str,
    forward: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Add to each row the latest ``event_col`` value for its key at or before its ``time_col``.

    With ``forward``, use the earliest event at or after that time instead. Both inputs must have the key columns and
    ``time_col``. Ties on time resolve to the smallest event value. Null keys and times never match. No pairs are
    generated: rows and events are unioned in time order, and the last event is forward-filled.

    If ``time_col`` is a date and ``events`` is already hash-partitioned by ``keys``, pass its partition count as
    ``tasks``. ``df`` is then co-partitioned with the events, and only the events of hot keys are reshuffled.
    """
    candidates = (
        drop_null_keys(events, *keys, time_col, event_col)
        .groupBy(*keys, time_col)
        .agg(F.min(event_col).alias("_event"))
    )
    order_by = [
        F.desc_nulls_first(time_col) if forward else F.asc_nulls_first(time_col),
        F.isnull("_event"),
    ]
    if dict(events.dtypes)[time_col] == "date":
        is_hot = _is_hot_key(df, candidates, keys)
        # A key has at most one event per calendar day, few enough to replicate to every salt bucket of a hot key.
        salted_df, replicated_events = with_salt(
            df.filter(is_hot), candidates.filter(is_hot), keys, spread_by=df.columns
        )
        hot_matches = _forward_fill_event(
            salted_df, replicated_events, [*keys, SALT_COLUMN], order_by, event_col
        ).drop(SALT_COLUMN)
        non_hot_df = (
            df.filter(~is_hot).repartition(tasks, *keys)
            if tasks
            else df.filter(~is_hot)
        )
        matched = hot_matches.unionByName(
            _forward_fill_event(
                non_hot_df, candidates.filter(~is_hot), keys, order_by, event_col
            )
        )
    else:
        # The hash lets a block boundary fall between rows with the same key and time.
        merged = df.unionByName(candidates, allowMissingColumns=True)
        matched = with_previous_value(
            merged, keys, [*order_by, F.xxhash64(*df.columns)], "_event", event_col
        )
    return matched.filter("_event IS NULL").drop("_event")


def _is_hot_key(df: DataFrame, events: DataFrame, keys: Sequence[str]) -> Column:
    """Build a non-null predicate, usable on either input, for the keys that are hot in ``df``. Null keys can be hot."""
    # Cast to a common type, since equal keys of different types can hash differently.
    key_schema = df.select(*keys).union(events.select(*keys)).schema
    key_hash = F.xxhash64(
        *[F.col(field.name).cast(field.dataType) for field in key_schema]
    )
    return key_hash.isin(find_hot_keys(df, key_hash))


def _forward_fill_event(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    output_col: str,
) -> DataFrame:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    merged = df.unionByName(events, allowMissingColumns=True)
    return merged.withColumn(
        output_col, F.last("_event", ignorenulls=True).over(running_window)
    )


def _partition_into_blocks(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, numbered: bool = False
) -> DataFrame:
    blocks = df.repartitionByRange(*keys, *order_by)
    if numbered:
        row_in_block = F.monotonically_increasing_id() - F.shiftleft(
            F.spark_partition_id().cast("bigint"), 33
        )
        blocks = blocks.sortWithinPartitions(*keys, *order_by).withColumn(
            "_row", row_in_block
        )
    return materialize(blocks.withColumn("_block", F.spark_partition_id()))


def _part(keys: Sequence[str]) -> Column:
    """Build the join key for one group within one block. Using a struct makes the join null-safe."""
    return F.struct("_block", *keys).alias("_part")


def _preceding_blocks_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
