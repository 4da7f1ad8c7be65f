"""Top-N, deduplication, repartitioning and join operators for data with skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idlemast.workspace import materialize, get_parallelism

SALT_COLUMN = "_salt"
SLICE_ROWS = 50_000
TASK_ROWS = 200_000
MAX_SALT_BUCKETS = 10_000
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_BYTES = 32 * 2**20


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[str | Column],
    count: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based row number in the column ``place``.

    For counts up to 1000 Spark also applies the limit before the shuffle, so each task shuffles at most ``count``
    rows of a hot group.
    """
    ranked = df.withColumn(
        place, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(f"{place} <= {count:d}")


def first_per_group(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[str | Column] = ("src_order",),
) -> DataFrame:
    """Return the first row of each group, by default in file order."""
    return top_n_per_group(df, keys, order, 1, "_place").drop("_place")


def deduplicate_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keep the first row in file order for each key. Rows with a null key are dropped."""
    return first_per_group(drop_null_keys(df, *keys), keys)


def drop_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows with a null in any key column. The filter is pushed down to the scan."""
    return df.filter(_all_not_null_sql(keys))


def find_hot_keys(df: DataFrame, key: Column) -> list:
    """Return up to ``MAX_HOT_KEYS`` values of ``key`` that each occur in more than ``SLICE_ROWS`` rows.

    A fixed-size sketch finds them in one pass, without shuffling the keys. Any key that it misses accounts for less
    than 0.05% of the rows.
    """
    key_counts = df.select(key.alias("key")).selectExpr(
        f"inline(approx_top_k(key, {MAX_HOT_KEYS}, {MAX_HOT_KEYS}))"
    )
    return [
        hot_key for hot_key, _ in key_counts.filter(f"count > {SLICE_ROWS}").collect()
    ]


def estimate_partition_count(*dfs: DataFrame) -> int:
    """Return a partition count that limits each task to about ``TASK_ROWS`` rows. Triggers a count of each input."""
    return max(
        get_parallelism(dfs[0].sparkSession),
        sum(df.count() for df in dfs) // TASK_ROWS + 1,
    )


def repartition_by_key(
    df: DataFrame,
    key: str,
    shrink: Callable[[DataFrame], DataFrame],
    source: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Shuffle ``df`` by ``key`` once, for all downstream steps that group by it, alone or with other columns.

    Those steps then get no map-side aggregation, so the rows of hot keys are first reduced with ``shrink``, which
    must leave few rows per key and must not change the downstream results. Rows with a null key are dropped.

    A key that ``find_hot_keys`` misses is simply shuffled unreduced. If ``df`` is expensive to compute, pass the
    ``source`` it was selected from to detect hot keys there instead. ``tasks`` fixes the number of partitions, so
    that another table can be co-partitioned with the result.
    """
    df, source = drop_null_keys(df, key), drop_null_keys(
        df if source is None else source, key
    )
    if hot_keys := find_hot_keys(source, F.col(key)):
        is_hot = F.col(key).isin(hot_keys)
        df = df.filter(~is_hot).unionByName(shrink(df.filter(is_hot)))
    return df.repartition(tasks, key) if tasks else df.repartition(key)


def semi_join(df: DataFrame, wanted: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``wanted``, which must be distinct and have only the key columns.

    The size of ``wanted`` is estimated first. If it is small, it is broadcast and ``df`` isn't shuffled, which keeps
    a small update to a large table cheap. Otherwise the join is salted.
    """
    keys = wanted.columns
    size_bytes = (
        wanted.agg(
            F.sum(F.octet_length(F.concat_ws("", *keys)) + 16 * len(keys))
        ).first()[0]
        or 0
    )
    if size_bytes <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(wanted), keys, "left_semi")
    return salted_join(df, wanted, keys, "left_semi", spread_by)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, a stored table that has one row per key and is cheap to read twice.

    Its size is estimated first. If it is small, it is broadcast and ``df`` isn't shuffled. Otherwise the join is salted.
    """
    row_bytes = F.octet_length(F.struct("*").cast("string")) + 16 * len(
        lookup_df.columns
    )
    if (lookup_df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), list(keys), "left")
    return salted_join(df, lookup_df, keys, "left", spread_by)


def salted_join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = ("src_order",),
    slice_rows: int | None = None,
) -> DataFrame:
    """Join on ``keys``, salting the keys that are hot in ``df`` to distribute them across tasks.

    Adaptive query execution cannot split a skewed join whose other side is an aggregate on the same key, which is
    the usual case here. See ``with_salt`` for the arguments.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would repeat the unmatched copies of a hot key."
        )
    salted, replicated = with_salt(df, other, keys, spread_by, slice_rows)
    return salted.join(replicated, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def with_salt(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    slice_rows: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both tables, limiting each (key, salt) bucket to about ``slice_rows`` rows of ``df``.

    A counting pass finds the hot keys. Their rows are assigned to salt buckets by a hash of ``spread_by``, and the
    matching rows in ``other`` are replicated to every bucket. Other keys are not replicated.

    Only the list of hot keys is broadcast, and it has at most ``MAX_HOT_KEYS`` rows. A key that is cut from the list
    is not split, and accounts for less than ``1 / MAX_HOT_KEYS`` of the rows.
    """
    hot_keys = F.broadcast(
        drop_null_keys(df, *keys)
        .groupBy(*keys)
        .agg(F.expr(f"ceil(count(*) / {slice_rows or SLICE_ROWS}) AS _slices"))
        .filter("_slices > 1")
        .orderBy(F.desc("_slices"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    num_buckets = f"least(coalesce(_slices, 1), {MAX_SALT_BUCKETS})"
    row_hash = f"xxhash64({', '.join(spread_by)})"

    def add_salt(table: DataFrame, salt_sql: str) -> DataFrame:
        return (
            table.join(hot_keys, list(keys), "left")
            .selectExpr("*", f"{salt_sql} AS {SALT_COLUMN}")
            .drop("_slices")
        )

    # Rows with a null key never match, so they can go to any partition.
    salted = add_salt(
        df,
        f"if({_all_not_null_sql(keys)}, pmod({row_hash}, {num_buckets}), {row_hash})",
    )
    return salted, add_salt(other, f"explode(sequence(0L, {num_buckets} - 1))")


def two_sided_salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], slice_rows: int
) -> DataFrame:
    """Inner join with skew on either side, limiting each bucket to about ``slice_rows`` rows per side.

    Both sides of a hot key are split into salt buckets, and each combination of a left and a right bucket gets its
    own join key. A counting pass finds the hot keys, of which the ``MAX_HOT_KEYS`` with the most pairs are broadcast.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("is_left")).union(
        right.select(*keys, F.lit(False))
    )
    hot_keys = F.broadcast(
        tagged_keys.groupBy(*keys)
        .agg(
            F.expr(f"ceil(count_if(is_left) / {slice_rows}) AS _left_slices"),
            F.expr(f"ceil(count_if(NOT is_left) / {slice_rows}) AS _right_slices"),
        )
        .filter("_left_slices * _right_slices > 1")
        .orderBy(F.expr("-_left_slices * _right_slices"), *keys)
        .limit(MAX_HOT_KEYS)
    )

    def salt_and_replicate(df: DataFrame, side: str, other: str) -> DataFrame:
        salt = F.pmod(
            F.xxhash64(*df.columns), F.expr(f"coalesce({side}_slices, 1)")
        ).alias(side)
        other_salts = F.expr(
            f"explode(sequence(0L, coalesce({other}_slices, 1) - 1)) AS {other}"
        )
        return df.join(hot_keys, list(keys), "left").select(
            *df.columns, salt, other_salts
        )

    joined = salt_and_replicate(left, "_left", "_right").join(
        salt_and_replicate(right, "_right", "_left"), [*keys, "_left", "_right"]
    )
    return joined.drop("_left", "_right")


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    key: str,
    count_column: str,
    total_rows: int,
    salt_source: Column,
) -> DataFrame:
    """Left join ``df`` to its per-key ``summary``, whose counts identify the hot keys without another scan of ``df``."""
    return join_salted_summary(
        df, build_salted_summary(summary, count_column, total_rows), key, salt_source
    )


def build_salted_summary(
    summary: DataFrame, count_column: str, total_rows: int
) -> DataFrame:
    """Materialize a per-key summary for ``join_salted_summary``, replicating each hot key's row per salt bucket.

    ``count_column`` holds each key's row count and sums to at most ``total_rows``. The bucket size grows with the
    total, so there are at most ``MAX_HOT_KEYS`` hot keys. The planner knows the size of a materialized table, and
    avoids shuffling the other side if it is small.
    """
    with_bucket_counts = summary.withColumn(
        "_slices",
        F.ceil(F.col(count_column) / max(SLICE_ROWS, total_rows // MAX_HOT_KEYS)),
    )
    return materialize(
        with_bucket_counts.withColumn(
            SALT_COLUMN, F.expr("explode(sequence(0L, _slices - 1))")
        )
    )


def join_salted_summary(
    df: DataFrame, salted_summary: DataFrame, key: str, salt_source: Column
) -> DataFrame:
    """Left join ``df`` to the output of ``build_salted_summary``, salting hot keys by the integer ``salt_source``."""
    hot_keys = salted_summary.filter(f"{SALT_COLUMN} = 1").select(key, "_slices")
    salt = F.pmod(salt_source, F.expr("coalesce(_slices, 1)"))
    salted = (
        df.join(F.broadcast(hot_keys), key, "left")
        .withColumn(SALT_COLUMN, salt)
        .drop("_slices")
    )
    return salted.join(salted_summary.drop("_slices"), [key, SALT_COLUMN], "left").drop(
        SALT_COLUMN
    )


def _all_not_null_sql(keys: Sequence[str]) -> str:
    return " AND ".join(f"{key} IS NOT NULL" for key in keys)
