"""Detect column-level data drift between consecutive full exports, to catch truncated or recoded downloads."""

import sys
from collections.abc import Iterator, Sequence
from datetime import date

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlemast.functions.dates import date_rank
from idlemast.functions.text import quoted
from idlemast.workspace import get_parallelism

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CELLS_PER_TASK = 2_000_000
_DRIFT_COLUMNS = ("new_values", "lost_values", "shift", "alert")


def compute_export_drift(
    exports: DataFrame, days: Sequence[date], tolerance: float = 0.04
) -> DataFrame:
    """Profile each column of the export for each of the ``days`` and measure its drift from the previous export.

    The profile is ``row_count``, ``null_count`` and ``distinct_values``; timestamps are truncated to the month. The
    drift metrics are ``new_values``, ``lost_values`` and ``shift``, the total variation distance between the two value
    distributions, nulls included. ``alert`` is true if the shift or the relative change in row count exceeds
    ``tolerance``, or if either export is empty, in which case the shift is null. Drift metrics are null on the first day.

    Only per-value counts are shuffled, so even a heavily skewed value contributes one row per input batch.
    The partition count scales with the input size, so high-cardinality columns don't produce larger tasks.
    """
    spark, days = exports.sparkSession, sorted(days)
    column_types = {
        name: data_type
        for name, data_type in exports.dtypes
        if name not in ("src_order", "export_date")
    }
    value_exprs = [
        _value(quoted(name), data_type) for name, data_type in column_types.items()
    ]
    ranked = exports.withColumn(
        "_place", date_rank("export_date", days).cast("int")
    ).filter("_place > 0")
    row_counts = dict(ranked.groupBy("_place").count().collect())
    row_count_array = f"array({', '.join(f'{row_counts.get(rank, 0)}L' for rank in range(len(days) + 1))})"

    string_values = ranked.selectExpr(
        "_place",
        *[f"{expr} AS value_{index}" for index, expr in enumerate(value_exprs)],
    )
    counts = string_values.mapInArrow(
        _count_values_per_batch, "_place int, value string, count bigint, number int"
    )
    # Co-locate all days of a value in one partition, so that comparing them needs no further shuffle.
    num_partitions = max(
        get_parallelism(spark),
        sum(row_counts.values()) * len(column_types) // _CELLS_PER_TASK + 1,
    )
    counts = counts.repartition(num_partitions, "number", "value")
    stack_expr = (
        "stack(2, _place, count, 0L, _place + 1, 0L, count) AS (place, now, was)"
    )
    stacked_counts = counts.selectExpr("number", "value", stack_expr)
    # Zero-count placeholders ensure that empty exports still appear in the output.
    placeholders = spark.range(1, len(days) + 1, numPartitions=1).selectExpr(
        f"explode(sequence(0, {len(column_types) - 1}))",
        "string(NULL)",
        "int(id)",
        "0L",
        "0L",
    )
    scaled_diff = f"CAST(now AS decimal(18)) * {row_count_array}[place - 1] - CAST(was AS decimal(18)) * {row_count_array}[place]"
    has_row_count_drift = f"abs(row_count - earlier_rows) > CAST({tolerance} AS decimal(18, 9)) * earlier_rows"
    return (
        stacked_counts.filter(f"place <= {len(days)}")
        .groupBy("number", "value", "place")
        .agg(F.sum("now").alias("now"), F.sum("was").alias("was"))
        .union(placeholders)
        .groupBy("place", "number")
        .agg(
            F.expr("sum(now) FILTER (WHERE value IS NULL) AS null_count"),
            F.expr("count(value) FILTER (WHERE now > 0) AS distinct_values"),
            F.expr("count(value) FILTER (WHERE was = 0) AS new_values"),
            F.expr("count(value) FILTER (WHERE now = 0) AS lost_values"),
            F.expr(f"double(sum(abs({scaled_diff}))) AS moved"),
        )
        .selectExpr(
            "*",
            f"{row_count_array}[place] AS row_count",
            f"{row_count_array}[place - 1] AS earlier_rows",
        )
        .selectExpr("*", "try_divide(moved, 2D * row_count * earlier_rows) AS shift")
        .selectExpr(
            "*",
            f"shift IS NULL OR shift > {tolerance}D OR {has_row_count_drift} AS alert",
        )
        .select(
            F.element_at(F.lit(days), F.col("place")).alias("export_date"),
            F.get(F.lit([*column_types]), "number").alias("column_name"),
            *("row_count", "null_count", "distinct_values"),
            *[
                F.expr(f"if(place > 1, {name}, NULL) AS {name}")
                for name in _DRIFT_COLUMNS
            ],
        )
    )


def _count_values_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each column's values by day, one batch at a time.

    A Spark ``groupBy`` would hold every distinct ID that its task reads in memory.
    """
    for batch in batches:
        date_ranks, *columns = batch.columns
        for index, column in enumerate(columns):
            groups = pa.table({"_place": date_ranks, "value": column}).group_by(
                ["_place", "value"], use_threads=False
            )
            counts = groups.aggregate([([], "count_all")]).rename_columns(
                {"count_all": "count"}
            )
            yield from counts.append_column(
                "number", pa.repeat(index, len(counts)).cast("int32")
            ).to_batches()


def _value(column: str, data_type: str) -> str:
    return (
        f"string(trunc(date({column}), 'month'))"
        if data_type.startswith("timestamp")
        else f"string({column})"
    )
