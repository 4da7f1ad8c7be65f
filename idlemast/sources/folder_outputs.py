"""Per-folder outputs, written for all download folders in a single job.

Folder names can have any length and contain characters that are invalid in a path. Each folder's outputs therefore go
to the partition ``portfolio=<key>``, where the key is always a sanitized prefix followed by the MD5 of the full name.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idlemast.operators.ordered import with_row_number
from idlemast.sources.csv_cells import format_csv_line
from idlemast.workspace import materialize, get_parallelism

PARTITION_KEY = "portfolio"
# Just under the spreadsheet row limit. Longer reports are split into multiple files, each with its own header.
ROWS_PER_FILE = 1_000_000


def folder_partition_key() -> Column:
    """Return the partition key derived from the ``folder`` column."""
    return F.expr(
        f"left(regexp_replace(folder, '[^A-Za-z0-9]+', '_'), 40) || '-' || md5(folder) AS {PARTITION_KEY}"
    )


def range_partition_by_folder(df: DataFrame, order: str) -> DataFrame:
    """Sort rows for a write partitioned by ``PARTITION_KEY``. Range partitioning lets a large folder span tasks."""
    keyed_df = df.select("*", folder_partition_key())
    return keyed_df.repartitionByRange(
        get_parallelism(df.sparkSession), PARTITION_KEY, order
    ).sortWithinPartitions(PARTITION_KEY, order)


def find_oversized_folders(df: DataFrame) -> DataFrame | None:
    """Return the ``PARTITION_KEY`` and row ``count`` of folders that need multiple files, or None if there are none."""
    oversized_df = (
        df.groupBy(folder_partition_key()).count().filter(f"count > {ROWS_PER_FILE}")
    )
    return None if oversized_df.isEmpty() else oversized_df


def write_csv_exports(
    headers: DataFrame, rows_df: DataFrame, oversized_df: DataFrame | None, path: str
) -> None:
    """Write one CSV export per row of ``headers``, which holds each ``folder`` and its ``header``.

    Each folder's ``cells`` in ``rows_df`` are written to the new ``path``, ordered by ``site_no``. Row numbers are
    computed only if ``oversized_df``, the result of ``find_oversized_folders``, is not None.
    """
    header_lines = headers.select(
        folder_partition_key(),
        format_csv_line(F.col("header")).alias("line"),
        F.lit(0).alias("part"),
    )
    data_lines = rows_df.select(
        folder_partition_key(),
        format_csv_line(F.col("cells")).alias("line"),
        F.lit(0).alias("part"),
        "site_no",
    )
    if oversized_df is not None:
        data_lines = with_row_number(
            data_lines, [PARTITION_KEY], ["site_no"]
        ).withColumn("part", F.expr(f"(place - 1) div {ROWS_PER_FILE}"))
        part_numbers = F.expr(
            f"explode(sequence(0L, (coalesce(count, 1) - 1) div {ROWS_PER_FILE}))"
        )
        header_lines = header_lines.join(
            oversized_df, PARTITION_KEY, "left"
        ).withColumn("part", part_numbers)
    # Header lines have a null site_no, so they sort first within each part.
    all_lines = header_lines.unionByName(data_lines, allowMissingColumns=True).select(
        PARTITION_KEY, "part", "site_no", "line"
    )
    # Range partitioning costs a sampling pass, but ensures that a folder's file names sort in part order.
    repartition = (
        all_lines.repartition if oversized_df is None else all_lines.repartitionByRange
    )
    sorted_lines = repartition(
        get_parallelism(rows_df.sparkSession), PARTITION_KEY, "part"
    ).sortWithinPartitions(PARTITION_KEY, "part", "site_no")
    writer = (
        sorted_lines.select(PARTITION_KEY, "line")
        .write.partitionBy(PARTITION_KEY)
        .option("maxRecordsPerFile", ROWS_PER_FILE + 1)
    )
    writer.text(path, lineSep="\n")


def read_csv_exports(spark: SparkSession, path: str, max_columns: int) -> DataFrame:
    """Read ``write_csv_exports`` output as ``PARTITION_KEY``, ``row_no`` (1-based per export), ``header`` and ``cells``."""
    fields = [f"field_{index}" for index in range(max_columns)]
    schema = ", ".join(f"{name} string" for name in [*fields, PARTITION_KEY])
    raw_df = (
        spark.read.schema(schema)
        .options(escape='"', lineSep="\n", multiLine=True)
        .csv(path)
    )
    position = F.monotonically_increasing_id().alias("position")
    lines = materialize(
        raw_df.select(
            PARTITION_KEY,
            "_metadata.file_name",
            position,
            F.array(*fields).alias("cells"),
        )
    )
    preceding_files_window = (
        Window.partitionBy(PARTITION_KEY)
        .orderBy("file_name")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    file_offsets = (
        lines.groupBy(PARTITION_KEY, "file_name")
        .agg(
            F.expr("min(struct(position, cells)) AS top"),
            F.expr("count(*) - 1 AS size"),
        )
        .withColumn("before", F.zeroifnull(F.sum("size").over(preceding_files_window)))
    )
    return (
        lines.join(file_offsets, [PARTITION_KEY, "file_name"])
        .filter("position > top.position")
        .selectExpr(
            PARTITION_KEY,
            "before + position - top.position AS row_no",
            "array_compact(top.cells) AS header",
            "cells",
        )
    )
