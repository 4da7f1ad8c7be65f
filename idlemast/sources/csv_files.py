"""Read and write CSV files with Spark's built-in source, using options that preserve text on a round trip."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from idlemast.schemas import MissingColumnsError
from idlemast.sources.export_kinds import ExportKind
from idlemast.sources.exports import with_typed_cells
from idlemast.sources.outputs import staged
from idlemast.workspace import materialize

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
_PRESERVE_TEXT_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
}


def write_csv(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> str:
    """Write CSV files with a header to the output ``name``, overwriting any previous run, and return the directory."""
    with staged(df.sparkSession, output_dir, name) as staging_dir:
        df.write.partitionBy(*partition_by).options(
            **_CSV_OPTIONS, **_PRESERVE_TEXT_OPTIONS
        ).csv(staging_dir)
    return f"{output_dir}/{name}"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``. Empty strings are read as null."""
    return spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine=True).csv(path)


def with_row_numbers(scan_df: DataFrame, column_name: str) -> DataFrame:
    """Add 1-based row numbers to a file scan, ordered by file name and then by position in the file."""
    split = F.expr("struct(_metadata.file_path, _metadata.file_block_start)")
    rows_df = materialize(
        scan_df.withColumns(
            {"_split": split, "_position": F.monotonically_increasing_id()}
        )
    )
    # This unpartitioned window only processes one row per input split.
    preceding_splits = Window.orderBy("_split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        rows_df.groupBy("_split")
        .agg(F.count("*").alias("size"), F.min("_position").alias("first"))
        .select(
            "_split",
            (
                F.zeroifnull(F.sum("size").over(preceding_splits)) - F.col("first") + 1
            ).alias("_offset"),
        )
    )
    numbered_df = rows_df.join(offsets_df, "_split").withColumn(
        column_name, F.expr("_position + _offset")
    )
    return numbered_df.drop("_split", "_position", "_offset")


def read_csv_export(
    spark: SparkSession, path: str, kind: ExportKind, multi_line: bool = False
) -> DataFrame:
    """Read one CSV export outside a landing area, adding ``src_order`` and ``bad_value`` but no validation result.

    Columns are matched by header name; if the export has several files, they must share the same header. Spark
    splits the files unless ``multi_line`` is set, which is required for quoted line breaks.
    """
    options = {"escape": '"', "encoding": kind.encoding, "multiLine": multi_line}
    header = list(spark.read.options(**options).csv(path).first() or ())
    if missing := [name for name in kind.required_headers if name not in header]:
        raise MissingColumnsError({kind.name: missing})
    schema = ", ".join(f"field_{index} string" for index in range(len(header)))
    raw_df = with_row_numbers(
        spark.read.schema(schema).options(**options, header=True).csv(path), "src_order"
    )
    cell_exprs = [
        f"field_{header.index(name)}" if name in header else "NULL"
        for name in kind.headers.values()
    ]
    cells_df = raw_df.selectExpr(
        "src_order", f"array({', '.join(cell_exprs)}) AS cells", "0L AS number_bits"
    )
    return with_typed_cells(cells_df, kind).select(
        "src_order", *kind.headers, "bad_value"
    )
