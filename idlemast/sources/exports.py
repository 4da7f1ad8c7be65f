"""Validate raw export files and load them as typed tables.

The input is a table of files from ``landing.read_landing``. Each file is parsed into text cells, CSV files by Spark's
parser and workbooks in Python. Spark expressions then parse null tokens, dates and amounts. A malformed file gets an
error status and never fails the job. The unit of parallelism is one megabyte of a CSV file, or one workbook.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from idlemast.functions.dates import from_serial_days, parse_mixed_date
from idlemast.functions.money import AMOUNT
from idlemast.operators.bloom import KeyBloomFilter
from idlemast.operators.keyed import lookup_join
from idlemast.sources import cells
from idlemast.sources.csv_cells import decode_csv
from idlemast.sources.export_kinds import (
    KINDS,
    NULL_TOKENS,
    NUMBER,
    TIMESTAMP,
    ExportKind,
)
from idlemast.sources.storage import StorageClient
from idlemast.workspace import materialize, get_parallelism, run_concurrently

cloudpickle.register_pickle_by_value(cells)

# Parses one element of the ``cells_of_type`` array, given the element and its index.
CellReader = Callable[[Column, Column], Column]

FILE_COLUMNS = ("file_id", "folder", "file_name", "kind")

_PLAIN_DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)\z"
_VALIDATION_SCHEMA = "status string, missing_headers string, data_rows bigint, headers array<string>, date_system int"
_ROW_SCHEMA = "row_no bigint, cells array<string>, number_bits bigint"
# Parsed values are stored in one array column per data type, so that all kinds share a schema and parsing logic.
_VALUE_ARRAY_COLUMNS = {TIMESTAMP: "moments", NUMBER: "numbers", AMOUNT: "amounts"}
_ROW_COLUMNS = (
    "row_no",
    "cells",
    "number_bits",
    "bad_value",
    *_VALUE_ARRAY_COLUMNS.values(),
)
_LAYOUTS = {
    kind.name: cells.WorkbookLayout(
        tuple(kind.headers.values()),
        kind.required_headers,
        kind.sheet,
        kind.keeps_all_but,
    )
    for kind in KINDS
}


def with_kind(files_df: DataFrame, kinds: Sequence[ExportKind] = KINDS) -> DataFrame:
    """Add a ``kind`` column inferred from the file name, or null if the name matches none of ``kinds``."""
    name = F.col("file_name")
    return files_df.withColumn(
        "kind",
        F.coalesce(
            *[F.when(name.rlike(kind.name_pattern), kind.name) for kind in kinds]
        ),
    )


def decode(
    files_df: DataFrame,
    kinds: Sequence[ExportKind] = KINDS,
    carry: Sequence[str] = (),
    chosen: DataFrame | None = None,
    spark: SparkSession | None = None,
) -> DataFrame:
    """Parse and materialize files of the given kinds, for ``get_validation_results``, ``get_typed_rows`` and ``bad_rows``.

    The result has one validation row per file, and one row per data row of each valid file. Workbook rows also have
    the ``date_system`` and the loaded ``headers``, in sheet order. Dates and numbers are parsed once, here. ``carry``
    lists extra columns of ``files_df`` to pass through. If the materialized table ``chosen`` is given, only the files
    whose ``file_id`` it lists are parsed, and its other columns are joined on. ``spark`` is passed to ``materialize``.
    """

    def decode_format(
        export_files_df: DataFrame, format_kinds: Sequence[ExportKind]
    ) -> DataFrame:
        parsed_df = with_parsed_values(
            _opened(export_files_df, format_kinds, True, carry, chosen), format_kinds
        )
        decoded_df = materialize(
            parsed_df, spark, partition_by=["kind"] if len(format_kinds) > 1 else []
        )
        if (
            "retracts" in decoded_df.columns
            and not (retracted_df := decoded_df.where("retracts")).isEmpty()
        ):
            retracted_df = materialize(
                retracted_df.selectExpr("file_id", "true AS is_retracted")
            )
            decoded_df = lookup_join(
                decoded_df, retracted_df, ["file_id"], ["row_no"]
            ).where("is_retracted IS NULL OR row_no IS NULL")
        return decoded_df.drop("retracts", "is_retracted")

    format_groups = _group_by_format(kinds)
    source_dfs = [
        _filter_export_files(files_df, format_kinds, chosen)
        for format_kinds in format_groups
    ]
    if len(format_groups) > 1 and "file_bytes" in files_df.columns:
        # Every scan of the table loads its largest file, so materialize the workbooks before both formats run concurrently.
        source_dfs[-1] = materialize(source_dfs[-1])
    return _union_by_name(
        run_concurrently(
            files_df.sparkSession,
            *[partial(decode_format, *args) for args in zip(source_dfs, format_groups)],
        )
    )


def get_validation_results(decoded_df: DataFrame) -> DataFrame:
    """Return one row per parsed file, with its ``status``, missing headers and data row count."""
    return decoded_df.where("status IS NOT NULL").drop(*_ROW_COLUMNS)


def rejected_files(decoded_df: DataFrame) -> DataFrame:
    """Return the files that failed validation, with the reason."""
    return (
        get_validation_results(decoded_df)
        .where("status <> 'ok'")
        .drop("data_rows", "headers", "date_system")
    )


def validate_files(files_df: DataFrame) -> DataFrame:
    """Return a validation result for every file. Files that match no export kind are marked ``ignored`` and not read."""
    ignored_df = (
        with_kind(files_df)
        .where("kind IS NULL")
        .selectExpr(*FILE_COLUMNS, "'ignored' AS status")
    )
    results_df = _union_by_name(
        [
            *[
                _opened(_filter_export_files(files_df, kinds), kinds, keep_rows=False)
                for kinds in _group_by_format(KINDS)
            ],
            ignored_df,
        ]
    )
    return results_df.select(
        *FILE_COLUMNS, "status", "missing_headers", "data_rows", "date_system"
    )


def get_typed_rows(
    decoded_df: DataFrame, kind: ExportKind, file_columns: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Return the typed rows of all valid files of one kind, with ``row_no``.

    Unparseable dates and numbers become null. Kinds that have such columns also get a ``bad_value`` flag,
    which distinguishes a parse failure from a missing value.
    """
    flag_columns = ["bad_value"] if kind.types else []
    return _filter_rows_by_kind(decoded_df, kind).selectExpr(
        *file_columns, "row_no", *_typed_column_exprs(kind), *flag_columns
    )


def other_cells(kind: ExportKind) -> str:
    """Build a ``file_columns`` expression for ``get_typed_rows``: the text of undeclared columns, in ``headers`` order."""
    extra_cells = f"slice(cells, {len(kind.headers) + 1}, size(cells))"
    return f"transform({extra_cells}, cell -> {_null_token_to_null_sql('cell')}) AS other_cells"


def bad_rows(decoded_df: DataFrame, kind: ExportKind) -> DataFrame:
    """Return the rows that have an unparseable date or number, with every cell as raw text."""
    raw_exprs = [
        f"cells[{index}] AS {column}" for index, column in enumerate(kind.headers)
    ]
    return (
        _filter_rows_by_kind(decoded_df, kind)
        .where("bad_value")
        .selectExpr(*FILE_COLUMNS, "row_no", *raw_exprs)
    )


def with_typed_cells(df: DataFrame, kind: ExportKind) -> DataFrame:
    """Add the kind's typed columns and ``bad_value``, derived from ``cells`` and the ``number_bits`` bitmask."""
    return with_parsed_values(
        df.withColumn("kind", F.lit(kind.name)), [kind]
    ).selectExpr("*", *_typed_column_exprs(kind))


def with_parsed_values(
    df: DataFrame, kinds: Sequence[ExportKind], date_parser: CellReader | None = None
) -> DataFrame:
    """Add the parsed value arrays that the kinds need, and a ``bad_value`` flag for rows with an unparseable cell.

    Dates are parsed month first in the 1900 date system, unless a custom ``date_parser`` is given.
    """
    value_arrays, has_bad_value = {}, F.lit(False)
    for data_type, name in _VALUE_ARRAY_COLUMNS.items():
        if any(kind.columns_of(data_type) for kind in kinds):
            raw_cells = cells_of_type(kinds, data_type)
            is_date = data_type == TIMESTAMP
            value_arrays[name] = F.transform(
                raw_cells,
                (
                    (date_parser or _parse_default_date)
                    if is_date
                    else _make_number_parser(data_type)
                ),
            )
            has_bad_value |= F.array_contains(
                F.zip_with(
                    raw_cells,
                    name,
                    _is_unparseable_date if is_date else _is_unparseable_number,
                ),
                True,
            )
    return df.withColumns(value_arrays).withColumn(
        "bad_value", has_bad_value.eqNullSafe(True)
    )


def cells_of_type(kinds: Sequence[ExportKind], data_type: str) -> Column:
    """Return a row's cells of one data type as structs of ``text`` (null for a null token) and ``is_number``."""
    indices_by_kind = {
        kind.name: ", ".join(map(str, _get_column_indices(kind, data_type)))
        for kind in kinds
    }
    cases = " ".join(
        f"WHEN '{kind}' THEN array({indices})"
        for kind, indices in indices_by_kind.items()
        if indices
    )
    cell = f"struct({_null_token_to_null_sql('get(cells, place)')} AS text, bit_get(number_bits, place) = 1 AS is_number)"
    return F.expr(f"transform(CASE kind {cases} END, place -> {cell})")


def _group_by_format(kinds: Sequence[ExportKind]) -> list[list[ExportKind]]:
    groups = [kind for kind in kinds if kind.encoding], [
        kind for kind in kinds if not kind.encoding
    ]
    return [group for group in groups if group]


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _filter_export_files(
    files_df: DataFrame, kinds: Sequence[ExportKind], chosen: DataFrame | None = None
) -> DataFrame:
    """Keep files of the given kinds. A Bloom filter drops nearly all files not in ``chosen`` before content is shuffled."""
    export_files_df = with_kind(files_df, kinds).where("kind IS NOT NULL")
    return (
        export_files_df
        if chosen is None
        else KeyBloomFilter(chosen, ["file_id"]).narrow(export_files_df)
    )


def _opened(
    files_df: DataFrame,
    kinds: Sequence[ExportKind],
    keep_rows: bool,
    carry: Sequence[str] = (),
    chosen: DataFrame | None = None,
) -> DataFrame:
    """Parse export files of a single format into validation results and text cells."""
    if kinds[0].encoding:
        metadata_df = files_df.select(*FILE_COLUMNS, *carry)
        metadata_df = (
            metadata_df if chosen is None else metadata_df.join(chosen, "file_id")
        )
        return decode_csv(files_df, metadata_df, kinds, keep_rows).withColumn(
            "date_system", F.expr("int(NULL)")
        )

    # Parsing a workbook costs far more than shuffling it, so repartition first. Leave one core for the CSV files.
    content_column = "file_bytes" if "file_bytes" in files_df.columns else "path"
    parallelism = get_parallelism(files_df.sparkSession)
    workbooks_df = files_df.select(*FILE_COLUMNS, *carry, content_column).repartition(
        max(parallelism - 1, 1), "file_id"
    )
    workbooks_df = (
        workbooks_df
        if chosen is None
        else workbooks_df.join(chosen.hint("shuffle_hash"), "file_id")
    )
    result_fields = StructType.fromDDL(
        f"{_VALIDATION_SCHEMA}, retracts boolean, rows array<struct<{_ROW_SCHEMA}>>"
    )
    schema = StructType(
        [*workbooks_df.drop(content_column).schema.toNullable(), *result_fields]
    )
    arrow_schema = to_arrow_schema(schema)

    def read_contents(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[dict, bytes]]:
        storage = StorageClient()
        for batch in batches:
            for metadata, source in zip(
                batch.drop_columns(content_column).to_pylist(), batch[content_column]
            ):
                yield metadata, (
                    storage.read(source.as_py())
                    if content_column == "path"
                    else source.as_py()
                )

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return cells.decode_files(
            read_contents(batches), _LAYOUTS, arrow_schema, keep_rows
        )

    return workbooks_df.mapInArrow(decode_partition, schema).selectExpr(
        "* EXCEPT (rows)", "inline_outer(rows)"
    )


def _parse_default_date(cell: Column) -> Column:
    serial_date = from_serial_days(cell["text"].try_cast(NUMBER))
    return F.when(cell["is_number"], serial_date).otherwise(
        parse_mixed_date(cell["text"])
    )


def _make_number_parser(data_type: str) -> Callable[[Column], Column]:
    def parse_number(cell: Column) -> Column:
        text = cell["text"]
        is_finite = F.abs(text.try_cast(NUMBER)) < math.inf
        return F.when(
            (cell["is_number"] | text.rlike(_PLAIN_DECIMAL_PATTERN)) & is_finite,
            text.try_cast(data_type),
        )

    return parse_number


def _is_unparseable_date(cell: Column, value: Column) -> Column:
    return value.isNull() & (F.trim(cell["text"]) != "")


def _is_unparseable_number(cell: Column, value: Column) -> Column:
    return value.isNull() & cell["text"].isNotNull()


def _get_column_indices(kind: ExportKind, data_type: str) -> list[int]:
    return [list(kind.headers).index(column) for column in kind.columns_of(data_type)]


def _typed_column_exprs(kind: ExportKind) -> list[str]:
    exprs = []
    for index, column in enumerate(kind.headers):
        if data_type := kind.types.get(column):
            exprs.append(
                f"{_VALUE_ARRAY_COLUMNS[data_type]}[{_get_column_indices(kind, data_type).index(index)}] AS {column}"
            )
        else:
            exprs.append(f"{_null_token_to_null_sql(f'cells[{index}]')} AS {column}")
    return exprs


def _null_token_to_null_sql(cell: str) -> str:
    tokens = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    return f"CASE WHEN {cell} NOT IN ({tokens}) THEN {cell} END"


def _filter_rows_by_kind(decoded_df: DataFrame, kind: ExportKind) -> DataFrame:
    return decoded_df.where(f"kind = '{kind.name}' AND row_no IS NOT NULL")
