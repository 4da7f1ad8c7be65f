"""Read and validate CSV files of any size in parallel, each with its own header, and format cells as CSV lines.

Spark's CSV source can't split a file that has quoted line breaks, uses one header for all files, and repairs a
malformed file instead of reporting it. So only its parser is used, and record boundaries are found in three steps:

1. Each line-aligned byte range is summarized for both possible start states, outside or inside quotes: how many
   records start in it, and whether it ends inside quotes.
2. A prefix scan over a file's summaries (one row per megabyte) resolves each range's actual start state and first
   record number, and detects unclosed quotes.
3. Each range is split into records, the last one is completed from the following ranges, and ``from_csv`` parses them.

Bytes are decoded as Latin-1, which maps each byte to the same code point. Only the selected cells are decoded as UTF-8.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlemast.sources.byte_ranges import RANGE_KEY_COLUMNS, ByteRanges
from idlemast.sources.export_kinds import ExportKind
from idlemast.workspace import materialize, replace_materialized

# A quote is special only at the start of a field, and only LF and CRLF end a record. Possessive quantifiers prevent
# backtracking.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"\G(?:\r?\n)*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
# Matches a quoted field and any text after its closing quote, which must be moved inside the quotes for Spark's parser.
_AFTER_QUOTES_PATTERN = (
    rf'\G(?:(?!\A)(")|((?:(?!")[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN})")([^,"]*+)'
)
# Spark's parser rejects a record with more fields than ``maxColumns``.
_MAX_EXTRA_FIELDS = 20_000

# Decodes a range as Latin-1, strips a UTF-8 file's byte-order mark, and ensures a trailing line break.
_DECODED_TEXT_SQL = r"""
    decode(if(is_utf8 AND start = 0 AND startswith(bytes, X'EFBBBF'), substr(bytes, 4), bytes), 'ISO-8859-1')
    || if(substr(bytes, -1) IN (X'', X'0A'), '', '\r\n')
"""
_REQUOTED_TEXT_SQL = f"""if(starts_quoted, '"', '') || {_DECODED_TEXT_SQL}"""
# True if a range continues an earlier one: it starts with the rest of a record, or a header after only empty lines.
_IS_CONTINUATION_SQL = "fault IS NULL AND start > 0 AND (starts_quoted OR before = 0)"


def decode_csv(
    files_df: DataFrame,
    metadata_df: DataFrame,
    kinds: Sequence[ExportKind],
    keep_rows: bool,
) -> DataFrame:
    """Return the validation result and rows of each file in ``metadata_df``, as described in ``exports.decode``.

    ``files_df`` is the input to ``ByteRanges``. ``metadata_df`` has ``file_id``, ``kind`` and any pass-through columns.
    """
    is_utf8 = _lookup_by_kind(kinds, lambda kind: kind.encoding == "UTF-8")
    ranges = ByteRanges(files_df.withColumn("is_utf8", is_utf8), carry=["is_utf8"])
    layout_df = materialize(
        _validate_headers(_scan_ranges(ranges).join(metadata_df, "file_id"), kinds)
    )
    agg_exprs = [
        "max(width) FILTER (WHERE status = 'ok')",
        f"bool_or({_IS_CONTINUATION_SQL})",
    ]
    num_fields, has_split_records = layout_df.selectExpr(*agg_exprs).first()
    if has_split_records:
        layout_df = replace_materialized(
            layout_df,
            _validate_headers(_stitch_split_records(layout_df, ranges), kinds),
        )
        num_fields, _ = layout_df.selectExpr(*agg_exprs).first()
    validation_df = layout_df.filter("start = 0").selectExpr(
        *metadata_df.columns,
        "status",
        "if(status = 'missing_columns', array_join(missing, '|'), NULL) AS missing_headers",
        "if(status = 'ok', file_records - 1, NULL) AS data_rows",
    )
    if not keep_rows:
        return validation_df
    valid_ranges_df = ranges.read(
        layout_df.filter("status = 'ok' AND records > 0").drop("is_utf8")
    )
    return validation_df.unionByName(
        _rows(valid_ranges_df, num_fields or 1, metadata_df.columns),
        allowMissingColumns=True,
    )


def format_csv_line(cells: Column) -> Column:
    """Format an array of strings as one CSV record, quoting where needed. Nulls become empty fields."""

    def quote_if_needed(cell: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(cell.rlike(r'[",\r\n]'), quoted).otherwise(cell)

    return F.array_join(F.transform(cells, quote_if_needed), ",", "")


def _lookup_by_kind(
    kinds: Sequence[ExportKind], get_value: Callable[[ExportKind], object]
) -> Column:
    return F.coalesce(
        *[F.when(F.col("kind") == kind.name, F.lit(get_value(kind))) for kind in kinds]
    )


def _scan_ranges(ranges: ByteRanges) -> DataFrame:
    """Compute each range's ``starts_quoted``, the number of ``records`` starting in and ``before`` it, and file info.

    A range either forces the quote state to a fixed value, toggles it or leaves it unchanged. The state after a range
    is therefore the last forced value, flipped once per later toggle, which running aggregates can compute.
    """
    window_spec = "PARTITION BY file_id ORDER BY start"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    file_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    is_malformed = (
        f"last(forced <> swapped) {file_window} OR bool_or(is_garbled) {file_window}"
    )
    # A file can't start inside quotes, so skip the second regex pass for its first range.
    records_if_quoted = _split_records_sql("""if(start = 0, '""', '"' || text)""")
    return (
        ranges.read()
        .selectExpr("*", f"{_DECODED_TEXT_SQL} AS text")
        .selectExpr(
            "*",
            f"{_split_records_sql('text')} AS outside",
            f"{records_if_quoted} AS inside",
        )
        .selectExpr(
            *RANGE_KEY_COLUMNS,
            "is_utf8",
            "length(bytes) AS size",
            "is_utf8 AND NOT is_valid_utf8(string(bytes)) AS is_garbled",
            "if(start = 0, get(outside, 0), NULL) AS first_record",
            "size(outside) AS if_outside",
            "size(inside) - 1 AS if_inside",
            r"endswith(try_element_at(outside, -1), '\n') IS TRUE AS opens",
            r"endswith(try_element_at(inside, -1), '\n') AS stays_open",
        )
        .selectExpr(
            "*",
            f"count_if(opens AND NOT stays_open) {running_window} % 2 = 1 AS swapped",
        )
        .selectExpr(
            "*",
            f"last(if(opens = stays_open, opens <> swapped, NULL), true) {running_window} IS TRUE AS forced",
        )
        .selectExpr(
            "*",
            f"lag(forced <> swapped, 1, false) OVER ({window_spec}) AS starts_quoted",
        )
        .selectExpr("*", "if(starts_quoted, if_inside, if_outside) AS records")
        .selectExpr(
            *RANGE_KEY_COLUMNS,
            *("is_utf8", "starts_quoted", "records", "string(NULL) AS rest"),
            f"sum(records) {running_window} - records AS before",
            f"sum(records) {file_window} AS file_records",
            f"coalesce(first(first_record) {file_window}, '') AS header",
            f"CASE WHEN sum(size) {file_window} = 0 THEN 'empty' WHEN {is_malformed} THEN 'unreadable' END AS fault",
        )
    )


def _stitch_split_records(layout_df: DataFrame, ranges: ByteRanges) -> DataFrame:
    """Set ``rest`` to the part of each range's last record that lies in later ranges, and complete a split ``header``."""
    continuations_df = layout_df.filter(_IS_CONTINUATION_SQL).select(
        *RANGE_KEY_COLUMNS, "starts_quoted", "before"
    )
    fragment = f"substr(regexp_extract({_REQUOTED_TEXT_SQL}, r'{_RECORD_PATTERN}', 1), 1 + int(starts_quoted)) AS piece"
    remainders_df = (
        ranges.read(continuations_df)
        .selectExpr(*RANGE_KEY_COLUMNS, "greatest(before, 1) AS last_row", fragment)
        .groupBy("file_id", "last_row")
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(start, piece))).piece, '') AS rest"
            )
        )
    )
    header = F.expr(
        "concat_ws('', header, max(if(last_row = 1, rest, NULL)) OVER (PARTITION BY file_id))"
    )
    start_ranges_df = layout_df.filter("records > 0 OR start = 0").selectExpr(
        "* EXCEPT (rest)", "before + records AS last_row"
    )
    return (
        start_ranges_df.join(remainders_df, ["file_id", "last_row"], "full")
        .withColumn("header", header)
        .filter("start IS NOT NULL")
    )


def _validate_headers(layout_df: DataFrame, kinds: Sequence[ExportKind]) -> DataFrame:
    """Add the file's ``status``, its ``missing`` headers, and the indices of the selected columns (``places``)."""
    # A header may have any number of fields, so each is parsed as a record of its own.
    name_sql = _decoded(f"{_parse_record_sql('field', 1)}.field_0")
    temp_columns = {
        "names": F.expr(
            f"transform(regexp_extract_all(header || ',', r'({_FIELD_PATTERN}),', 1), field -> {name_sql})"
        ),
        "required": _lookup_by_kind(kinds, lambda kind: [*kind.required_headers]),
        "wanted": _lookup_by_kind(kinds, lambda kind: [*kind.headers.values()]),
    }
    result_columns = {
        "missing": F.expr("array_sort(array_except(required, names))"),
        "places": F.expr(
            "transform(wanted, name -> int(array_position(names, name)) - 1)"
        ),
        "width": F.size("names"),
        "status": F.expr(
            "coalesce(fault, if(size(array_except(required, names)) > 0, 'missing_columns', 'ok'))"
        ),
    }
    return (
        layout_df.withColumns(temp_columns)
        .withColumns(result_columns)
        .drop(*temp_columns)
    )


def _rows(
    ranges_df: DataFrame, num_fields: int, metadata_columns: Sequence[str]
) -> DataFrame:
    """Parse each data record into its ``row_no`` and the ``cells`` at its file's column indices (``places``)."""
    # Only long records need truncating: a record can't exceed the parser's field limit unless it has that many bytes.
    truncated = rf"regexp_extract(record, r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{num_fields}}}+', 0)"
    parsed = _parse_record_sql(
        f"if(octet_length(record) > {_MAX_EXTRA_FIELDS}, {truncated}, record)",
        num_fields,
    )
    cells = f"transform(places, place -> {_decoded('get(fields, place)')}) AS cells"
    return (
        ranges_df.selectExpr(
            "*",
            f"posexplode({_split_records_sql(_REQUOTED_TEXT_SQL)}) AS (number, piece)",
        )
        .selectExpr("*", "before + number + int(NOT starts_quoted) AS row_no")
        .filter("row_no > greatest(before, 1)")
        .selectExpr(
            "*",
            "if(row_no = before + records, concat_ws('', piece, rest), piece) AS record",
        )
        .selectExpr("*", f"{parsed} AS parsed")
        # The explode makes Spark parse each record once instead of once per field.
        .selectExpr("*", "explode(array(array(parsed.*))) AS fields")
        .selectExpr(*metadata_columns, "row_no", cells, "0L AS number_bits")
    )


def _split_records_sql(text: str) -> str:
    """Build SQL that splits text into records. The last one keeps the final line break if its quote is unclosed."""
    return f"regexp_extract_all({text}, r'{_RECORD_PATTERN}', 1)"


def _parse_record_sql(record: str, num_fields: int) -> str:
    """Build SQL that parses a record's first ``num_fields`` fields into a struct. Empty or missing fields are null."""
    schema = ", ".join(f"field_{index} string" for index in range(num_fields))
    # The parser drops NUL characters inside quotes unless ``charToEscapeQuoteEscaping`` is set. Use a character outside
    # Latin-1, which can't occur in the input.
    options = f"""'escape', '"', 'charToEscapeQuoteEscaping', '\u0100', 'maxColumns', '{num_fields + _MAX_EXTRA_FIELDS + 1}'"""
    return f"""from_csv(regexp_replace({record}, r'{_AFTER_QUOTES_PATTERN}', '$1$2$3"'), '{schema}', map({options}))"""


def _decoded(cell: str) -> str:
    return f"if(is_utf8, string(encode({cell}, 'ISO-8859-1')), {cell})"
