"""Parse workbook bytes into text cells. This runs inside Spark tasks; Spark then casts the cells to their types.

The module imports nothing else from the package, so that it can be pickled by value and shipped to the executors.
"""

import io
import lzma
import marshal
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import accumulate, batched, chain, product
from string import ascii_uppercase, digits
from typing import IO, NamedTuple
from xml.etree import ElementTree

import pyarrow as pa

ROWS_PER_CHUNK = 10_000

_XML_BYTES_PER_READ = 2**14
_STRINGS_PER_BLOCK = 256
_UNPACKED_BLOCKS = 1024
# Precomputed numbers for columns A to ZZ. Later columns are computed from their letters on demand.
_COLUMNS = {
    "".join(letters): n
    for n, letters in enumerate(product(["", *ascii_uppercase], ascii_uppercase), 1)
}
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
# Errors raised by a corrupt archive, compressed stream or XML, or by a missing or invalid part, string or number.
_CORRUPT_FILE_ERRORS = (
    *(zipfile.BadZipFile, struct.error, EOFError, OSError, RuntimeError),
    *(zlib.error, lzma.LZMAError),
    ElementTree.ParseError,
    *(LookupError, ValueError),
)


class WorkbookLayout(NamedTuple):
    """The sheet and columns to read from one kind of workbook. The fields mirror those of ``ExportKind``."""

    headers: tuple[str, ...]
    required: tuple[str, ...]
    sheet: str | None = None
    keeps_all_but: frozenset[str] | None = None

    def kept_headers(self, sheet_headers: Iterable[str]) -> list[str]:
        """Return the sheet headers whose columns should be loaded."""
        declared_only = self.keeps_all_but is None
        return [
            name
            for name in sheet_headers
            if name in self.headers or not (declared_only or name in self.keeps_all_but)
        ]


class Record(NamedTuple):
    """One sheet row: its row number, its cell text by column, and the columns that are stored as numbers."""

    row_no: int
    texts: dict[int, str | None]
    numbers: set[int]

    def pick(
        self, columns: list[int | None], extra_columns: list[int]
    ) -> tuple[int, list[str | None], int]:
        """Return the row number, the text of all given columns, and a bitmask of the numeric cells in ``columns``."""
        row_no, texts, numeric_columns = self
        number_bits = sum(
            [
                1 << index
                for index, column in enumerate(columns)
                if column in numeric_columns
            ]
        )
        return (
            row_no,
            [texts.get(column) for column in columns + extra_columns],
            number_bits,
        )


class MissingSheetError(Exception):
    """Raised when a readable workbook lacks the expected data sheet."""


class SharedStrings:
    """A workbook's shared string table, stored as compressed blocks with an LRU cache of decompressed ones."""

    def __init__(self, strings: Iterable[str]) -> None:
        blocks = [
            zlib.compress(marshal.dumps(block), 1)
            for block in batched(strings, _STRINGS_PER_BLOCK)
        ]
        self._block = lru_cache(_UNPACKED_BLOCKS)(
            lambda index: marshal.loads(zlib.decompress(blocks[index]))
        )

    def __getitem__(self, index: int) -> str:
        return self._block(index // _STRINGS_PER_BLOCK)[index % _STRINGS_PER_BLOCK]


def decode_files(
    files: Iterable[tuple[dict, bytes]],
    layouts: Mapping[str, WorkbookLayout],
    schema: pa.Schema,
    keep_rows: bool,
) -> Iterator[pa.RecordBatch]:
    """Parse ``(metadata, content)`` pairs into Arrow batches of bounded size, with one row per ``read_file`` chunk."""
    row_type = schema.field("rows").type.value_type
    buffer = []
    buffered_rows = 0
    for file_metadata, content in files:
        for chunk_metadata, rows in read_file(
            content, layouts[file_metadata["kind"]], keep_rows
        ):
            buffer.append((file_metadata | chunk_metadata, pa.array(rows, row_type)))
            buffered_rows += len(rows) + 1
            if buffered_rows >= ROWS_PER_CHUNK:
                yield _to_record_batch(buffer, schema)
                buffer, buffered_rows = [], 0
    if buffer:
        yield _to_record_batch(buffer, schema)


def read_file(
    content: bytes, layout: WorkbookLayout, keep_rows: bool = True
) -> Iterator[tuple[dict, list[tuple]]]:
    """Yield a workbook's rows as ``(metadata, rows)`` chunks, followed by its validation result with no rows.

    Each row has its row number, its cell text and a bitmask of its numeric cells. Chunks are yielded as soon as they
    are full. If corruption is found after that, the result sets ``retracts`` so that the file's rows are discarded.
    """
    if not content:
        yield {"status": "empty"}, []
        return
    data_rows, has_emitted_rows = 0, False
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheet_part, strings_part, date_system = _read_workbook_metadata(
                archive, layout.sheet
            )
            records = _iter_sheet_records(archive, sheet_part, strings_part)
            header = next(records, Record(1, {}, set()))
            column_by_header = {
                text: column
                for column, text in sorted(header.texts.items(), reverse=True)
                if text
            }
            missing = sorted(set(layout.required) - set(column_by_header))
            metadata = {
                "headers": layout.kept_headers(
                    sorted(column_by_header, key=column_by_header.get)
                ),
                "date_system": date_system,
            }
            columns = [column_by_header.get(name) for name in layout.headers]
            extra_columns = [
                column_by_header[name]
                for name in metadata["headers"]
                if name not in layout.headers
            ]
            emit_rows = keep_rows and not missing
            for chunk in batched(
                (
                    emit_rows and record.pick(columns, extra_columns)
                    for record in records
                ),
                ROWS_PER_CHUNK,
            ):
                data_rows, has_emitted_rows = data_rows + len(chunk), emit_rows
                if emit_rows:
                    yield metadata, list(chunk)
    except MissingSheetError:
        result = {"status": "missing_sheet"}
    except _CORRUPT_FILE_ERRORS:
        result = (
            {"status": "unreadable", "retracts": True}
            if has_emitted_rows
            else {"status": "unreadable"}
        )
    else:
        missing_columns_result = {
            "status": "missing_columns",
            "missing_headers": "|".join(missing),
        }
        result = (
            missing_columns_result
            if missing
            else {"status": "ok", "data_rows": data_rows, **metadata}
        )
    yield result, []


def _to_record_batch(
    chunks: list[tuple[dict, pa.Array]], schema: pa.Schema
) -> pa.RecordBatch:
    metadata, rows = zip(*chunks)
    nested_rows = pa.ListArray.from_arrays(
        list(accumulate(map(len, rows), initial=0)), pa.concat_arrays(rows)
    )
    batch = pa.RecordBatch.from_pylist(list(metadata), schema)
    return batch.set_column(schema.get_field_index("rows"), "rows", nested_rows).cast(
        schema
    )


def _iter_sheet_records(
    archive: zipfile.ZipFile, sheet_part: str, strings_part: str | None
) -> Iterator[Record]:
    strings = SharedStrings(
        map(_rich_text, _stream_elements(archive.open(strings_part), "si"))
        if strings_part
        else []
    )
    row_no = 0
    for row in _stream_elements(archive.open(sheet_part), "row"):
        row_no = int(row.get("r", row_no + 1))
        if not 0 < row_no < 2**32:
            raise ValueError(f"No sheet has a row {row_no}.")
        record = _parse_row(row_no, row, strings)
        if record.texts:
            yield record


def _read_workbook_metadata(
    archive: zipfile.ZipFile, sheet: str | None
) -> tuple[str, str | None, int]:
    """Return the archive paths of the sheet and shared strings, and the date system. Sheets may be in any order."""
    parts_by_id, strings_part = {}, None
    for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        parts_by_id[rel.get("Id")] = posixpath.normpath(
            posixpath.join("/xl", rel.attrib["Target"])
        ).lstrip("/")
        if rel.get("Type", "").endswith("/sharedStrings"):
            strings_part = parts_by_id[rel.get("Id")]
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    uses_1904 = any(
        props.get("date1904", "").strip() in ("1", "true")
        for props in workbook.iterfind("{*}workbookPr")
    )
    for sheet_element in workbook.iterfind("{*}sheets/{*}sheet"):
        if sheet in (None, sheet_element.get("name")):
            attributes = {
                _local_name(name): value for name, value in sheet_element.items()
            }
            return (
                parts_by_id[attributes["id"]],
                strings_part,
                1904 if uses_1904 else 1900,
            )
    raise MissingSheetError(sheet)


def _parse_row(row_no: int, row: ElementTree.Element, strings: SharedStrings) -> Record:
    namespace = row.tag.removesuffix("row")
    texts = {}
    numeric_columns = set()
    column = 0
    value_tag = f"{namespace}v"
    for cell in row.findall(f"{namespace}c"):
        letters = cell.get("r", "").rstrip(digits)
        column = (
            _COLUMNS.get(letters) or _column_letters_to_number(letters) or column + 1
        )
        cell_type = cell.get("t", "n")
        text = cell.findtext(value_tag)
        if cell_type == "inlineStr":
            text = "".join(map(_rich_text, cell.findall(f"{namespace}is")))
        elif text and cell_type == "s":
            text = strings[int(text)]
        elif text and cell_type == "b":
            text = "TRUE" if text == "1" else "FALSE"
        if text:
            texts[column] = None if cell_type == "e" else text
            if cell_type == "n":
                numeric_columns.add(column)
    return Record(row_no, texts, numeric_columns)


def _column_letters_to_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _rich_text(item: ElementTree.Element) -> str:
    """Concatenate a string item's plain text and rich text runs, excluding phonetic guides."""
    if len(item) == 1 and item[0].tag.endswith("}t"):
        text = item[0].text or ""
    else:
        nodes = chain.from_iterable(
            child if _local_name(child.tag) == "r" else [child] for child in item
        )
        text = "".join(
            node.text or "" for node in nodes if _local_name(node.tag) == "t"
        )
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _stream_elements(xml: IO[bytes], tag_name: str) -> Iterator[ElementTree.Element]:
    """Stream the elements with the given tag name, freeing each after use.

    They are collected from the tree after each read. Parser events would cost Python calls for every cell and value.
    """
    # Build the document under a synthetic root, so that fully parsed elements can be removed from their parent.
    builder = ElementTree.TreeBuilder()
    tag_suffix = "}" + tag_name
    root = builder.start("holder", {})
    parser = ElementTree.XMLParser(target=builder)
    while chunk := xml.read(_XML_BYTES_PER_READ):
        parser.feed(chunk)
        # Only the last child of an element can still be open.
        parent = root
        while len(parent) and not parent.tag.endswith(tag_suffix):
            yield from _find_elements_by_tag(parent[:-1], tag_suffix)
            del parent[:-1]
            parent = parent[0]
    parser.close()
    yield from _find_elements_by_tag(root[:], tag_suffix)


def _find_elements_by_tag(
    subtrees: list[ElementTree.Element], tag_suffix: str
) -> Iterator[ElementTree.Element]:
    """Yield the elements with a matching tag from fully parsed subtrees, in document order."""
    stack = subtrees[::-1]
    while stack:
        if (element := stack.pop()).tag.endswith(tag_suffix):
            yield from element.iter(element.tag)
        else:
            stack.extend(reversed(element))


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]
