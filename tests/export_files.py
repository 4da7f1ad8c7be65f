"""Builders for test export files, and minimal reference parsers to read them back."""

import csv
import io
import re
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.dom import minidom
from xml.sax.saxutils import escape

from idlemast.sources.export_kinds import (
    KINDS,
    NULL_TOKENS,
    NUMBER,
    TIMESTAMP,
    ExportKind,
)

_SPREADSHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_EXCEL_EPOCH = datetime(1899, 12, 30)
_DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d": "%Y-%m-%d %H:%M:%S",
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d": "%Y-%m-%dT%H:%M:%S",
    r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
    r"\d\d?/\d\d?/\d{4} \d\d?:\d\d": "%m/%d/%Y %H:%M",
    r"\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d": "%m/%d/%Y %H:%M:%S",
    r"\d\d?/\d\d?/\d{4} \d\d?:\d\d [AP]M": "%m/%d/%Y %I:%M %p",
    r"\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d [AP]M": "%m/%d/%Y %I:%M:%S %p",
}


class RawCell(str):
    """Raw XML for a cell: everything between its cell reference attribute and its closing tag."""


class StoredNumber(str):
    """The raw text of a numeric workbook cell."""


def build_workbook(
    sheets: Mapping[str, Sequence[Sequence]],
    shared_strings: bool = True,
    settings: str = "",
) -> bytes:
    """Build an XLSX file with worksheet parts numbered in reverse tab order. Cells set to None are omitted."""
    string_table = []

    def render_cell(cell_ref: str, value: object) -> str:
        if isinstance(value, RawCell):
            return f'<c r="{cell_ref}" {value}</c>'
        if not isinstance(value, str):
            number = (
                (value - _EXCEL_EPOCH) / timedelta(days=1)
                if isinstance(value, datetime)
                else value
            )
            return f'<c r="{cell_ref}"><v>{number}</v></c>'
        runs = "".join(
            f"<r><t>{escape(run, {chr(13): '_x000D_'})}</t></r>"
            for run in (value[:2], value[2:])
        )
        if not shared_strings:
            return f'<c r="{cell_ref}" t="inlineStr"><is>{runs}</is></c>'
        string_table.append(f"<si>{runs}<rPh><t>guide</t></rPh></si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(string_table) - 1}</v></c>'

    def render_row(row_no: int, values: Sequence) -> str:
        columns = [
            prefix + letter
            for prefix in ("", "A")
            for letter in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        ]
        cells = [
            render_cell(f"{column}{row_no}", value)
            for column, value in zip(columns, values)
            if value is not None
        ]
        return f'<row r="{row_no}">{"".join(cells)}</row>' if values else ""

    parts = {}
    sheets_xml = ""
    rels_xml = f'<Relationship Id="s" Type="{_RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    for index, (name, rows) in enumerate(sheets.items()):
        part = f"worksheets/sheet{len(sheets) - index}.xml"
        rows_xml = "".join(
            render_row(row_no, values) for row_no, values in enumerate(rows, 1)
        )
        parts[f"xl/{part}"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        sheets_xml += f'<sheet name="{name}" sheetId="{index + 1}" r:id="r{index}"/>'
        rels_xml += f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="{part}"/>'
    workbook_body = f"<workbookPr {settings}/><sheets>{sheets_xml}</sheets>"
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{_SPREADSHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">{workbook_body}</workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"
    parts["xl/sharedStrings.xml"] = (
        f'<sst xmlns="{_SPREADSHEET_NAMESPACE}">{"".join(string_table)}</sst>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def build_export(
    kind: ExportKind,
    records: Sequence[dict],
    shared_strings: bool = True,
    settings: str = "",
) -> bytes:
    """Serialize records as an export of the given kind, with reversed column order and one extra column."""
    columns = list(reversed(kind.headers))
    rows = [
        ["Remark", *map(kind.headers.get, columns)],
        *[["-", *map(record.get, columns)] for record in records],
    ]
    if kind.encoding:
        buffer = io.StringIO()
        csv.writer(buffer).writerows(rows)
        return buffer.getvalue().encode(kind.encoding)
    sheets = (
        {"Summary": [["Total"]], kind.sheet: rows}
        if kind.sheet
        else {"Export": rows, "Filters": [["None"]]}
    )
    return build_workbook(sheets, shared_strings, settings)


def build_landing_rows(folders: Mapping[str, Mapping[str, bytes]]) -> list[dict]:
    """Build landing table rows from ``{folder: {file_name: content}}``, all under the account ``ann``."""
    files = [
        (folder, name, content)
        for folder, entries in folders.items()
        for name, content in entries.items()
    ]
    return [
        {
            "file_id": file_id,
            "folder": folder,
            "account": "ann",
            "file_name": name,
            "file_bytes": content,
        }
        | {"modified_at": datetime(2024, 9, 13)}
        for file_id, (folder, name, content) in enumerate(files)
    ]


def parse_date(text: str) -> datetime | None:
    """Parse a date in any supported format using the standard library, or return None if it is invalid."""
    for pattern, date_format in _DATE_FORMATS.items():
        if re.fullmatch(pattern, text.strip(" "), re.ASCII):
            try:
                return datetime.strptime(text.strip(" "), date_format)
            except ValueError:
                return None
    return None


def detect_kind(file_name: str) -> ExportKind | None:
    return next(
        (kind for kind in KINDS if re.fullmatch(kind.file_name, file_name)), None
    )


def read_export(kind: ExportKind, content: bytes) -> tuple[str, list[dict]]:
    """Return a file's status and typed rows, parsed independently of the library's readers."""
    if not content:
        return "empty", []
    try:
        grid = (
            _read_csv_grid(content, kind.encoding)
            if kind.encoding
            else _read_sheet_grid(content, kind.sheet)
        )
    except (zipfile.BadZipFile, UnicodeDecodeError, csv.Error):
        return "unreadable", []
    if grid is None:
        return "missing_sheet", []
    header_positions = {
        header: position for position, header in reversed(grid.pop(1, {}).items())
    }
    if not set(kind.required_headers) <= set(header_positions):
        return "missing_columns", []
    rows = []
    for row_no, cells in grid.items():
        texts = {
            column: cells.get(header_positions.get(header), "")
            for column, header in kind.headers.items()
        }
        values = {
            column: _parse_typed_value(text, kind.types.get(column))
            for column, text in texts.items()
        }
        blank_dates = [
            name
            for name in texts
            if kind.types.get(name) == TIMESTAMP and not texts[name].strip(" ")
        ]
        has_bad_value = any(
            values[name] is None and texts[name] not in NULL_TOKENS
            for name in texts
            if name not in blank_dates
        )
        rows.append(
            {
                "row_no": row_no,
                **values,
                **({"bad_value": has_bad_value} if kind.types else {}),
            }
        )
    return "ok", rows


def read_date_cells(kind: ExportKind, content: bytes) -> dict[str, dict[int, str]]:
    """Return the non-blank, non-null cells of each date column in a valid file, keyed by row number."""
    grid = (
        _read_csv_grid(content, kind.encoding)
        if kind.encoding
        else _read_sheet_grid(content, kind.sheet)
    )
    header_positions = {
        header: position for position, header in reversed(grid.pop(1).items())
    }
    date_cells = {}
    for column in (
        name for name, data_type in kind.types.items() if data_type == TIMESTAMP
    ):
        texts = {
            row_no: cells.get(header_positions[kind.headers[column]], "")
            for row_no, cells in grid.items()
        }
        date_cells[column] = {
            row: text
            for row, text in texts.items()
            if text.strip(" ") and text not in NULL_TOKENS
        }
    return date_cells


def _parse_typed_value(text: str, data_type: str | None) -> object:
    if text in NULL_TOKENS:
        return None
    if data_type is None:
        return str(text)
    if data_type == TIMESTAMP:
        is_serial = isinstance(text, StoredNumber)
        return (
            _EXCEL_EPOCH + timedelta(seconds=round(float(text) * 86400))
            if is_serial
            else parse_date(text)
        )
    if not isinstance(text, StoredNumber) and not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)", text
    ):
        return None
    return (
        float(text)
        if data_type == NUMBER
        else Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0
    )


def _read_csv_grid(content: bytes, encoding: str) -> dict[int, dict]:
    text = content.decode("utf-8-sig" if encoding == "UTF-8" else encoding)
    records = filter(None, csv.reader(io.StringIO(text, newline=""), strict=True))
    return {row_no: dict(enumerate(fields)) for row_no, fields in enumerate(records, 1)}


def _read_sheet_grid(content: bytes, sheet_name: str | None) -> dict[int, dict] | None:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(node: minidom.Element, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    def read_cell(cell: minidom.Element) -> str:
        if cell.getAttribute("t") == "s":
            return string_table[int(get_text(cell, "v"))]
        return {
            "inlineStr": get_text(cell, "t"),
            "e": "#N/A",
            "": StoredNumber(get_text(cell, "v")),
        }[cell.getAttribute("t")]

    sheets = [
        sheet
        for sheet in find_elements("xl/workbook.xml", "sheet")
        if sheet_name in (None, sheet.getAttribute("name"))
    ]
    if not sheets:
        return None
    rels_by_id = {
        rel.getAttribute("Id"): rel
        for rel in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    string_table = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    return {
        int(row.getAttribute("r")): {
            re.sub(r"\d", "", cell.getAttribute("r")): read_cell(cell)
            for cell in row.childNodes
        }
        for row in find_elements(
            "xl/" + rels_by_id[sheets[0].getAttribute("r:id")].getAttribute("Target"),
            "row",
        )
        if row.childNodes
    }
