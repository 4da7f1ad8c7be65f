"""Tests for parsing workbooks into cells. The corrupt files are synthetic."""

import sys
import tracemalloc

import pytest

from idlemast.sources import cells
from idlemast.sources.cells import WorkbookLayout, read_file
from tests.export_files import RawCell, build_workbook

SHEET_LAYOUT = WorkbookLayout(headers=("a", "b"), required=("a", "b"))


def read_cell_rows(content: bytes, layout: WorkbookLayout) -> list[tuple]:
    *chunks, (verdict, _) = read_file(content, layout)
    rows = [(row_no, *values) for _, chunk in chunks for row_no, values, _ in chunk]
    assert (verdict["status"], verdict["data_rows"], sorted(verdict["headers"])) == (
        "ok",
        len(rows),
        ["a", "b"],
    )
    return rows


@pytest.mark.parametrize("shared_strings", [True, False])
def test_parses_sheet_cells(shared_strings):
    rows = [
        ["b", *[None] * 26, "a", "b"],
        [" two\r\nlines & <more> ", *[None] * 26, 1.5, "ignored"],
        [],
        [None, RawCell('s="1">')],
        [RawCell('t="e"><v>#DIV/0!</v>')],
        [RawCell('t="str"><f>UPPER("x")</f><v>X</v>')],
        [RawCell('t="b"><v>1</v>')],
        [None, "only in another column"],
    ]
    content = build_workbook(
        {"Data": rows, "Other": [["a", "b"], ["wrong", "sheet"]]}, shared_strings
    )
    expected = [
        (2, "1.5", rows[1][0]),
        (5, None, None),
        (6, None, "X"),
        (7, None, "TRUE"),
        (8, None, None),
    ]
    assert read_cell_rows(content, SHEET_LAYOUT) == expected
    assert read_cell_rows(content, SHEET_LAYOUT._replace(sheet="Other")) == [
        (2, "wrong", "sheet")
    ]


@pytest.mark.parametrize(
    ("content", "layout", "verdict"),
    [
        (b"", SHEET_LAYOUT, {"status": "empty"}),
        (b"a,b\n1,2", SHEET_LAYOUT, {"status": "unreadable"}),
        (
            build_workbook({"Data": [["a", "b"]]})[:-30],
            SHEET_LAYOUT,
            {"status": "unreadable"},
        ),
        (
            build_workbook({"Data": [["a", "b"], [RawCell("><v>")]]}),
            SHEET_LAYOUT,
            {"status": "unreadable"},
        ),
        (
            build_workbook({"data": [["a", "b"]]}),
            SHEET_LAYOUT._replace(sheet="Data"),
            {"status": "missing_sheet"},
        ),
        (
            build_workbook({"Data": [["a"]]}),
            SHEET_LAYOUT,
            {"status": "missing_columns", "missing_headers": "b"},
        ),
    ],
    ids=lambda value: value["status"] if isinstance(value, dict) else "",
)
def test_invalid_files_return_status_and_no_rows(content, layout, verdict):
    assert list(read_file(content, layout)) == [(verdict, [])]


def test_single_byte_corruption_does_not_raise():
    content = build_workbook({"Data": [["a", "b"], ["text", 1]]})
    for offset in range(len(content)):
        for value in (0, 1, 12, 14, 255):
            *_, (verdict, _) = read_file(
                content[:offset] + bytes([value]) + content[offset + 1 :], SHEET_LAYOUT
            )
            assert verdict["status"] in ("ok", "unreadable")


def test_internal_reader_errors_propagate(monkeypatch):
    monkeypatch.setattr(cells, "_rich_text", None)
    with pytest.raises(TypeError):
        list(read_file(build_workbook({"Data": [["a", "b"]]}), SHEET_LAYOUT))


def test_streams_large_sheet_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(cells, "ROWS_PER_CHUNK", 200)
    monkeypatch.setattr(cells, "_UNPACKED_BLOCKS", 2)

    def measure_peak_bytes(row_count: int) -> int:
        content, rows_read = (
            build_workbook(
                {"Data": [["a", "b"], *[[f"tower {n}", n] for n in range(row_count)]]}
            ),
            0,
        )
        tracemalloc.start()
        for _, rows in read_file(content, SHEET_LAYOUT):
            assert [values[0] for _, values, _ in rows] == [
                f"tower {rows_read + n}" for n in range(len(rows))
            ]
            rows_read += len(rows)
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert rows_read == row_count
        return peak

    assert measure_peak_bytes(20_000) < 1.25 * measure_peak_bytes(2000)


@pytest.mark.parametrize("shared_strings", [True, False])
@pytest.mark.parametrize("bytes_per_read", [1, 7, 100, 2**14])
def test_parses_rows_across_read_buffer_boundaries(
    monkeypatch, bytes_per_read, shared_strings
):
    monkeypatch.setattr(cells, "_XML_BYTES_PER_READ", bytes_per_read)
    rows = [
        ["a", "b"],
        ["twice", 1],
        ["twice", 1],
        [],
        [None, "line\r\nbreak"],
        ["", 2],
        ["last", None],
    ]
    expected = [
        (2, "twice", "1"),
        (3, "twice", "1"),
        (5, None, "line\r\nbreak"),
        (6, None, "2"),
        (7, "last", None),
    ]
    assert (
        read_cell_rows(build_workbook({"Data": rows}, shared_strings), SHEET_LAYOUT)
        == expected
    )
    expected_verdict = {"status": "missing_columns", "missing_headers": "a|b"}
    assert list(read_file(build_workbook({"Data": []}), SHEET_LAYOUT)) == [
        (expected_verdict, [])
    ]


def test_column_lookup_matches_letter_to_number_conversion():
    assert [
        cells._column_letters_to_number(letters) for letters in [*cells._COLUMNS, "AAA"]
    ] == [*cells._COLUMNS.values(), 703]


def test_numeric_cells_avoid_per_cell_python_calls():
    row_count, column_count = 100, 50
    content = build_workbook(
        {"Data": [["a", "b"], *[list(range(column_count))] * row_count]}
    )
    events = []
    sys.setprofile(lambda frame, event, arg: events.append(event))
    try:
        actual = read_cell_rows(content, SHEET_LAYOUT)
    finally:
        sys.setprofile(None)
    assert actual == [(row_no, "0", "1") for row_no in range(2, row_count + 2)]
    assert events.count("call") < row_count * column_count / 2
