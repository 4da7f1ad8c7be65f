"""Tests for parsing CSV files into cells in the JVM. The malformed files are synthetic."""

import csv
import io
import random
from itertools import chain
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from idlemast.sources import byte_ranges, exports
from idlemast.sources.byte_ranges import ByteRanges
from idlemast.sources.csv_cells import format_csv_line, decode_csv
from idlemast.sources.export_kinds import ExportKind
from tests.comparing import get_physical_plan, records_of, rows_of

UTF8_KIND = ExportKind("pairs", ".*", {"a": "a", "b": "b"}, encoding="UTF-8")
LATIN1_KIND = ExportKind("pairs", ".*", {"a": "a", "b": "b"}, encoding="ISO-8859-1")


def make_file_table(spark, contents: list[bytes], folder: Path | None = None):
    """Build a file DataFrame with the contents in a binary column, or written to disk if `folder` is given."""
    columns = {"file_id": range(len(contents)), "file_bytes": contents}
    if folder:
        paths = [folder / str(file_id) for file_id in columns["file_id"]]
        columns["file_size"] = [
            path.write_bytes(content)
            for path, content in zip(paths, columns.pop("file_bytes"))
        ]
        columns["path"] = [f"file:{path}" for path in paths]
    return spark.createDataFrame(pa.table(columns)).selectExpr(
        "*", "'folder' AS folder", "'name' AS file_name"
    )


@pytest.fixture(params=["whole", "in tiny ranges", "loose in tiny ranges"])
def outcomes(request, spark, tmp_path, monkeypatch):
    def decode_files(
        contents: list[bytes], kind: ExportKind = UTF8_KIND, range_bytes: int = 3
    ) -> dict[bytes, list[tuple] | str]:
        """Map each file's content to its rows if it is valid, otherwise to its status and any missing headers."""
        if "tiny" in request.param:
            monkeypatch.setattr(byte_ranges, "RANGE_BYTES", range_bytes)
            monkeypatch.setattr(byte_ranges, "_PROBE_BYTES", 4)
        files_df = make_file_table(
            spark, contents, tmp_path if "loose" in request.param else None
        )
        results = {}
        for row in records_of(
            exports.decode(files_df, [kind]).orderBy("file_id", "row_no")
        ):
            content = contents[row["file_id"]]
            status = row["status"]
            if status:
                results[content] = (
                    []
                    if status == "ok"
                    else f"{status} {row['missing_headers'] or ''}".strip()
                )
            else:
                results[content].append((row["row_no"], *row["cells"]))
        return results

    return decode_files


def numbered(records) -> list[tuple]:
    """Return the row number and first two fields of each record. Empty and missing fields become null."""
    return [
        (row_no, *[field or None for field in [*fields, ""][:2]])
        for row_no, fields in enumerate(records, 2)
    ]


def test_parses_records_and_reports_file_status(outcomes):
    expected = {
        b"b,x,a,b\n1,2,3,4": [(2, "3", "1")],
        b'\xef\xbb\xbf"a",b\r\n\r\n1\r\n\n1,2,3\r\n': [(2, "1", None), (3, "1", "2")],
        b'\na,b\n"x,""y""\r\n\nz",back\\\n': [(2, 'x,"y"\r\n\nz', "back\\")],
        b'a,b\n5" pipe,lone\rreturn\n': [(2, '5" pipe', "lone\rreturn")],
        b'a,b\n""\n \n,\n': [(2, None, None), (3, " ", None), (4, None, None)],
        b"a,b": [],
        b'\n\n\n\n\n"x\n\n""\ny",b,"z\n",a\n1,2,3,4\n': [(2, "4", "2")],
        'a,b\n"x"y"z,\uffff€\ufeff\n#,\r'.encode(): [
            (2, 'xy"z', "\uffff€\ufeff"),
            (3, "#", "\r"),
        ],
        b"a,b\n1,2\n3,4\n5,\xff\n": "unreadable",
        b"": "empty",
        b'x\n1,"cut off': "unreadable",
        b'a,b\n1,"cut off\n\n': "unreadable",
        "a,b\n1,2".encode("utf-16"): "unreadable",
        b"B,a \n1,2": "missing_columns a|b",
        b"\n": "missing_columns a|b",
    }
    assert outcomes(list(expected)) == expected


def test_latin1_bytes_decode_to_matching_code_points(outcomes):
    content = b"a,b\n\\n," + bytes(range(128, 256))
    assert outcomes([content], LATIN1_KIND) == {
        content: [(2, "\\n", "".join(map(chr, range(128, 256))))]
    }


def test_random_input_matches_stdlib_csv_reader(outcomes):
    rng, expected = random.Random(0), {}
    for _ in range(1500):
        body = "".join(
            rng.choices([*' ,,""\n\\aé\x00\x85', "\r\n"], k=rng.randrange(14))
        )
        # The appended blank line parses as an empty record unless it falls inside an unterminated quote.
        *records, last_record = csv.reader(
            chain(io.StringIO(body, newline="\n"), ["\n"])
        )
        expected[f"a,b\n{body}".encode()] = (
            "unreadable" if last_record else numbered(filter(None, records))
        )
    assert outcomes(list(expected)) == expected


def test_written_csv_round_trips(spark, outcomes):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices(' ,"\r\n\\aé\x00\x85', k=rng.randrange(6))) for _ in "ab"]
        for _ in range(500)
    ]
    lines_df = spark.createDataFrame(records, "a string, b string").select(
        format_csv_line(F.array("a", "b"))
    )
    contents = ["\n".join(["a,b", *[line for (line,) in lines_df.collect()]]).encode()]
    for quoting in (csv.QUOTE_ALL, csv.QUOTE_MINIMAL):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows([("a", "b"), *records])
        contents.append(buffer.getvalue().encode())
    assert list(outcomes(contents, range_bytes=50).values()) == [numbered(records)] * 3


def test_fields_and_lines_can_span_multiple_byte_ranges(outcomes):
    long_field = 'x"\n' * 400_000
    expected = {
        b'a,b\n1,"'
        + long_field.replace('"', '""').encode()
        + b'"': [(2, "1", long_field)],
        b"a,b\n1,2" + b"," * 300_000 + b"\n3,4": [(2, "1", "2"), (3, "3", "4")],
    }
    assert outcomes(list(expected), range_bytes=50_000) == expected


def test_single_file_is_parsed_by_multiple_jvm_tasks(spark, many_tasks, monkeypatch):
    monkeypatch.setattr(byte_ranges, "RANGE_BYTES", 1000)
    files_df = exports.with_kind(
        make_file_table(spark, [b"a,b\n" + b'1,"two\nlines"\n' * 7000]), [UTF8_KIND]
    )
    assert (
        max(
            size
            for (size,) in rows_of(
                ByteRanges(files_df).read().select(F.length("bytes"))
            )
        )
        < 1020
    )

    decoded_df = decode_csv(
        files_df, files_df.drop("file_bytes"), [UTF8_KIND], keep_rows=True
    ).filter("row_no IS NOT NULL")
    partition_counts = [
        count
        for _, count in rows_of(decoded_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_counts) == 7000 and max(partition_counts) < 2000
    assert "from_csv" in get_physical_plan(
        decoded_df
    ) and "Arrow" not in get_physical_plan(decoded_df)

    status_df = decode_csv(
        files_df, files_df.drop("file_bytes"), [UTF8_KIND], keep_rows=False
    ).select("status", "data_rows")
    assert rows_of(status_df) == [("ok", 7000)]
