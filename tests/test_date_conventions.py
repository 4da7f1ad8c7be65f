"""Test per-file date convention inference against hand-computed cases and a reference reader. Edge cases are synthetic."""

import io
import re
import zipfile
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

from idlemast.plans.exports import jobs
from idlemast.sources.export_kinds import DECOM, LEASES, SITES
from tests.comparing import assert_rows_equal, records_of
from tests.export_files import (
    RawCell,
    StoredNumber,
    read_date_cells,
    build_export,
    detect_kind,
    parse_date,
    read_export,
)
from tests.portfolios import vacant_tower
from tests.test_exports import NAMES, make_download_folder, write_landing


def swapped(text: str) -> str:
    return re.sub(r"^( *)(\d+)/(\d+)/", r"\1\3/\2/", text)


def parse_by_day_order(text: str) -> dict[str, datetime]:
    candidates = {
        "month_first": parse_date(text),
        "day_first": parse_date(swapped(text)),
    }
    return {order: value for order, value in candidates.items() if value}


def reference_date_readings(
    cells: dict[int, str], date_system: int | None
) -> list[tuple]:
    """Return (row number, text, date system, day/month order, value, outcome) for each cell in a column."""
    text_cells = {
        row_no: text
        for row_no, text in cells.items()
        if not isinstance(text, StoredNumber)
    }
    candidates_by_row = {
        row_no: parse_by_day_order(text) for row_no, text in text_cells.items()
    }
    vote_margin = sum(
        ("day_first" in orders) - ("month_first" in orders)
        for orders in candidates_by_row.values()
    )
    order = (
        "day_first"
        if vote_margin > 0
        else "month_first" if vote_margin else "undecided"
    )
    rows = []
    for row_no, text in cells.items():
        if row_no not in text_cells:
            epoch = (
                datetime(1904, 1, 1) if date_system == 1904 else datetime(1899, 12, 30)
            )
            value = epoch + timedelta(seconds=round(float(text) * 86400))
            outcome = "parsed"
        elif not (candidates := candidates_by_row[row_no]):
            value, outcome = None, "unreadable"
        elif len(candidates) == 1:
            (value,), outcome = candidates.values(), (
                "parsed" if order in candidates else "conflicting"
            )
        else:
            value = candidates.get(order, candidates["month_first"])
            outcome = "ambiguous" if len(set(candidates.values())) == 2 else "parsed"
        rows.append(
            (row_no, text_cells.get(row_no), date_system, order, value, outcome)
        )
    return rows


def test_inferred_dates_match_reference_reader(spark, sample_tables):
    expected = []
    for file in pq.read_table(f"{sample_tables}/export_files.parquet").to_pylist():
        kind, content, date_system = (
            detect_kind(file["file_name"]),
            file["file_bytes"],
            None,
        )
        if kind in (SITES, LEASES, DECOM) and read_export(kind, content)[0] == "ok":
            if kind is not DECOM:
                workbook_xml = zipfile.ZipFile(io.BytesIO(content)).read(
                    "xl/workbook.xml"
                )
                date_system = (
                    1904 if re.search(rb'date1904="(1|true)"', workbook_xml) else 1900
                )
            for column, cells in read_date_cells(kind, content).items():
                expected += [
                    (file["file_id"], row[0], column, *row[1:])
                    for row in reference_date_readings(cells, date_system)
                ]
    actual_df = jobs.infer_export_dates(spark, sample_tables)
    assert [
        dtype for _, dtype in actual_df.dtypes
    ] == "bigint bigint string string int string timestamp_ntz string".split()
    assert_rows_equal(actual_df, expected)


def test_order_is_inferred_per_column_and_day_month_swap_changes_only_the_order(
    spark, tmp_path
):
    cases = [
        ("25/04/2020", datetime(2020, 4, 25), "parsed"),
        ("25/04/2020", datetime(2020, 4, 25), "parsed"),
        (" 3/4/2020 1:05 PM", datetime(2020, 4, 3, 13, 5), "ambiguous"),
        ("04/26/2020", datetime(2020, 4, 26), "conflicting"),
        ("5/5/2020", datetime(2020, 5, 5), "parsed"),
        ("2020-03-04", datetime(2020, 3, 4), "parsed"),
        ("31/02/2020", None, "unreadable"),
    ]
    termination_cases = {
        "3/4/2020": (datetime(2020, 3, 4), "ambiguous"),
        1.5: (datetime(1904, 1, 2, 12), "parsed"),
    }
    termination_cases |= {
        "13/1/2020": (datetime(2020, 1, 13), "conflicting"),
        "1/13/2020": (datetime(2020, 1, 13), "conflicting"),
    }
    termination_cases |= {1e300: (None, "unreadable")}
    leases = [{"commencement_date": text} for text, *_ in cases] + [
        {"termination_date": cell} for cell in termination_cases
    ]
    leases += [
        {"termination_date": cell}
        for cell in ("N/A", "  ", RawCell('t="e"><v>#REF!</v>'))
    ]
    files = {
        "Tenant_a.xlsx": build_export(LEASES, leases, settings='date1904="1"'),
        "Project1.csv": build_export(
            DECOM, [{"created_at": swapped(text)} for text, *_ in cases]
        ),
        "Site_a.xlsx": build_export(SITES, [], settings='date1904="true"'),
        "Site_b.xlsx": build_export(SITES, [], settings='date1904="0"'),
    }
    actual_df = jobs.infer_export_dates(
        spark, write_landing(tmp_path, {"a": files}), f"{tmp_path}/out"
    ).drop("file_id", "row_no")
    expected = [
        ("commencement_date", text, 1904, "day_first", *result)
        for text, *result in cases
    ]
    expected += [
        ("created_at", swapped(text), None, "month_first", *result)
        for text, *result in cases
    ]
    for cell, result in termination_cases.items():
        expected.append(
            (
                "termination_date",
                cell if isinstance(cell, str) else None,
                1904,
                "undecided",
                *result,
            )
        )
    assert_rows_equal(actual_df, expected)
    conventions_df = spark.read.parquet(f"{tmp_path}/out/date_conventions").select(
        "file_name", "day_first_columns"
    )
    assert_rows_equal(
        conventions_df, [("Tenant_a.xlsx", ["commencement_date"]), ("Site_a.xlsx", [])]
    )


def test_report_infers_dates_only_when_enabled(spark, tmp_path):
    ended_leases = [
        {"site_no": "T1", "termination_date": "03/04/2020"},
        {"site_no": "T9", "termination_date": "25/04/2020"},
    ]
    sites_1904 = build_export(
        SITES, [vacant_tower("T1", date_start=36525)], settings='date1904="1"'
    )
    folders = {
        "day first": make_download_folder(leases=ended_leases),
        "1904": make_download_folder() | {NAMES["sites"]: sites_1904},
    }
    folders["mistyped"] = make_download_folder(
        leases=[{"site_no": "T9", "termination_date": "30/2/2024"}]
    )
    landing_dir = write_landing(tmp_path, folders)

    def get_vacant_since_by_folder(**options: bool) -> dict[str, date]:
        reports_df = jobs.vacancy_report_from_exports(
            spark, landing_dir, f"{tmp_path}/out", **options
        )
        return {row["folder"]: row["vacant_since"] for row in records_of(reports_df)}

    assert get_vacant_since_by_folder() == {"1904": date(1999, 12, 31)}
    assert get_vacant_since_by_folder(infer_dates=True) == {
        "1904": date(2004, 1, 1),
        "day first": date(2020, 4, 3),
    }
    conventions_df = spark.read.parquet(f"{tmp_path}/out/date_conventions").select(
        "folder", "kind", "date_system"
    )
    assert_rows_equal(
        conventions_df, [("1904", "sites", 1904), ("day first", "leases", 1900)]
    )
