"""Tests for selecting, validating and loading exports and building reports from them. Malformed files are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from idlemast import MissingColumnsError, catalog
from idlemast.plans.exports import jobs
from idlemast.schemas import ADDED_HEADERS, SITE_HEADERS
from idlemast.sources import (
    cells,
    export_kinds,
    exports,
    folder_outputs,
    folders,
    storage,
)
from idlemast.sources.csv_files import read_csv_export
from idlemast.sources.export_kinds import KINDS
from idlemast.sources.landing import select_exports, read_landing
from idlemast.streaming.jobs import stream_export_ingest
from idlemast.workspace import materialize
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    records_of,
    rows_of,
    run_sql,
)
from tests.export_files import (
    RawCell,
    build_export,
    detect_kind,
    build_landing_rows,
    read_export,
    build_workbook,
)
from tests.portfolios import AS_OF, vacant_tower, write_tables
from tests.work_done import rows_made

SCAN_JOBS = {
    "sites": jobs.scan_site_workbooks,
    "leases": jobs.scan_lease_workbooks,
    "deals": jobs.scan_deal_csv,
    "needs": jobs.scan_need_csv_latin1,
    "decom": jobs.scan_decom_csv,
    "financials": jobs.scan_financial_workbooks,
    "neighbors": jobs.scan_proximity_sheet,
}
NAMES = {
    "sites": "Site_ann_20240913.xlsx",
    "leases": "Tenant_ann_20240913.xlsx",
    "deals": "Leasing Project9_13_2024, 9_00_00 AM.csv",
    "needs": "Carrier Need.csv",
    "decom": "Project9_13_2024, 9_00_00 AM.csv",
    "financials": "data.xlsx",
    "neighbors": "CMAResult.xlsx",
}


def write_landing(
    landing_dir: Path, files_by_folder: dict[str, dict[str, bytes]]
) -> str:
    return write_tables(
        landing_dir, {"export_files": build_landing_rows(files_by_folder)}
    )


def loose(landing_dir: Path, folder: str, files: dict[str, bytes]) -> str:
    (landing_dir / "ann" / folder).mkdir(parents=True)
    for name, content in files.items():
        (landing_dir / "ann" / folder / name).write_bytes(content)
    return str(landing_dir)


def make_download_folder(**tables: list[dict]) -> dict[str, bytes]:
    """Build the files of a complete download folder, with one vacant tower by default."""
    tables = {"sites": [vacant_tower("T1", site_name="Oak, Hill")], **tables}
    return {
        NAMES[kind.name]: build_export(kind, tables.get(kind.name, []))
        for kind in KINDS
    }


@pytest.fixture(scope="module")
def sample_files(sample_tables) -> list[dict]:
    files = pq.read_table(f"{sample_tables}/export_files.parquet").to_pylist()
    for file in files:
        kind = detect_kind(file["file_name"])
        file["kind"] = kind and kind.name
        file["status"], file["rows"] = (
            read_export(kind, file["file_bytes"]) if kind else ("ignored", [])
        )
    return files


@pytest.mark.parametrize("kind", SCAN_JOBS)
def test_scans_match_reference_reader(
    spark, sample_tables, sample_files, tmp_path, kind
):
    files = [file for file in sample_files if file["kind"] == kind]
    expected = [
        (file["file_id"], *row.values()) for file in files for row in file["rows"]
    ]
    assert_rows_equal(SCAN_JOBS[kind](spark, sample_tables, str(tmp_path)), expected)
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_files/{kind}").select(
        "file_id", "status"
    )
    assert_rows_equal(
        rejected_df,
        [(file["file_id"], file["status"]) for file in files if file["status"] != "ok"],
    )


def test_validation_matches_reference_reader(
    spark, sample_tables, sample_files, tmp_path
):
    validation_df = jobs.export_validation(spark, sample_tables, str(tmp_path))
    expected = [
        (
            file["file_id"],
            file["kind"],
            file["status"],
            len(file["rows"]) if file["status"] == "ok" else None,
        )
        for file in sample_files
    ]
    assert_rows_equal(
        validation_df.select("file_id", "kind", "status", "data_rows"), expected
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_files/all").select(
        "file_id", "kind", "status"
    )
    assert_rows_equal(
        rejected_df, [row[:3] for row in expected if row[2] not in ("ok", "ignored")]
    )


def test_folder_reports_match_reference_sql_on_selected_files(
    spark, sample_tables, sample_files, tmp_path
):
    reports_df = jobs.vacancy_report_from_exports(spark, sample_tables)
    files_by_id = {file["file_id"]: file for file in sample_files}
    selections = [
        selection
        for job in ("dated_snapshot", "latest_snapshot")
        for selection in run_sql(
            catalog.get_reference_sql(job), sample_tables
        ).to_pylist()
    ]
    expected = []
    for folder in {selection["folder"] for selection in selections}:
        selected_files = [
            files_by_id.get(selection["file_id"])
            for selection in selections
            if selection["folder"] == folder
        ]
        is_complete = all(file and file["status"] == "ok" for file in selected_files)
        if is_complete and not any(
            row.get("bad_value") for file in selected_files for row in file["rows"]
        ):
            tables = {
                file["kind"]: [
                    row
                    | {
                        "src_order": row["row_no"],
                        "created_date": str(row.get("created_at")),
                    }
                    for row in file["rows"]
                ]
                for file in selected_files
            }
            used_fallback = any(
                selection.get("is_fallback")
                for selection in selections
                if selection["folder"] == folder
            )
            report = run_sql(
                catalog.get_reference_sql("vacancy_report"),
                write_tables(tmp_path / folder, tables),
            )
            expected += [
                row | {"folder": folder, "used_fallback": used_fallback}
                for row in report.to_pylist()
            ]
    assert expected
    assert_rows_equal(
        reports_df, [[row[column] for column in reports_df.columns] for row in expected]
    )


def test_invalid_folders_are_rejected_with_reason_without_blocking_others(
    spark, tmp_path
):
    fallback_files = make_download_folder()
    fallback_files["Site_ann_20240906.xlsx"] = fallback_files.pop(NAMES["sites"])
    files_by_folder = {
        "good": make_download_folder()
        | {
            "data.xlsx": b"damaged",
            "data (1).xlsx": make_download_folder()["data.xlsx"],
        },
        "late/ & odd=name": fallback_files,
        "é" * 300: make_download_folder(),
        "leased": make_download_folder(leases=[{"site_no": "T1", "is_active": "Yes"}]),
        "incomplete": {
            name: content
            for name, content in make_download_folder().items()
            if name != NAMES["needs"]
        },
        "damaged": make_download_folder() | {NAMES["deals"]: b'Site Number,"'},
        "mistyped": make_download_folder(
            leases=[{"site_no": "T9", "termination_date": "2/30/2024"}]
        ),
    }
    landing_dir = write_landing(tmp_path / "in", files_by_folder)
    output_dir = tmp_path / "out"
    for _ in range(2):
        reports_df = jobs.vacancy_report_from_exports(
            spark, landing_dir, str(output_dir)
        )
    expected = [
        ("good", "T1", False),
        ("late/ & odd=name", "T1", True),
        ("é" * 300, "T1", False),
    ]
    assert_rows_equal(reports_df.select("folder", "site_no", "used_fallback"), expected)
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/folder_reports").select(reports_df.columns),
        rows_of(reports_df),
    )
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/rejected_folders").select(
            "folder", "kind", "reason"
        ),
        [
            ("incomplete", "needs", "no_file"),
            ("damaged", "deals", "unreadable"),
            ("mistyped", "leases", "bad_value"),
        ],
    )
    path_records = records_of(spark.read.parquet(f"{output_dir}/folder_paths"))
    part_files = {
        (row["folder"], row["form"]): sorted((output_dir / row["path"]).glob("part-*"))
        for row in path_records
    }
    assert len(part_files) == len({file for (file,) in part_files.values()}) == 10
    assert len(part_files["leased", "display"][0].read_text().splitlines()) == 1
    for folder, *_ in expected:
        expected_request_csv = (
            'SiteNumber,SiteName,Latitude,Longitude,Radius\nT1,"Oak, Hill",,,0.5\n'
        )
        assert part_files[folder, "request"][0].read_text() == expected_request_csv
        assert len(part_files[folder, "display"][0].read_text().splitlines()) == 2
        report_table = pq.ParquetFile(part_files[folder, "report"][0]).read(
            ["folder", "extra_columns"]
        )
        assert rows_of(report_table) == [(folder, [("Remark", "-")])]


def test_readable_report_preserves_extra_columns_per_folder(
    spark, tmp_path, many_tasks, monkeypatch
):
    monkeypatch.setattr(folder_outputs, "ROWS_PER_FILE", 4)
    known_headers = list(SITE_HEADERS.values())
    extra_value = ' a,"b"\r\né '
    header = [
        'City, "old"',
        *known_headers[:5],
        "Legal",
        None,
        "Height",
        "Naked Status",
        *known_headers[5:],
        "Height",
    ]
    towers = [
        [vacant_tower(f"T{i:02}").get(name) for name in SITE_HEADERS]
        for i in reversed(range(11))
    ]
    wide_sheet = [
        header,
        *[
            [extra_value, *tower[:5], "x", "x", "N/A", "x", *tower[5:], 90]
            for tower in towers
        ],
    ]
    base_sheet = [
        known_headers,
        [vacant_tower("P", latitude=1.5).get(name) for name in SITE_HEADERS],
    ]
    files_by_folder = {
        name: make_download_folder() | {NAMES["sites"]: build_workbook({"S": rows})}
        for name, rows in zip("ab", [wide_sheet, base_sheet])
    }
    files_by_folder["failed"] = make_download_folder() | {"data (2).xlsx": b""}
    actual_df = jobs.readable_report_from_exports(
        spark, write_landing(tmp_path / "in", files_by_folder), f"{tmp_path}/out"
    )

    def join_headers(*site_headers: str) -> str:
        return "|".join(
            [
                *site_headers,
                "Latitude",
                "Longitude",
                "Acquisition Name",
                *ADDED_HEADERS.values(),
            ]
        )

    common_values = (
        "Always Naked",
        None,
        "01/01/2016",
        105,
        0,
        False,
        None,
        0,
        None,
        None,
        None,
    )
    wide_headers = join_headers('City, "old"', "Site No", "Date Start", "Height")
    expected = [
        (
            "a",
            "09-13-24",
            i + 1,
            f"T{i:02}",
            wide_headers,
            f"{extra_value}|",
            *common_values,
        )
        for i in range(11)
    ]
    assert_rows_equal(
        actual_df,
        [
            *expected,
            (
                "b",
                "09-13-24",
                1,
                "P",
                join_headers("Site No", "Date Start"),
                None,
                *common_values,
            ),
        ],
    )
    (part_file,) = tmp_path.glob("out/folder_displays/09-13-24/portfolio=b-*/part-*")
    assert (
        part_file.read_text()
        .splitlines()[1]
        .startswith("P,01/01/2016,1.5,,,Always Naked,,01/01/2016,105,8,0,false,")
    )
    assert (
        len(list(tmp_path.glob("out/folder_displays/09-13-24/portfolio=a-*/part-*")))
        == 3
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.export_validation,
        jobs.dated_snapshot,
        jobs.latest_snapshot,
        stream_export_ingest,
        jobs.scan_deal_csv,
    ],
)
def test_empty_files_are_handled_the_same_on_disk_and_in_table(spark, tmp_path, job):
    files = make_download_folder(deals=[{"site_no": "T1"}]) | {
        "data (999).xlsx": b"",
        "Site_ann_20240913_z+%20é.xlsx": b"",
    }
    expected_df = job(
        spark, write_landing(tmp_path / "table", {"ann/a b+[c]": files})
    ).drop("file_id")
    assert_rows_equal(
        job(spark, loose(tmp_path / "loose", "a b+[c]", files)).drop("file_id"),
        rows_of(expected_df),
    )


def test_small_workbooks_are_decoded_in_multiple_tasks(spark, tmp_path):
    landing_dir = write_landing(
        tmp_path, {f"folder {i}": make_download_folder() for i in range(6)}
    )
    decoded_df = exports.decode(read_landing(spark, landing_dir)).selectExpr(
        "kind", "input_file_name() AS task"
    )
    assert (
        len({row["task"] for row in records_of(decoded_df) if row["kind"] == "sites"})
        > 1
    )


def test_files_on_disk_are_listed_recursively_on_executors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "listed_files", None)
    visible_sizes = {f"a{n % 3}/f%20{n}/deeper/é {n}.csv": n for n in range(30)} | {
        "top.txt": 1,
        "_day=1/x": 0,
    }
    for name, size in (
        visible_sizes | {"a0/.hidden": 1, "_temporary/x": 1, "a0/x._COPYING_": 1}
    ).items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * size)
    (tmp_path / "vacant folder").mkdir()
    files_df = read_landing(spark, str(tmp_path))
    assert_rows_equal(
        files_df.select("path", "file_size"),
        [(f"file:{tmp_path}/{name}", size) for name, size in visible_sizes.items()],
    )
    assert not any(str(tmp_path) in file for file in files_df.inputFiles())
    with pytest.raises(FileNotFoundError):
        read_landing(spark, f"{tmp_path}/absent")


def test_falls_back_to_spark_reader_when_tasks_cannot_reach_storage(
    spark, tmp_path, monkeypatch
):
    landing_dir = loose(
        tmp_path,
        "a b+[c]",
        make_download_folder(deals=[{"site_no": "T1"}]) | {"data (9).xlsx": b""},
    )
    expected = rows_of(jobs.export_validation(spark, landing_dir))
    monkeypatch.setattr(storage, "is_reachable", lambda spark, path: False)
    assert_rows_equal(jobs.export_validation(spark, landing_dir), expected)


def test_unselected_files_are_not_split_or_opened(spark, tmp_path):
    stale_files = {
        f"Leasing Project1_{day}_2024.csv": b"old" for day in range(1, 30)
    } | {"Site_ann_20200101.xlsx": b"old"}
    table_files_df = read_landing(
        spark,
        write_landing(
            tmp_path / "table", {"north": make_download_folder() | stale_files}
        ),
    )
    disk_files_df = read_landing(
        spark, loose(tmp_path / "loose", "north", make_download_folder() | stale_files)
    )
    for name in stale_files:
        (tmp_path / "loose" / "ann" / "north" / name).unlink()
    for files_df in (table_files_df, disk_files_df):
        selected_df = materialize(select_exports(files_df, AS_OF).select("file_id"))
        with rows_made(spark, "Generate") as row_counts:
            decoded_df = exports.decode(files_df, chosen=selected_df)
        assert (
            rows_of(exports.get_validation_results(decoded_df).select("status"))
            == [("ok",)] * 7
        )
        # The largest Generate output is the four workbook status rows plus the one tower row.
        assert max(row_counts) == 5


def test_workbook_with_corrupt_last_row_yields_no_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cells, "ROWS_PER_CHUNK", 10)
    leases = [{"site_no": f"T{i}", "termination_date": "soon"} for i in range(35)]
    corrupt_workbook = build_export(
        export_kinds.LEASES, [*leases, {"site_no": RawCell('t="s"><v>9999</v>')}]
    )
    landing_dir = write_landing(
        tmp_path,
        {
            "a": {
                "Tenant_1.xlsx": corrupt_workbook,
                "Tenant_2.xlsx": build_export(export_kinds.LEASES, leases),
            }
        },
    )
    assert_rows_equal(
        jobs.scan_lease_workbooks(spark, landing_dir, f"{tmp_path}/out").select(
            "file_id"
        ),
        [(1,)] * 35,
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/quarantine/leases_files").select("file_id"),
        [(1,)] * 35,
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected_files/leases")
    assert_rows_equal(rejected_df.select("file_id", "status"), [(0, "unreadable")])


def test_folder_on_disk_with_empty_download_is_rejected(spark, tmp_path):
    landing_dir = loose(
        tmp_path / "in", "north", make_download_folder() | {"data (999).xlsx": b""}
    )
    assert jobs.vacancy_report_from_exports(
        spark, landing_dir, f"{tmp_path}/out"
    ).isEmpty()
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected_folders").select(
        "folder", "kind", "reason"
    )
    assert_rows_equal(rejected_df, [("ann/north", "financials", "empty")])


def test_landing_area_can_be_a_directory_of_raw_files(spark, tmp_path):
    landing_dir = loose(
        tmp_path,
        "north",
        make_download_folder(deals=[{"site_no": "T1", "carrier": "Sprint"}]),
    )
    reports_df = jobs.vacancy_report_from_exports(spark, landing_dir)
    assert_rows_equal(
        reports_df.select("folder", "site_no", "open_deals", "tmo_deal"),
        [("ann/north", "T1", 1, True)],
    )


def test_snapshots_select_files_by_date_and_version(spark, tmp_path):
    names_by_folder = {
        "a": "Site_ann_20240913.xlsx|Site_ann_20240913 (1).xlsx|Site_ann_20240906.xlsx|Tenant_ann_20240906.xlsx|"
        "Tenant_bob_20240913.xlsx|Project9_13_2024.CSV|data.xlsx|data (9).xlsx|data (10).xlsx|data  (11).xlsx|"
        "database.xlsx|Data (12).xlsx|data (1234567890).xlsx|Carrier Need(2).csv|Carrier Need (2).csv|CMAResult.xlsx\n",
        "b": "notes.txt",
    }
    landing_dir = write_landing(
        tmp_path,
        {
            folder: dict.fromkeys(names.split("|"), b"")
            for folder, names in names_by_folder.items()
        },
    )
    dated_df = jobs.dated_snapshot(spark, landing_dir)
    latest_df = jobs.latest_snapshot(spark, landing_dir)
    assert_rows_equal(
        dated_df.dropna().select("file_name", "is_fallback"),
        [("Site_ann_20240913.xlsx", False), ("Tenant_ann_20240906.xlsx", True)],
    )
    assert_rows_equal(
        latest_df.dropna().select("file_name", "version", "candidates"),
        [("data (10).xlsx", 10, 3), ("Carrier Need(2).csv", 2, 2)],
    )
    assert_matches_sql(
        dated_df, catalog.get_reference_sql("dated_snapshot"), landing_dir
    )
    assert_matches_sql(
        latest_df, catalog.get_reference_sql("latest_snapshot"), landing_dir
    )
    no_fallback_df = jobs.dated_snapshot(
        spark, landing_dir, date(2024, 9, 13), fallback_day=date(2024, 9, 13)
    )
    assert_rows_equal(
        no_fallback_df.dropna().select("file_name"), [("Site_ann_20240913.xlsx",)]
    )


def test_amounts_are_rounded_to_cents_or_quarantined(spark, tmp_path):
    valid_amounts = {
        2.675: "2.68",
        "-0.005": "-0.01",
        "+12": "12.00",
        RawCell("><v>1.2345E3</v>"): "1234.50",
    }
    invalid_amounts = ["(1,204.50)", " 12", "1e3", "12\n", "Infinity", 1e20]
    missing_amounts = ["N/A", RawCell('t="e"><v>#REF!</v>'), None]
    records = [
        {"monthly_cam": amount}
        for amount in [*valid_amounts, *invalid_amounts, *missing_amounts]
    ]
    landing_dir = write_landing(
        tmp_path, {"a": {"data.xlsx": build_export(export_kinds.FINANCIALS, records)}}
    )
    loaded_rows = records_of(
        jobs.scan_financial_workbooks(spark, landing_dir, f"{tmp_path}/out").orderBy(
            "row_no"
        )
    )
    expected = (
        [(Decimal(amount), False) for amount in valid_amounts.values()]
        + [(None, True)] * 6
        + [(None, False)] * 3
    )
    assert [(row["monthly_cam"], row["bad_value"]) for row in loaded_rows] == expected
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantine/financials_files")
    assert_rows_equal(
        quarantined_df.select("monthly_cam"),
        [(str(amount),) for amount in invalid_amounts],
    )


def test_dates_are_parsed_from_excel_serials_or_text(spark, tmp_path):
    cases = {
        45548: (datetime(2024, 9, 13), False),
        45548.999999: (datetime(2024, 9, 14), False),
        -0.25: (datetime(1899, 12, 29, 18), False),
        " 9/13/2024 1:05 PM": (datetime(2024, 9, 13, 13, 5), False),
        "N/A": (None, False),
        "  ": (None, False),
        "45548": (None, True),
        "2/30/2024": (None, True),
        1e300: (None, True),
    }
    records = [{"site_no": 1200, "termination_date": value} for value in cases]
    landing_dir = write_landing(
        tmp_path,
        {
            "a": {
                "Tenant_x.xlsx": build_export(
                    export_kinds.LEASES, records, shared_strings=False
                )
            }
        },
    )
    loaded_df = jobs.scan_lease_workbooks(spark, landing_dir).select(
        "row_no", "site_no", "termination_date", "bad_value"
    )
    assert_rows_equal(
        loaded_df,
        [
            (row_no, "1200", *outcome)
            for row_no, outcome in enumerate(cases.values(), 2)
        ],
    )


@pytest.mark.parametrize(
    "kind", [export_kinds.DEALS, export_kinds.LEASES], ids=lambda kind: kind.name
)
def test_multi_chunk_file_yields_all_rows_and_one_validation_result(
    spark, tmp_path, kind
):
    row_count = 2 * cells.ROWS_PER_CHUNK + 1
    content = build_export(kind, [{"site_no": f"T{i}"} for i in range(row_count)])
    landing_dir = write_landing(tmp_path, {"a": {NAMES[kind.name]: content}})
    assert_rows_equal(
        SCAN_JOBS[kind.name](spark, landing_dir).select("row_no", "site_no"),
        [(i + 2, f"T{i}") for i in range(row_count)],
    )
    assert rows_of(
        jobs.export_validation(spark, landing_dir).select("status", "data_rows")
    ) == [("ok", row_count)]


def test_large_csv_export_preserves_row_order_across_partitions(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    records = [
        {"site_no": f"T{i}", "att_need": 'é, "x" \\', "vzw_need": "N/A"}
        for i in range(1000)
    ]
    (tmp_path / "needs.csv").write_bytes(build_export(export_kinds.NEEDS, records))
    needs_df = read_csv_export(spark, str(tmp_path / "needs.csv"), export_kinds.NEEDS)
    expected = [(i + 1, f"T{i}", 'é, "x" \\', None) for i in range(1000)]
    assert_rows_equal(
        needs_df.select("src_order", "site_no", "att_need", "vzw_need"), expected
    )
    with pytest.raises(MissingColumnsError, match="Deal Status"):
        read_csv_export(spark, str(tmp_path / "needs.csv"), export_kinds.DEALS)
