"""Test that incrementally updated tables give the same result however loads are batched, replayed or interrupted."""

import random
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from idlemast import Rules, catalog, masters
from idlemast.masters import LeaseHistory, LeaseTable
from idlemast.operators import archive, changes
from idlemast.plans.history import jobs
from idlemast.plans.history.published import compare_reports, open_published_reports
from idlemast.plans.report.jobs import vacancy_report
from idlemast.plans.tenancy.jobs import lease_renewal_chains
from idlemast.sources.tables import Tables
from idlemast.sources.versioned import AppendTable, KeyedTable
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    rows_of,
)
from tests.portfolios import (
    AS_OF,
    SCHEMAS,
    append_part_file,
    to_arrow_table,
    generate_edge_case_portfolio,
    vacant_tower,
    write_tables,
)
from tests.work_done import rows_made


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def test_keyed_table_supports_upserts_deletes_and_time_travel(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=3)
    rng = random.Random(0)
    states = [{}]
    for version in range(7):
        change_rows = [
            (key, version, rng.random() < 0.3) for key in rng.sample(range(12), 5)
        ]
        assert (
            table.commit(
                spark.createDataFrame(
                    change_rows, "key int, value int, _deleted boolean"
                )
            )
            == version
        )
        states.append(
            states[-1]
            | {key: None if deleted else value for key, value, deleted in change_rows}
        )
    assert (tmp_path / "snapshot=5").exists()
    for before_version, state in enumerate(states[1:], 1):
        assert_rows_equal(
            table.read(before_version),
            [row for row in state.items() if row[1] is not None],
        )


def test_uncommitted_version_is_ignored_and_overwritten(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.commit(spark.range(2))
    # Simulate the partial output of an interrupted write.
    (tmp_path / "version=1").mkdir()
    (tmp_path / "version=1" / "part-0.parquet").write_bytes(b"cut off")
    assert_rows_equal(table.read(), [(0,), (1,)])
    assert table.commit(spark.range(1, 3)) == 1
    assert_rows_equal(table.read(), [(0,), (1,), (2,)])


def test_late_arriving_stale_upsert_does_not_restore_deleted_lease(spark, tmp_path):
    leases = LeaseTable(spark, str(tmp_path))
    leases.start_from(
        spark.createDataFrame(to_arrow_table("leases", [{"lease_id": 1}]))
    )
    for update_id, op, day, expected in [
        (1, "delete", 20, []),
        (2, "upsert", 19, []),
        (3, "upsert", 20, [(1, 3)]),
    ]:
        update = {
            "update_id": update_id,
            "lease_id": 1,
            "op": op,
            "changed_at": datetime(2024, 9, day),
        }
        leases.merge(spark.createDataFrame(to_arrow_table("lease_updates", [update])))
        assert_rows_equal(leases.live().select("lease_id", "last_update_id"), expected)


def test_newer_export_initializes_new_lease_table(spark, tmp_path):
    for lease_id, as_of in [(1, AS_OF), (2, date(2024, 12, 13))]:
        data_dir = write_tables(
            tmp_path / str(as_of),
            {"leases": [{"lease_id": lease_id}], "lease_updates": []},
        )
        assert_rows_equal(
            jobs.lease_upsert(spark, data_dir, f"{tmp_path}/out", as_of).select(
                "lease_id"
            ),
            [(lease_id,)],
        )


@pytest.mark.parametrize("job", [jobs.lease_upsert, jobs.vacancy_incremental_refresh])
def test_updates_are_idempotent_and_independent_of_batching(
    spark, odd_tables, tmp_path, job
):
    tables = generate_edge_case_portfolio(seed=1)
    updates = tables["lease_updates"]
    for batch in (updates[300:], updates[:350], updates):
        result = job(
            spark,
            write_tables(tmp_path / "in", tables | {"lease_updates": batch}),
            f"{tmp_path}/out",
        )
    assert_matches_sql(result, catalog.get_reference_sql(job.__name__), odd_tables)


def test_lease_history_loads_exports_incrementally(spark, odd_tables, tmp_path):
    tables = Tables(spark, odd_tables)
    history = LeaseHistory(spark, str(tmp_path))
    exports = archive.build_export_series(tables.past_leases, tables.leases, AS_OF)
    export_dates = [
        *archive.list_earlier_export_dates(tables.past_leases, AS_OF),
        AS_OF,
    ]
    for export_count in (1, 2, 2, 4, 5):
        history.load(exports, export_dates[:export_count])
    assert len(history.versions()) == 4
    assert_matches_sql(
        history.read(), catalog.get_reference_sql("lease_version_history"), odd_tables
    )


def test_rows_with_null_keys_or_renewal_cycles_are_quarantined(spark, tmp_path):
    renewals = [(None, None), (1, None), (2, 3), (3, 2), (4, 2)]
    leases = [
        {"lease_id": lease_id, "renews_lease_id": renewed_id}
        for lease_id, renewed_id in renewals
    ]
    tables = {
        "sites": [vacant_tower("A"), vacant_tower(None)],
        "leases": leases,
        "past_sites": [],
        "lease_updates": [],
    }
    for job in (jobs.lease_upsert, jobs.site_master_merge, lease_renewal_chains):
        job(spark, write_tables(tmp_path / "in", tables), str(tmp_path))
    for name, src_orders in {
        "leases": [1],
        "sites": [2],
        "renewal_loops": [3, 4, 5],
    }.items():
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/quarantine/{name}").select("src_order"),
            zip(src_orders),
        )


def test_backfill_rerun_overwrites_only_its_partition_even_when_empty(spark, tmp_path):
    past_date = date(2024, 5, 31)

    def backfill(display_on_web: str, rerun_dates: list[date]):
        tower = vacant_tower("A", display_on_web=display_on_web, export_date=past_date)
        tables = {
            "sites": [tower],
            "past_sites": [tower],
            "leases": [],
            "past_leases": [],
        }
        data_dir = write_tables(tmp_path / display_on_web, tables)
        return jobs.report_backfill(
            spark, data_dir, str(tmp_path), redo=rerun_dates
        ).select("as_of")

    assert_rows_equal(backfill("Yes", []), [(past_date,), (AS_OF,)])
    assert_rows_equal(backfill("No", [past_date]), [(AS_OF,)])


@pytest.mark.parametrize("order", [(0, 1, 4, 3, 2), (4, 2, 0, 3, 1)])
def test_lease_history_with_late_arriving_exports_matches_full_rebuild(
    spark, odd_tables, tmp_path, order
):
    tables = Tables(spark, odd_tables)
    history = LeaseHistory(spark, str(tmp_path))
    exports = archive.build_export_series(tables.past_leases, tables.leases, AS_OF)
    export_dates = [
        *archive.list_earlier_export_dates(tables.past_leases, AS_OF),
        AS_OF,
    ]
    for export_count in range(2, 6):
        history.load(
            exports, sorted(export_dates[index] for index in order[:export_count])
        )
    assert_matches_sql(
        history.read(), catalog.get_reference_sql("lease_version_history"), odd_tables
    )
    with pytest.raises(ValueError, match="2024-09-13"):
        history.load(exports, [date(2024, 8, 1)])


@pytest.mark.parametrize(
    "job", [jobs.report_backfill, jobs.vacancy_incremental_refresh]
)
def test_incremental_run_rejects_changed_rules(spark, empty_tables, tmp_path, job):
    job(spark, empty_tables, str(tmp_path))
    with pytest.raises(ValueError, match="lookback_months=18"):
        job(spark, empty_tables, str(tmp_path), rules=Rules(lookback_months=0))


def test_append_table_reads_from_compacted_spans(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), compact_every=3)
    for version in range(13):
        table.commit(spark.range(version, version + 1, numPartitions=1))
    reopened = AppendTable(spark, str(tmp_path), compact_every=3)
    assert {file.split("/")[-2] for file in reopened.read().inputFiles()} == {
        "span=0-8",
        "span=9-11",
        "version=12",
    }
    for before_version in (None, 9, 8, 1):
        assert_rows_equal(
            reopened.read(before_version), zip(range(before_version or 13))
        )


def test_incremental_refresh_of_single_update_avoids_full_scan(spark, tmp_path):
    terminated_at = datetime(2020, 1, 1)
    lease_count = 200_000
    leases = [
        {"lease_id": n, "site_no": f"T{n // 4}", "termination_date": terminated_at}
        for n in range(lease_count)
    ]
    sites = [vacant_tower(f"T{n}") for n in range(lease_count // 4)]
    data_dir = write_tables(tmp_path / "in", {"sites": sites, "leases": leases})
    output_dir = f"{tmp_path}/out"
    update = {
        "update_id": 1,
        "lease_id": 5,
        "op": "upsert",
        "changed_at": terminated_at,
        "site_no": "T7",
        "is_active": "Yes",
    }
    append_part_file(tmp_path / "in", "lease_updates", [update])
    for day in (13, 14):
        jobs.vacancy_incremental_refresh(
            spark, data_dir, output_dir, date(2024, 12, day)
        )
    assert sorted(path.name for path in tmp_path.glob("out/leases/*/version=*")) == [
        "version=0",
        "version=1",
    ]

    append_part_file(
        tmp_path / "in", "lease_updates", [update | {"update_id": 2, "site_no": "T9"}]
    )
    with rows_made(spark, "Scan parquet") as scan_row_counts:
        actions = jobs.vacancy_incremental_refresh(
            spark, data_dir, output_dir, date(2024, 12, 14)
        )
    assert 0 < max(scan_row_counts) < lease_count / 8
    assert_rows_equal(
        actions.filter("action <> 'unchanged'").select("site_no", "action"),
        [("T9", "deleted")],
    )


def test_published_reports_are_compared_without_source_exports(spark, tmp_path):
    march_date = date(2024, 3, 1)
    june_date = date(2024, 6, 1)
    past_sites = [vacant_tower("X", display_on_web="No", export_date=march_date)]
    past_sites += [
        vacant_tower(site_no, export_date=june_date) for site_no in ("left", "stays")
    ]
    tables = dict.fromkeys(SCHEMAS, []) | {
        "sites": [vacant_tower("stays"), vacant_tower("Left")],
        "past_sites": past_sites,
    }
    data_dir = write_tables(tmp_path / "in", tables)
    output_dir = f"{tmp_path}/out"
    jobs.report_backfill(spark, data_dir, output_dir, date(2024, 7, 1))
    vacancy_report(spark, data_dir, output_dir)
    write_tables(tmp_path / "in", dict.fromkeys(SCHEMAS, []))

    for older, newer in [
        (june_date, AS_OF),
        (march_date, june_date),
        (june_date, AS_OF),
    ]:
        compare_reports(spark, output_dir, older, newer, output_dir)
    expected = [
        *[
            (june_date, AS_OF, "Left", "New naked site", 105),
            (june_date, AS_OF, "left", "No longer naked", 102),
        ],
        *[
            (march_date, june_date, "left", "New naked site", 102),
            (march_date, june_date, "stays", "New naked site", 102),
        ],
    ]
    changes_df = spark.read.parquet(f"{output_dir}/report_changes")
    assert_rows_equal(
        changes_df.select(
            "previous_as_of", "as_of", "site_no", "change", "vacant_months"
        ),
        expected,
    )
    (tmp_path / "out" / "report" / "as_of=2024-10-01").mkdir()
    with pytest.raises(FileNotFoundError, match="2024-10-01"):
        compare_reports(spark, output_dir, AS_OF, date(2024, 10, 1))


def test_bucketed_reports_are_compared_without_shuffle(
    spark, sample_tables, tmp_path, many_tasks, configure
):
    output_dir = f"{tmp_path}/it's 100% out"
    past_date = date(2024, 5, 31)
    jobs.report_backfill(spark, sample_tables, output_dir, date(2024, 6, 1))
    configure({"spark.sql.shuffle.partitions": "23"})
    vacancy_report(spark, sample_tables, output_dir)

    def diff_and_detect_shuffle() -> tuple[list[list[tuple]], bool]:
        with open_published_reports(spark, output_dir, [past_date, AS_OF]) as reports:
            join_diff = changes.report_changes(
                *[reports.filter(F.col("as_of") == day) for day in (past_date, AS_OF)]
            )
            single_pass_diff = changes.diff_report_series(reports, [past_date, AS_OF])
            diffs = [
                df.select("site_no", "change") for df in (join_diff, single_pass_diff)
            ]
            return list(map(rows_of, diffs)), any(
                "Exchange" in get_physical_plan(df) for df in diffs
            )

    expected = rows_of(jobs.vacancy_changes(spark, sample_tables))
    assert diff_and_detect_shuffle() == ([expected] * 2, False)
    # Simulate a report published by an earlier release, which did not use bucketing.
    Path(output_dir, "vacancy_history", f"as_of={past_date}", "_buckets").unlink()
    assert diff_and_detect_shuffle() == ([expected] * 2, True)
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("idlemast")
    ]


def test_new_feed_files_are_found_by_join_above_file_count_threshold(
    spark, odd_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(masters, "_FEW_FILES", 1)
    tables = generate_edge_case_portfolio(seed=1)
    updates = tables.pop("lease_updates")
    data_dir = write_tables(tmp_path / "in", {"leases": tables["leases"]})
    for batches in ([updates[:100]], [updates[100:300], updates[300:]], []):
        for rows in batches:
            append_part_file(tmp_path / "in", "lease_updates", rows)
        leases = jobs.lease_upsert(spark, data_dir, f"{tmp_path}/out")
    assert_matches_sql(leases, catalog.get_reference_sql("lease_upsert"), odd_tables)
    merged_files = AppendTable(
        spark, f"{tmp_path}/out/leases/as_of={AS_OF}/merged_files"
    )
    assert merged_files.versions() == [0, 1] and merged_files.read().count() == 3
