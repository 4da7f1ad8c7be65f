"""Streaming jobs match the batch result despite out-of-order micro-batches, restarts and a crash."""

import random
from collections import defaultdict
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from idlemast import catalog
from idlemast.sources.tables import Tables
from idlemast.sources.versioned import AppendTable
from idlemast.streaming import jobs
from idlemast.streaming.enrichment import OpenDeals
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.export_files import detect_kind, read_export
from tests.portfolios import (
    append_part_file,
    generate_edge_case_portfolio,
    write_tables,
)

STREAMED_TABLES = {
    jobs.stream_open_deals: ["deals"],
    jobs.stream_latest_decom: ["decom"],
    jobs.stream_nearest_carriers: ["structures"],
    jobs.stream_site_occupancy: ["lease_updates"],
    jobs.stream_lease_transitions: ["lease_updates"],
    jobs.stream_daily_lease_activity: ["lease_updates"],
    jobs.stream_vacant_site_alerts: ["lease_updates"],
    jobs.stream_deal_activation: ["deals", "lease_updates"],
}
QUARANTINE_EXPECTATIONS = {
    jobs.stream_latest_decom: (
        "quarantine/streamed_decom",
        f"FROM decom SEMI JOIN (FROM ({catalog.get_reference_sql('parse_mixed_dates')}) WHERE outcome = 'unreadable') "
        "USING (src_order)",
    ),
    jobs.stream_lease_transitions: (
        "too_late",
        "SELECT DISTINCT * FROM lease_updates WHERE received_at > changed_at + INTERVAL 7 DAY",
    ),
}


@pytest.fixture
def feed(spark, tmp_path, monkeypatch) -> Callable[..., DataFrame]:
    """Return a runner that streams tables in three shuffled batches. The second crashes after a commit and is replayed."""
    original_commit = AppendTable.commit

    def commit_and_crash(*args):
        original_commit(*args)
        raise RuntimeError("A crash made up for the test.")

    def run_job(
        job: Callable, tables: dict[str, list[dict]], stream_names: list[str]
    ) -> DataFrame:
        input_dir = write_tables(
            tmp_path / "in",
            {name: rows for name, rows in tables.items() if name not in stream_names},
        )
        shuffled_tables = {
            name: random.Random(0).sample(tables[name], len(tables[name]))
            for name in stream_names
        }
        for batch_index in range(3):
            for name, rows in shuffled_tables.items():
                append_part_file(Path(input_dir), name, rows[batch_index::3])
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="made up"
                ):
                    patch.setattr(AppendTable, "commit", commit_and_crash)
                    job(spark, input_dir, f"{tmp_path}/out")
            result = job(spark, input_dir, f"{tmp_path}/out")
        return result

    return run_job


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_matches_batch_result_after_restarts_and_crash(
    spark, feed, odd_tables, tmp_path, job
):
    result = feed(job, generate_edge_case_portfolio(seed=1), STREAMED_TABLES[job])
    assert_matches_sql(result, catalog.get_reference_sql(job.__name__), odd_tables)
    if job in QUARANTINE_EXPECTATIONS:
        folder, sql = QUARANTINE_EXPECTATIONS[job]
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/out/{folder}"), sql, odd_tables
        )


def test_every_export_is_loaded_exactly_once(spark, feed, sample_tables, tmp_path):
    files = pq.read_table(f"{sample_tables}/export_files.parquet").to_pylist()
    result = feed(jobs.stream_export_ingest, {"export_files": files}, ["export_files"])
    rows_by_kind = defaultdict(list)
    rejected_files = []
    summary = defaultdict(lambda: (0, 0, 0, None))
    for file in sorted(
        files, key=lambda file: (file["modified_at"], file["file_name"])
    ):
        if kind := detect_kind(file["file_name"]):
            status, rows = read_export(kind, file["file_bytes"])
            num_loaded, num_rejected, num_rows, latest_file = summary[
                file["folder"], kind.name
            ]
            if status == "ok":
                rows_by_kind[kind.name] += [
                    (file["file_id"], *row.values()) for row in rows
                ]
                summary[file["folder"], kind.name] = (
                    num_loaded + 1,
                    num_rejected,
                    num_rows + len(rows),
                    file["file_name"],
                )
            else:
                rejected_files.append((file["file_id"], status))
                summary[file["folder"], kind.name] = (
                    num_loaded,
                    num_rejected + 1,
                    num_rows,
                    latest_file,
                )
    assert_rows_equal(result, [(*key, *counts) for key, counts in summary.items()])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/rejected_exports").select(
            "file_id", "status"
        ),
        rejected_files,
    )
    for kind, rows in rows_by_kind.items():
        assert_rows_equal(
            AppendTable(spark, f"{tmp_path}/out/loaded/{kind}").read(), rows
        )


def test_raw_files_are_ingested_incrementally(spark, tmp_path):
    for index, folder in enumerate(["north", "south"]):
        (tmp_path / "in" / "ann" / folder).mkdir(parents=True)
        (tmp_path / "in" / "ann" / folder / f"Leasing Project{index}.csv").write_text(
            "Site Number,Deal Status,Reporting Relationship\nT1,,Dish\n"
        )
        jobs.stream_export_ingest(spark, f"{tmp_path}/in", f"{tmp_path}/out")
        (tmp_path / "in" / "ann" / folder / "Leasing Project9.csv").touch()
        result = jobs.stream_export_ingest(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    counts_df = result.select("folder", "files_loaded", "files_rejected", "rows_loaded")
    assert_rows_equal(counts_df, [("ann/north", 1, 1, 1), ("ann/south", 1, 1, 1)])


def test_micro_batch_writes_only_changed_towers(spark, tmp_path):
    append_part_file(tmp_path, "deals", [{"site_no": "A"}, {"site_no": "B"}])
    job = OpenDeals(spark, f"{tmp_path}/out")
    (query,) = job.start(
        Tables(spark, str(tmp_path)).stream("deals"), processingTime="1 second"
    )
    try:
        query.processAllAvailable()
        append_part_file(tmp_path, "deals", [{"site_no": "B"}])
        query.processAllAvailable()
        assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    finally:
        query.stop()
    assert_rows_equal(
        job.table.changes([2]).select("site_no", "open_deals"), [("B", 2)]
    )
    assert_rows_equal(
        job.result().select("site_no", "open_deals"), [("A", 1), ("B", 2)]
    )
