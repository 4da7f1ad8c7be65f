"""Physical plan checks for the queries that matter most at scale."""

import re

import pytest

import idlemast
from idlemast import catalog
from idlemast.operators import bloom, keyed, report, vacancy
from idlemast.plans.exports.jobs import dated_snapshot
from idlemast.plans.history.jobs import vacancy_changes
from idlemast.plans.inputs import load_report_inputs
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    rows_of,
)
from tests.portfolios import AS_OF
from tests.work_done import rows_made

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture(autouse=True)
def whole_scan_descriptions(configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )


def test_report_shuffles_each_input_once_after_partial_aggregation(
    spark, sample_tables, monkeypatch
):
    monkeypatch.setattr(report, "is_large", lambda df: False)
    plan = get_physical_plan(
        idlemast.vacancy_report(load_report_inputs(spark, sample_tables), AS_OF)
    )
    exchange_children = re.findall(r"Exchange .*\n(.*)", plan)
    assert len(exchange_children) == 7
    assert all(
        re.search(r"partial_|WindowGroupLimit .* Partial", node)
        for node in exchange_children
    )
    assert "legal" not in plan and "notes" not in plan


def test_large_inputs_are_filtered_before_shuffle(spark, sample_tables, monkeypatch):
    def run_report() -> tuple[list[tuple], int]:
        with rows_made(spark, "Exchange", "shuffle records written") as shuffle_records:
            rows = rows_of(
                idlemast.vacancy_report(load_report_inputs(spark, sample_tables), AS_OF)
            )
        return rows, sum(shuffle_records)

    filtered_rows, filtered_shuffle_count = run_report()
    monkeypatch.setattr(report, "is_large", lambda df: False)
    baseline_rows, baseline_shuffle_count = run_report()
    assert (
        filtered_rows == baseline_rows
        and filtered_shuffle_count < 0.75 * baseline_shuffle_count
    )


@pytest.mark.parametrize(
    "job",
    ["with_open_deals", "with_carrier_need", "with_decommissioning", "with_financials"],
)
def test_standalone_enrichment_uses_bloom_filter(spark, odd_tables, job):
    result = catalog.jobs()[job](spark, odd_tables)
    assert_matches_sql(result, catalog.get_reference_sql(job), odd_tables)
    assert "bit_or" in get_physical_plan(result)


@pytest.mark.parametrize(
    ("keys", "most_strays"), [(0, 0), (2000, 5000), (50_000, 100_000)]
)
def test_fixed_size_bloom_filter_has_no_false_negatives(
    spark, monkeypatch, keys, most_strays
):
    monkeypatch.setattr(bloom, "MAX_WORDS", 256)
    bloom_filter = bloom.KeyBloomFilter(spark.range(keys), ["id"])
    filtered_df = bloom_filter.narrow(spark.range(100_000))
    assert (
        filtered_df.filter(f"id < {keys}").count() == keys
        and filtered_df.count() - keys <= most_strays
    )
    assert (
        bloom_filter.rest(spark.range(100_000)).count() == 100_000 - filtered_df.count()
    )
    assert (
        bloom_filter.narrow(spark.range(10).selectExpr("int(id) AS id")).count() == 10
    )


def test_report_durations_use_one_shuffle_and_no_sort(spark, sample_tables):
    inputs = load_report_inputs(spark, sample_tables)
    plan = get_physical_plan(
        vacancy.compute_report_durations(inputs.sites, inputs.leases, AS_OF)
    )
    assert plan.count("Exchange") == 1 and "Sort" not in plan and "Join" not in plan
    assert "EqualTo(status_of_progress,Built)" in plan


@pytest.mark.parametrize(
    ("allowed_bytes", "join"), [(1000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_semi_join_broadcasts_keys_only_below_size_threshold(
    spark, monkeypatch, allowed_bytes, join
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", allowed_bytes)
    df = spark.range(100).selectExpr("string(id % 10) AS site_no", "id")
    matched_df = keyed.semi_join(
        df, spark.range(3).selectExpr("string(id) AS site_no"), ["id"]
    )
    assert re.search(f"{join} .*LeftSemi", get_physical_plan(matched_df))
    assert_rows_equal(matched_df, [(str(n % 10), n) for n in range(100) if n % 10 < 3])


def test_previous_export_date_is_pushed_down_to_archive_scan(spark, sample_tables):
    assert (
        get_physical_plan(vacancy_changes(spark, sample_tables)).count(
            "EqualTo(export_date,2024-05-31)"
        )
        == 2
    )


def test_file_selection_does_not_read_file_contents(spark, sample_tables):
    assert "file_bytes" not in get_physical_plan(dated_snapshot(spark, sample_tables))
