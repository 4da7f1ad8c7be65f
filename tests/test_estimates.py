"""Test sketch-based estimates and stratified samples against exact counts."""

import math
from collections import Counter

import pytest

from idlemast import catalog
from idlemast.operators import estimates
from idlemast.plans.portfolio import jobs
from tests.comparing import assert_rows_equal, rows_of, run_sql


@pytest.fixture(params=["sample_tables", "odd_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def collect_by_stratum(column: str, folder: str) -> dict[tuple, list]:
    sites_sql = catalog.get_reference_sql("report_sites")
    sql = f"SELECT coalesce(state, '(none)'), vacancy_status, list({column}) FROM ({sites_sql}) GROUP BY ALL"
    return {
        (state, status): values
        for state, status, values in rows_of(run_sql(sql, folder))
    }


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    strata = collect_by_stratum("vacant_days", folder)
    for state, status, tower_count, *percentiles in rows_of(
        jobs.approx_vacancy_percentiles(spark, folder)
    ):
        vacant_days = strata.pop((state, status))
        assert tower_count == len(vacant_days)
        for estimate, quantile in zip(percentiles, (0.5, 0.9, 0.99)):
            assert estimate in vacant_days
            assert (
                sum(days < estimate for days in vacant_days) / tower_count
                <= quantile + 0.005
            )
            assert (
                sum(days <= estimate for days in vacant_days) / tower_count
                >= quantile - 0.005
            )
    assert not strata


def test_approx_leased_sites_is_within_two_percent(spark, folder):
    exact_sql = """
        WITH active AS (FROM past_leases WHERE is_active = 'Yes' AND site_no IS NOT NULL)
        SELECT export_date, count(*), count(DISTINCT site_no),
               (SELECT count(DISTINCT site_no) FROM active e WHERE e.export_date <= a.export_date)
        FROM active a GROUP BY export_date
    """
    estimated_rows = rows_of(jobs.approx_leased_sites(spark, folder))
    for actual, expected in zip(
        estimated_rows, rows_of(run_sql(exact_sql, folder)), strict=True
    ):
        assert actual[:2] == expected[:2] and actual[2:] == pytest.approx(
            expected[2:], rel=0.02
        )


def test_approx_leased_sites_is_zero_without_active_leases_and_counts_empty_string_keys(
    spark,
):
    rows = [(1, "No", "A"), (2, "Yes", ""), (3, "Yes", None)]
    leases_df = spark.createDataFrame(rows, ["export_date", "is_active", "site_no"])
    assert_rows_equal(
        estimates.approx_leased_sites(leases_df),
        [(1, 0, 0, 0), (2, 1, 1, 1), (3, 0, 0, 1)],
    )


def test_approx_heavy_sites_returns_only_heavy_hitters(spark, folder):
    exact_sql = """
        SELECT export_date, site_no, count(*), sum(count(*)) OVER (PARTITION BY export_date)::BIGINT
        FROM past_leases WHERE site_no IS NOT NULL GROUP BY export_date, site_no
    """
    heavy_hitters = {
        (day, site_no): counts
        for day, site_no, *counts in rows_of(jobs.approx_heavy_sites(spark, folder))
    }
    for day, site_no, row_count, total in rows_of(run_sql(exact_sql, folder)):
        if (day, site_no) in heavy_hitters:
            assert row_count >= 0.005 * total and heavy_hitters.pop((day, site_no)) == [
                pytest.approx(row_count, abs=0.005 * total),
                total,
            ]
        else:
            assert row_count < 0.01 * total
    assert not heavy_hitters


def test_heavy_hitter_is_found_when_cardinality_exceeds_sketch_capacity(spark):
    site_expr = "CASE WHEN id < 3000 THEN '' WHEN id % 205 = 0 THEN 'light' ELSE string(id) END AS site_no"
    actual_df = estimates.approx_heavy_sites(
        spark.range(300_000).selectExpr("1 AS export_date", site_expr)
    )
    assert rows_of(actual_df) == [(1, "", pytest.approx(3000, abs=300), 300_000)]


def test_audit_sample_has_exact_size_per_stratum(spark, folder):
    strata = collect_by_stratum("site_no", folder)
    sample_df = jobs.field_audit_sample(spark, folder)
    sizes = {
        stratum: (len(towers), math.ceil(len(towers) / 20))
        for stratum, towers in strata.items()
    }
    expected = [
        (*stratum, n + 1, size, size / sample_size)
        for stratum, (size, sample_size) in sizes.items()
        for n in range(sample_size)
    ]
    assert_rows_equal(sample_df.drop("site_no"), expected)
    for state, status, site_no in rows_of(
        sample_df.select("state", "vacancy_status", "site_no")
    ):
        strata[state, status].remove(site_no)


def test_audit_sample_is_deterministic_per_seed_and_uniform(spark):
    towers_df = spark.range(40_000).selectExpr(
        "'KS' AS state", "'Naked' AS vacancy_status", "string(id) AS site_no"
    )
    sample_rows = rows_of(
        estimates.draw_field_audit_sample(towers_df, seed=1).select(
            "draw_no", "site_no"
        )
    )
    assert_rows_equal(
        estimates.draw_field_audit_sample(towers_df.repartition(3), seed=1).select(
            "draw_no", "site_no"
        ),
        sample_rows,
    )
    assert (
        rows_of(
            estimates.draw_field_audit_sample(towers_df, seed=2).select(
                "draw_no", "site_no"
            )
        )
        != sample_rows
    )
    assert all(
        400 < count < 600
        for count in Counter(
            int(site_no) // 10_000 for _, site_no in sample_rows
        ).values()
    )
