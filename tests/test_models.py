"""Test the models for holdout accuracy, data leakage and behavior on edge-case rows."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

import idlemast
from idlemast import catalog
from idlemast.models import territories
from idlemast.models.traits import log_lease_count
from idlemast.plans.outlook import jobs
from idlemast.schemas import OPERATING_EXPENSES_COLUMN
from tests.comparing import assert_rows_equal, rows_of, run_sql
from tests.portfolios import (
    SCHEMAS,
    generate_edge_case_portfolio,
    vacant_tower,
    write_tables,
)


def to_pandas_df(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positive = labels.astype(bool)
    return (scores.rank()[positive].mean() - (positive.sum() + 1) / 2) / (
        ~positive
    ).sum()


def test_lease_likelihood_passes_backtest(spark, sample_tables):
    result = jobs.lease_likelihood(spark, sample_tables)
    labels_sql = f"""
        SELECT site_no, if(date_start::DATE <= '2021-09-13', EXISTS (
            FROM leases l
            WHERE l.site_no = t.site_no AND commencement_date::DATE BETWEEN '2021-09-14' AND '2024-09-13'), NULL)
        FROM ({catalog.get_reference_sql("first_site_rows")}) t
    """
    assert_rows_equal(
        result.select("site_no", "leased"), rows_of(run_sql(labels_sql, sample_tables))
    )
    backtest = to_pandas_df(result).dropna()
    assert roc_auc(backtest.leased, backtest.backtest_chance) > 0.72
    assert backtest.backtest_chance.mean() == pytest.approx(
        backtest.leased.mean(), abs=0.06
    )


def test_lease_backtest_does_not_leak_active_flag_or_future_dates(
    spark, odd_tables, tmp_path
):
    def mask_after_cutoff(timestamp: datetime | None) -> datetime | None:
        return (
            timestamp if timestamp and timestamp.date() <= date(2021, 9, 13) else None
        )

    tables = generate_edge_case_portfolio(seed=1)
    for lease in tables["leases"]:
        lease |= {
            column: mask_after_cutoff(lease[column])
            for column in ("commencement_date", "termination_date")
        }
        lease["is_active"] = "Yes"
    original, masked = (
        jobs.lease_likelihood(spark, data_dir)
        for data_dir in (odd_tables, write_tables(tmp_path, tables))
    )
    assert_rows_equal(
        masked.select("site_no", "backtest_chance"),
        rows_of(original.select("site_no", "backtest_chance")),
    )
    towers = to_pandas_df(original)
    assert (
        towers.chance.between(0, 1).all()
        and (towers.leased.isna() == towers.backtest_chance.isna()).all()
    )


def test_deal_win_probability_ranks_holdout_deals(spark, sample_tables):
    holdout = to_pandas_df(
        jobs.deal_outcome_model(spark, sample_tables).where("split = 'test'")
    )
    assert roc_auc(holdout.won, holdout.win_chance) > 0.7
    assert holdout.win_chance.mean() == pytest.approx(holdout.won.mean(), abs=0.05)


def test_deal_win_probability_does_not_leak_outcome(spark, odd_tables, tmp_path):
    scored = jobs.deal_outcome_model(spark, odd_tables)
    expected_sql = """
        SELECT deal_id, site_no,
               CASE deal_status WHEN 'Fully Executed' THEN true WHEN 'Dead Deal' THEN false END AS won,
               if(won IS NULL, 'open', 'test'), true
        FROM deals
        WHERE src_order IN (SELECT min(src_order) FROM deals WHERE deal_id IS NOT NULL GROUP BY deal_id)
          AND (won IS NULL OR closed_at IS NULL OR closed_at >= '2023-01-01')
    """
    actual = scored.selectExpr(
        "deal_id", "site_no", "won", "split", "win_chance BETWEEN 0 AND 1"
    )
    assert_rows_equal(actual, rows_of(run_sql(expected_sql, odd_tables)))
    tables = generate_edge_case_portfolio(seed=1)
    for deal in tables["deals"]:
        if not deal["closed_at"] or deal["closed_at"].year >= 2023:
            deal |= {"deal_status": "Dead Deal", "closed_at": None, "notes": "lost"}
    masked = jobs.deal_outcome_model(spark, write_tables(tmp_path, tables))
    assert_rows_equal(
        masked.select("deal_id", "win_chance"),
        rows_of(scored.select("deal_id", "win_chance")),
    )


def test_expense_estimates_beat_median_baseline(spark, sample_tables):
    towers = to_pandas_df(jobs.expense_estimate(spark, sample_tables)).dropna()
    actual = towers.stated_expenses.astype(float)
    assert (actual - towers.estimated_expenses).abs().mean() < 0.7 * (
        actual - actual.median()
    ).abs().mean()


def test_expense_model_handles_high_cardinality_state_feature(spark, tmp_path):
    cost_by_state = np.random.default_rng(0).integers(200, 2000, 400).tolist()
    sites = [{"site_no": f"T{n}", "state": f"S{n % 400}"} for n in range(8000)]
    financials = [
        {"site_no": f"T{n}", OPERATING_EXPENSES_COLUMN: cost_by_state[n % 400]}
        for n in range(8000)
    ]
    towers = to_pandas_df(
        jobs.expense_estimate(
            spark, write_tables(tmp_path, {"sites": sites, "financials": financials})
        )
    )
    actual = towers.stated_expenses.astype(float)
    assert (actual - towers.estimated_expenses).abs().mean() < 0.1 * (
        actual - actual.median()
    ).abs().mean()


def test_log_lease_count_keeps_large_counts_distinct(spark):
    counts = spark.createDataFrame([(30,), (31,), (300,)], "leases int")
    assert counts.select(log_lease_count(counts.leases)).distinct().count() == 3


def test_removal_cost_estimates_beat_median_baseline_and_match_actual_total(
    spark, sample_tables
):
    towers = to_pandas_df(
        jobs.removal_cost_estimate(spark, str(Path(sample_tables).with_name("sf0.1")))
    )
    removed = towers.dropna().astype({"actual_cost": float})
    assert len(removed) >= 500 and (towers.estimated_cost > 0).all()
    mae = (removed.actual_cost - removed.estimated_cost).abs().mean()
    actual = removed.actual_cost
    assert mae < 0.5 * (actual - actual.median()).abs().mean()
    assert removed.estimated_cost.sum() == pytest.approx(actual.sum(), rel=0.08)


def test_removal_cost_estimate_does_not_leak_own_label(spark, odd_tables, tmp_path):
    tables = generate_edge_case_portfolio(seed=1)
    tables["decom_costs"].append(
        {
            "src_order": -1000,
            "site_no": "T000",
            "restored_at": datetime.max,
            "total_cost": 3,
        }
    )
    before, after = (
        to_pandas_df(jobs.removal_cost_estimate(spark, data_dir))
        .set_index("site_no")
        .sort_index()
        for data_dir in (odd_tables, write_tables(tmp_path, tables))
    )
    assert after.actual_cost["T000"] == 3 and not np.allclose(
        after.estimated_cost, before.estimated_cost
    )
    assert after.estimated_cost["T000"] == pytest.approx(before.estimated_cost["T000"])


def test_expense_estimate_does_not_leak_own_label(spark, odd_tables, tmp_path):
    tables = generate_edge_case_portfolio(seed=1)
    tables["financials"].append(
        {
            "src_order": -1000,
            "site_no": "T000",
            OPERATING_EXPENSES_COLUMN: Decimal("0.01"),
        }
    )
    before, after = (
        to_pandas_df(jobs.expense_estimate(spark, data_dir))
        .set_index("site_no")
        .estimated_expenses.sort_index()
        for data_dir in (odd_tables, write_tables(tmp_path, tables))
    )
    assert after["T000"] == pytest.approx(before["T000"]) and not np.allclose(
        after, before
    )
    assert np.isfinite(before).all() and (before >= 0).all()


def test_every_tower_gets_expense_estimate_with_insufficient_training_data(
    spark, tmp_path
):
    sites = [{"site_no": f"T{n}"} for n in range(9)]
    financials = [{"site_no": "T0", OPERATING_EXPENSES_COLUMN: 500}]
    data_dir = write_tables(tmp_path, {"sites": sites, "financials": financials})
    estimates = (
        to_pandas_df(jobs.expense_estimate(spark, data_dir))
        .set_index("site_no")
        .estimated_expenses
    )
    assert estimates["T0"] == 0 and set(estimates.round(6)) == {0, 500}


def test_termination_backtest_beats_prior_year_mean_baseline(spark, sample_tables):
    forecasts = to_pandas_df(jobs.termination_forecast(spark, sample_tables))
    counts_sql = f"""
        SELECT coalesce(tenant, '(none)'), date_trunc('month', termination_date)::DATE, count(*)
        FROM ({catalog.get_reference_sql("first_lease_rows")})
        WHERE termination_date >= '2014-01-01' AND termination_date < '2024-09-01' GROUP BY ALL
    """
    history = {
        (tenant, month): count
        for tenant, month, count in rows_of(run_sql(counts_sql, sample_tables))
    }
    assert forecasts.groupby("tenant").size().to_dict() == {
        tenant: 24 for tenant, _ in history
    }
    backtest = forecasts.dropna()
    assert (backtest.month_start.min(), backtest.month_start.max()) == (
        date(2023, 9, 1),
        date(2024, 8, 1),
    )
    assert list(backtest.actual) == [
        history.get(key, 0) for key in zip(backtest.tenant, backtest.month_start)
    ]
    prior_year = [
        history.get((t, m.replace(year=m.year - 1)), 0)
        for t, m in zip(backtest.tenant, backtest.month_start)
    ]
    baseline = (
        backtest.assign(before=prior_year).groupby("tenant").before.transform("mean")
    )
    assert (backtest.actual - backtest.forecast).abs().sum() < (
        backtest.actual - baseline
    ).abs().sum()


def test_termination_backtest_does_not_leak_holdout_year(spark, tmp_path):
    monthly_dates = [
        datetime(2014 + month // 12, month % 12 + 1, 5) for month in range(128)
    ]
    end_dates = monthly_dates * 2 + [
        datetime(2023, 9, 1) + timedelta(days=day) for day in range(360)
    ]
    leases = [
        {"lease_id": lease_id, "termination_date": end_date}
        for lease_id, end_date in enumerate(end_dates)
    ]
    forecasts = to_pandas_df(
        jobs.termination_forecast(spark, write_tables(tmp_path, {"leases": leases}))
    )
    assert (
        np.allclose(forecasts.dropna().forecast, 2)
        and (forecasts[forecasts.actual.isna()].forecast > 20).all()
    )


def assert_territories_compact(towers: pd.DataFrame, num_territories: int) -> None:
    def to_unit_vectors(latitude: pd.Series, longitude: pd.Series) -> np.ndarray:
        lat_rad = np.radians(latitude)
        lon_rad = np.radians(longitude)
        return np.c_[
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]

    assert set(towers.territory) == set(range(num_territories))
    points = to_unit_vectors(towers.latitude, towers.longitude)
    centroids = np.array(
        [
            points[towers.territory == territory].mean(axis=0)
            for territory in range(num_territories)
        ]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[towers.index, towers.territory]
    # A tower equidistant from two centroids may be assigned to either; the tolerance is under a micrometer.
    assert (
        np.sqrt(assigned_sq_distances) <= np.sqrt(sq_distances.min(axis=1)) + 1e-13
    ).mean() >= 0.99
    assert (
        assigned_sq_distances.sum() <= 0.1 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    unit_centroids = centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
    assert np.allclose(
        to_unit_vectors(towers.center_latitude, towers.center_longitude),
        unit_centroids[towers.territory],
    )


def test_sales_territories_are_compact_and_deterministic(spark, sample_tables):
    result = jobs.sales_territories(spark, sample_tables)
    assert_territories_compact(to_pandas_df(result), 12)
    assert_rows_equal(
        territories.cluster_sales_territories(result.repartition(5)), rows_of(result)
    )


@pytest.mark.parametrize("distinct_points", [5, 12, 40])
def test_territory_count_is_min_of_twelve_and_distinct_points(spark, distinct_points):
    positions = [
        (52 + n / 1e5, 180.0 * sign) for n in range(distinct_points) for sign in (1, -1)
    ] + [(math.nan, 0.0)]
    towers = spark.createDataFrame(
        [(n, *coords) for n, coords in enumerate(positions)],
        ["site_no", "latitude", "longitude"],
    )
    clustered = to_pandas_df(territories.cluster_sales_territories(towers))
    assert_territories_compact(clustered, min(distinct_points, 12))
    assert (
        len(clustered) == 2 * distinct_points
        and (clustered.groupby("latitude").territory.nunique() == 1).all()
    )


def test_need_scores_cover_every_tower_and_predict_holdout_scores(
    spark, sample_tables, tmp_path
):
    scores = to_pandas_df(
        jobs.carrier_need_scoring(spark, sample_tables, str(tmp_path))
    )
    site_nos = set(
        pq.read_table(f"{sample_tables}/sites.parquet")["site_no"]
        .drop_null()
        .to_pylist()
    )
    assert scores.groupby("site_no").size().to_dict() == dict.fromkeys(site_nos, 3)
    assert scores.score.between(0, 100).all() and scores.stated_score.isna().any()
    labeled = scores.dropna()
    assert (
        (labeled.stated_score - labeled.predicted_score) ** 2
    ).mean() < 0.85 * labeled.stated_score.var()

    needs = spark.read.parquet(f"{tmp_path}/needs/as_of=2024-09-13")
    expected_counts = (
        scores.need.str.contains("High Need|New Coverage").groupby(scores.site_no).sum()
    )
    enriched = idlemast.with_carrier_need(needs.select("site_no"), needs)
    assert_rows_equal(
        enriched.select("site_no", "carriers_with_need"), expected_counts.items()
    )


@pytest.mark.parametrize(
    ("tables", "budget"),
    [("sample_tables", None), ("odd_tables", 100_000), ("odd_tables", 0)],
)
def test_plan_selects_near_optimal_removals_within_budget(
    request, spark, tables, budget
):
    data_dir = request.getfixturevalue(tables)
    plan = to_pandas_df(jobs.lease_or_remove_plan(spark, data_dir, budget=budget))
    report = run_sql(catalog.get_reference_sql("vacancy_report"), data_dir).to_pandas()
    leads = run_sql(catalog.get_reference_sql("leasing_leads"), data_dir).to_pandas()
    assert sorted(plan.site_no) == sorted(report.site_no) and not plan.isna().any(
        axis=None
    )
    plan = plan.merge(report[["site_no", "open_deals", "decom_project_status"]])
    decommissioned = plan.decom_project_status == "Complete"
    is_top_lead = plan.site_no.isin(leads.site_no[leads.tier == 1])
    assert (
        plan.removable == ~(decommissioned | is_top_lead | (plan.open_deals > 0))
    ).all()

    budget = 5000 * len(plan) if budget is None else budget
    marketing_gain = (
        (plan.lease_chance * plan.expected_rent * 42 - 12_000)
        .clip(lower=0)
        .where(~decommissioned, 0)
    )
    removal_gain = 60 * plan.monthly_cost - plan.removal_cost
    is_removed = plan.action == "remove"
    assert np.allclose(plan.gain, removal_gain.where(is_removed, marketing_gain))
    assert ((plan.action == "market") == (~is_removed & (marketing_gain > 0))).all()
    is_eligible = (
        plan.removable & (removal_gain > marketing_gain) & (plan.removal_cost <= budget)
    )
    assert (
        is_eligible[is_removed].all() and plan.removal_cost[is_removed].sum() <= budget
    )

    # The fractional knapsack solution, which allows partial removals, is an upper bound on any plan's gain.
    marginal_gain = (removal_gain - marketing_gain)[is_eligible]
    upper_bound = marketing_gain.sum()
    for tower in (plan.removal_cost[is_eligible] / marginal_gain).sort_values().index:
        fraction = (
            min(budget / plan.removal_cost[tower], 1) if plan.removal_cost[tower] else 1
        )
        upper_bound = upper_bound + fraction * marginal_gain[tower]
        budget = budget - fraction * plan.removal_cost[tower]
    assert plan.gain.sum() >= upper_bound - max(marginal_gain, default=0) - 1e-6


def test_plan_uses_per_tower_cost_estimates(spark, tmp_path):
    cost_by_state = {"dear": 3000, "cheap": 300}
    training_sites = [
        (f"{state}{n}", state, cost)
        for state, cost in cost_by_state.items()
        for n in range(60)
    ]
    rents = [
        ("Yes", 900),
        ("Yes", 900),
        ("Yes", 1200),
        ("Yes", 0),
        ("Yes", None),
        ("yes", 50),
    ]
    tables = {
        "sites": [
            {"site_no": site_no, "state": state} for site_no, state, _ in training_sites
        ]
        + [
            vacant_tower(site_no, state=state)
            for site_no, state in [
                ("dear", "dear"),
                ("cheap", "cheap"),
                ("gone", "dear"),
            ]
        ],
        "leases": [
            {"is_active": is_active, "monthly_rent": rent} for is_active, rent in rents
        ],
        "financials": [
            {"site_no": site_no, OPERATING_EXPENSES_COLUMN: cost}
            for site_no, _, cost in training_sites
        ],
        "decom_costs": [
            {"site_no": site_no, "total_cost": 10 * cost}
            for site_no, _, cost in training_sites
        ],
        "decom": [{"site_no": "gone", "decom_project_status": "Complete"}],
    }
    data_dir = write_tables(tmp_path, dict.fromkeys(SCHEMAS, []) | tables)
    plan = to_pandas_df(
        jobs.lease_or_remove_plan(
            spark, data_dir, horizon_months=30, marketing_cost=50_000
        )
    )
    plan = plan.set_index("site_no")
    assert set(plan.expected_rent) == {1000}
    assert dict(plan.action) == {"dear": "hold", "cheap": "remove", "gone": "hold"}
    assert dict(plan.monthly_cost) == pytest.approx(
        {"dear": 3000, "cheap": 300, "gone": 3000}, rel=0.05
    )
    assert dict(plan.removal_cost) == pytest.approx(
        {"dear": 30_000, "cheap": 3000, "gone": 30_000}, rel=0.05
    )
    assert dict(plan.gain) == pytest.approx(
        {"dear": 0, "cheap": 20 * 300, "gone": 0}, rel=0.05
    )
