"""Jobs that train models on the input tables to predict outcomes and recommend actions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from idlemast.models import (
    disposition,
    expenses,
    leasing,
    need_scores,
    terminations,
    territories,
)
from idlemast.operators import report
from idlemast.plans import DEFAULT_EXPORT_DATE
from idlemast.plans.inputs import load_report_inputs, vacant_towers
from idlemast.rules import DEFAULT_RULES, Rules
from idlemast.sources.outputs import publish
from idlemast.sources.tables import Tables
from idlemast.workspace import resolve_output_dir, run_concurrently

_HISTORY_START = date(2014, 1, 1)
_DEAL_TEST_START = date(2023, 1, 1)


def lease_likelihood(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_EXPORT_DATE
) -> DataFrame:
    """Predict each tower's probability of starting a lease within three years, and backtest the model."""
    tables = Tables(spark, data_dir)
    return leasing.predict_lease_probability_with_backtest(
        tables.sites, tables.leases, tables.needs, as_of
    )


def deal_outcome_model(
    spark: SparkSession,
    data_dir: str,
    train_cutoff: date = _DEAL_TEST_START,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict the probability that each open deal is signed, and score recently closed deals as a test set."""
    tables = Tables(spark, data_dir)
    return leasing.predict_deal_outcomes(
        tables.deals, tables.sites, tables.needs, train_cutoff, rules
    )


def expense_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly operating expenses from tower features, to impute costs for towers without financials."""
    tables = Tables(spark, data_dir)
    return expenses.estimate_expenses(tables.sites, tables.financials)


def removal_cost_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tower's removal cost with a model trained on completed removals."""
    tables = Tables(spark, data_dir)
    return expenses.estimate_removal_costs(tables.sites, tables.decom_costs)


def termination_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    since: date = _HISTORY_START,
) -> DataFrame:
    """Forecast each tenant's lease terminations for the next twelve months, with a backtest on the last twelve."""
    return terminations.forecast_terminations(
        Tables(spark, data_dir).leases, since, as_of
    )


def sales_territories(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
    seed: int = 0,
) -> DataFrame:
    """Cluster the vacant towers into twelve compact territories for leasing managers and removal crews."""
    return territories.cluster_sales_territories(
        vacant_towers(Tables(spark, data_dir), as_of, rules), seed=seed
    )


def carrier_need_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Score every tower for each major carrier, including those missing from the needs export.

    Scores are written to ``need_scores``, and to ``needs`` in the export's schema as a drop-in replacement.
    """
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir, "need_scores")
    scores = need_scores.refresh_need_scores(
        tables.sites, tables.leases, tables.needs, tables.structures, rules
    )
    published_scores = publish(scores, output_path, "need_scores", as_of)
    publish(need_scores.to_needs_table(published_scores), output_path, "needs", as_of)
    return published_scores


def lease_or_remove_plan(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
    horizon_months: int = disposition.PlanningAssumptions.horizon_months,
    marketing_cost: float = disposition.PlanningAssumptions.marketing_cost,
    budget: float | None = None,
) -> DataFrame:
    """Recommend whether to market, hold or remove each vacant tower, subject to a removal budget.

    Each tower is valued using its predicted lease probability, expenses and removal cost. The budget defaults to
    5,000 per vacant tower.
    """
    assumptions = disposition.PlanningAssumptions(
        horizon_months, marketing_cost, budget
    )
    inputs = load_report_inputs(spark, data_dir)
    expected_rent, towers, *estimates = run_concurrently(
        spark,
        lambda: disposition.expected_rent(inputs.leases),
        lambda: report.vacancy_report(inputs, as_of, rules),
        lambda: leasing.predict_lease_probability(
            inputs.sites, inputs.leases, inputs.needs, as_of
        ),
        lambda: expenses.estimate_expenses(inputs.sites, inputs.financials),
        lambda: expenses.estimate_removal_costs(
            inputs.sites, Tables(spark, data_dir).decom_costs
        ),
    )
    for estimate in estimates:
        towers = towers.join(estimate, "site_no", "left")
    return disposition.plan_actions(towers, expected_rent, assumptions, rules)
