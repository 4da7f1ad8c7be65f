"""Jobs that summarize vacant towers for finance, sales and field teams."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from idlemast.operators import costs, enrich, estimates, report, sales, vacancy
from idlemast.plans import DEFAULT_EXPORT_DATE
from idlemast.plans.inputs import (
    load_report_inputs,
    load_vacant_durations,
    vacant_towers,
)
from idlemast.rules import DEFAULT_RULES, Rules
from idlemast.sources.tables import Tables


def vacancy_rate_rollup(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute vacancy rates by country, state and acquisition, with subtotals."""
    tables = Tables(spark, data_dir)
    return costs.vacancy_rate_rollup(
        vacancy.get_towers_in_scope(tables.sites, tables.leases, as_of, rules)
    )


def vacancy_aging_costs(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Group vacant towers into aging buckets, with each bucket's monthly cost and cost to date."""
    tables = Tables(spark, data_dir)
    return costs.vacancy_aging_costs(
        enrich.with_financials(
            load_vacant_durations(tables, as_of, rules), tables.financials
        )
    )


def costliest_vacant_sites(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the ten most expensive vacant towers per state, each with its largest expense line item."""
    tables = Tables(spark, data_dir)
    return costs.costliest_vacant_sites(
        enrich.with_financials(vacant_towers(tables, as_of, rules), tables.financials)
    )


def decommission_savings_curve(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return loss-making vacant towers with no apparent demand, and the cumulative savings from removing them."""
    return costs.decommission_savings_curve(
        report.vacancy_report(load_report_inputs(spark, data_dir), as_of, rules), rules
    )


def leasing_leads(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rank the vacant towers to offer each carrier, best prospects first."""
    return sales.leasing_leads(
        report.vacancy_report(load_report_inputs(spark, data_dir), as_of, rules), rules
    )


def deal_win_rate_by_need(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute deal win rates by carrier need, to check whether higher need scores go with more signed deals."""
    tables = Tables(spark, data_dir)
    return sales.deal_win_rate_by_need(tables.deals, tables.needs, rules)


def decom_conflicts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find towers that are being decommissioned while they have an active tenant or an open deal."""
    tables = Tables(spark, data_dir)
    return costs.decom_conflicts(tables.decom, tables.leases, tables.deals, rules)


def decom_cycle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute removal cycle times from project creation to site restoration, which determine when savings begin."""
    return costs.decom_cycle_time(Tables(spark, data_dir).decom)


def removal_payback(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_EXPORT_DATE
) -> DataFrame:
    """Compute each completed removal's payback period in months, and whether it has broken even."""
    tables = Tables(spark, data_dir)
    return costs.removal_payback(tables.decom_costs, tables.financials, as_of)


def approx_vacancy_percentiles(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute approximate percentiles of vacancy duration per state."""
    return estimates.approx_vacancy_percentiles(
        vacant_towers(Tables(spark, data_dir), as_of, rules)
    )


def approx_leased_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of towers with an active tenant, per archived export and cumulatively."""
    return estimates.approx_leased_sites(Tables(spark, data_dir).past_leases)


def approx_heavy_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: site numbers, such as placeholders, with an implausible share of an archived export's leases."""
    return estimates.approx_heavy_sites(Tables(spark, data_dir).past_leases)


def field_audit_sample(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible, stratified 5% sample of the vacant towers for site visits that verify the report."""
    return estimates.draw_field_audit_sample(
        vacant_towers(Tables(spark, data_dir), as_of, rules), seed=seed
    )
