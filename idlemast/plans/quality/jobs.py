"""Jobs that detect data quality issues in the inputs that would distort the report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from idlemast.operators import audits, geography, proximity
from idlemast.plans import DEFAULT_EXPORT_DATE
from idlemast.plans.inputs import (
    load_report_inputs,
    load_vacant_durations,
    load_vacant_positions,
)
from idlemast.rules import DEFAULT_RULES, Rules
from idlemast.sources.tables import Tables


def orphan_site_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find site numbers in the inputs that match no tower, whose rows are therefore dropped by every join."""
    inputs = load_report_inputs(spark, data_dir)._asdict()
    return audits.orphan_site_keys(inputs.pop("sites"), inputs)


def repeated_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate site keys and the conflicting columns, whose resolved values depend on file order."""
    tables = Tables(spark, data_dir)
    return audits.repeated_key_conflicts(
        {name: tables.read(name) for name in ("sites", "needs", "financials")}
    )


def lease_consistency_audit(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find lease rows that violate an assumption of the vacancy rules, such as a flag that contradicts the dates."""
    return audits.lease_consistency_audit(Tables(spark, data_dir).leases, as_of, rules)


def financial_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find financial totals that don't reconcile with their line items."""
    return audits.financial_reconciliation(Tables(spark, data_dir).financials)


def rent_roll_reconciliation(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reconcile each tower's booked rent with its active leases to find vacant towers with rent and unbilled leases."""
    tables = Tables(spark, data_dir)
    vacant = load_vacant_durations(tables, as_of, rules)
    return audits.rent_roll_reconciliation(
        tables.sites, tables.leases, tables.financials, vacant
    )


def expense_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag expense line items far above those of towers of the same type, for review before a removal decision."""
    tables = Tables(spark, data_dir)
    return audits.expense_outliers(tables.sites, tables.financials)


def proximity_result_audit(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find where stale mapping tool results leave the report with a wrong or missing nearby structure."""
    tables = Tables(spark, data_dir)
    vacant = load_vacant_positions(tables, as_of, rules)
    return proximity.find_stale_nearby_names(
        vacant, tables.neighbors, tables.structures, rules
    )


def duplicate_tower_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find towers likely entered under two site numbers, where one can appear vacant while the other has the leases."""
    tables = Tables(spark, data_dir)
    return geography.find_duplicate_tower_candidates(tables.sites, tables.leases)


def spelling_impact(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find towers that are included in or excluded from the report only because of a malformed site number or flag."""
    tables = Tables(spark, data_dir)
    return audits.spelling_impact(tables.sites, tables.leases, as_of, rules)


def misplaced_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find towers with missing, swapped or unsigned coordinates, which invalidate their proximity search results."""
    return audits.misplaced_towers(Tables(spark, data_dir).sites)
