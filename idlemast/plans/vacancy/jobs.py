"""Jobs that apply the vacancy rules to the sites and leases tables."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from idlemast.functions.geo import COORDINATE_COLUMNS
from idlemast.functions.predicates import in_portfolio
from idlemast.operators import lookback, vacancy
from idlemast.plans import DEFAULT_EXPORT_DATE
from idlemast.rules import DEFAULT_RULES, Rules
from idlemast.schemas import DURATION_COLUMNS
from idlemast.sources.tables import Tables


def vacant_sites(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return built, marketable cluster heads with no active or pending tenant, without deduplicating site rows."""
    tables = Tables(spark, data_dir)
    vacant_df = vacancy.vacant_sites(tables.sites, tables.leases, as_of, rules)
    detail_columns = [
        "site_name",
        "status_of_progress",
        "date_start",
        "othvr_date",
        *COORDINATE_COLUMNS,
    ]
    return vacant_df.select("src_order", "site_no", *detail_columns)


def vacancy_duration(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each vacant tower's vacancy start date and duration, and whether it was ever leased."""
    tables = Tables(spark, data_dir)
    durations_df = vacancy.get_vacant_sites_with_duration(
        tables.sites, tables.leases, as_of, rules
    )
    return durations_df.select("src_order", "site_no", *DURATION_COLUMNS)


def vacancy_duration_per_lease(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute vacancy duration from each of a tower's ended leases, one row each, to show when each tenant left."""
    tables = Tables(spark, data_dir)
    durations_df = vacancy.get_vacant_sites_with_duration(
        tables.sites, tables.leases, as_of, replace(rules, lease_pick="all")
    )
    return durations_df.selectExpr(
        "src_order AS site_order", "lease_order", "site_no", *DURATION_COLUMNS
    )


def vacancy_duration_first_lease(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute vacancy duration from the first lease in file order, like a spreadsheet lookup, and the resulting error."""
    tables = Tables(spark, data_dir)
    durations_df = vacancy.compute_first_lease_durations(
        tables.sites, tables.leases, as_of, rules
    )
    return durations_df.select("site_no", *DURATION_COLUMNS, "overstated_days")


def report_sites(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per reported tower, with its vacancy duration."""
    tables = Tables(spark, data_dir)
    vacant_df = vacancy.report_sites(tables.sites, tables.leases, as_of, rules)
    return vacant_df.select(
        "site_no", "src_order", "site_name", "state", "date_start", *DURATION_COLUMNS
    )


def portfolio_scope(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """The report towers among the active, owned towers in Canada and the United States, for unfiltered exports."""
    tables = Tables(spark, data_dir)
    vacant_df = vacancy.report_sites(
        tables.sites.filter(in_portfolio()), tables.leases, as_of, rules
    )
    return vacant_df.select(
        "site_no",
        "src_order",
        "country",
        "vacancy_status",
        "vacant_since",
        "vacant_days",
    )


def latest_termination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lease that terminates last on each tower, with its tenant, dates and rent."""
    latest_df = vacancy.latest_termination(Tables(spark, data_dir).leases)
    lease_columns = [
        "is_active",
        "commencement_date",
        "termination_date",
        "monthly_rent",
    ]
    return latest_df.select(
        "site_no", "src_order", "lease_id", "tenant", *lease_columns
    )


def exclusion_reasons(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Label each tower with the rule that excludes it from the report, or as reported."""
    tables = Tables(spark, data_dir)
    return vacancy.exclusion_reasons(tables.sites, tables.leases, as_of, rules)


def exclusion_funnel(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the towers removed by each rule, from the full sites table down to the report."""
    return vacancy.build_exclusion_funnel(
        exclusion_reasons(spark, data_dir, as_of, rules)
    )


def towers_aging_in(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return towers excluded only by a recent start or notice, with the date each will enter the report."""
    tables = Tables(spark, data_dir)
    return lookback.find_upcoming_vacant_towers(
        tables.sites, tables.leases, as_of, rules
    )


def lookback_sensitivity(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_EXPORT_DATE
) -> DataFrame:
    """Count reported towers for each lookback from 0 to 36 months, to show the report's sensitivity to that setting."""
    tables = Tables(spark, data_dir)
    return lookback.compute_lookback_sensitivity(tables.sites, tables.leases, as_of)
