"""Jobs that return the rows behind a single rule or aggregate, using the same expressions as the report."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idlemast.functions import predicates
from idlemast.functions.dates import lookback_cutoff
from idlemast.operators import enrich, proximity, vacancy
from idlemast.operators.conform import conform_input
from idlemast.operators.keyed import deduplicate_by_key, salted_join
from idlemast.plans import DEFAULT_EXPORT_DATE
from idlemast.rules import DEFAULT_RULES, Rules
from idlemast.schemas import DECOM_COLUMNS, REQUIRED_COLUMNS
from idlemast.sources.tables import Tables


def built_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site rows for built towers."""
    return _rows(spark, data_dir, "sites").filter(predicates.is_built())


def cluster_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return built towers whose cluster name is their own site number. Only these are eligible for the report."""
    return _rows(spark, data_dir, "sites").filter(predicates.in_scope())


def one_row_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sites by site number, keeping the first row."""
    return deduplicate_by_key(_rows(spark, data_dir, "sites"), "site_no")


def recent_sites(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return cluster heads built or acquired within the lookback window."""
    return cluster_heads(spark, data_dir).filter(
        predicates.is_recent("date_start", _get_cutoff(as_of, rules))
    )


def recent_sites_with_lease(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return recent towers with at least one lease, which are too new to count as vacant."""
    recent_df = recent_sites(spark, data_dir, as_of, rules)
    return salted_join(
        recent_df, _count_leases_per_site(spark, data_dir), ["site_no"], "left_semi"
    ).select(*recent_df.columns)


def recent_notices(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return cluster heads whose stacked notice was sent within the lookback window."""
    return cluster_heads(spark, data_dir).filter(
        predicates.is_recent("othvr_date", _get_cutoff(as_of, rules))
    )


def unmarketable_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster heads that are not listed on the web, or whose flag is missing or invalid."""
    return cluster_heads(spark, data_dir).filter(predicates.is_not_marketed())


def leases_by_activity(
    spark: SparkSession, data_dir: str, active: bool = True
) -> DataFrame:
    """Return leases flagged as active, or those flagged as inactive if ``active`` is false."""
    return _rows(spark, data_dir, "leases").filter(
        predicates.is_active() if active else predicates.is_inactive()
    )


def pending_leases(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return leases that are signed and about to start."""
    return _rows(spark, data_dir, "leases").filter(
        predicates.is_pending(_get_cutoff(as_of, rules))
    )


def open_ended_leases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leases with no termination date. Each excludes its tower from the report, regardless of lease age."""
    return _rows(spark, data_dir, "leases").filter(predicates.is_open_ended())


def without_active_lease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster heads, excluding those with an active lease."""
    return _apply_exclusion(spark, data_dir, "active_lease")


def without_pending_lease(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return cluster heads, excluding those with a pending lease."""
    return _apply_exclusion(spark, data_dir, "pending_lease", as_of, rules)


def without_recent_leased(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return cluster heads, excluding recent ones that have ever been leased."""
    return _apply_exclusion(spark, data_dir, "recent_with_lease", as_of, rules)


def without_unmarketable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster heads, excluding those with any row that is not listed on the web."""
    return _apply_exclusion(spark, data_dir, "unmarketable")


def without_recent_notice(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return cluster heads, excluding those with a recent stacked notice on any row."""
    return _apply_exclusion(spark, data_dir, "recent_notice", as_of, rules)


def without_open_ended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster heads, excluding those with any lease that has no termination date."""
    return _apply_exclusion(spark, data_dir, "open_ended_lease")


def split_by_lease_history(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the vacancy candidates with an ``ever_leased`` flag."""
    candidates_df = vacancy.vacant_sites(
        _rows(spark, data_dir, "sites"), _rows(spark, data_dir, "leases"), as_of, rules
    )
    joined_df = salted_join(
        candidates_df, _count_leases_per_site(spark, data_dir), ["site_no"], "left"
    )
    return joined_df.selectExpr(
        *candidates_df.columns, "leases IS NOT NULL AS ever_leased"
    )


def candidate_leases(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return all leases of the vacancy candidates, from which their vacancy duration is derived."""
    leases_df = _rows(spark, data_dir, "leases")
    candidates_df = vacancy.vacant_sites(
        _rows(spark, data_dir, "sites"), leases_df, as_of, rules
    ).select("site_no")
    return salted_join(
        leases_df, candidates_df.distinct(), ["site_no"], "left_semi"
    ).select(*leases_df.columns)


def open_deals(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return open deals, including those with a missing or unrecognized status."""
    return enrich.open_deals(_rows(spark, data_dir, "deals"), rules)


def open_deal_count(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count open deals for every tower that has one, vacant or not."""
    return enrich.summarize_open_deals(Tables(spark, data_dir).deals, rules).select(
        "site_no", "open_deals"
    )


def carrier_deal_flags(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return per-carrier deal flags for every tower with an open deal, vacant or not."""
    return enrich.summarize_open_deals(Tables(spark, data_dir).deals, rules).drop(
        "open_deals"
    )


def latest_decom_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest decommissioning project for every tower that has one, vacant or not."""
    latest_df = enrich.get_latest_decom_project(Tables(spark, data_dir).decom)
    return latest_df.select("site_no", "src_order", "created_at", *DECOM_COLUMNS)


def pivot_nearest(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each major carrier's nearest structure for every searched tower that has one, vacant or not."""
    return proximity.pivot_nearest_structures(Tables(spark, data_dir).neighbors, rules)


def _rows(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read and conform a table, selecting its source row number and the columns required by the rules."""
    return conform_input(Tables(spark, data_dir).read(table_name), table_name).select(
        "src_order", *REQUIRED_COLUMNS[table_name]
    )


def _get_cutoff(as_of: date, rules: Rules) -> Column:
    return lookback_cutoff(as_of, rules.lookback_months)


def _count_leases_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Tables(spark, data_dir)
        .leases.groupBy("site_no")
        .agg(F.count("*").alias("leases"))
    )


def _apply_exclusion(
    spark: SparkSession,
    data_dir: str,
    exclusion: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    sites_df = _rows(spark, data_dir, "sites")
    leases_df = _rows(spark, data_dir, "leases")
    return vacancy.apply_exclusion_rules(sites_df, leases_df, [exclusion], as_of, rules)
