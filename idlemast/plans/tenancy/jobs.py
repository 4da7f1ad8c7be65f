"""Jobs that analyze tenancy history and outlook."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from idlemast.operators import chains, tenancy
from idlemast.plans import DEFAULT_EXPORT_DATE
from idlemast.plans.inputs import load_vacant_durations
from idlemast.rules import DEFAULT_RULES, Rules
from idlemast.sources.outputs import quarantine
from idlemast.sources.tables import Tables
from idlemast.workspace import resolve_output_dir

_TREND_START = date(2014, 1, 1)


def vacancy_spells(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_EXPORT_DATE
) -> DataFrame:
    """Return every vacancy period between or after a tower's tenants, derived from overlapping lease intervals."""
    return tenancy.vacancy_spells(Tables(spark, data_dir).leases, as_of)


def relet_survival(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_EXPORT_DATE
) -> DataFrame:
    """Estimate the probability that a tower is still vacant a given number of days after losing its last tenant."""
    return tenancy.relet_survival(vacancy_spells(spark, data_dir, as_of))


def monthly_occupancy_trend(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    since: date = _TREND_START,
) -> DataFrame:
    """Compute the tower vacancy rate by state and month."""
    tables = Tables(spark, data_dir)
    return tenancy.monthly_occupancy_trend(tables.sites, tables.leases, since, as_of)


def upcoming_vacancies(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return occupied towers whose last lease ends within 18 months."""
    tables = Tables(spark, data_dir)
    return tenancy.upcoming_vacancies(
        tables.sites, tables.leases, tables.deals, as_of, rules
    )


def first_lease_cohorts(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_EXPORT_DATE
) -> DataFrame:
    """Compute the time to first lease and the never-leased count for each yearly cohort of new towers."""
    tables = Tables(spark, data_dir)
    return tenancy.first_lease_cohorts(tables.sites, tables.leases, as_of)


def tenant_exit_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each tenant, compute the towers that would become vacant if it left and the rent at risk."""
    return tenancy.tenant_exit_exposure(Tables(spark, data_dir).leases)


def deal_to_lease_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each executed deal to the subsequent lease. An unmatched deal may be a signed tower reported as vacant."""
    tables = Tables(spark, data_dir)
    return tenancy.deal_to_lease_match(tables.deals, tables.leases)


def tenants_at_deal_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each deal, return whether its tower was vacant when the deal opened, and for how long."""
    tables = Tables(spark, data_dir)
    return tenancy.tenants_at_deal_opening(tables.deals, tables.leases)


def lease_renewal_chains(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_EXPORT_DATE,
) -> DataFrame:
    """Group leases and their renewals into tenancies. Leases with cyclic renewal links are quarantined."""
    leases_df = chains.with_origin_lease(Tables(spark, data_dir).leases)
    cyclic_df = leases_df.filter("origin_lease_id IS NULL").drop(
        "origin_lease_id", "renewals"
    )
    quarantine(
        cyclic_df,
        resolve_output_dir(spark, output_dir, "renewal_chains"),
        "renewal_loops",
        as_of,
    )
    return chains.renewal_chains(leases_df)


def cluster_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each tower to its cluster head, or to the cycle or dangling reference that its cluster names lead to."""
    return chains.resolve_cluster_roots(Tables(spark, data_dir).sites)


def cluster_hidden_tenants(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return towers reported as vacant even though another tower in their cluster has an active tenant."""
    tables = Tables(spark, data_dir)
    return chains.cluster_hidden_tenants(
        load_vacant_durations(tables, as_of, rules), tables.sites, tables.leases
    )
