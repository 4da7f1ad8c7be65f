"""Analyze towers that are excluded from the report only because of activity within the lookback window."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlemast.functions import predicates
from idlemast.functions.dates import lookback_cutoff
from idlemast.operators import vacancy
from idlemast.operators.conform import conform_input
from idlemast.rules import DEFAULT_RULES, ONCE_LEASED, Rules


def find_upcoming_vacant_towers(
    sites: DataFrame, leases: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return towers that will enter the report if nothing changes, with their entry date and the date blocking them."""
    months = rules.lookback_months
    first_eligible_cutoff = F.expr(
        "date_add(CAST(held_by - INTERVAL 1 MICROSECOND AS date), 1)"
    )
    candidate_date = F.add_months(first_eligible_cutoff, months)
    # If add_months clamps to the end of a shorter month, the cutoff is not reached until the first of the next month.
    enters_on = F.when(
        F.add_months(candidate_date, -months) < first_eligible_cutoff,
        F.date_add(candidate_date, 1),
    ).otherwise(candidate_date)
    return (
        _get_vacant_ignoring_recency(sites, leases, rules)
        .filter(predicates.is_recent("held_by", lookback_cutoff(as_of, months)))
        .select(
            "site_no",
            "vacancy_status",
            "vacant_since",
            "held_by",
            enters_on.alias("enters_on"),
        )
    )


def compute_lookback_sensitivity(
    sites: DataFrame,
    leases: DataFrame,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
    max_months: int = 36,
) -> DataFrame:
    """Count the towers in the report for every lookback from 0 to ``max_months``, in a single pass."""
    count_exprs = [
        F.count("*")
        - F.count_if(predicates.is_recent("held_by", lookback_cutoff(as_of, months)))
        for months in range(max_months + 1)
    ]
    vacant_counts = _get_vacant_ignoring_recency(sites, leases, rules).agg(
        F.array(*count_exprs).alias("sizes")
    )
    return vacant_counts.selectExpr("posexplode(sizes) AS (lookback_months, vacant)")


def _get_vacant_ignoring_recency(
    sites: DataFrame, leases: DataFrame, rules: Rules
) -> DataFrame:
    """Return the report as of ``date.max``, when nothing is recent, with each tower's latest blocking date in ``held_by``."""
    eventually_vacant = vacancy.compute_report_durations(
        sites, leases, date.max, replace(rules, lookback_months=0)
    )
    in_scope_sites = conform_input(sites, "sites").filter(predicates.in_scope())
    latest_dates = in_scope_sites.groupBy("site_no").agg(
        F.max("date_start").alias("started"), F.max("othvr_date").alias("noticed")
    )
    blocking_date = F.greatest(
        "noticed", F.when(F.col("vacancy_status") == ONCE_LEASED, F.col("started"))
    )
    return eventually_vacant.join(latest_dates, "site_no").withColumn(
        "held_by", blocking_date
    )
