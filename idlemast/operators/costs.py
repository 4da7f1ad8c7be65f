"""Vacancy rates, vacancy costs and decommissioning savings."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlemast.functions import predicates
from idlemast.functions.dates import to_calendar_date, parse_mixed_date
from idlemast.functions.money import MONEY_TOTAL_TYPE, total
from idlemast.functions.text import or_none
from idlemast.operators import enrich
from idlemast.operators.keyed import first_per_group, top_n_per_group, drop_null_keys
from idlemast.operators.ordered import with_running_sums
from idlemast.rules import DEFAULT_RULES, Rules
from idlemast.schemas import EXPENSE_COLUMNS, OPERATING_EXPENSES_COLUMN

# Exclusive upper bound, in days vacant, of each age band.
_AGE_BAND_LIMITS = {
    "future": 0,
    "under_1y": 365,
    "1y_to_3y": 3 * 365,
    "3y_to_5y": 5 * 365,
}
_OLDEST_BAND = "5y_plus"


def vacancy_rate_rollup(towers: DataFrame) -> DataFrame:
    """Roll up ``get_towers_in_scope`` output into vacancy rates by country, state and acquisition, with totals."""
    dimensions = ["country", "state", "acquisition_name"]
    count_conditions = {
        "towers": "true",
        "vacant": "is_vacant",
        "never_leased": "is_vacant AND NOT ever_leased",
    }
    base_counts = towers.groupBy(*map(or_none, dimensions)).agg(
        *[
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in count_conditions.items()
        ]
    )
    level_expr = f"{len(dimensions)} - bit_count(grouping_id()) AS level"
    rolled_up = base_counts.rollup(*dimensions).agg(
        F.expr(level_expr), *[F.sum(name).alias(name) for name in count_conditions]
    )
    return rolled_up.fillna("(all)").selectExpr(
        "level", *dimensions, *count_conditions, "vacant / towers AS vacancy_rate"
    )


def vacancy_aging_costs(towers_with_financials: DataFrame) -> DataFrame:
    """Aggregate the monthly cost and cost to date of vacant towers by vacancy status and age band."""
    band_cases = " ".join(
        f"WHEN vacant_days < {limit} THEN '{band}'"
        for band, limit in _AGE_BAND_LIMITS.items()
    )
    return towers_with_financials.groupBy(
        "vacancy_status",
        F.expr(f"CASE {band_cases} ELSE '{_OLDEST_BAND}' END AS age_band"),
    ).agg(
        F.count("*").alias("towers"),
        F.count(OPERATING_EXPENSES_COLUMN).alias("costed_towers"),
        total(OPERATING_EXPENSES_COLUMN).alias("monthly_expenses"),
        total("monthly_ground_rent").alias("monthly_ground_rent"),
        total("monthly_site_tcf").alias("monthly_tcf"),
        total(
            F.expr(f"{OPERATING_EXPENSES_COLUMN} * int(greatest(vacant_months, 0))")
        ).alias("cost_to_date"),
    )


def costliest_vacant_sites(
    towers_with_financials: DataFrame, count: int = 10
) -> DataFrame:
    """Return the ``count`` most expensive vacant towers per state, each with its largest expense category."""
    with_expenses = drop_null_keys(
        towers_with_financials, OPERATING_EXPENSES_COLUMN
    ).withColumn("state", or_none("state"))
    expense_cases = " ".join(
        f"WHEN {column} THEN '{column}'" for column in EXPENSE_COLUMNS
    )
    largest_expense = f"CASE greatest({', '.join(EXPENSE_COLUMNS)}) {expense_cases} END AS largest_expense"
    costliest = top_n_per_group(
        with_expenses, ["state"], [F.desc(OPERATING_EXPENSES_COLUMN), "site_no"], count
    )
    return costliest.selectExpr(
        "state",
        "place",
        "site_no",
        OPERATING_EXPENSES_COLUMN,
        "vacant_months",
        largest_expense,
    )


def decommission_savings_curve(
    report: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank the report's loss-making towers with no demand signals by the monthly saving from decommissioning."""
    no_nearby_towers = " AND ".join(
        f"{prefix}_nearby IS NULL" for prefix in rules.nearby_owners
    )
    candidates = report.filter(
        f"open_deals = 0 AND carriers_with_need = 0 AND {no_nearby_towers}"
    )
    savings = candidates.filter("monthly_site_tcf < 0").selectExpr(
        "site_no", "-monthly_site_tcf AS monthly_saving"
    )
    running_sums = {"place": F.lit(1), "saved": F.col("monthly_saving")}
    return with_running_sums(
        savings, [], [F.desc("monthly_saving"), "site_no"], running_sums
    ).selectExpr(
        "site_no",
        "place",
        "monthly_saving",
        f"CAST(saved AS {MONEY_TOTAL_TYPE}) AS cumulative_saving",
        "double(saved) / double(saved_total) AS cumulative_share",
    )


def decom_conflicts(
    decom: DataFrame, leases: DataFrame, deals: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return towers with an ongoing or completed decommissioning that still have an active lease or an open deal."""
    active_lease_counts = (
        leases.filter(predicates.is_active())
        .groupBy("site_no")
        .agg(F.expr("count(*) AS active_leases"))
    )
    decom_towers = enrich.get_latest_decom_project(decom).filter(
        predicates.is_decommissioning_or_done()
    )
    return (
        enrich.with_open_deals(decom_towers, deals, rules)
        .join(active_lease_counts, "site_no", "left")
        .fillna({"active_leases": 0})
        .filter("active_leases > 0 OR open_deals > 0")
        .select(
            "site_no",
            "decom_project_status",
            "created_at",
            "active_leases",
            "open_deals",
        )
    )


def decom_cycle_time(decom: DataFrame) -> DataFrame:
    """Summarize the days from creation to ground restoration for completed projects, by year of creation."""
    elapsed_days = F.datediff(
        parse_mixed_date(F.col("decom_date")).cast("date"),
        to_calendar_date("created_at"),
    )
    # Pre-aggregate so that each year's window has one row per distinct duration, regardless of the project count.
    durations = (
        enrich.get_latest_decom_project(decom)
        .filter("decom_project_status = 'Complete' AND created_at IS NOT NULL")
        .select(
            F.year("created_at").alias("created_year"), elapsed_days.alias("elapsed")
        )
        .groupBy(
            "created_year", F.expr("if(elapsed >= 0, bigint(elapsed), NULL) AS days")
        )
        .agg(F.expr("count(*) AS projects"), F.expr("count_if(elapsed >= 0) AS timed"))
        .selectExpr(
            "*",
            "sum(timed) OVER (PARTITION BY created_year ORDER BY days) AS place",
            "sum(timed) OVER (PARTITION BY created_year) AS places",
        )
    )
    return durations.groupBy("created_year").agg(
        F.expr("sum(projects) AS projects"),
        F.expr("sum(timed) AS timed_projects"),
        F.expr("try_divide(sum(days * timed), sum(timed)) AS mean_days"),
        F.expr("min(days) FILTER (WHERE 2 * place >= places) AS median_days"),
        F.expr("min(days) FILTER (WHERE 10 * place >= 9 * places) AS p90_days"),
    )


def get_latest_removals(decom_costs: DataFrame) -> DataFrame:
    """Return each tower's latest removal with a positive cost. Restated rows are never summed."""
    paid_removals = drop_null_keys(decom_costs, "site_no").filter("total_cost > 0")
    return first_per_group(
        paid_removals, ["site_no"], [F.desc_nulls_last("restored_at"), "src_order"]
    )


def removal_payback(
    decom_costs: DataFrame, financials: DataFrame, as_of: date
) -> DataFrame:
    """Compute each removed tower's monthly saving, net saving up to ``as_of`` and payback period."""
    removals = get_latest_removals(decom_costs).select(
        "site_no", to_calendar_date("restored_at").alias("restored_on"), "total_cost"
    )
    elapsed_days = f"datediff(DATE '{as_of}', restored_on)"
    return (
        enrich.with_financials(removals, financials, ["monthly_site_tcf"])
        .selectExpr(
            "* EXCEPT (monthly_site_tcf)", "-monthly_site_tcf AS monthly_saving"
        )
        .selectExpr(
            "*", f"if({elapsed_days} < 0, 0, {elapsed_days} div 30) AS months_since"
        )
        .selectExpr(
            "*",
            f"CAST(monthly_saving * int(months_since) - total_cost AS {MONEY_TOTAL_TYPE}) AS net_saving",
            "if(monthly_saving > 0, (total_cost - 0.01) div monthly_saving + 1, NULL) AS payback_months",
        )
    )
