"""Choose whether to market, hold or remove each vacant tower to maximize expected cash flow."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlemast.functions import predicates
from idlemast.operators.ordered import with_running_sums
from idlemast.operators.sales import is_top_tier_lead
from idlemast.rules import DEFAULT_RULES, Rules
from idlemast.schemas import OPERATING_EXPENSES_COLUMN
from idlemast.workspace import materialize


@dataclass(frozen=True)
class PlanningAssumptions:
    """Planning inputs that are not in the source data. The defaults are rough estimates and should be overridden.

    Attributes:
        horizon_months: Number of months over which cash flows are projected.
        marketing_cost: One-time cost of marketing a tower.
        budget: Total budget for removals.
        budget_per_tower: Removal budget per vacant tower, used when ``budget`` is not set.
        months_to_lease: Months until a successfully marketed tower starts earning rent.
    """

    horizon_months: int = 60
    marketing_cost: float = 12_000
    budget: float | None = None
    budget_per_tower: float = 5_000
    months_to_lease: int = 18

    def __post_init__(self) -> None:
        if (
            min(
                self.horizon_months,
                self.marketing_cost,
                self.budget or 0,
                self.budget_per_tower,
            )
            < 0
        ):
            raise ValueError(
                "The horizon, the marketing cost and the budget can't be negative."
            )


def expected_rent(leases: DataFrame) -> float:
    """Return the mean monthly rent of active leases with positive rent, or 0 if there are none."""
    paying_leases = leases.filter(predicates.is_active() & (F.col("monthly_rent") > 0))
    return paying_leases.selectExpr(
        "coalesce(try_divide(double(sum(monthly_rent)), count(*)), 0D)"
    ).first()[0]


def plan_actions(
    towers: DataFrame,
    rent: float,
    assumptions: PlanningAssumptions,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Choose an ``action`` for each report row and compute its ``gain`` relative to holding the tower.

    Input rows must also have the lease probability ``chance``, the removal ``estimated_cost``, and ``estimated_expenses``
    to impute missing expenses. Marketing earns ``rent`` with that probability, and removal saves the expenses. Towers
    that are already decommissioned are held. Towers with an open deal and top-tier leads are not ``removable``.

    Removals that beat both alternatives are funded greedily by incremental gain per dollar, until the next one would
    exceed the budget. The total falls short of the optimum by less than that one removal's gain.
    """
    horizon = assumptions.horizon_months
    is_decommissioned = F.col("decom_project_status").eqNullSafe("Complete")
    monthly_cost = F.coalesce(
        F.col(OPERATING_EXPENSES_COLUMN).cast("double"), "estimated_expenses"
    )
    marketing_gain = (
        F.col("chance") * rent * max(horizon - assumptions.months_to_lease, 0)
        - assumptions.marketing_cost
    )
    gains_df = materialize(
        towers.select(
            "site_no",
            (
                ~is_decommissioned
                & (F.col("open_deals") == 0)
                & ~is_top_tier_lead(rules)
            ).alias("removable"),
            F.col("chance").alias("lease_chance"),
            F.lit(float(rent)).alias("expected_rent"),
            monthly_cost.alias("monthly_cost"),
            F.col("estimated_cost").alias("removal_cost"),
            F.when(~is_decommissioned & (marketing_gain > 0), marketing_gain)
            .otherwise(0.0)
            .alias("keeping_gain"),
            (horizon * monthly_cost - F.col("estimated_cost")).alias("removal_gain"),
        )
    )
    budget = (
        assumptions.budget_per_tower * gains_df.count()
        if assumptions.budget is None
        else assumptions.budget
    )
    is_removal_candidate = F.expr("removable AND removal_gain > keeping_gain") & (
        F.col("removal_cost") <= budget
    )
    priority_order = [
        F.expr("try_divide(removal_cost, removal_gain - keeping_gain)"),
        "site_no",
    ]
    # Round costs up and sum them as decimals so that the budget cutoff doesn't depend on summation order.
    rounded_costs = {"asked": F.ceil(F.col("removal_cost").cast("decimal(28, 9)"), 6)}
    cumulative_df = with_running_sums(
        gains_df.filter(is_removal_candidate), [], priority_order, rounded_costs
    )
    funded_df = cumulative_df.filter(F.col("asked") <= budget).selectExpr(
        "site_no", "true AS is_funded"
    )
    return gains_df.join(funded_df, "site_no", "left").selectExpr(
        "site_no",
        "CASE WHEN is_funded THEN 'remove' WHEN keeping_gain > 0 THEN 'market' ELSE 'hold' END AS action",
        *("removable", "lease_chance", "expected_rent", "monthly_cost", "removal_cost"),
        "if(is_funded, removal_gain, keeping_gain) AS gain",
    )
