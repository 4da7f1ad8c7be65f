"""Estimate tower operating expenses and removal costs from structure and location features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlemast.models.regression import FeatureSpec, with_out_of_fold_estimate
from idlemast.models.traits import log_relative_height
from idlemast.operators import costs, enrich
from idlemast.operators.keyed import deduplicate_by_key
from idlemast.schemas import OPERATING_EXPENSES_COLUMN
from idlemast.workspace import materialize

_EXPENSE_FEATURES = FeatureSpec(
    ["height"], ["country", "state", "structure_type", "site_category", "site_class"]
)
_REMOVAL_FEATURES = FeatureSpec(["height"], ["state", "structure_type"])


def estimate_expenses(sites: DataFrame, financials: DataFrame) -> DataFrame:
    """Return each tower's monthly ``stated_expenses`` and out-of-fold ``estimated_expenses``.

    The model is fitted on log costs because location and structure have multiplicative effects. This also limits
    the influence of outliers from data entry errors.
    """
    towers = deduplicate_by_key(sites, "site_no").select(
        "site_no", log_relative_height().alias("height"), *_EXPENSE_FEATURES.categories
    )
    expenses_df = enrich.with_financials(
        towers, financials, [OPERATING_EXPENSES_COLUMN]
    )
    labeled_df = expenses_df.withColumn(
        "log_cost",
        F.expr(
            f"if({OPERATING_EXPENSES_COLUMN} > 0, ln({OPERATING_EXPENSES_COLUMN}), NULL)"
        ),
    )
    predictions = with_out_of_fold_estimate(
        materialize(labeled_df),
        _EXPENSE_FEATURES,
        "log_cost",
        "log_estimate",
        float("-inf"),
    )
    return predictions.selectExpr(
        "site_no",
        f"{OPERATING_EXPENSES_COLUMN} AS stated_expenses",
        "exp(log_estimate) AS estimated_expenses",
    )


def estimate_removal_costs(sites: DataFrame, decom_costs: DataFrame) -> DataFrame:
    """Return each tower's ``actual_cost`` of removal, if it has been removed, and out-of-fold ``estimated_cost``.

    Costs are summed for budgeting, so the estimate is the conditional mean rather than the median. It is 0 when
    there is no training data.
    """
    feature_columns = [
        log_relative_height().alias("height"),
        *_REMOVAL_FEATURES.categories,
    ]
    removals = costs.get_latest_removals(decom_costs).selectExpr(
        "site_no", "total_cost", "ln(total_cost) AS log_cost"
    )
    towers = materialize(
        deduplicate_by_key(sites, "site_no")
        .select("site_no", *feature_columns)
        .join(removals, "site_no", "left")
    )
    predictions = with_out_of_fold_estimate(
        towers, _REMOVAL_FEATURES, "log_cost", "log_mean", float("-inf"), 0.5
    )
    return predictions.selectExpr(
        "site_no", "total_cost AS actual_cost", "exp(log_mean) AS estimated_cost"
    )
