"""Predict the probability that a tower gets a new lease and that a deal is won."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlemast.functions.dates import to_calendar_date
from idlemast.functions.text import major_carrier_prefix, select_carrier_value
from idlemast.models.regression import FeatureSpec, Scorer, fit_logistic_scorer
from idlemast.models.traits import log_lease_count, build_tower_features
from idlemast.operators.keyed import deduplicate_by_key, salted_join
from idlemast.rules import DEAL_LOST, DEAL_WON, DEFAULT_RULES, Rules
from idlemast.workspace import materialize, run_concurrently

HORIZON_MONTHS = 36

_TOWER_FEATURES = FeatureSpec(
    ["started", "started_lately", "running", "age", "demand", "height"],
    ["structure_type", "fiber"],
)
_DEAL_FEATURES = FeatureSpec(
    ["own_demand", "demand", "rent", "rent_unknown", "before_build", "height"],
    ["carrier", "deal_type", "structure_type", "fiber"],
)


def predict_lease_probability_with_backtest(
    sites: DataFrame, leases: DataFrame, needs: DataFrame, as_of: date
) -> DataFrame:
    """Predict each tower's ``chance`` of starting a lease within three years of ``as_of``, and run a backtest.

    The backtest trains and scores as of three years earlier, using no lease dates after that cutoff. For towers that
    existed at the cutoff, it returns the predicted ``backtest_chance`` and the observed outcome ``leased``.
    """
    towers = _build_tower_snapshots(sites, leases, needs, as_of, horizons_back=2)
    backtest_scorer, current_scorer = run_concurrently(
        towers.sparkSession,
        lambda: _fit_lease_model(towers, back=2),
        lambda: _fit_lease_model(towers, back=1),
    )
    backtest_df = backtest_scorer(
        _with_snapshot_features(towers, back=1), "backtest_chance"
    )
    scored_df = current_scorer(_with_snapshot_features(backtest_df, back=0), "chance")
    return scored_df.selectExpr(
        "site_no",
        "if(stood_1, view_1.leased, NULL) AS leased",
        "if(stood_1, backtest_chance, NULL) AS backtest_chance",
        "chance",
    )


def predict_lease_probability(
    sites: DataFrame, leases: DataFrame, needs: DataFrame, as_of: date
) -> DataFrame:
    """Return ``site_no`` and ``chance`` as in ``predict_lease_probability_with_backtest``, skipping the backtest."""
    towers = _build_tower_snapshots(sites, leases, needs, as_of, horizons_back=1)
    return _fit_lease_model(towers, back=1)(
        _with_snapshot_features(towers, back=0), "chance"
    ).select("site_no", "chance")


def _build_tower_snapshots(
    sites: DataFrame,
    leases: DataFrame,
    needs: DataFrame,
    as_of: date,
    horizons_back: int,
) -> DataFrame:
    """Build point-in-time snapshots of each tower 0, 1, ... horizons before ``as_of``, in one pass over the leases."""
    cutoffs = [
        F.add_months(F.lit(as_of), -back * HORIZON_MONTHS)
        for back in range(horizons_back + 1)
    ]
    snapshots = leases.groupBy("site_no").agg(
        *[
            _lease_snapshot_as_of(cutoff).alias(f"view_{back}")
            for back, cutoff in enumerate(cutoffs)
        ]
    )
    towers = build_tower_features(sites, needs).join(snapshots, "site_no", "left")
    empty_snapshot = (
        "struct(0L AS started, 0L AS started_lately, 0L AS running, false AS leased)"
    )
    for back, cutoff in enumerate(cutoffs):
        towers = towers.withColumns(
            {
                f"view_{back}": F.expr(f"coalesce(view_{back}, {empty_snapshot})"),
                f"stood_{back}": F.col("built_on") <= cutoff,
                f"days_old_{back}": F.datediff(cutoff, "built_on"),
            }
        )
    return materialize(towers)


def _lease_snapshot_as_of(cutoff: Column) -> Column:
    """Aggregate lease counts as of ``cutoff``, ignoring later terminations, and the next horizon's ``leased`` label."""
    start_date = to_calendar_date("commencement_date")
    end_date = to_calendar_date("termination_date")
    has_started = start_date <= cutoff
    return F.struct(
        F.count_if(has_started).alias("started"),
        F.count_if(
            has_started & (start_date > F.add_months(cutoff, -HORIZON_MONTHS))
        ).alias("started_lately"),
        F.count_if(has_started & (end_date.isNull() | (end_date > cutoff))).alias(
            "running"
        ),
        (
            F.count_if(
                ~has_started & (start_date <= F.add_months(cutoff, HORIZON_MONTHS))
            )
            > 0
        ).alias("leased"),
    )


def _fit_lease_model(towers: DataFrame, back: int) -> Scorer:
    """Train on the snapshots from ``back`` horizons ago to predict which towers are leased in the following horizon."""
    return fit_logistic_scorer(
        _with_snapshot_features(towers.filter(f"stood_{back}"), back),
        _TOWER_FEATURES,
        "leased",
    )


def _with_snapshot_features(towers: DataFrame, back: int) -> DataFrame:
    log_counts = {
        name: log_lease_count(F.col(f"view_{back}.{name}"))
        for name in ("started", "started_lately", "running")
    }
    log_age = F.expr(f"ln((greatest(coalesce(days_old_{back}, 2000), 0) + 365) / 2365)")
    return towers.withColumns(
        {**log_counts, "age": log_age, "leased": F.col(f"view_{back}.leased")}
    )


def predict_deal_outcomes(
    deals: DataFrame,
    sites: DataFrame,
    needs: DataFrame,
    learn_before: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Train on deals closed before ``learn_before`` and predict the ``win_chance`` of all other deals.

    ``split`` is ``open`` for deals in progress and ``test`` for closed deals, whose ``won`` label is used to evaluate
    the model. To avoid leakage, features use only information available when a deal opens.
    """
    status = F.col("deal_status")
    won = F.when(status.isin(DEAL_WON, DEAL_LOST), status == DEAL_WON)
    labeled_df = deduplicate_by_key(deals, "deal_id").withColumn("won", won)
    is_training_example = (
        (F.isnotnull("won") & (to_calendar_date("closed_at") < learn_before))
        .eqNullSafe(True)
        .alias("is_example")
    )
    offer_columns = ["carrier", "deal_type", "proposed_rent", "opened_at"]
    labeled_df = materialize(
        labeled_df.select(
            "deal_id", "site_no", "won", is_training_example, *offer_columns
        )
    )
    features_df = salted_join(
        labeled_df,
        build_tower_features(sites, needs),
        ["site_no"],
        "left",
        spread_by=["deal_id"],
    ).withColumns(
        {
            "own_demand": select_carrier_value(
                major_carrier_prefix("carrier", rules), "demand"
            ),
            "rent": F.expr("ln(proposed_rent / 1500)"),
            "rent_unknown": F.expr("int((proposed_rent > 0) IS NOT TRUE)"),
            "before_build": F.expr("int(opened_at < built_on)"),
        }
    )
    features_df = materialize(features_df)
    scorer = fit_logistic_scorer(
        features_df.filter("is_example"), _DEAL_FEATURES, "won"
    )
    scored_df = scorer(features_df.filter("NOT is_example"), "win_chance")
    return scored_df.selectExpr(
        "deal_id",
        "site_no",
        "if(won IS NULL, 'open', 'test') AS split",
        "won",
        "win_chance",
    )
