"""Carrier need scores for every tower, trained on the towers scored in the latest need export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlemast.functions import predicates
from idlemast.functions.geo import COORDINATE_COLUMNS
from idlemast.functions.text import major_carrier_prefix, select_carrier_value
from idlemast.models.regression import FeatureSpec, with_out_of_fold_estimate
from idlemast.models.traits import (
    NEUTRAL_NEED_SCORE,
    log_lease_count,
    parse_need_score,
    log_relative_height,
)
from idlemast.operators import enrich, proximity
from idlemast.operators.keyed import deduplicate_by_key
from idlemast.rules import DEFAULT_RULES, MAJOR_CARRIERS, Rules
from idlemast.workspace import materialize

# Minimum score for each need level.
NEED_LEVELS = {
    "Very High Need": 86,
    "High Need": 69,
    "Moderate Need": 47,
    "Low Need": 21,
    "No Need": 0,
}
_NEW_COVERAGE = "New Coverage"

_FEATURES = FeatureSpec(
    ["own_leases", "own_active", "all_leases", "closeness", "height"],
    ["carrier", "structure_type", "fiber"],
)


def refresh_need_scores(
    sites: DataFrame,
    leases: DataFrame,
    needs: DataFrame,
    structures: DataFrame,
    rules: Rules = DEFAULT_RULES,
    stated_weight: float = 0.75,
) -> DataFrame:
    """Return one row per tower and major carrier with a ``score`` from 0 to 100 and its ``need`` level.

    ``predicted_score`` is an out-of-fold prediction from current leases, the carrier's nearby structures and the
    tower's physical attributes. Where the export has a valid ``stated_score``, the two are blended with weight
    ``stated_weight`` on the exported score. ``New Coverage`` describes a carrier's network and cannot be derived
    from the input tables, so it is carried over from the export.
    """
    towers = deduplicate_by_key(sites, "site_no").withColumn(
        "height", log_relative_height()
    )
    towers = materialize(
        towers.select(
            "site_no", *COORDINATE_COLUMNS, "structure_type", "fiber", "height"
        )
    )
    towers = enrich.with_carrier_need(
        proximity.with_live_nearby_carriers(towers, structures, rules), needs, rules
    )
    carrier = F.col("carrier")
    tower_carriers = (
        towers.join(_count_leases(leases, rules), "site_no", "left")
        .withColumn("carrier", F.explode(F.lit(list(MAJOR_CARRIERS))))
        .withColumn("tlup", select_carrier_value(carrier, "tlup"))
        .select(
            "site_no",
            *_FEATURES.categories,
            "height",
            "all_leases",
            select_carrier_value(carrier, "leases").alias("own_leases"),
            select_carrier_value(carrier, "active").alias("own_active"),
            (1 - select_carrier_value(carrier, "miles") / rules.radius_miles).alias(
                "closeness"
            ),
            parse_need_score("tlup").alias("stated_score"),
            select_carrier_value(carrier, "need")
            .contains(_NEW_COVERAGE)
            .alias("new_coverage"),
        )
    )
    blended_score_sql = f"predicted_score + {stated_weight} * zeroifnull(stated_score - predicted_score)"
    score = F.col("score")
    need_level = F.coalesce(
        *[F.when(score >= min_score, name) for name, min_score in NEED_LEVELS.items()]
    )
    return (
        with_out_of_fold_estimate(
            materialize(tower_carriers),
            _FEATURES,
            "stated_score",
            "estimate",
            NEUTRAL_NEED_SCORE,
        )
        .withColumn(
            "predicted_score", F.expr("round(least(greatest(estimate, 0), 100), 1)")
        )
        .withColumn("score", F.expr(f"round({blended_score_sql}, 1)"))
        .withColumn(
            "need",
            F.concat_ws(
                " / ", F.when(F.col("new_coverage"), _NEW_COVERAGE), need_level
            ),
        )
        .select(
            "site_no", "carrier", "stated_score", "predicted_score", "score", "need"
        )
    )


def to_needs_table(scores: DataFrame) -> DataFrame:
    """Pivot ``refresh_need_scores`` output to the need export schema so it can replace the export in the report."""
    columns = []
    for carrier in MAJOR_CARRIERS:
        columns += [
            F.expr(
                f"string(int(max(score) FILTER (WHERE carrier = '{carrier}'))) AS {carrier}_tlup"
            ),
            F.expr(f"max(need) FILTER (WHERE carrier = '{carrier}') AS {carrier}_need"),
        ]
    return scores.groupBy("site_no").agg(*columns)


def _count_leases(leases: DataFrame, rules: Rules) -> DataFrame:
    conditions = {"all_leases": F.lit(True)}
    for carrier in MAJOR_CARRIERS:
        conditions[f"{carrier}_leases"] = F.col("carrier") == carrier
        conditions[f"{carrier}_active"] = (
            conditions[f"{carrier}_leases"] & predicates.is_active()
        )
    counts = [
        log_lease_count(F.count_if(condition)).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        leases.withColumn("carrier", major_carrier_prefix("tenant", rules))
        .groupBy("site_no")
        .agg(*counts)
    )
