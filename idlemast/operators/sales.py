"""Rank vacant towers as leasing leads per carrier, and evaluate need scores against deal outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlemast.functions.predicates import indicates_need
from idlemast.functions.text import major_carrier_prefix, select_carrier_value
from idlemast.operators.keyed import deduplicate_by_key
from idlemast.operators.ordered import with_row_number
from idlemast.rules import DEAL_LOST, DEAL_WON, DEFAULT_RULES, MAJOR_CARRIERS, Rules
from idlemast.schemas import OPERATING_EXPENSES_COLUMN


def leasing_leads(report: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rank, per carrier, the reported towers that it needs or could relocate to and has no open deal for.

    Tier 1 has both a need and a nearby structure, tier 2 only a need, and tier 3 only a nearby structure. Within a
    tier, towers are ordered by operating expenses, highest first.
    """
    carrier_structs = [
        F.struct(
            F.lit(carrier).alias("carrier"),
            indicates_need(f"{carrier}_need", rules).alias("has_need"),
            F.expr(f"{carrier}_nearby AS nearby_name"),
            F.expr(f"{carrier}_deal AS has_deal"),
        )
        for carrier in MAJOR_CARRIERS
    ]
    leads = (
        report.select(
            "site_no", OPERATING_EXPENSES_COLUMN, F.inline(F.array(*carrier_structs))
        )
        .filter("NOT has_deal AND (has_need OR nearby_name IS NOT NULL)")
        .withColumn(
            "tier",
            F.expr(
                "CASE WHEN NOT has_need THEN 3 WHEN nearby_name IS NULL THEN 2 ELSE 1 END"
            ),
        )
    )
    ranked = with_row_number(
        leads,
        ["carrier"],
        ["tier", F.desc_nulls_last(OPERATING_EXPENSES_COLUMN), "site_no"],
    )
    return ranked.select(
        "carrier",
        "site_no",
        "tier",
        "place",
        "has_need",
        "nearby_name",
        OPERATING_EXPENSES_COLUMN,
    )


def is_top_tier_lead(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a reported tower is in tier 1 of ``leasing_leads`` for any carrier."""
    carrier_conditions = [
        indicates_need(f"{carrier}_need", rules)
        & F.expr(f"{carrier}_nearby IS NOT NULL AND NOT {carrier}_deal")
        for carrier in MAJOR_CARRIERS
    ]
    return F.greatest(*carrier_conditions)


def deal_win_rate_by_need(
    deals: DataFrame, needs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the win rate and lift of closed deals per major carrier and need class."""
    status = F.col("deal_status")
    deal_counts = (
        deals.filter(status.isin(DEAL_WON, DEAL_LOST))
        .withColumn("carrier", major_carrier_prefix("carrier", rules))
        .filter("carrier IS NOT NULL")
        .groupBy("site_no", "carrier")
        .agg(F.count("*").alias("closed"), F.count_if(status == DEAL_WON).alias("won"))
    )
    need_class = (
        F.when(indicates_need("need", rules), "need")
        .when(F.isnull("need"), "unscored")
        .otherwise("no_need")
    )
    baseline_rate = "sum(won_deals) OVER (PARTITION BY carrier) / sum(closed_deals) OVER (PARTITION BY carrier)"
    return (
        deal_counts.join(deduplicate_by_key(needs, "site_no"), "site_no", "left")
        .withColumn("need", select_carrier_value(F.col("carrier"), "need"))
        .groupBy("carrier", need_class.alias("need_class"))
        .agg(F.expr("sum(closed) AS closed_deals"), F.expr("sum(won) AS won_deals"))
        .selectExpr("*", "won_deals / closed_deals AS win_rate")
        .selectExpr("*", f"try_divide(win_rate, {baseline_rate}) AS lift")
    )
