"""Enrich towers with deals, carrier need, decommissioning projects and financials.

Each input is reduced to one row per tower before it is joined. A tower with millions of input rows therefore
does not skew the join, and no enrichment adds or removes a row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlemast.functions import predicates
from idlemast.functions.dates import parse_mixed_date, date_parse_status
from idlemast.operators.conform import conform_input
from idlemast.operators.keyed import first_per_group, deduplicate_by_key, drop_null_keys
from idlemast.rules import DEFAULT_RULES, Rules
from idlemast.schemas import DECOM_COLUMNS, FINANCIAL_COLUMNS, NEED_COLUMNS


def open_deals(deals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the deals that are still in progress."""
    return conform_input(deals, "deals").filter(predicates.is_open_deal(rules))


def deal_aggregates(rules: Rules = DEFAULT_RULES) -> list[Column]:
    """Return aggregate expressions that count open deals and flag each carrier that has one."""
    carrier = F.col("carrier")
    carrier_flags = [
        F.bool_or(carrier.isin(*aliases).eqNullSafe(True)).alias(f"{prefix}_deal")
        for prefix, aliases in rules.deal_carriers.items()
    ]
    return [F.count("*").alias("open_deals"), *carrier_flags]


def summarize_open_deals(
    deals: DataFrame, rules: Rules = DEFAULT_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate open deals to one row per tower, with the ``open_deals`` count and a flag per carrier."""
    return (
        drop_null_keys(open_deals(deals, rules), "site_no")
        .groupBy(*by, "site_no")
        .agg(*deal_aggregates(rules))
    )


def with_open_deals(
    towers: DataFrame,
    deals: DataFrame,
    rules: Rules = DEFAULT_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the open deal count and per-carrier flags, defaulting to 0 and false for towers with no open deals."""
    defaults = {
        "open_deals": 0,
        **{f"{prefix}_deal": False for prefix in rules.deal_carriers},
    }
    return towers.join(
        summarize_open_deals(deals, rules, by), [*by, "site_no"], "left"
    ).fillna(defaults)


def with_carrier_need(
    towers: DataFrame,
    needs: DataFrame,
    rules: Rules = DEFAULT_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the scores from each tower's first needs row, and ``carriers_with_need``."""
    join_keys = [*by, "site_no"]
    scores = deduplicate_by_key(conform_input(needs, "needs"), *join_keys).select(
        *join_keys, *NEED_COLUMNS
    )
    return towers.join(scores, join_keys, "left").withColumn(
        "carriers_with_need", predicates.carriers_with_need(rules)
    )


def with_financials(
    towers: DataFrame,
    financials: DataFrame,
    columns: Sequence[str] = FINANCIAL_COLUMNS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``columns`` from each tower's first financials row, unchanged. Nulls are never filled from later rows."""
    join_keys = [*by, "site_no"]
    deduplicated = deduplicate_by_key(
        conform_input(financials, "financials", ("site_no", *columns)), *join_keys
    )
    return towers.join(deduplicated.selectExpr(*join_keys, *columns), join_keys, "left")


def parse_project_dates(decom: DataFrame) -> DataFrame:
    """Parse each decommissioning project's ``created_date`` into ``created_at``, with the status in ``outcome``."""
    projects = conform_input(decom, "decom")
    raw = F.col("created_date")
    is_string = dict(projects.dtypes)["created_date"] == "string"
    parsed = projects.withColumn(
        "created_at", parse_mixed_date(raw) if is_string else raw.cast("timestamp_ntz")
    )
    return parsed.withColumn(
        "outcome", date_parse_status(raw.cast("string"), F.col("created_at"))
    )


def find_invalid_project_dates(decom: DataFrame) -> DataFrame:
    """Return the projects whose ``created_date`` cannot be parsed, keeping the raw value."""
    return (
        parse_project_dates(decom)
        .filter("outcome = 'unreadable'")
        .drop("created_at", "outcome")
    )


def get_latest_decom_project(decom: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each tower's latest project. Missing or unparseable dates sort last, and source order breaks ties."""
    projects = drop_null_keys(parse_project_dates(decom), "site_no")
    return first_per_group(
        projects, [*by, "site_no"], [F.desc_nulls_last("created_at"), "src_order"]
    )


def with_decommissioning(
    towers: DataFrame, decom: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the two status columns and the completion date of each tower's latest decommissioning project."""
    join_keys = [*by, "site_no"]
    return towers.join(
        get_latest_decom_project(decom, by).select(*join_keys, *DECOM_COLUMNS),
        join_keys,
        "left",
    )
