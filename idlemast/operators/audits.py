"""Data quality checks for input errors that would otherwise silently change the report."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlemast.functions import predicates
from idlemast.functions.dates import to_calendar_date, lookback_cutoff
from idlemast.functions.geo import (
    COORDINATE_COLUMNS,
    has_valid_coordinates,
    haversine_miles,
)
from idlemast.functions.money import AMOUNT, MONEY_TOTAL_TYPE
from idlemast.functions.text import normalize_site_key, or_none, quoted, normalize_flag
from idlemast.operators import changes, vacancy
from idlemast.operators.keyed import (
    deduplicate_by_key,
    join_summary,
    salted_join,
    top_n_per_group,
    drop_null_keys,
)
from idlemast.operators.ordered import with_running_sums
from idlemast.rules import DEFAULT_RULES, Rules
from idlemast.schemas import EXPENSE_COLUMNS, OPERATING_EXPENSES_COLUMN
from idlemast.workspace import materialize

# Maps each stated total to the SQL expression it should equal.
_ACCOUNTING_IDENTITIES = {
    OPERATING_EXPENSES_COLUMN: " + ".join(EXPENSE_COLUMNS),
    "net_monthly_rent_incl_cam": "net_monthly_rent + monthly_cam",
    "monthly_site_tcf": f"net_monthly_rent - {OPERATING_EXPENSES_COLUMN}",
    "monthly_site_tcf_incl_cam": "monthly_site_tcf + monthly_cam",
}

# Maps each coordinate entry error to the latitude and longitude expressions that correct it.
_POSITION_REPAIRS = {
    "swapped": ("longitude", "latitude"),
    "unsigned": ("latitude", "-longitude"),
    "swapped_and_unsigned": ("longitude", "-latitude"),
}
# Plausible tower latitudes, from Cape Horn to northern Greenland.
_INHABITED_LATITUDE_RANGE = (-56, 84)
# Area levels used to validate coordinates, most specific first. Each has its grouping columns, its grid cell size in
# degrees, and the maximum distance in miles between a tower and the area center.
_AREA_LEVELS = {
    "town": (["state", "city"], 1, 100),
    "state": (["state"], 10, 1800),
    "country": (["country"], 30, 3500),
}


def orphan_site_keys(sites: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's site numbers that are missing from ``sites``, with a suggested match by normalized key."""
    keys = [
        df.select(F.lit(name).alias("table_name"), "site_no").dropna()
        for name, df in tables.items()
    ]
    referenced_keys = (
        reduce(DataFrame.union, keys)
        .groupBy("table_name", "site_no")
        .agg(F.expr("count(*) AS orphan_rows"))
    )
    known_keys = drop_null_keys(sites, "site_no").select("site_no").distinct()
    suggestions = known_keys.groupBy(normalize_site_key("site_no").alias("folded")).agg(
        F.expr("min(site_no) AS suggested_site_no")
    )
    return (
        referenced_keys.join(
            known_keys.selectExpr("site_no", "true AS is_known"), "site_no", "left"
        )
        .filter("is_known IS NULL")
        .withColumn("folded", normalize_site_key("site_no"))
        .join(suggestions, "folded", "left")
        .select("table_name", "site_no", "orphan_rows", "suggested_site_no")
    )


def repeated_key_conflicts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's duplicate site numbers and the columns in which their rows conflict."""
    return reduce(
        DataFrame.union, [_find_key_conflicts(name, df) for name, df in tables.items()]
    )


def _find_key_conflicts(table_name: str, df: DataFrame) -> DataFrame:
    """Find duplicate keys with a key-only count first, so that only their rows are compared across all columns."""
    columns = sorted(set(df.columns) - {"src_order", "site_no"})
    keyed = drop_null_keys(df, "site_no")
    duplicate_keys = (
        keyed.groupBy("site_no").count().filter("count > 1").select("site_no")
    )
    distinct_rows = (
        salted_join(keyed, duplicate_keys, ["site_no"], "left_semi")
        .groupBy("site_no", *map(quoted, columns))
        .agg(F.expr("count(*) AS _copies"), F.expr("min(src_order) AS src_order"))
    )
    conflict_checks = [
        f"min({c}) <> max({c}) OR count({c}) BETWEEN 1 AND count(*) - 1"
        for c in map(quoted, columns)
    ]
    conflicting = F.filter(
        F.lit(columns).cast("array<string>"), lambda _, index: F.get("disagrees", index)
    )
    summary = distinct_rows.groupBy("site_no").agg(
        F.expr("sum(_copies) AS row_count"),
        F.expr("count(*) AS distinct_rows"),
        F.expr("min(src_order) AS first_src_order"),
        F.expr(f"array({', '.join(conflict_checks)}) AS disagrees"),
    )
    conflicting_names = F.nullif(F.array_join(conflicting, ","), F.lit("")).alias(
        "conflicting_columns"
    )
    return summary.select(
        F.lit(table_name).alias("table_name"), "*", conflicting_names
    ).drop("disagrees")


def lease_consistency_audit(
    leases: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check lease rows against the assumptions of the vacancy rules and return one row per violation."""
    duplicate_ids = (
        drop_null_keys(leases, "lease_id")
        .groupBy("lease_id")
        .agg(F.expr("min(src_order) AS first_order"), F.expr("count(*) AS copies"))
        .filter("copies > 1")
    )
    active = predicates.is_active()
    inactive = predicates.is_inactive()
    start_date = to_calendar_date("commencement_date")
    end_date = to_calendar_date("termination_date")
    pending = predicates.is_pending(
        lookback_cutoff(as_of, rules.lookback_months)
    ).eqNullSafe(True)
    issues = {
        "no_site": F.isnull("site_no"),
        "odd_flag": ~active & ~inactive,
        "ends_before_start": end_date < start_date,
        "active_but_ended": active & (end_date < as_of),
        "inactive_but_running": inactive & (start_date <= as_of) & (end_date > as_of),
        "stale_open_ended": inactive & predicates.is_open_ended() & ~pending,
        "repeated_id": F.expr("src_order > first_order"),
    }
    issue_col = F.explode(
        F.array(*[F.when(condition, issue) for issue, condition in issues.items()])
    ).alias("issue")
    joined = salted_join(leases, duplicate_ids, ["lease_id"], "left")
    return joined.select("src_order", issue_col, "lease_id", "site_no").filter(
        "issue IS NOT NULL"
    )


def financial_reconciliation(financials: DataFrame) -> DataFrame:
    """Return the stated totals that differ from the sum of their line items by more than a cent."""
    checks = ", ".join(
        f"'{stated}', {stated}, CAST({formula} AS {MONEY_TOTAL_TYPE})"
        for stated, formula in _ACCOUNTING_IDENTITIES.items()
    )
    return (
        financials.selectExpr(
            "*",
            f"stack({len(_ACCOUNTING_IDENTITIES)}, {checks}) AS (check_name, stated, expected)",
        )
        .selectExpr(
            "src_order",
            "check_name",
            "site_no",
            "stated",
            "expected",
            "stated - expected AS difference",
        )
        .filter("abs(difference) > 0.01")
    )


def rent_roll_reconciliation(
    sites: DataFrame, leases: DataFrame, financials: DataFrame, vacant: DataFrame
) -> DataFrame:
    """Reconcile each tower's ``booked_rent`` with the rent of its active leases and classify the ``outcome``.

    Leases and financials are deduplicated to the first row per key; leases without an ID are all kept. A null booked
    rent is treated as 0. A ``difference`` of up to one cent is tolerated as rounding.
    """
    lease_terms = leases.select(
        "src_order", "lease_id", "site_no", "is_active", "monthly_rent"
    )
    active_leases = (
        deduplicate_by_key(lease_terms, "lease_id")
        .union(lease_terms.filter("lease_id IS NULL"))
        .filter(predicates.is_active())
    )
    rent_roll = active_leases.groupBy("site_no").agg(
        F.count("*").alias("leases"),
        F.count("monthly_rent").alias("priced"),
        F.sum("monthly_rent").alias("rent"),
    )
    booked_rents = financials.groupBy("site_no").agg(
        F.min_by(F.zeroifnull("gross_monthly_rent"), "src_order")
        .cast(AMOUNT)
        .alias("booked_rent")
    )
    outcome_sql = """
        CASE WHEN booked_rent IS NULL THEN 'no_figures'
             WHEN booked_rent > 0 AND leases IS NULL THEN 'rent_without_lease'
             WHEN priced < leases THEN 'unpriced_lease' WHEN difference > 0.01 THEN 'overbooked'
             WHEN difference < -0.01 THEN 'underbooked' ELSE 'agrees' END AS outcome
    """
    towers = drop_null_keys(sites, "site_no").select("site_no").distinct()
    for summary in (
        vacant.selectExpr("site_no", "true AS is_vacant"),
        rent_roll,
        booked_rents,
    ):
        towers = towers.join(summary, "site_no", "left")
    return towers.selectExpr(
        "site_no",
        "is_vacant IS NOT NULL AS reported_vacant",
        "coalesce(leases, 0) AS active_leases",
        f"CAST(coalesce(rent, 0) AS {MONEY_TOTAL_TYPE}) AS lease_rent",
        "booked_rent",
        f"CAST(booked_rent - coalesce(rent, 0) AS {MONEY_TOTAL_TYPE}) AS difference",
        outcome_sql,
    )


def expense_outliers(
    sites: DataFrame, financials: DataFrame, iqr_multiplier: int = 3
) -> DataFrame:
    """Return expenses more than ``iqr_multiplier`` IQRs above the upper quartile for their structure type.

    Quartiles are exact. They come from cumulative counts of the distinct amounts, computed in blocks, so the most
    common structure type never has to fit in a single task.
    """
    structure_types = deduplicate_by_key(sites, "site_no").select(
        "site_no", "structure_type"
    )
    towers = materialize(
        structure_types.join(
            deduplicate_by_key(financials, "site_no").select(
                "site_no", *EXPENSE_COLUMNS
            ),
            "site_no",
        )
    )
    amounts = (
        towers.unpivot(
            ["site_no", "structure_type"], list(EXPENSE_COLUMNS), "expense", "amount"
        )
        .filter("amount IS NOT NULL")
        .selectExpr("site_no", "struct(expense, structure_type) AS peers", "amount")
    )
    amount_counts = amounts.groupBy("peers", "amount").count()
    cumulative_counts = with_running_sums(
        amount_counts, ["peers"], ["amount"], {"place": F.col("count")}
    )
    quartiles = cumulative_counts.groupBy("peers").agg(
        F.expr("min(amount) FILTER (WHERE 4 * place >= place_total) AS q1"),
        F.expr("min(amount) FILTER (WHERE 4 * place >= 3 * place_total) AS q3"),
    )
    return (
        salted_join(amounts, materialize(quartiles), ["peers"], spread_by=["site_no"])
        .filter(f"amount > q3 + {iqr_multiplier} * (q3 - q1)")
        .select(
            "site_no", "peers.expense", "peers.structure_type", "amount", "q1", "q3"
        )
    )


def spelling_impact(
    sites: DataFrame, leases: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Show how the report would change if case and whitespace in site numbers and flags were normalized.

    Returns one row per normalized site number that would be added or removed, with its previous or new exclusion
    reason.
    """

    def normalize(df: DataFrame, keys: list[str], flags: list[str]) -> DataFrame:
        return df.withColumns(
            {key: normalize_site_key(key) for key in keys}
            | {flag: normalize_flag(flag) for flag in flags}
        )

    normalized_sites = normalize(
        sites,
        ["site_no", "site_cluster_name"],
        ["status_of_progress", "display_on_web"],
    )
    after = vacancy.exclusion_reasons(
        normalized_sites, normalize(leases, ["site_no"], ["is_active"]), as_of, rules
    )
    # When several site numbers normalize to the same key, keep the outcome that got furthest through the rules.
    outcome_rank = F.array_position(
        F.lit([*vacancy.EXCLUSION_REASONS, vacancy.REPORTED]), F.col("outcome")
    )
    before_by_key = vacancy.exclusion_reasons(sites, leases, as_of, rules).groupBy(
        normalize_site_key("site_no").alias("site_no")
    )
    return changes.explain_report_changes(
        before_by_key.agg(F.max_by("outcome", outcome_rank).alias("outcome")), after
    )


def misplaced_towers(sites: DataFrame) -> DataFrame:
    """Return towers with missing, invalid or outlying coordinates, with the ``fault`` and any suggested correction.

    Each tower is compared with its town's center: the grid cell with the most towers, which unlike a mean is robust
    to outliers. A center is used only if another tower supports it and no distant cell ties with it. Otherwise the
    check falls back to the state's center, then the country's. If that is also tied, there is no reliable reference
    and the fault is ``undecidable``.
    """
    location_cols = [or_none("country"), "state", "city", *COORDINATE_COLUMNS]
    towers = materialize(
        deduplicate_by_key(sites, "site_no").select("site_no", *location_cols)
    )
    with_centers, tower_count = towers, towers.count()
    for name, (columns, cell_degrees, max_miles) in _AREA_LEVELS.items():
        area = F.struct(*columns).alias("area")
        centers = _compute_area_centers(
            towers.select("*", area), columns, cell_degrees, max_miles
        ).withColumnRenamed("center", f"_{name}")
        with_centers = join_summary(
            with_centers.select("*", area),
            centers,
            "area",
            "towers",
            tower_count,
            F.xxhash64("site_no"),
        )
        with_centers = with_centers.drop("area", "towers")

    own_vote = _is_plausible_position(*COORDINATE_COLUMNS).cast("int")
    centers = [F.col(f"_{name}") for name in _AREA_LEVELS]
    center = F.coalesce(
        *[
            F.when(~candidate["tied"] & (candidate["votes"] > own_vote), candidate)
            for candidate in centers
        ]
    )

    def is_near_center(lat: str, lon: str) -> Column:
        distance_miles = haversine_miles(
            f"({lat})", f"({lon})", "center.north", "center.east"
        )
        return _is_plausible_position(lat, lon) & (
            distance_miles <= F.col("center.miles")
        )

    repairs = [
        F.when(
            is_near_center(lat, lon),
            F.expr(f"struct('{fault}' AS fault, {lat} AS north, {lon} AS east)"),
        )
        for fault, (lat, lon) in _POSITION_REPAIRS.items()
    ]
    is_valid_without_center = (
        _is_plausible_position(*COORDINATE_COLUMNS) & ~centers[-1]["tied"]
    )
    fault = """
        CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing' WHEN center IS NULL THEN 'undecidable'
             ELSE coalesce(repair.fault, 'unexplained') END AS fault
    """
    return (
        with_centers.withColumn("center", center)
        .filter(
            ~F.coalesce(is_near_center(*COORDINATE_COLUMNS), is_valid_without_center)
        )
        .withColumn("repair", F.coalesce(*repairs))
        .selectExpr(
            "site_no",
            *COORDINATE_COLUMNS,
            fault,
            "repair.north AS suggested_latitude",
            "repair.east AS suggested_longitude",
        )
    )


def _is_plausible_position(lat: str, lon: str) -> Column:
    return (
        has_valid_coordinates(lat, lon)
        & F.expr(lat).between(*_INHABITED_LATITUDE_RANGE)
    ).eqNullSafe(True)


def _compute_area_centers(
    towers: DataFrame, area_columns: list[str], cell_degrees: int, max_miles: int
) -> DataFrame:
    """Return each ``area``'s tower count and ``center``. Towers with a null area column do not affect the center."""
    is_eligible = reduce(
        Column.__and__,
        map(F.isnotnull, area_columns),
        _is_plausible_position(*COORDINATE_COLUMNS),
    )
    cell_lat, cell_lon = (
        f"(floor({axis} / {cell_degrees}) + 0.5D) * {cell_degrees}"
        for axis in COORDINATE_COLUMNS
    )
    cells = (
        towers.filter(is_eligible)
        .groupBy("area", F.expr(f"{cell_lat} AS north"), F.expr(f"{cell_lon} AS east"))
        .count()
    )
    top_cells = top_n_per_group(
        cells, ["area"], [F.desc("count"), "north", "east"], 2
    ).groupBy("area")
    best, second = (
        f"max(struct(count, north, east)) FILTER (WHERE place = {rank})"
        for rank in (1, 2)
    )
    is_second_nearby = (
        haversine_miles("best.north", "best.east", "second.north", "second.east")
        <= max_miles
    )
    center = F.struct(
        "best.north",
        "best.east",
        F.lit(max_miles).alias("miles"),
        (
            F.col("best.count")
            + F.when(is_second_nearby, F.col("second.count")).otherwise(0)
        ).alias("votes"),
        (F.expr("best.count = second.count") & ~is_second_nearby)
        .eqNullSafe(True)
        .alias("tied"),
    )
    ranked = top_cells.agg(F.expr(f"{best} AS best"), F.expr(f"{second} AS second"))
    tower_counts = towers.groupBy("area").agg(F.count("*").alias("towers"))
    return tower_counts.join(
        ranked.select("area", center.alias("center")), "area", "left"
    )
