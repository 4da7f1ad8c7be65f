"""Analyze tenancy over time: occupancy timelines, vacancy periods and upcoming lease expirations."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idlemast.functions import predicates
from idlemast.functions.dates import to_calendar_date
from idlemast.functions.money import total
from idlemast.functions.text import or_none
from idlemast.operators import enrich
from idlemast.operators.bloom import KeyBloomFilter
from idlemast.operators.keyed import (
    first_per_group,
    deduplicate_by_key,
    repartition_by_key,
    estimate_partition_count,
    drop_null_keys,
)
from idlemast.operators.ordered import asof_join
from idlemast.rules import DEAL_WON, DEFAULT_RULES, Rules


def get_leased_towers(leases: DataFrame) -> DataFrame:
    """Return the distinct site numbers that have an active lease."""
    return leases.filter(predicates.is_active()).select("site_no").distinct()


def deduplicate_leases(leases: DataFrame) -> DataFrame:
    """Keep the first row per ``lease_id``. Rows with a null ID can't be identified as duplicates and are all kept.

    IDs are counted separately first, so full rows are shuffled only for IDs that may be duplicated.
    """
    dedup_keys = ["lease_id", F.expr("if(lease_id IS NULL, src_order, NULL)")]
    duplicate_filter = KeyBloomFilter(
        leases.groupBy(*dedup_keys).count().filter("count > 1"), ["lease_id"]
    )
    return duplicate_filter.rest(leases).union(
        first_per_group(duplicate_filter.narrow(leases), dedup_keys)
    )


def build_occupancy_timeline(
    leases: DataFrame, source: DataFrame | None = None, tasks: int | None = None
) -> DataFrame:
    """Return the net ``change`` and ``running`` lease count per tower and ``day`` on which a lease starts or ends.

    A lease occupies its tower from its commencement date (inclusive) to its termination date (exclusive). A lease
    with no termination date is open-ended if active, and ignored otherwise. Leases are shuffled once, by tower. Hot
    keys are pre-aggregated per day, which bounds the size of their window partitions. ``source`` and ``tasks`` are
    passed to ``repartition_by_key``.
    """
    terms = drop_null_keys(leases, "site_no", "commencement_date").select(
        "site_no",
        to_calendar_date("commencement_date").alias("first_day"),
        to_calendar_date("termination_date").alias("end_day"),
        predicates.is_active().alias("active"),
    )
    valid_terms = terms.filter("end_day > first_day OR (end_day IS NULL AND active)")
    valid_terms = valid_terms.selectExpr(
        "site_no", "first_day", "end_day", "1L AS leases"
    )
    # The running sum includes all changes on the same day, so it doesn't matter which row is kept for that day.
    window_sql = "OVER (PARTITION BY site_no ORDER BY day)"
    return (
        _to_occupancy_deltas(
            repartition_by_key(valid_terms, "site_no", _net_terms_by_day, source, tasks)
        )
        .selectExpr(
            "site_no",
            "day",
            f"sum(change) {window_sql} AS running",
            f"lag(day) {window_sql} AS previous_day",
        )
        .filter("previous_day IS DISTINCT FROM day")
        .selectExpr(
            "site_no",
            "day",
            f"running - lag(running, 1, 0) {window_sql} AS change",
            "running",
        )
    )


def vacancy_spells(leases: DataFrame, as_of: date) -> DataFrame:
    """Return each vacancy period that followed a tenancy, up to ``as_of``, with its re-lease date if any."""
    relet_on = F.when(F.col("next_change") <= as_of, F.col("next_change"))
    return (
        build_occupancy_timeline(leases)
        .withColumn(
            "next_change", F.expr("lead(day) OVER (PARTITION BY site_no ORDER BY day)")
        )
        .filter(F.expr("running = 0") & (F.col("day") <= as_of))
        .select(
            "site_no",
            F.col("day").alias("vacant_from"),
            relet_on.alias("relet_on"),
            F.datediff(F.coalesce(relet_on, F.lit(as_of)), "day")
            .cast("bigint")
            .alias("spell_days"),
        )
    )


def relet_survival(spells: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of ``vacancy_spells``: the probability of still being vacant at each duration."""
    duration_counts = spells.groupBy("spell_days").agg(
        F.expr("count(*) AS spells"), F.expr("count(relet_on) AS relets")
    )
    # These unpartitioned windows process only one row per distinct duration, regardless of the number of spells.
    return (
        duration_counts.withColumn(
            "at_risk", F.sum("spells").over(Window.orderBy(F.desc("spell_days")))
        )
        .filter("relets > 0")
        .withColumn(
            "still_vacant",
            F.product(F.expr("1 - relets / at_risk")).over(
                Window.orderBy("spell_days")
            ),
        )
        .select("spell_days", "at_risk", "relets", "still_vacant")
    )


def monthly_occupancy_trend(
    sites: DataFrame, leases: DataFrame, since: date, as_of: date
) -> DataFrame:
    """Count total and occupied towers per state on the first day of each month.

    To avoid a row per tower and month, each tower emits one delta when it is built and one whenever it becomes
    occupied or vacant. The deltas are then summed cumulatively per state.
    """
    start_month_sql = f"DATE '{since.replace(day=1)}'"
    last_month = (as_of.year - since.year) * 12 + as_of.month - since.month

    def ceil_month_index_sql(day: str) -> str:
        return f"greatest(0, (year({day}) - {since.year}) * 12 + month({day}) - {since.month} + int(day({day}) > 1))"

    towers = drop_null_keys(deduplicate_by_key(sites, "site_no"), "date_start").select(
        "site_no",
        or_none("state"),
        F.expr(f"{ceil_month_index_sql('date_start')} AS built"),
    )
    transitions = build_occupancy_timeline(leases).selectExpr(
        "site_no", "day", "int(running > 0) - int(running > change) AS turn"
    )
    deltas = towers.selectExpr(
        "state", "built AS month", "1 AS new_towers", "0 AS turn"
    ).union(
        towers.join(transitions.filter("turn <> 0"), "site_no").selectExpr(
            "state",
            f"greatest(built, {ceil_month_index_sql('day')}) AS month",
            "0 AS new_towers",
            "turn",
        )
    )
    window_sql = "OVER (PARTITION BY state ORDER BY month)"
    return (
        deltas.filter(f"month <= {last_month}")
        .groupBy("state", "month")
        .agg(F.expr("sum(new_towers) AS new_towers"), F.expr("sum(turn) AS turn"))
        .selectExpr(
            "state",
            f"sequence(month, lead(month - 1, 1, {last_month}) {window_sql}) AS months",
            f"sum(new_towers) {window_sql} AS towers",
            f"sum(turn) {window_sql} AS occupied",
        )
        .selectExpr("*", "explode(months) AS month")
        .selectExpr(
            "state",
            f"add_months({start_month_sql}, month) AS month_start",
            "towers",
            "occupied",
            "(towers - occupied) / towers AS empty_share",
        )
    )


def upcoming_vacancies(
    sites: DataFrame,
    leases: DataFrame,
    deals: DataFrame,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
    months: int = 18,
) -> DataFrame:
    """Return occupied towers whose leases all end within ``months``, with their last tenant and open deals."""
    lease_summary = leases.groupBy("site_no").agg(
        F.bool_or(predicates.is_active()).alias("occupied"),
        F.bool_or(predicates.is_open_ended()).alias("open_ended"),
        F.max(to_calendar_date("termination_date")).alias("vacant_on"),
        F.expr("max_by(tenant, struct(termination_date, ~src_order)) AS last_tenant"),
    )
    vacant_on = F.col("vacant_on")
    expiring = (
        lease_summary.filter("occupied AND NOT open_ended")
        .filter((vacant_on > as_of) & (vacant_on <= F.add_months(F.lit(as_of), months)))
        .join(
            sites.filter(predicates.in_scope()).select("site_no").distinct(), "site_no"
        )
        .withColumn("days_left", F.datediff(vacant_on, F.lit(as_of)).cast("bigint"))
    )
    with_deals = enrich.with_open_deals(expiring, deals, rules)
    return with_deals.select(
        "site_no", "vacant_on", "days_left", "last_tenant", "open_deals"
    )


def first_lease_cohorts(sites: DataFrame, leases: DataFrame, as_of: date) -> DataFrame:
    """Bucket towers by time to first lease, per build or acquisition year and project type."""
    lease_start = to_calendar_date("commencement_date")
    first_leases = (
        leases.filter(lease_start <= as_of)
        .groupBy("site_no")
        .agg(F.min(lease_start).alias("first_lease"))
    )
    wait_buckets = {
        "leased_at_start": "wait <= 0",
        "within_1y": "wait BETWEEN 1 AND 365",
        "within_3y": "wait BETWEEN 366 AND 1095",
        "later": "wait > 1095",
        "never": "wait IS NULL",
    }
    return (
        deduplicate_by_key(sites, "site_no")
        .filter(to_calendar_date("date_start") <= as_of)
        .join(first_leases, "site_no", "left")
        .withColumn("wait", F.datediff("first_lease", to_calendar_date("date_start")))
        .groupBy(F.year("date_start").alias("start_year"), or_none("project_type"))
        .agg(
            F.expr("count(*) AS towers"),
            *[
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in wait_buckets.items()
            ],
        )
    )


def tenant_exit_exposure(leases: DataFrame) -> DataFrame:
    """Compute each tenant's tower count and rent, both in total and on towers where it is the only active tenant."""
    tenancies = (
        drop_null_keys(deduplicate_leases(leases), "site_no")
        .filter(predicates.is_active())
        .groupBy("site_no", or_none("tenant"))
        .agg(F.expr("sum(monthly_rent) AS rent"))
    )
    sole_tenancies = (
        tenancies.groupBy("site_no")
        .agg(
            F.expr("count(*) AS tenants"),
            F.expr("min(tenant) AS tenant"),
            F.expr("min(rent) AS rent"),
        )
        .filter("tenants = 1")
    )
    return (
        tenancies.selectExpr("tenant", "rent", "false AS sole")
        .union(sole_tenancies.selectExpr("tenant", "rent", "true AS sole"))
        .groupBy("tenant")
        .agg(
            F.expr("count_if(NOT sole) AS towers"),
            F.expr("count_if(sole) AS sole_towers"),
            total(F.expr("if(sole, NULL, rent)")).alias("monthly_rent"),
            total(F.expr("if(sole, rent, NULL)")).alias("sole_monthly_rent"),
        )
    )


def deal_to_lease_match(
    deals: DataFrame, leases: DataFrame, within_days: int = 365
) -> DataFrame:
    """Match each executed deal to the first lease for its tower and carrier that starts within ``within_days``."""
    executed_deals = deals.filter(F.col("deal_status") == DEAL_WON).select(
        F.expr("src_order AS deal_order"),
        "site_no",
        "carrier",
        to_calendar_date("closed_at").alias("day"),
    )
    lease_starts = leases.select(
        "site_no",
        F.expr("tenant AS carrier"),
        to_calendar_date("commencement_date").alias("day"),
        F.expr("struct(commencement_date, src_order) AS lease"),
    )
    lag_days = F.datediff(to_calendar_date("lease.commencement_date"), "day").cast(
        "bigint"
    )
    return asof_join(
        executed_deals,
        lease_starts,
        ["site_no", "carrier"],
        "day",
        "lease",
        forward=True,
    ).select(
        "deal_order",
        "site_no",
        "carrier",
        F.when(lag_days <= within_days, F.col("lease.src_order")).alias("lease_order"),
        F.when(lag_days <= within_days, lag_days).alias("lag_days"),
    )


def tenants_at_deal_opening(deals: DataFrame, leases: DataFrame) -> DataFrame:
    """Return, as of each deal's opening date, its tower's running lease count or number of days vacant."""
    deal_openings = drop_null_keys(deals, "site_no", "opened_at").select(
        F.expr("src_order AS deal_order"),
        "site_no",
        to_calendar_date("opened_at").alias("day"),
    )
    tasks = estimate_partition_count(deals, leases)
    # Days with a net change of zero don't affect the result.
    timeline = build_occupancy_timeline(
        deduplicate_leases(leases), source=leases, tasks=tasks
    ).filter("change <> 0")
    timeline = timeline.selectExpr(
        "*", "struct(running, if(running = 0, day, NULL) AS emptied_on) AS since"
    )
    return asof_join(
        deal_openings, timeline, ["site_no"], "day", "since", tasks=tasks
    ).selectExpr(
        "deal_order",
        "site_no",
        "coalesce(since.running, 0) AS running_leases",
        "bigint(datediff(day, since.emptied_on)) AS empty_days",
    )


def _to_occupancy_deltas(terms: DataFrame) -> DataFrame:
    """Unpivot lease terms into ``day`` and ``change`` rows: ``+leases`` at each start and ``-leases`` at each end."""
    unpivot_sql = "stack(2, first_day, leases, end_day, -leases) AS (day, change)"
    return terms.selectExpr("site_no", unpivot_sql).filter("day IS NOT NULL")


def _net_terms_by_day(terms: DataFrame) -> DataFrame:
    """Pre-aggregate to one open-ended term per tower and day that holds the net change, preserving the timeline."""
    net_changes = (
        _to_occupancy_deltas(terms)
        .groupBy("site_no", "day")
        .agg(F.expr("sum(change) AS leases"))
    )
    return net_changes.selectExpr(
        "site_no", "day AS first_day", "date(NULL) AS end_day", "leases"
    )
