"""Identify vacant towers, compute their vacancy durations, and explain why other towers are excluded.

Rules apply per site number rather than per row: one site or lease row that triggers a rule excludes all rows with
that site number. Both tables are therefore reduced, in a single aggregation, to one row of flags per site number,
and the rules are evaluated against those flags.

``by`` lists additional key columns, so that one run can process several portfolios or export dates independently.
``as_of`` may then be one of those columns instead of a date.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlemast.functions import predicates
from idlemast.functions.dates import (
    AsOf,
    to_calendar_date,
    lookback_cutoff,
    never_leased_vacancy_start,
    vacancy_duration_columns,
)
from idlemast.functions.text import quoted
from idlemast.operators.conform import conform_input
from idlemast.operators.keyed import first_per_group, salted_join, drop_null_keys
from idlemast.rules import DEFAULT_RULES, NEVER_LEASED, ONCE_LEASED, Rules
from idlemast.schemas import DURATION_COLUMNS

_LEASE_FLAGS = ("_leased", "_active", "_pending", "_open_ended")
_SITE_FLAGS = ("_recent_start", "_unmarketable", "_recent_notice")
_EVIDENCE_COLUMNS = (*_LEASE_FLAGS, *_SITE_FLAGS, "_latest_end", "_first_end")

_CANDIDATE_EXCLUSION_RULES = {
    "active_lease": "_active",
    "pending_lease": "_pending",
    "recent_with_lease": "(_recent_start AND _leased)",
    "unmarketable": "_unmarketable",
    "recent_notice": "_recent_notice",
}
_REPORT_EXCLUSION_RULES = {
    **_CANDIDATE_EXCLUSION_RULES,
    "open_ended_lease": "_open_ended",
}

EXCLUSION_REASONS = (
    "not_built",
    "not_cluster_head",
    *_REPORT_EXCLUSION_RULES,
    "no_start_date",
)
REPORTED = "reported"


def vacant_sites(
    sites: DataFrame,
    leases: DataFrame,
    as_of: AsOf,
    rules: Rules = DEFAULT_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the rows of built cluster heads with no active or planned tenant, unchanged and including duplicates.

    A tower is excluded if it has an active lease, a pending lease, a recent start date together with any lease, no
    web listing, or a recent stacked notice.
    """
    return apply_exclusion_rules(
        sites, leases, _CANDIDATE_EXCLUSION_RULES, as_of, rules, by
    )


def apply_exclusion_rules(
    sites: DataFrame,
    leases: DataFrame,
    exclusions: Iterable[str],
    as_of: AsOf,
    rules: Rules = DEFAULT_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the rows of built cluster heads that pass the named rules (``active_lease`` to ``open_ended_lease``)."""
    flagged_sites = _join_evidence_to_rows(sites, leases, as_of, rules, by)
    return flagged_sites.filter(_passes_rules_sql(exclusions)).selectExpr(
        *map(quoted, sites.columns)
    )


def vacancy_duration(
    candidates: DataFrame,
    leases: DataFrame,
    as_of: AsOf,
    rules: Rules = DEFAULT_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the vacancy start date and duration to any DataFrame of candidate towers.

    Towers with an open-ended lease are not vacant and are dropped, as are rows with a null site number.
    With ``lease_pick="all"`` a tower gets one row per lease, identified by ``lease_order``.
    """
    keys = [*by, "site_no"]
    valid_candidates = drop_null_keys(
        conform_input(candidates, "sites", ("site_no", "date_start", "othvr_date")),
        *keys,
    )
    lease_flags = _aggregate_flags(
        _compute_lease_flags(leases, as_of, rules, keys), keys
    )
    vacant = salted_join(valid_candidates, lease_flags, keys, "left").filter(
        "_open_ended IS NOT TRUE"
    )
    return _compute_row_durations(
        vacant, candidates.columns, leases, as_of, rules, keys
    )


def get_vacant_sites_with_duration(
    sites: DataFrame,
    leases: DataFrame,
    as_of: AsOf,
    rules: Rules = DEFAULT_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``vacancy_duration`` of ``vacant_sites``, aggregating the leases once instead of twice."""
    vacant = _join_evidence_to_rows(sites, leases, as_of, rules, by).filter(
        _passes_rules_sql(_REPORT_EXCLUSION_RULES)
    )
    return _compute_row_durations(
        vacant, sites.columns, leases, as_of, rules, [*by, "site_no"]
    )


def report_sites(
    sites: DataFrame,
    leases: DataFrame,
    as_of: AsOf,
    rules: Rules = DEFAULT_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per reported tower, with all site columns and the vacancy duration.

    Deduplication prefers a row with a null status over a ``Built`` one, and breaks ties by file order. The
    tower is excluded if the selected row has no start date.
    """
    vacant = _get_towers_with_evidence(
        _filter_in_scope(sites), leases, as_of, rules, by
    ).filter(_is_reported())
    return _with_duration(vacant, _lease_end_column(rules), as_of, rules).drop(
        *_EVIDENCE_COLUMNS
    )


def compute_report_durations(
    sites: DataFrame,
    leases: DataFrame,
    as_of: AsOf,
    rules: Rules = DEFAULT_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return only the key and duration columns of ``report_sites``, which takes one shuffle and no join."""
    keys = [*by, "site_no"]
    null_status_order = F.expr(
        "if(status_of_progress IS NULL, src_order, NULL) AS _unstated_order"
    )
    site_flags = _filter_in_scope(sites).select(
        *keys,
        *_site_flags(as_of, rules),
        "date_start",
        F.expr("src_order AS _site_order"),
        null_status_order,
    )
    start_sql = "if(count(_unstated_order) > 0, min_by(date_start, _unstated_order), min_by(date_start, _site_order))"
    all_flags = _compute_lease_flags(leases, as_of, rules, keys).unionByName(
        site_flags, allowMissingColumns=True
    )
    vacant = _aggregate_flags(
        all_flags, keys, F.expr(f"{start_sql} AS date_start")
    ).filter(_is_reported())
    durations = _with_duration(
        vacant.withColumn("othvr_date", F.lit(None)),
        _lease_end_column(rules),
        as_of,
        rules,
    )
    return durations.selectExpr(*keys, *DURATION_COLUMNS)


def get_towers_in_scope(
    sites: DataFrame, leases: DataFrame, as_of: AsOf, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per built cluster head, vacant or not, with ``is_vacant`` and ``ever_leased`` flags."""
    towers = _get_towers_with_evidence(
        _filter_in_scope(sites), leases, as_of, rules, ()
    )
    return towers.withColumns(
        {"is_vacant": _is_reported(), "ever_leased": F.expr("_leased IS TRUE")}
    ).drop(*_EVIDENCE_COLUMNS)


def compute_first_lease_durations(
    sites: DataFrame, leases: DataFrame, as_of: AsOf, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute vacancy durations from each reported tower's first lease in file order.

    ``overstated_days`` is the resulting error, compared with using the latest termination date.
    """
    vacant = _get_towers_with_evidence(
        _filter_in_scope(sites), leases, as_of, rules, ()
    ).filter(_is_reported())
    overstated = F.expr(
        "CAST(coalesce(datediff(_latest_end, _first_end), 0) AS bigint)"
    )
    return (
        _with_duration(vacant, "_first_end", as_of, rules)
        .withColumn("overstated_days", overstated)
        .drop(*_EVIDENCE_COLUMNS)
    )


def exclusion_reasons(
    sites: DataFrame,
    leases: DataFrame,
    as_of: AsOf,
    rules: Rules = DEFAULT_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each site number's ``outcome``: the first of ``EXCLUSION_REASONS`` that applies, else ``reported``.

    For built cluster heads, ``rules_hit`` counts the vacancy rules that would independently exclude the tower.
    """
    towers = _get_towers_with_evidence(
        drop_null_keys(conform_input(sites, "sites"), "site_no"),
        leases,
        as_of,
        rules,
        by,
    )
    conditions = {
        "not_built": ~predicates.is_built(),
        "not_cluster_head": ~predicates.is_cluster_head().eqNullSafe(True),
        **{
            name: F.expr(condition)
            for name, condition in _REPORT_EXCLUSION_RULES.items()
        },
        "no_start_date": F.isnull("date_start"),
    }
    outcome = F.coalesce(
        *[F.when(conditions[name], name) for name in EXCLUSION_REASONS], F.lit(REPORTED)
    )
    hit_count = F.expr(
        " + ".join(
            f"if({condition}, 1L, 0L)" for condition in _REPORT_EXCLUSION_RULES.values()
        )
    )
    rules_hit = F.when(predicates.in_scope(), hit_count)
    return towers.select(
        *by, "site_no", outcome.alias("outcome"), rules_hit.alias("rules_hit")
    )


def build_exclusion_funnel(reasons: DataFrame) -> DataFrame:
    """Count the towers removed by each rule and remaining after it, given the output of ``exclusion_reasons``."""
    counts = reasons.selectExpr(
        "count(*) AS towers",
        *[f"count_if(outcome = '{x}') AS {x}" for x in EXCLUSION_REASONS],
    )
    steps = [
        f"{step}, '{rule}', {rule}, towers - {' - '.join(EXCLUSION_REASONS[:step])}"
        for step, rule in enumerate(EXCLUSION_REASONS, start=1)
    ]
    return counts.selectExpr(
        f"stack({len(steps)}, {', '.join(steps)}) AS (step, rule, removed, remaining)"
    )


def latest_termination(leases: DataFrame) -> DataFrame:
    """Return each tower's lease with the latest termination date, breaking ties by file order."""
    leases_with_end_date = drop_null_keys(
        conform_input(leases, "leases"), "site_no", "termination_date"
    )
    return first_per_group(
        leases_with_end_date, ["site_no"], [F.desc("termination_date"), "src_order"]
    )


def _filter_in_scope(sites: DataFrame) -> DataFrame:
    return conform_input(sites, "sites").filter(predicates.in_scope())


def _join_evidence_to_rows(
    sites: DataFrame, leases: DataFrame, as_of: AsOf, rules: Rules, by: Sequence[str]
) -> DataFrame:
    keys = [*by, "site_no"]
    in_scope_sites = _filter_in_scope(sites)
    return salted_join(
        in_scope_sites,
        _build_evidence(in_scope_sites, leases, as_of, rules, keys),
        keys,
        "left",
    )


def _get_towers_with_evidence(
    sites: DataFrame, leases: DataFrame, as_of: AsOf, rules: Rules, by: Sequence[str]
) -> DataFrame:
    """Deduplicate sites, preferring in-scope rows and then built ones, and join each site number's flags."""
    keys = [*by, "site_no"]
    priority = F.when(
        predicates.in_scope(), F.expr("if(status_of_progress IS NULL, 0, 1)")
    )
    priority = priority.when(predicates.is_built(), 2).otherwise(3)
    towers = first_per_group(sites, keys, [priority, "src_order"])
    return towers.join(_build_evidence(sites, leases, as_of, rules, keys), keys, "left")


def _build_evidence(
    sites: DataFrame, leases: DataFrame, as_of: AsOf, rules: Rules, keys: list[str]
) -> DataFrame:
    site_flags = sites.filter(predicates.in_scope()).select(
        *keys, *_site_flags(as_of, rules)
    )
    flagged_sites = site_flags.filter(" OR ".join(_SITE_FLAGS))
    return _aggregate_flags(
        _compute_lease_flags(leases, as_of, rules, keys).unionByName(
            flagged_sites, allowMissingColumns=True
        ),
        keys,
    )


def _site_flags(as_of: AsOf, rules: Rules) -> list[Column]:
    cutoff = lookback_cutoff(as_of, rules.lookback_months)
    return [
        predicates.is_recent("date_start", cutoff).alias("_recent_start"),
        predicates.is_not_marketed().alias("_unmarketable"),
        predicates.is_recent("othvr_date", cutoff).alias("_recent_notice"),
    ]


def _compute_lease_flags(
    leases: DataFrame, as_of: AsOf, rules: Rules, keys: list[str]
) -> DataFrame:
    return conform_input(leases, "leases").select(
        *keys,
        F.expr("true AS _leased"),
        predicates.is_active().alias("_active"),
        predicates.is_pending(lookback_cutoff(as_of, rules.lookback_months)).alias(
            "_pending"
        ),
        predicates.is_open_ended().alias("_open_ended"),
        to_calendar_date("termination_date").alias("_end"),
        "src_order",
    )


def _aggregate_flags(df: DataFrame, keys: list[str], *extra_aggs: Column) -> DataFrame:
    """Aggregate to one row per site number, with the logical OR of each flag in ``df`` and the lease end dates."""
    flag_columns = [
        name for name in (*_LEASE_FLAGS, *_SITE_FLAGS) if name in df.columns
    ]
    return df.groupBy(*keys).agg(
        *[F.expr(f"bool_or({name}) AS {name}") for name in flag_columns],
        F.expr("max(_end) AS _latest_end"),
        F.expr("min_by(_end, src_order) AS _first_end"),
        *extra_aggs,
    )


def _passes_rules_sql(exclusions: Iterable[str]) -> str:
    return f"({' OR '.join(_REPORT_EXCLUSION_RULES[name] for name in exclusions)}) IS NOT TRUE"


def _is_reported() -> Column:
    return F.expr(
        f"{_passes_rules_sql(_REPORT_EXCLUSION_RULES)} AND date_start IS NOT NULL"
    )


def _lease_end_column(rules: Rules) -> str:
    return "_latest_end" if rules.lease_pick == "latest" else "_first_end"


def _compute_row_durations(
    vacant: DataFrame,
    columns: list[str],
    leases: DataFrame,
    as_of: AsOf,
    rules: Rules,
    keys: list[str],
) -> DataFrame:
    passthrough_columns = [
        quoted(column) for column in columns if column not in DURATION_COLUMNS
    ]
    if rules.lease_pick != "all":
        return _with_duration(
            vacant, _lease_end_column(rules), as_of, rules
        ).selectExpr(*passthrough_columns, *DURATION_COLUMNS)
    lease_ends = conform_input(leases, "leases").select(
        *keys,
        F.expr("src_order AS lease_order"),
        to_calendar_date("termination_date").alias("_end"),
    )
    per_lease = salted_join(lease_ends, vacant, keys, spread_by=["lease_order"])
    combined = per_lease.unionByName(
        vacant.filter("_leased IS NOT TRUE"), allowMissingColumns=True
    )
    return _with_duration(combined, "_end", as_of, rules).selectExpr(
        *passthrough_columns, "lease_order", *DURATION_COLUMNS
    )


def _with_duration(
    vacant: DataFrame, end_date_column: str, as_of: AsOf, rules: Rules
) -> DataFrame:
    vacancy_columns = {
        "vacancy_status": F.when(F.col("_leased"), ONCE_LEASED).otherwise(NEVER_LEASED),
        "termination_date": F.col(end_date_column),
        "vacant_since": F.coalesce(
            end_date_column, never_leased_vacancy_start(rules.default_vacant_since)
        ),
    }
    return vacant.withColumns(vacancy_columns).withColumns(
        vacancy_duration_columns(as_of)
    )
