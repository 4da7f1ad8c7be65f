"""Row-level predicates for the vacancy rules. String comparisons are exact, and a null date is never recent."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from idlemast.rules import MAJOR_CARRIERS, OWNED_TOWER_FILTERS, REMOVAL_STATUSES, Rules


def is_built() -> Column:
    """Check whether the tower is built. A null status counts as built."""
    return F.expr("status_of_progress IS NULL OR status_of_progress = 'Built'")


def is_cluster_head() -> Column:
    """Check whether the tower's cluster name is its own site number."""
    return F.expr("site_cluster_name = site_no")


def in_scope() -> Column:
    """Check whether the tower is a built cluster head. Only these can be reported as vacant."""
    return is_built() & is_cluster_head()


def in_portfolio(filters: Mapping[str, Sequence[str]] = OWNED_TOWER_FILTERS) -> Column:
    """Check whether every column in ``filters`` has one of its allowed values."""
    return reduce(
        operator.and_,
        [F.col(column).isin(*allowed) for column, allowed in filters.items()],
        F.lit(True),
    )


def is_recent(column: str, cutoff: Column) -> Column:
    """Check whether the date is strictly after the cutoff. Future dates count as recent."""
    return F.col(column) > cutoff


def is_not_marketed() -> Column:
    """Check whether the tower is not listed on the web. A null flag counts as not listed."""
    return F.expr("display_on_web IS DISTINCT FROM 'Yes'")


def is_active() -> Column:
    """Check whether the lease is flagged active. Uses the stored flag, not the lease dates."""
    return F.expr("is_active <=> 'Yes'")


def is_inactive() -> Column:
    """Check whether the lease is flagged inactive. A flag other than Yes or No is neither active nor inactive."""
    return F.expr("is_active <=> 'No'")


def is_open_ended() -> Column:
    """Check whether the lease has no termination date, regardless of its active flag."""
    return F.expr("termination_date IS NULL")


def is_pending(cutoff: Column) -> Column:
    """Check whether the lease is signed and about to start: inactive, open-ended and commencing after the cutoff."""
    return is_inactive() & is_open_ended() & is_recent("commencement_date", cutoff)


def is_open_deal(rules: Rules) -> Column:
    """Check whether the deal is still in progress. A null status counts as open."""
    status = F.col("deal_status")
    return status.isNull() | ~status.isin(*rules.closed_deal_statuses)


def is_decommissioning_or_done() -> Column:
    """Check whether the decommissioning project is in progress or complete."""
    return F.col("decom_project_status").isin(*REMOVAL_STATUSES).eqNullSafe(True)


def indicates_need(column: str, rules: Rules) -> Column:
    """Check whether the score contains any of ``rules.need_phrases``. A null score returns false."""
    score = F.col(column)
    matches = [score.contains(phrase) for phrase in rules.need_phrases]
    return reduce(operator.or_, matches, F.lit(False)).eqNullSafe(True)


def carriers_with_need(rules: Rules) -> Column:
    """Count the major carriers that need the tower."""
    return reduce(
        operator.add,
        [
            indicates_need(f"{carrier}_need", rules).cast("bigint")
            for carrier in MAJOR_CARRIERS
        ],
    )
