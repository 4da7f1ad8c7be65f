"""Business rules for the vacancy report, defined in one immutable configuration object."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import Literal, get_args

LeasePick = Literal["latest", "first", "all"]

# User-facing report labels. "Naked" is the industry term for a tower without tenants.
ONCE_LEASED = "Naked"
NEVER_LEASED = "Always Naked"
BECAME_VACANT = "New naked site"
NO_LONGER_VACANT = "No longer naked"

# Terminal statuses of a leasing deal.
DEAL_WON = "Fully Executed"
DEAL_LOST = "Dead Deal"

# Project statuses indicating that a tower is being removed or has been removed.
REMOVAL_STATUSES = ("Active", "Complete")

# Column prefixes of the carriers that have need scores.
MAJOR_CARRIERS = ("att", "tmo", "vzw")

# Filters that the sites export is expected to apply.
OWNED_TOWER_FILTERS = {
    "site_status": ("Active",),
    "site_category": ("Tower",),
    "site_class": ("Owned",),
    "country": ("Canada", "United States"),
}

# Carrier names as they appear in deals and leases. "Other" is a literal value, not a catch-all.
_DEAL_CARRIERS = {
    "att": ("AT&T",),
    "dish": ("Dish",),
    "tmo": ("T-Mobile", "Sprint"),
    "vzw": ("Verizon Wireless",),
    "other": ("Other",),
}

# Major carrier names as they appear in the high-rent structure lists.
_NEARBY_OWNERS = {"att": "ATT", "tmo": "T-Mobile", "vzw": "Verizon"}


@dataclass(frozen=True)
class Rules:
    """Criteria for vacancy, open deals, carrier need and proximity.

    Attributes:
        lookback_months: Number of months for which a lease start, tower start or stacked notice counts as recent.
        default_vacant_since: Fallback vacancy start date for a never-leased tower with no dates.
        lease_pick: Which ended lease starts a vacancy: the ``latest`` one, the ``first`` in file order, or
            ``all`` of them, one row each. Outputs with one row per tower treat ``all`` as ``first``.
        closed_deal_statuses: Statuses that mark a deal as closed. Any other status, or none, counts as open.
        deal_carriers: Accepted names for each carrier that gets a deal flag, keyed by column prefix.
        need_phrases: A carrier needs a tower when its score contains one of these phrases.
        radius_miles: Maximum distance from a tower at which a carrier's structure counts as nearby.
        nearby_owners: The first word of each carrier's structure list names, keyed by column prefix.
    """

    lookback_months: int = 18
    default_vacant_since: date = date(2014, 1, 1)
    lease_pick: LeasePick = "latest"
    closed_deal_statuses: tuple[str, ...] = (DEAL_WON, DEAL_LOST)
    deal_carriers: Mapping[str, tuple[str, ...]] = field(
        default_factory=_DEAL_CARRIERS.copy
    )
    need_phrases: tuple[str, ...] = ("High Need", "New Coverage")
    radius_miles: float = 0.5
    nearby_owners: Mapping[str, str] = field(default_factory=_NEARBY_OWNERS.copy)

    def __post_init__(self) -> None:
        if self.lease_pick not in get_args(LeasePick):
            raise ValueError(
                f"lease_pick must be one of {get_args(LeasePick)}, not {self.lease_pick!r}"
            )
        if self.lookback_months < 0:
            raise ValueError("lookback_months must not be negative")
        if not self.radius_miles > 0:
            raise ValueError("radius_miles must be positive")


DEFAULT_RULES = Rules()
