"""String expressions for names and keys."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from idlemast.rules import MAJOR_CARRIERS, Rules


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats it literally, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def or_none(column: str) -> Column:
    """Replace nulls in a grouping column with the label ``(none)``."""
    return F.coalesce(column, F.lit("(none)")).alias(column)


def owner_first_word() -> Column:
    """Return ``site_owner`` up to the first ASCII space, so yearly versions of an owner's list share one key."""
    return F.substring_index("site_owner", " ", 1)


def normalize_site_key(column: str) -> Column:
    """Normalize a manually entered site number by trimming spaces and uppercasing ASCII letters."""
    return F.translate(F.trim(column), ascii_lowercase, ascii_uppercase)


def normalize_flag(column: str) -> Column:
    """Map a flag or status to its canonical spelling, ignoring case and padding spaces. Other values are unchanged."""
    normalized = normalize_site_key(column)
    return F.coalesce(
        *[
            F.when(normalized == canonical.upper(), canonical)
            for canonical in ("Yes", "No", "Built")
        ],
        column,
    )


def major_carrier_prefix(column: str, rules: Rules) -> Column:
    """Map the carrier name on a deal or lease to its column prefix, or null if it is not a major carrier."""
    name = F.col(column)
    return F.coalesce(
        *[
            F.when(name.isin(*rules.deal_carriers[carrier]), carrier)
            for carrier in MAJOR_CARRIERS
        ]
    )


def select_carrier_value(carrier: Column, suffix: str) -> Column:
    """Select ``att_<suffix>``, ``tmo_<suffix>`` or ``vzw_<suffix>`` based on the value of ``carrier``."""
    return F.coalesce(
        *[
            F.when(carrier == prefix, F.col(f"{prefix}_{suffix}"))
            for prefix in MAJOR_CARRIERS
        ]
    )
