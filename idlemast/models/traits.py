"""Tower features shared by the models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlemast.functions.dates import to_calendar_date
from idlemast.operators.keyed import deduplicate_by_key
from idlemast.rules import MAJOR_CARRIERS

TYPICAL_HEIGHT_FEET = 170
NEUTRAL_NEED_SCORE = 50.0


def imputed_height() -> Column:
    """Return the tower height in feet, imputing the typical height for missing or out-of-range values."""
    return F.expr(
        f"if(height_feet BETWEEN 10 AND 2500, height_feet, {TYPICAL_HEIGHT_FEET})"
    )


def log_relative_height() -> Column:
    """Return the log ratio of the tower height to the typical height."""
    return F.log(imputed_height() / TYPICAL_HEIGHT_FEET)


def log_lease_count(count: Column) -> Column:
    """Apply a ``log1p`` transform to a lease count."""
    return F.log1p(count)


def parse_need_score(column: str) -> Column:
    """Parse a score from 0 to 100 from text such as ``87`` or ``87%``. Invalid values become null."""
    score = f"try_cast(btrim({column}, ' %') AS double)"
    return F.expr(f"if({score} BETWEEN 0 AND 100, {score}, NULL)")


def build_tower_features(sites: DataFrame, needs: DataFrame) -> DataFrame:
    """Return one row per tower with its attributes and each ``<carrier>_demand`` (need score minus neutral score)."""
    demand_cols = [
        (parse_need_score(f"{carrier}_tlup") - NEUTRAL_NEED_SCORE).alias(
            f"{carrier}_demand"
        )
        for carrier in MAJOR_CARRIERS
    ]
    total_demand_sql = " + ".join(
        f"coalesce({carrier}_demand, 0)" for carrier in MAJOR_CARRIERS
    )
    attribute_cols = [
        "structure_type",
        "fiber",
        log_relative_height().alias("height"),
        to_calendar_date("date_start").alias("built_on"),
    ]
    return (
        deduplicate_by_key(sites, "site_no")
        .select("site_no", *attribute_cols)
        .join(
            deduplicate_by_key(needs, "site_no").select("site_no", *demand_cols),
            "site_no",
            "left",
        )
        .withColumn("demand", F.expr(total_demand_sql))
    )
