"""Approximate statistics for large portfolios: fixed-size mergeable sketches and a stratified field audit sample."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlemast.functions import predicates
from idlemast.functions.text import or_none
from idlemast.operators.keyed import drop_null_keys
from idlemast.operators.ordered import with_row_number

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# HyperLogLog with 2^14 registers has a standard error of 0.8%.
_HLL_PRECISION_BITS = 14
# A frequent-items sketch of this size has a count error below 0.1% of the rows, regardless of row order.
_MAX_TRACKED_SITES = 4096


def approx_vacancy_percentiles(vacant_towers: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of days vacant per state and vacancy status."""
    quantiles = F.percentile_approx(
        "vacant_days", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    ).alias("days")
    return (
        vacant_towers.groupBy(or_none("state"), "vacancy_status")
        .agg(F.count("*").alias("towers"), quantiles)
        .selectExpr(
            "* EXCEPT (days)",
            "days[0] AS p50_days",
            "days[1] AS p90_days",
            "days[2] AS p99_days",
        )
    )


def approx_leased_sites(lease_exports: DataFrame) -> DataFrame:
    """Estimate the distinct count of towers with an active lease, per export and cumulatively."""
    # Hash the site numbers because the sketch ignores empty strings.
    site_hash = F.when(
        predicates.is_active() & F.isnotnull("site_no"), F.xxhash64("site_no")
    )
    sketches = lease_exports.groupBy("export_date").agg(
        F.count(site_hash).alias("active_rows"),
        F.hll_sketch_agg(site_hash, _HLL_PRECISION_BITS).alias("towers"),
    )
    # An unpartitioned window is safe here: there is only one sketch per export.
    return sketches.selectExpr(
        "export_date",
        "active_rows",
        "hll_sketch_estimate(towers) AS leased_sites",
        "hll_sketch_estimate(hll_union_agg(towers) OVER (ORDER BY export_date)) AS leased_sites_to_date",
    )


def approx_heavy_sites(lease_exports: DataFrame) -> DataFrame:
    """Find each export's heavy hitters: every site number with at least 1% of its leases, and none below 0.5%.

    The cutoff is an estimated 0.75%, which allows for sketch error in both directions. At most
    200 site numbers can each exceed 0.5%, so only the top 200 need to be checked.
    """
    top_sites = F.expr(f"approx_top_k(site_no, 200, {_MAX_TRACKED_SITES}) AS frequent")
    return (
        drop_null_keys(lease_exports, "site_no")
        .groupBy("export_date")
        .agg(F.count("*").alias("export_rows"), top_sites)
        .selectExpr(
            "export_date",
            "inline(frequent) AS (site_no, estimated_rows)",
            "export_rows",
        )
        .filter("estimated_rows >= 0.0075 * export_rows")
    )


def draw_field_audit_sample(
    vacant_towers: DataFrame, sampling_interval: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a sample of vacant towers stratified by state and vacancy status, with sampling weights.

    Each stratum contributes one tower per ``sampling_interval``, rounded up. Towers are ordered by a seeded hash of
    the site number, so the sample is independent of storage layout and partitioning.
    """
    hashed = vacant_towers.select(
        or_none("state"),
        "vacancy_status",
        "site_no",
        F.xxhash64(F.lit(seed), "site_no").alias("lot"),
    )
    sample_size = f"((place_total + {sampling_interval - 1}) DIV {sampling_interval})"
    return (
        with_row_number(hashed, ["state", "vacancy_status"], ["lot", "site_no"])
        .filter(f"place <= {sample_size}")
        .selectExpr(
            "state",
            "vacancy_status",
            "place AS draw_no",
            "site_no",
            "place_total AS stratum_size",
            f"place_total / {sample_size} AS weight",
        )
    )
