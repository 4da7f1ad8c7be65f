"""Resolve tower cluster hierarchies and lease renewal chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlemast.functions import predicates
from idlemast.operators.graph import resolve_roots
from idlemast.operators.keyed import deduplicate_by_key
from idlemast.operators.tenancy import get_leased_towers


def resolve_cluster_roots(sites: DataFrame) -> DataFrame:
    """Resolve each tower to the root of its cluster. ``outcome`` is ``rooted``, ``dangling`` or ``cycle``."""
    edges = deduplicate_by_key(sites, "site_no").select("site_no", "site_cluster_name")
    return resolve_roots(edges, "site_no", "site_cluster_name").selectExpr(
        "site_no",
        "outcome",
        "if(outcome = 'rooted', last, NULL) AS root_site_no",
        "if(outcome = 'rooted', depth, NULL) AS depth",
    )


def cluster_hidden_tenants(
    vacant_towers: DataFrame, sites: DataFrame, leases: DataFrame
) -> DataFrame:
    """Return vacant towers that are the root of a cluster in which another tower has an active lease."""
    return (
        resolve_cluster_roots(sites)
        .filter("depth > 0")
        .join(
            get_leased_towers(leases).selectExpr("site_no", "true AS leased"),
            "site_no",
            "left",
        )
        .groupBy("root_site_no")
        .agg(
            F.expr("count(*) AS members"),
            F.expr("count(leased) AS leased_members"),
            F.expr(
                "min(if(leased, struct(depth, site_no), NULL)).site_no AS closest_leased"
            ),
        )
        .filter("leased_members > 0")
        .withColumnRenamed("root_site_no", "site_no")
        .join(vacant_towers, "site_no", "left_semi")
    )


def with_origin_lease(leases: DataFrame) -> DataFrame:
    """Deduplicate leases and add ``origin_lease_id`` (the root of the renewal chain) and the ``renewals`` count.

    Both are null for a lease whose renewal chain ends in a cycle.
    """
    resolved = resolve_roots(
        deduplicate_by_key(leases, "lease_id"), "lease_id", "renews_lease_id"
    )
    return resolved.withColumnsRenamed(
        {"last": "origin_lease_id", "depth": "renewals"}
    ).drop("outcome")


def renewal_chains(leases_with_origin: DataFrame) -> DataFrame:
    """Aggregate ``with_origin_lease`` output to one row per tenancy: an original lease and all its renewals."""
    return (
        leases_with_origin.filter("origin_lease_id IS NOT NULL")
        .groupBy("origin_lease_id")
        .agg(
            F.expr("min_by(site_no, renewals) AS site_no"),
            F.expr("min_by(tenant, renewals) AS tenant"),
            F.expr("count(*) AS chain_leases"),
            F.expr("max(renewals) AS renewals"),
            F.expr("min(commencement_date) AS started_at"),
            F.when(
                ~F.bool_or(predicates.is_open_ended()), F.max("termination_date")
            ).alias("ended_at"),
            F.bool_or(predicates.is_active()).alias("is_current"),
        )
    )
