"""Streaming job entry points. Each processes all available input in a data directory, then stops.

Rerunning a job with the same ``output_dir`` processes only newly arrived files. The initial snapshot of
leases or vacant towers is fixed on the first run; use a new ``output_dir`` to start from scratch.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from idlemast.operators import enrich
from idlemast.plans import DEFAULT_EXPORT_DATE
from idlemast.plans.inputs import load_vacant_durations, vacant_towers
from idlemast.rules import DEFAULT_RULES, Rules
from idlemast.sources.landing import read_landing
from idlemast.sources.tables import Tables
from idlemast.streaming import enrichment, ingest, lease_feed
from idlemast.workspace import resolve_output_dir


def stream_export_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each export in the landing area exactly once, quarantine invalid files, and return load counts."""
    job = ingest.ExportIngest(
        spark, resolve_output_dir(spark, output_dir, "export_ingest"), data_dir
    )
    return job.catch_up(read_landing(spark, data_dir, streaming=True))


def stream_site_occupancy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each tower's live, active and open-ended lease counts from the change feed."""
    tables = Tables(spark, data_dir)
    job = lease_feed.SiteOccupancy(
        spark, resolve_output_dir(spark, output_dir, "site_occupancy"), tables.leases
    )
    return job.catch_up(tables.stream("lease_updates"))


def stream_lease_transitions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log lease activations, deactivations and deletions from the change feed, in event-time order."""
    tables = Tables(spark, data_dir)
    job = lease_feed.LeaseTransitions(
        spark, resolve_output_dir(spark, output_dir, "lease_transitions"), tables.leases
    )
    return job.catch_up(tables.stream("lease_updates"))


def stream_daily_lease_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count deduplicated lease changes per day and tenant, reporting those over a day late separately."""
    job = lease_feed.DailyLeaseActivity(
        spark, resolve_output_dir(spark, output_dir, "daily_lease_activity")
    )
    return job.catch_up(Tables(spark, data_dir).stream("lease_updates"))


def stream_vacant_site_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Emit an alert when a lease change suggests a tenant on a vacant tower, flagging decommissioning towers."""
    tables = Tables(spark, data_dir)
    vacant = enrich.with_decommissioning(
        load_vacant_durations(tables, as_of, rules), tables.decom
    )
    job = lease_feed.VacantSiteAlerts(
        spark, resolve_output_dir(spark, output_dir, "vacant_site_alerts"), vacant
    )
    return job.catch_up(tables.stream("lease_updates"))


def stream_deal_activation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match executed deals to lease activations that occur in the change feed within 180 days."""
    tables = Tables(spark, data_dir)
    job = lease_feed.DealActivation(
        spark, resolve_output_dir(spark, output_dir, "deal_activation")
    )
    return job.catch_up(
        job.events(tables.stream("deals"), tables.stream("lease_updates"))
    )


def stream_open_deals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally update each tower's open-deal count and carrier flags as deals arrive."""
    job = enrichment.OpenDeals(
        spark, resolve_output_dir(spark, output_dir, "open_deals"), rules
    )
    return job.catch_up(Tables(spark, data_dir).stream("deals"))


def stream_latest_decom(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest decommissioning project per tower, handling out-of-order arrivals."""
    job = enrichment.LatestDecom(
        spark, resolve_output_dir(spark, output_dir, "latest_decom")
    )
    return job.catch_up(Tables(spark, data_dir).stream("decom"))


def stream_nearest_carriers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Update each vacant tower's nearest carrier structures as new versions of the structure lists arrive."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir, "nearest_carriers")
    job = enrichment.NearestCarriers(
        spark, output_path, vacant_towers(tables, as_of, rules), rules
    )
    return job.catch_up(tables.stream("structures"))
