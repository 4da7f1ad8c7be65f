"""Jobs that compare exports and reports across dates, and jobs that update tables incrementally."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlemast.masters import LeaseHistory, LeaseTable, SiteMaster, VacancyTable
from idlemast.operators import archive, changes, drift, vacancy
from idlemast.plans import DEFAULT_EXPORT_DATE
from idlemast.plans.history.published import (
    HISTORY,
    compare_report_series,
    publish_history,
)
from idlemast.plans.inputs import load_vacant_durations
from idlemast.rules import DEFAULT_RULES, Rules
from idlemast.sources.outputs import (
    list_published_days,
    quarantine,
    require_same_rules,
    recover_daily_partitions,
)
from idlemast.sources.tables import Tables
from idlemast.workspace import resolve_output_dir, run_concurrently

# Default as-of date for an incremental refresh: the day after the last change in the lease feed.
DEFAULT_FEED_DATE = date(2024, 12, 13)


def vacancy_changes(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the towers that entered or left the report since the previous export."""
    tables = Tables(spark, data_dir)
    previous = vacancy.compute_report_durations(
        *_load_previous_export(tables, as_of), rules
    )
    return changes.vacancy_changes(
        previous, load_vacant_durations(tables, as_of, rules)
    )


def candidate_changes(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Diff the raw vacant tower lists of the previous and current exports, without deduplicating them."""
    tables = Tables(spark, data_dir)
    previous = vacancy.vacant_sites(*_load_previous_export(tables, as_of), rules)
    return changes.vacancy_changes(
        previous, vacancy.vacant_sites(tables.sites, tables.leases, as_of, rules)
    )


def vacancy_change_reasons(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each tower that entered or left the report, with its previous or current exclusion reason."""
    tables = Tables(spark, data_dir)
    previous = vacancy.exclusion_reasons(*_load_previous_export(tables, as_of), rules)
    return changes.explain_report_changes(
        previous, vacancy.exclusion_reasons(tables.sites, tables.leases, as_of, rules)
    )


def report_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
    redo: Sequence[date] = (),
) -> DataFrame:
    """Backfill the vacant towers for every export date from that date's snapshot, and return the history.

    Partitions are written to ``vacancy_history/as_of=<date>`` in a single pass. Completed partitions are skipped
    unless listed in ``redo``, so a rerun only writes the missing dates. The job fails if the existing history was
    built with different rules.
    """
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir, "report_backfill")
    require_same_rules(spark, f"{output_path}/{HISTORY}", rules)
    recover_daily_partitions(spark, output_path, HISTORY)
    completed_days = list_published_days(spark, output_path, HISTORY) - set(redo)
    history = _build_vacancy_history(tables, as_of, rules)
    if missing_days := [
        day for day in _list_report_dates(tables, as_of) if day not in completed_days
    ]:
        publish_history(history, output_path, missing_days)
    return (
        spark.read.schema(history.schema)
        .parquet(f"{output_path}/{HISTORY}")
        .select(*history.columns)
    )


def published_report_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the report for every export date, then diff consecutive reports using only the published data.

    The diffs are written to ``report_changes``. To compare any two published dates, use ``compare_reports``.
    """
    output_path = resolve_output_dir(spark, output_dir, "report_changes")
    report_backfill(spark, data_dir, output_path, as_of, rules)
    return compare_report_series(
        spark, output_path, sorted(list_published_days(spark, output_path, HISTORY))
    )


def vacancy_roll_forward(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reconcile the number of vacant towers from each report to the next."""
    tables = Tables(spark, data_dir)
    return changes.build_roll_forward(
        _build_vacancy_history(tables, as_of, rules), _list_report_dates(tables, as_of)
    )


def vacancy_streaks(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute vacancy streaks to distinguish chronically vacant towers from intermittently vacant ones."""
    tables = Tables(spark, data_dir)
    return changes.vacancy_streaks(
        _build_vacancy_history(tables, as_of, rules), _list_report_dates(tables, as_of)
    )


def lease_export_diff(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_EXPORT_DATE
) -> DataFrame:
    """Return the leases that were added, removed or changed since the previous export."""
    tables = Tables(spark, data_dir)
    previous = archive.get_export_snapshot(
        tables.past_leases, archive.get_previous_export_date(tables.past_leases, as_of)
    )
    return archive.lease_export_diff(previous, tables.leases)


def export_drift_check(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    tolerance: float = 0.04,
) -> DataFrame:
    """Profile each site and lease export against the previous one to detect truncated files or recoded values."""
    tables = Tables(spark, data_dir)
    days = _list_report_dates(tables, as_of)

    def check_drift(table_name: str) -> DataFrame:
        exports = archive.build_export_series(
            tables.read(f"past_{table_name}"), tables.read(table_name), as_of
        )
        return drift.compute_export_drift(exports, days, tolerance).select(
            F.lit(table_name).alias("table_name"), "*"
        )

    return DataFrame.union(
        *run_concurrently(
            spark, lambda: check_drift("sites"), lambda: check_drift("leases")
        )
    )


def late_reported_terminations(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_EXPORT_DATE
) -> DataFrame:
    """Find late-arriving terminations, which caused earlier reports to miss vacant towers."""
    tables = Tables(spark, data_dir)
    return archive.late_reported_terminations(tables.past_leases, tables.leases, as_of)


def lease_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_EXPORT_DATE,
) -> DataFrame:
    """Merge the change feed into a table initialized from the lease export, and return the non-deleted leases.

    The table is stored at ``leases/as_of=<date>``, so a newer export creates a new table. Export rows with a null
    lease id have no merge key and are quarantined.
    """
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir, "lease_upsert")
    lease_table, _ = run_concurrently(
        spark,
        lambda: _merge_lease_table(spark, tables, output_path, as_of),
        lambda: quarantine(
            tables.leases.filter("lease_id IS NULL"), output_path, "leases", as_of
        ),
    )
    return lease_table.live()


def site_master_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_EXPORT_DATE,
) -> DataFrame:
    """Upsert every site export into ``site_master``, retaining towers that are missing from later exports.

    Rows with a null site number are quarantined.
    """
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir, "site_master")
    exports = archive.build_export_series(tables.past_sites, tables.sites, as_of)
    site_master = SiteMaster(spark, f"{output_path}/site_master")
    run_concurrently(
        spark,
        lambda: site_master.merge(exports),
        lambda: quarantine(
            exports.filter("site_no IS NULL"), output_path, "sites", as_of
        ),
    )
    return site_master.towers(as_of)


def lease_version_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_EXPORT_DATE,
) -> DataFrame:
    """Incrementally load full lease snapshots into ``lease_history``, with one row per version (SCD Type 2)."""
    tables = Tables(spark, data_dir)
    history = LeaseHistory(
        spark, f"{resolve_output_dir(spark, output_dir, 'lease_history')}/lease_history"
    )
    days = [*archive.list_earlier_export_dates(tables.past_leases, as_of), as_of]
    history.load(
        archive.build_export_series(tables.past_leases, tables.leases, as_of), days
    )
    return history.read()


def vacancy_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_FEED_DATE,
    rules: Rules = DEFAULT_RULES,
    export_day: date = DEFAULT_EXPORT_DATE,
) -> DataFrame:
    """Incrementally refresh ``vacant_towers`` from the lease feed, and return the action applied to each tower.

    The lease table's path is based on ``export_day``, so refreshes for later dates reuse the same table.
    """
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir, "vacancy_refresh")
    vacancy_table = VacancyTable(
        f"{output_path}/vacant_towers", tables.sites, tables.leases, as_of, rules
    )
    lease_table, _ = run_concurrently(
        spark,
        lambda: _merge_lease_table(spark, tables, output_path, export_day),
        vacancy_table.start,
    )
    vacancy_table.refresh(lease_table)
    return vacancy_table.actions()


def _load_previous_export(
    tables: Tables, as_of: date
) -> tuple[DataFrame, DataFrame, date]:
    """Return the sites, leases and date of the last export before ``as_of``, with empty DataFrames if none exists."""
    previous_day = archive.get_previous_export_date(tables.past_sites, as_of)
    return (
        archive.get_export_snapshot(tables.past_sites, previous_day),
        archive.get_export_snapshot(tables.past_leases, previous_day),
        previous_day or as_of,
    )


def _list_report_dates(tables: Tables, as_of: date) -> list[date]:
    return [*archive.list_earlier_export_dates(tables.past_sites, as_of), as_of]


def _build_vacancy_history(tables: Tables, as_of: date, rules: Rules) -> DataFrame:
    sites = archive.build_export_series(tables.past_sites, tables.sites, as_of)
    leases = archive.build_export_series(tables.past_leases, tables.leases, as_of)
    vacant = vacancy.compute_report_durations(
        sites, leases, F.col("export_date"), rules, by=["export_date"]
    )
    return vacant.withColumnRenamed("export_date", "as_of")


def _merge_lease_table(
    spark: SparkSession, tables: Tables, output_path: str, export_day: date
) -> LeaseTable:
    lease_table = LeaseTable(spark, f"{output_path}/leases/as_of={export_day}")
    lease_table.start_from(tables.leases)
    lease_table.merge_new_files(tables.lease_updates)
    return lease_table
