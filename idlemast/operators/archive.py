"""Change detection and history over a series of full snapshot exports, identified by ``export_date``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlemast.functions.dates import to_calendar_date, date_rank
from idlemast.operators.keyed import (
    deduplicate_by_key,
    repartition_by_key,
    drop_null_keys,
)

LEASE_STATE_COLUMNS = ("site_no", "is_active", "commencement_date", "termination_date")
SITE_STATE_COLUMNS = (
    "status_of_progress",
    "site_cluster_name",
    "date_start",
    "othvr_date",
    "display_on_web",
)


def list_earlier_export_dates(archive: DataFrame, as_of: date) -> list[date]:
    """Return the sorted export dates before ``as_of``. At most one row per calendar day is collected."""
    export_dates = (
        archive.filter(F.col("export_date") < as_of).select("export_date").distinct()
    )
    return sorted(row.export_date for row in export_dates.collect())


def get_previous_export_date(archive: DataFrame, as_of: date) -> date | None:
    """Return the latest export date before ``as_of``, if any."""
    return max(list_earlier_export_dates(archive, as_of), default=None)


def get_export_snapshot(archive: DataFrame, export_date: date | None) -> DataFrame:
    """Return the export for ``export_date``, or no rows if there is none. The filter is pushed down to the scan."""
    return archive.filter(F.col("export_date") == F.lit(export_date)).drop(
        "export_date"
    )


def build_export_series(
    archive: DataFrame, current: DataFrame, as_of: date
) -> DataFrame:
    """Union the archived exports before ``as_of`` with the current one, dated ``as_of``, on their common columns."""
    latest = current.withColumn("export_date", F.lit(as_of))
    common_columns = [column for column in archive.columns if column in latest.columns]
    return (
        archive.filter(F.col("export_date") < as_of)
        .select(*common_columns)
        .union(latest.select(*common_columns))
    )


def lease_export_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the leases added, removed or changed between two exports, with the columns that changed."""
    before, after = (
        deduplicate_by_key(export, "lease_id").selectExpr(
            "lease_id", f"struct({', '.join(LEASE_STATE_COLUMNS)}) AS {side}"
        )
        for export, side in ((old, "old"), (new, "new"))
    )
    changed_columns_sql = ", ".join(
        f"if(old.{column} <=> new.{column}, NULL, '{column}')"
        for column in LEASE_STATE_COLUMNS
    )
    return (
        before.join(after, "lease_id", "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "lease_id",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
            f"if(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_columns_sql})) AS changed_columns",
            "coalesce(new, old).site_no AS site_no",
            "old.termination_date AS old_termination",
            "new.termination_date AS new_termination",
        )
    )


def late_reported_terminations(
    archive: DataFrame, leases: DataFrame, as_of: date
) -> DataFrame:
    """Return the leases that earlier exports still showed as open-ended on or after their termination date."""
    terminated = drop_null_keys(
        deduplicate_by_key(leases, "lease_id"), "termination_date"
    ).select(
        "lease_id",
        "site_no",
        to_calendar_date("termination_date").alias("termination_day"),
    )
    open_ended_records = (
        drop_null_keys(archive.filter(F.col("export_date") < as_of), "lease_id")
        .groupBy("lease_id", "export_date")
        .agg(F.expr("min_by(termination_date IS NULL, src_order) AS open_ended"))
        .filter("open_ended")
    )
    return (
        terminated.join(open_ended_records, "lease_id")
        .filter("export_date >= termination_day")
        .groupBy("lease_id", "site_no", "termination_day")
        .agg(
            F.expr("count(*) AS missed_exports"),
            F.expr("max(export_date) AS last_missed"),
        )
        .selectExpr("*", "bigint(datediff(last_missed, termination_day)) AS days_late")
    )


def build_lease_versions(
    exports: DataFrame,
    export_dates: Sequence[date],
    latest_versions: DataFrame | None = None,
) -> DataFrame:
    """Build SCD Type 2 lease versions with validity dates from the exports on the consecutive ``export_dates``.

    A version is a contiguous run of exports in which a lease has the same values. For an incremental load, pass each
    lease's latest stored version as ``latest_versions``; the result then contains the new and newly closed versions.
    """

    def deduplicate_per_export(df: DataFrame) -> DataFrame:
        return deduplicate_by_key(df, "lease_id", "export_no")

    def next_export_date(export_no: str) -> Column:
        return F.get(F.lit(sorted(export_dates)), F.expr(export_no).cast("int"))

    state_sql = f"struct({', '.join(LEASE_STATE_COLUMNS)}) AS state"
    export_rows = exports.filter(F.col("export_date").isin(*export_dates)).select(
        "lease_id",
        date_rank("export_date", export_dates).alias("export_no"),
        "src_order",
        *LEASE_STATE_COLUMNS,
    )
    # Repartition by lease so that deduplication and the window functions share one shuffle.
    snapshots = deduplicate_per_export(
        repartition_by_key(export_rows, "lease_id", shrink=deduplicate_per_export)
    ).selectExpr(
        "lease_id",
        "export_no",
        state_sql,
        "date(NULL) AS stored_from",
        "bigint(NULL) AS stored_version",
    )
    if latest_versions is not None:
        # An open stored version is contiguous with the first new export; a closed one leaves a gap.
        stored_exprs = [
            "lease_id",
            "if(valid_to IS NULL, 0L, -1L) AS export_no",
            state_sql,
            "valid_from",
            "version",
        ]
        snapshots = snapshots.union(latest_versions.selectExpr(*stored_exprs))
    # Each lease has at most one row per export here, which bounds the window partition size.
    lease_window = "PARTITION BY lease_id ORDER BY export_no"
    version_starts = snapshots.selectExpr(
        "*",
        f"lag(export_no) OVER ({lease_window}) AS previous_no",
        f"lag(state) OVER ({lease_window}) <=> state AS is_unchanged",
        f"max(export_no) OVER ({lease_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS final_no",
    ).filter("NOT (is_unchanged AND previous_no = export_no - 1)")
    # A version ends at the lease's last snapshot before the next version starts, or else at its final snapshot.
    versions = version_starts.selectExpr(
        "*",
        f"sum(coalesce(stored_version, 1)) OVER ({lease_window}) AS version",
        f"coalesce(lead(previous_no) OVER ({lease_window}), final_no) AS last_no",
    )
    return versions.filter(
        f"export_no > 0 OR (export_no = 0 AND last_no < {len(export_dates)})"
    ).select(
        "lease_id",
        "version",
        F.coalesce("stored_from", next_export_date("export_no - 1")).alias(
            "valid_from"
        ),
        next_export_date("last_no").alias("valid_to"),
        "state.*",
    )


def build_site_master_rows(
    exports: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return one row per tower in ``exports`` with the ``export_dates`` it appears in and its latest values.

    Matching ``existing`` rows, which have the output schema, are merged in. Dates are stored as a set with at most
    one entry per export, so the merge is idempotent and handles late-arriving exports.
    """
    snapshots = deduplicate_by_key(exports, "site_no", "export_date").select(
        "site_no", "export_date", *SITE_STATE_COLUMNS
    )
    if existing is not None:
        matched = existing.join(snapshots.select("site_no"), "site_no", "left_semi")
        snapshots = snapshots.union(
            matched.selectExpr(
                "site_no", "explode(export_dates) AS export_date", *SITE_STATE_COLUMNS
            )
        )
    latest_state = F.expr(
        f"max_by(struct({', '.join(SITE_STATE_COLUMNS)}), export_date) AS newest"
    )
    merged = snapshots.groupBy("site_no").agg(
        F.expr("sort_array(collect_set(export_date)) AS export_dates"), latest_state
    )
    return merged.select("site_no", "export_dates", "newest.*")
