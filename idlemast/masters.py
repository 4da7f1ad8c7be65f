"""Incrementally maintained master tables: leases, towers, lease history and vacant towers.

All methods are idempotent: rerunning one after a successful or interrupted run produces the same table.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlemast.operators import archive, vacancy
from idlemast.operators.keyed import (
    first_per_group,
    deduplicate_by_key,
    semi_join,
    salted_join,
    drop_null_keys,
)
from idlemast.rules import DEFAULT_RULES, Rules
from idlemast.schemas import REQUIRED_COLUMNS
from idlemast.sources import folders
from idlemast.sources.outputs import require_same_rules
from idlemast.sources.versioned import (
    DELETED_COLUMN,
    AppendTable,
    KeyedTable,
    get_or_create_table,
)
from idlemast.workspace import materialize, run_concurrently

LEASE_VALUE_COLUMNS = (
    "site_no",
    "tenant",
    "is_active",
    "commencement_date",
    "termination_date",
    "monthly_rent",
)

_FEW_FILES = 1000


class LeaseTable(KeyedTable):
    """One row per lease: the latest export with all subsequent CDC updates merged in.

    Each row records the update that produced it, and deleted leases are kept as tombstones. Late or duplicate
    updates are therefore detected as stale and never restore a deleted lease.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, ["lease_id"])

    def start_from(self, export: DataFrame) -> None:
        """Write the first row of each lease in the export as version 0, unless the table already exists."""
        if not self.versions():
            null_cdc_columns = [
                "bigint(NULL) AS last_update_id",
                "CAST(NULL AS timestamp_ntz) AS changed_at",
            ]
            deduplicated_df = deduplicate_by_key(export, "lease_id")
            self.commit(
                deduplicated_df.selectExpr(
                    "lease_id",
                    *LEASE_VALUE_COLUMNS,
                    *null_cdc_columns,
                    "string(NULL) AS previous_site_no",
                ),
                0,
            )

    def merge(self, updates: DataFrame, version: int | None = None) -> int:
        """Upsert each lease's latest update if it is newer than the stored row, and return the version written."""
        latest_updates = first_per_group(
            updates, ["lease_id"], [F.desc("changed_at"), F.desc("update_id")]
        )
        # Semi join first so that a small batch can look up its leases without shuffling the table.
        updated_keys = updates.select("lease_id")
        stored_df = self.read_with_deleted(version, near=updated_keys).join(
            updated_keys.distinct(), "lease_id", "left_semi"
        )
        stored_df = stored_df.selectExpr(
            "lease_id",
            "site_no AS previous_site_no",
            "changed_at AS stored_at",
            "last_update_id AS stored_id",
        )
        newer_updates = latest_updates.join(stored_df, "lease_id", "left").filter(
            "stored_at IS NULL OR changed_at > stored_at OR (changed_at = stored_at AND update_id > stored_id)"
        )
        cdc_columns = ["update_id AS last_update_id", "changed_at", "previous_site_no"]
        return self.commit(
            newer_updates.selectExpr(
                "lease_id",
                *LEASE_VALUE_COLUMNS,
                *cdc_columns,
                f"op = 'delete' AS {DELETED_COLUMN}",
            ),
            version,
        )

    def merge_new_files(self, feed: DataFrame) -> None:
        """Merge the files in a scan of the change feed that have not been processed yet.

        Processed files are tracked in a checkpoint table. If its last commit is lost, merging them again is a no-op.
        """
        checkpoint = AppendTable(self.spark, f"{self.path}/merged_files")
        file_hash = F.xxhash64(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        )
        new_updates = feed.withColumn("file", file_hash)
        new_files = new_updates.select("file").distinct()
        if checkpoint.versions():
            new_files = materialize(
                new_files.join(checkpoint.read(), "file", "left_anti")
            )
            if not (
                new_hashes := [value for (value,) in new_files.take(_FEW_FILES + 1)]
            ):
                return
            # A short IN list is pushed down to the scan, which then skips all other files.
            new_updates = (
                feed.filter(file_hash.isin(new_hashes))
                if len(new_hashes) <= _FEW_FILES
                else semi_join(new_updates, new_files, ["update_id"])
            )
        self.merge(new_updates)
        checkpoint.commit(new_files)

    def live(self) -> DataFrame:
        """Return the current, non-deleted leases. ``last_update_id`` is null for leases that were never updated."""
        return self.read().select("lease_id", *LEASE_VALUE_COLUMNS, "last_update_id")

    def of_towers(self, towers: DataFrame) -> DataFrame:
        """Return the live leases for the given distinct site numbers, using a copy of the table indexed by tower."""
        by_tower = KeyedTable(
            self.spark,
            f"{self.path}/by_tower",
            ["site_no", "lease_id"],
            lookup_by=["site_no"],
        )
        columns = ["lease_id", *archive.LEASE_STATE_COLUMNS]
        if not (synced_versions := by_tower.versions()):
            by_tower.commit(
                drop_null_keys(self.live(), "site_no").select(*columns),
                self.versions()[-1],
            )
        elif pending_versions := [
            version for version in self.versions() if version > synced_versions[-1]
        ]:
            changed_df = self.changes(pending_versions)
            moved_df = changed_df.filter("previous_site_no IS DISTINCT FROM site_no")
            tombstones = moved_df.withColumns(
                {"site_no": F.col("previous_site_no"), DELETED_COLUMN: F.lit(True)}
            )
            latest_df = first_per_group(
                drop_null_keys(changed_df.union(tombstones), "site_no"),
                by_tower.keys,
                [F.desc("_version")],
            )
            by_tower.commit(
                latest_df.select(*columns, DELETED_COLUMN), pending_versions[-1]
            )
        return semi_join(by_tower.read(near=towers), towers, ["lease_id"])

    def towers_touched(self, versions: Sequence[int]) -> DataFrame:
        """Return the site numbers affected by lease changes in the given versions. A moved lease affects both sites."""
        sites = self.changes(versions).selectExpr(
            "explode(array(site_no, previous_site_no)) AS site_no"
        )
        return sites.filter("site_no IS NOT NULL").distinct()


class SiteMaster(KeyedTable):
    """One row for every tower that has appeared in any export of the tower list."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, ["site_no"])

    def merge(self, exports: DataFrame) -> None:
        """Upsert all full exports that have not been merged yet in a single pass. They may arrive in any order."""
        stored_df = self.read() if self.versions() else None
        if stored_df is not None:
            merged_days = (
                stored_df.select(F.explode("export_dates")).distinct().collect()
            )
            exports = exports.filter(
                ~F.col("export_date").isin([day for (day,) in merged_days])
            )
        self.commit(archive.build_site_master_rows(exports, stored_df))

    def towers(self, current_export: date) -> DataFrame:
        """Return each tower's first and last seen dates, export count, and latest exported attributes."""
        return self.read().select(
            "site_no",
            F.array_min("export_dates").alias("first_seen"),
            F.array_max("export_dates").alias("last_seen"),
            F.size("export_dates").cast("bigint").alias("exports_seen"),
            F.array_contains("export_dates", current_export).alias("is_current"),
            *archive.SITE_STATE_COLUMNS,
        )


class LeaseHistory(KeyedTable):
    """SCD Type 2 lease history: every version of every lease, with the export dates between which it was valid."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, ["lease_id", "version"])

    def load(self, exports: DataFrame, days: Sequence[date]) -> None:
        """Load the exports for any ``days`` that are not loaded yet. They may arrive out of order.

        History is rebuilt from the earliest new day onward, so ``exports`` must still include all later exports.
        """
        recorded_days = (
            self.versions()
            and folders.read_metadata_file(
                self.spark, f"{self.path}/_days-{self.versions()[-1]}"
            ).split()
        )
        loaded_days = set(map(date.fromisoformat, recorded_days))
        if not (first_new_day := min(set(days) - loaded_days, default=None)):
            return
        if missing_days := [
            str(day) for day in sorted(loaded_days - set(days)) if day > first_new_day
        ]:
            raise ValueError(
                f"The export of {first_new_day} is late, so those of {', '.join(missing_days)} are needed again."
            )
        replay_days = [day for day in days if day >= first_new_day]
        upserts = (
            self._redo(exports, replay_days)
            if loaded_days
            else archive.build_lease_versions(exports, replay_days)
        )
        # The metadata file takes effect only once its version is committed.
        version = self.next_version()
        folders.write_metadata_file(
            self.spark,
            f"{self.path}/_days-{version}",
            " ".join(map(str, sorted({*loaded_days, *days}))),
        )
        self.commit(upserts, version)

    def _redo(self, exports: DataFrame, days: Sequence[date]) -> DataFrame:
        """Build the upserts that roll history back to before the earliest of ``days`` and replay those exports."""
        stored_df = self.read()
        starts_later = F.col("valid_from") > min(days)
        ends_later = F.col("valid_to") > min(days)
        reopened_valid_to = F.when(~ends_later, F.col("valid_to"))
        retained_df = stored_df.filter(~starts_later).withColumn(
            "valid_to", reopened_valid_to
        )
        latest_df = first_per_group(retained_df, ["lease_id"], [F.desc("version")])
        replayed_df = archive.build_lease_versions(exports, days, latest_df).selectExpr(
            "*", f"false AS {DELETED_COLUMN}", "1 AS choice"
        )
        rollback_df = stored_df.filter(starts_later | ends_later).withColumns(
            {"valid_to": reopened_valid_to, DELETED_COLUMN: starts_later}
        )
        candidates = replayed_df.unionByName(rollback_df.withColumn("choice", F.lit(2)))
        return first_per_group(candidates, self.keys, ["choice"]).drop("choice")


class VacancyTable(KeyedTable):
    """The vacancy report's towers as of one date. A refresh recomputes only the towers affected by lease changes."""

    _VALUES = ("vacancy_status", "vacant_since", "vacant_days")

    def __init__(
        self,
        path: str,
        sites: DataFrame,
        lease_export: DataFrame,
        as_of: date,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        if rules.lease_pick != "latest":
            raise ValueError(
                "Merged leases have no file order, so only lease_pick='latest' can be refreshed."
            )
        super().__init__(sites.sparkSession, f"{path}/as_of={as_of}", ["site_no"])
        require_same_rules(self.spark, self.path, rules)
        self.lease_export = lease_export
        self.as_of = as_of
        self.rules = rules
        towers = sites.select("src_order", *REQUIRED_COLUMNS["sites"])
        null_id_leases = lease_export.filter("lease_id IS NULL").select(
            "src_order", *archive.LEASE_STATE_COLUMNS
        )
        self.sites, self.unidentified_leases = run_concurrently(
            self.spark,
            lambda: get_or_create_table(
                towers, f"{self.path}/sites", lookup_by=["site_no"]
            ),
            lambda: get_or_create_table(
                null_id_leases,
                f"{self.path}/unidentified_leases",
                lookup_by=["site_no"],
            ),
        )

    def start(self) -> None:
        """Write the initial state computed from the lease export as version 0, unless the table already exists."""
        if not self.versions():
            self.commit(self._vacant(self.sites.read(), self.lease_export), 0)

    def refresh(self, leases: LeaseTable) -> None:
        """Apply pending changes from ``leases``. Version N of this table reflects all lease versions below N."""
        current_version = self.versions()[-1]
        pending_versions = [
            version for version in leases.versions() if version >= current_version
        ]
        if not pending_versions:
            return
        affected_dfs = [] if current_version else [self._towers_of_repeated_leases()]
        if update_versions := [version for version in pending_versions if version > 0]:
            affected_dfs.append(leases.towers_touched(update_versions))
        towers = materialize(reduce(DataFrame.union, affected_dfs).distinct())
        sites, null_id_leases, keyed_leases, before = run_concurrently(
            self.spark,
            lambda: semi_join(self.sites.read(near=towers), towers, ["src_order"]),
            lambda: semi_join(
                self.unidentified_leases.read(near=towers), towers, ["src_order"]
            ),
            lambda: leases.of_towers(towers).withColumnRenamed("lease_id", "src_order"),
            lambda: self.read(near=towers).join(towers, "site_no", "left_semi"),
        )
        changes = self._compare(
            before, self._vacant(sites, keyed_leases.unionByName(null_id_leases))
        )
        upsert_columns = [
            "site_no",
            *self._VALUES,
            f"action = 'deleted' AS {DELETED_COLUMN}",
        ]
        self.commit(
            changes.filter("action <> 'unchanged'").selectExpr(*upsert_columns),
            pending_versions[-1] + 1,
        )

    def actions(self) -> DataFrame:
        """Diff the initial and current states, labeling each tower as inserted, updated, deleted or unchanged."""
        return self._compare(self.read(before=1), self.read())

    def _vacant(self, sites: DataFrame, leases: DataFrame) -> DataFrame:
        return vacancy.compute_report_durations(
            sites, leases, self.as_of, self.rules
        ).select("site_no", *self._VALUES)

    def _towers_of_repeated_leases(self) -> DataFrame:
        """Return towers with duplicated lease ids, since deduplication in the lease table alone can change their state."""
        keyed_leases = self.lease_export.filter("lease_id IS NOT NULL")
        duplicate_ids = keyed_leases.groupBy("lease_id").count().filter("count > 1")
        return salted_join(
            keyed_leases, duplicate_ids, ["lease_id"], "left_semi"
        ).select("site_no")

    def _compare(self, before: DataFrame, after: DataFrame) -> DataFrame:
        action_expr = """
            CASE WHEN old_status IS NULL THEN 'inserted' WHEN vacancy_status IS NULL THEN 'deleted'
                 WHEN old_status <> vacancy_status OR old_since <> vacant_since THEN 'updated'
                 ELSE 'unchanged' END AS action
        """
        old_df = before.selectExpr(
            "site_no", "vacancy_status AS old_status", "vacant_since AS old_since"
        )
        return old_df.join(after, "site_no", "full").selectExpr(
            "site_no", action_expr, *self._VALUES
        )
