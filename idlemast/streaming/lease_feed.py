"""Streaming jobs over the lease change feed, which contains late, out-of-order and duplicate records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idlemast.functions import predicates
from idlemast.functions.dates import to_calendar_date
from idlemast.functions.text import or_none
from idlemast.masters import LeaseTable
from idlemast.operators.keyed import (
    deduplicate_by_key,
    semi_join,
    salted_join,
    drop_null_keys,
)
from idlemast.operators.ordered import asof_join, with_previous_value
from idlemast.rules import DEAL_WON
from idlemast.sources.versioned import (
    DELETED_COLUMN,
    AppendTable,
    KeyedTable,
    get_or_create_table,
)
from idlemast.streaming.base import StreamJob, deduplicate_stream
from idlemast.workspace import materialize


def _is_delayed_over(hours: int) -> Column:
    return F.expr(f"received_at > changed_at + INTERVAL {hours:d} HOURS")


class SiteOccupancy(StreamJob):
    """Maintain per-tower lease aggregates in the ``site_occupancy`` table.

    A change can remove a lease from a tower, and a max date can't be retracted incrementally. Changes are
    therefore merged into a lease table first, and the affected towers are re-aggregated from that table.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, lease_export: DataFrame
    ) -> None:
        super().__init__(spark, output_dir)
        self.leases = LeaseTable(spark, f"{output_dir}/live_leases")
        self.table = KeyedTable(spark, f"{output_dir}/site_occupancy", ["site_no"])
        self.leases.start_from(lease_export)
        if not self.table.versions():
            self.table.commit(
                self._positions(drop_null_keys(self.leases.live(), "site_no")), 0
            )

    def apply(self, batch: DataFrame, version: int) -> None:
        self.leases.merge(batch, version)
        affected_towers = self.leases.towers_touched([version])
        occupancy = affected_towers.join(
            self._positions(self.leases.of_towers(affected_towers)), "site_no", "left"
        )
        self.table.commit(
            occupancy.withColumn(DELETED_COLUMN, F.isnull("live_leases")), version
        )

    @staticmethod
    def _positions(leases: DataFrame) -> DataFrame:
        counts = leases.groupBy("site_no").agg(
            F.count("*").alias("live_leases"),
            F.count_if(predicates.is_active()).alias("active_leases"),
            F.count_if(predicates.is_open_ended()).alias("open_ended_leases"),
            F.max("termination_date").alias("latest_termination"),
        )
        return counts.withColumn(
            "all_ended", F.expr("active_leases = 0 AND open_ended_leases = 0")
        )


class LeaseTransitions(StreamJob):
    """Log lease state transitions (active, inactive, absent) in event-time order to ``lease_transitions``.

    Transitions are written immediately, without waiting for late events. When a late event falls between two
    logged updates, the following entry is corrected. No-op updates are stored as soft-deleted rows, since
    a late event can turn them into transitions. Updates delayed by more than ``max_delay_hours`` are
    deduplicated and routed to the ``too_late`` side output instead.
    """

    _COLUMNS = ("update_id", "lease_id", "changed_at", "from_state", "to_state")

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        lease_export: DataFrame,
        max_delay_hours: int = 168,
    ) -> None:
        super().__init__(spark, output_dir)
        self.too_late = _is_delayed_over(max_delay_hours)
        initial_df = deduplicate_by_key(lease_export, "lease_id").select(
            "lease_id", self._activity().alias("to_state")
        )
        self.opening_states = get_or_create_table(
            initial_df, f"{output_dir}/opening_states", lookup_by=["lease_id"]
        )
        self.table = KeyedTable(
            spark,
            f"{output_dir}/lease_transitions",
            ["update_id"],
            lookup_by=["lease_id"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        state = F.when(F.expr("op = 'delete'"), "absent").otherwise(self._activity())
        return stream.filter(~self.too_late).select(
            "update_id", "lease_id", "changed_at", state.alias("to_state")
        )

    def side_outputs(self, stream: DataFrame) -> dict[str, DataFrame]:
        return {"too_late": deduplicate_stream(stream.filter(self.too_late))}

    def apply(self, batch: DataFrame, version: int) -> None:
        incoming = materialize(batch.distinct(), self.spark)
        affected_keys = incoming.select("lease_id").distinct()
        updates = incoming.withColumn("logged_from", F.lit(None).cast("string"))
        if self.table.versions(before=version):
            existing = semi_join(
                self.table.read_with_deleted(before=version, near=incoming),
                affected_keys,
                ["update_id"],
            )
            existing = materialize(
                existing.drop(DELETED_COLUMN).withColumnRenamed(
                    "from_state", "logged_from"
                )
            )
            updates = updates.join(existing, "update_id", "left_anti").unionByName(
                existing
            )
        # An initial state has a null timestamp, so it sorts before its lease's updates.
        initial_df = self.opening_states.read(near=incoming).join(
            affected_keys, "lease_id"
        )
        states = updates.unionByName(initial_df, allowMissingColumns=True)
        transitions = with_previous_value(
            states, ["lease_id"], ["changed_at", "update_id"], "to_state", "from_state"
        )
        transitions = transitions.filter("update_id IS NOT NULL").fillna(
            {"from_state": "absent"}
        )
        changed = transitions.filter("from_state IS DISTINCT FROM logged_from")
        self.table.commit(
            changed.selectExpr(
                *self._COLUMNS, f"from_state = to_state AS {DELETED_COLUMN}"
            ),
            version,
        )

    def result(self) -> DataFrame:
        return self.table.read().select(*self._COLUMNS)

    @staticmethod
    def _activity() -> Column:
        return F.when(predicates.is_active(), "active").otherwise("inactive")


class DailyLeaseActivity(StreamJob):
    """Maintain lease change counts per change date and tenant in the ``daily_lease_activity`` table.

    Streaming aggregations don't support distinct counts. Each update is therefore expanded into two marker rows,
    one for the update and one for its lease on that day; the markers are deduplicated and then counted.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, output_dir: str, max_delay_hours: int = 24
    ) -> None:
        super().__init__(spark, output_dir)
        self.late = _is_delayed_over(max_delay_hours)
        self.table = KeyedTable(
            spark, f"{output_dir}/daily_lease_activity", ["change_day", "tenant"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        is_ending = predicates.is_inactive() & ~predicates.is_open_ended()
        kind = (
            F.when(self.late, "late")
            .when(F.expr("op = 'delete'"), "delete")
            .when(is_ending, "ending")
        )
        updates = stream.withColumns(
            {
                "change_day": to_calendar_date("changed_at"),
                "kind": kind.otherwise("other"),
            }
        )
        markers = updates.select(
            "change_day",
            or_none("tenant"),
            F.expr(
                "stack(2, kind, update_id, if(kind = 'late', NULL, 'lease'), lease_id) AS (mark, id)"
            ),
        )
        return (
            deduplicate_stream(markers.filter("mark IS NOT NULL"))
            .groupBy("change_day", "tenant")
            .agg(
                F.expr("count_if(mark IN ('delete', 'ending', 'other')) AS updates"),
                F.expr("count_if(mark = 'delete') AS deletes"),
                F.expr("count_if(mark = 'ending') AS endings"),
                F.expr("count_if(mark = 'lease') AS leases_touched"),
                F.expr("count_if(mark = 'late') AS late_updates"),
            )
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self.table.commit(batch, version)


class VacantSiteAlerts(StreamJob):
    """Append one row to the ``alerts`` table for each change that suggests a tenant on a tower reported vacant.

    ``vacant`` contains the towers in the vacancy report, with ``vacant_days`` and ``decom_project_status``.
    """

    def __init__(self, spark: SparkSession, output_dir: str, vacant: DataFrame) -> None:
        super().__init__(spark, output_dir)
        watchlist = vacant.select(
            "site_no",
            "vacant_days",
            predicates.is_decommissioning_or_done().alias("being_removed"),
        )
        self.watched = get_or_create_table(
            watchlist, f"{output_dir}/watched_towers", lookup_by=["site_no"]
        )
        self.table = AppendTable(spark, f"{output_dir}/alerts")

    def transform(self, stream: DataFrame) -> DataFrame:
        signal = F.when(predicates.is_active(), "active").when(
            predicates.is_open_ended(), "open_ended"
        )
        upserts = drop_null_keys(stream, "site_no").filter("op <> 'delete'")
        signals = upserts.select(
            "update_id",
            "site_no",
            "lease_id",
            "tenant",
            "changed_at",
            signal.alias("signal"),
        )
        return deduplicate_stream(drop_null_keys(signals, "signal"))

    def apply(self, batch: DataFrame, version: int) -> None:
        signals = materialize(batch, self.spark)
        alerts = salted_join(
            signals,
            self.watched.read(near=signals),
            ["site_no"],
            spread_by=["update_id"],
        )
        self.table.commit(
            alerts.select(*batch.columns, "vacant_days", "being_removed"), version
        )


class DealActivation(StreamJob):
    """Match each executed deal to its first lease activation and upsert it into the ``activated_deals`` table.

    A stream-stream join would pair every deal with every change on a hot (tower, carrier) key. Instead, both
    sides are persisted, and each micro-batch reruns an as-of join for the affected keys. Either
    stream may run arbitrarily far ahead of the other. Unconfirmed deals are stored as soft-deleted rows.
    """

    _KEYS = ("site_no", "carrier")

    def __init__(
        self, spark: SparkSession, output_dir: str, within_days: int = 180
    ) -> None:
        super().__init__(spark, output_dir)
        self.within_days = within_days
        self.activations = KeyedTable(
            spark,
            f"{output_dir}/lease_activations",
            ["update_id"],
            lookup_by=self._KEYS,
        )
        self.table = KeyedTable(
            spark, f"{output_dir}/activated_deals", ["deal_order"], lookup_by=self._KEYS
        )

    @classmethod
    def events(cls, deals: DataFrame, updates: DataFrame) -> DataFrame:
        """Union executed deals and active-lease updates into the job's single input stream."""
        executed_deals = deals.filter(F.col("deal_status") == DEAL_WON)
        executed_deals = executed_deals.selectExpr(
            *cls._KEYS, "closed_at AS at", "src_order AS deal_order"
        )
        activations = updates.filter(F.expr("op <> 'delete'") & predicates.is_active())
        activations = activations.selectExpr(
            "site_no", "tenant AS carrier", "changed_at AS at", "update_id"
        )
        return drop_null_keys(
            executed_deals.unionByName(activations, allowMissingColumns=True),
            *cls._KEYS,
            "at",
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        events = materialize(batch, self.spark)
        deals = events.filter("deal_order IS NOT NULL").selectExpr(
            "*", "true AS is_new"
        )
        activations = (
            events.filter("update_id IS NOT NULL").drop("deal_order").distinct()
        )
        self.activations.commit(activations, version)
        if self.table.versions(before=version):
            affected_keys = events.select(*self._KEYS).distinct()
            existing = self.table.read_with_deleted(before=version, near=events)
            existing = existing.selectExpr("*", "closed_at AS at", "false AS is_new")
            deals = deals.unionByName(
                semi_join(
                    existing.select(*deals.columns), affected_keys, ["deal_order"]
                )
            )
            activations = semi_join(
                self.activations.read(near=events), affected_keys, ["update_id"]
            )
        self.table.commit(self._new_or_changed(deals, activations), version)

    def _new_or_changed(self, deals: DataFrame, activations: DataFrame) -> DataFrame:
        candidates = activations.withColumn("first", F.struct("at", "update_id"))
        first_within_window = (
            f"if(first.at <= at + INTERVAL {self.within_days:d} DAYS, first, NULL)"
        )
        return (
            asof_join(deals, candidates, self._KEYS, "at", "first", forward=True)
            .withColumn("first", F.expr(first_within_window))
            .filter("is_new OR first.update_id IS DISTINCT FROM update_id")
            .selectExpr(
                "deal_order",
                *self._KEYS,
                "at AS closed_at",
                "first.update_id",
                "first.at AS confirmed_at",
                f"first IS NULL AS {DELETED_COLUMN}",
            )
        )
