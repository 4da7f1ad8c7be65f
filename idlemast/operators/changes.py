"""Detect changes between two vacancy snapshots and across a series of snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idlemast.functions.dates import date_rank
from idlemast.operators.vacancy import REPORTED
from idlemast.rules import BECAME_VACANT, NO_LONGER_VACANT
from idlemast.schemas import require_columns

_COPIES_PER_TASK = 100_000


def vacancy_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return site numbers present in only one snapshot, labelled as newly vacant or no longer vacant.

    Only the key is compared, using null-safe equality. Duplicate keys are preserved in the output.
    The snapshots are aggregated by key rather than joined, so heavily repeated keys do not cause skew.
    """
    snapshots = {"previous": previous, "current": current}
    require_columns(snapshots, dict.fromkeys(snapshots, ["site_no"]))
    combined = previous.selectExpr("site_no", "false AS is_new").union(
        current.selectExpr("site_no", "true AS is_new")
    )
    changed = (
        combined.groupBy("site_no")
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("bool_and(is_new) AS added"),
            F.expr("bool_or(is_new) AS kept"),
        )
        .filter("added OR NOT kept")
        .withColumn(
            "change", F.when(F.col("added"), BECAME_VACANT).otherwise(NO_LONGER_VACANT)
        )
    )
    return (
        changed.selectExpr(
            "*", f"explode(sequence(0L, copies - 1, {_COPIES_PER_TASK})) AS done"
        )
        .repartition("site_no", "done")
        .selectExpr("*", f"int(least(copies - done, {_COPIES_PER_TASK})) AS share")
        .selectExpr("site_no", "explode(array_repeat(change, share)) AS change")
    )


def report_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return rows whose site number is in only one of two same-schema reports, labelled with the ``change``."""
    before, after = (
        report.selectExpr("site_no", f"struct(* EXCEPT (site_no)) AS {side}")
        for report, side in ((previous, "before"), (current, "after"))
    )
    change = (
        F.when(F.isnull("before"), BECAME_VACANT)
        .otherwise(NO_LONGER_VACANT)
        .alias("change")
    )
    changed = before.join(after, "site_no", "full").filter(
        "before IS NULL OR after IS NULL"
    )
    return changed.select(
        "site_no", change, F.expr("inline(array(coalesce(before, after)))")
    )


def diff_report_series(reports: DataFrame, days: Sequence[date]) -> DataFrame:
    """Compute ``report_changes`` between consecutive ``days`` for reports with ``as_of``, including both dates.

    A tower has at most one row per day, so a per-tower window detects when it enters and leaves the report.
    """
    site_window = Window.partitionBy("site_no").orderBy("place")
    date_array = F.lit(sorted(days))
    rank = F.col("place")
    value_cols = [name for name in reports.columns if name not in ("as_of", "site_no")]
    flagged = reports.withColumn(
        "place", date_rank("as_of", days).cast("int")
    ).withColumns(
        {
            "enters": F.lag(rank, 1, 0).over(site_window) < rank - 1,
            "leaves": F.lead(rank, 1, len(days) + 1).over(site_window) > rank + 1,
        }
    )
    events_expr = f"stack(2, enters, '{BECAME_VACANT}', place, leaves, '{NO_LONGER_VACANT}', place + 1)"
    changed = flagged.selectExpr(
        "*", f"{events_expr} AS (happens, change, newer)"
    ).filter("happens")
    as_of, previous_as_of = (
        F.element_at(date_array, F.col("newer") - offset) for offset in (0, 1)
    )
    return changed.select(
        as_of.alias("as_of"),
        previous_as_of.alias("previous_as_of"),
        "site_no",
        "change",
        *value_cols,
    )


def explain_report_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Diff two ``exclusion_reasons`` results, giving each change the reason the tower is excluded on one side."""
    before = previous.selectExpr("site_no", "outcome AS before")
    after = current.selectExpr("site_no", "outcome AS after")
    was_vacant = F.col("before") == REPORTED
    is_vacant = F.col("after") == REPORTED
    return (
        before.join(after, "site_no", "full")
        .fillna("not_listed", ["before", "after"])
        .filter(was_vacant != is_vacant)
        .select(
            "site_no",
            F.when(is_vacant, BECAME_VACANT)
            .otherwise(NO_LONGER_VACANT)
            .alias("change"),
            F.when(is_vacant, F.col("before"))
            .otherwise(F.col("after"))
            .alias("reason"),
        )
    )


def build_roll_forward(history: DataFrame, report_dates: Sequence[date]) -> DataFrame:
    """Return the opening count, movements and closing count for each report date, including empty reports."""
    movements = (
        _get_report_appearances(history, report_dates)
        .groupBy("as_of")
        .agg(
            F.expr("count(*) AS closing"),
            F.expr("count_if(starts_streak) AS added"),
            F.expr("count_if(starts_streak AND seen_before) AS returned"),
        )
    )
    date_spine = history.sparkSession.range(1).select(
        F.explode(F.lit(list(report_dates))).alias("as_of")
    )
    # An unpartitioned window is safe here: there is only one row per report date.
    date_window = Window.orderBy("as_of")
    return (
        date_spine.join(movements, "as_of", "left")
        .fillna(0)
        .withColumns(
            {
                "previous_as_of": F.lag("as_of").over(date_window),
                "opening": F.lag("closing", 1, 0).over(date_window),
            }
        )
        .withColumn("removed", F.expr("opening + added - closing"))
        .select(
            "as_of",
            "previous_as_of",
            "opening",
            "added",
            "removed",
            "returned",
            "closing",
        )
    )


def vacancy_streaks(history: DataFrame, report_dates: Sequence[date]) -> DataFrame:
    """Summarize each tower's report appearances and its streaks of consecutive reports."""
    streaks = (
        _get_report_appearances(history, report_dates)
        .withColumn(
            "streak",
            F.expr(
                "report_no - row_number() OVER (PARTITION BY site_no ORDER BY report_no)"
            ),
        )
        .groupBy("site_no", "streak")
        .agg(
            F.expr("count(*) AS length"),
            F.expr("min(as_of) AS began"),
            F.expr("max(as_of) AS ended"),
        )
    )
    return streaks.groupBy("site_no").agg(
        F.expr("sum(length) AS reports"),
        F.expr("min(began) AS first_as_of"),
        F.expr("max(ended) AS last_as_of"),
        F.expr("count(*) AS streaks"),
        F.expr("max(length) AS longest_streak"),
        F.max(
            F.when(F.col("ended") == max(report_dates), F.col("length")).otherwise(0)
        ).alias("current_streak"),
    )


def _get_report_appearances(
    history: DataFrame, report_dates: Sequence[date]
) -> DataFrame:
    """Number each tower's appearances by report date and flag streak starts and repeat appearances.

    The history has one row per tower and report date, so window partitions are bounded by the number of dates.
    """
    prev_report_no = "lag(report_no) OVER (PARTITION BY site_no ORDER BY report_no)"
    return history.select(
        "site_no", "as_of", date_rank("as_of", report_dates).alias("report_no")
    ).selectExpr(
        "*",
        f"{prev_report_no} IS DISTINCT FROM report_no - 1 AS starts_streak",
        f"{prev_report_no} IS NOT NULL AS seen_before",
    )
