"""Infer and apply each export's date convention: day or month first, and the 1900 or 1904 date system.

A date such as ``25/04/2020`` is valid in only one order, so it is parsed that way and counts as a vote for that order.
Votes are summed per file and column by partial aggregation, and the majority decides how an ambiguous date such as
``03/04/2020`` is parsed. Ties default to month first. A workbook declares the date system of its serial dates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlemast.functions.dates import from_serial_days, parse_mixed_date
from idlemast.operators.keyed import lookup_join
from idlemast.sources import exports
from idlemast.sources.export_kinds import KINDS, NUMBER, TIMESTAMP, ExportKind
from idlemast.workspace import materialize

DAY_FIRST = "day_first"
MONTH_FIRST = "month_first"
UNDECIDED = "undecided"
DATED_KINDS = tuple(kind for kind in KINDS if kind.columns_of(TIMESTAMP))


class DateConventions:
    """The date conventions of the files in ``decoded_df``, the output of ``exports.decode`` for the given kinds."""

    def __init__(
        self, decoded_df: DataFrame, kinds: Sequence[ExportKind] = KINDS
    ) -> None:
        self._decoded, self._kinds = decoded_df, kinds
        self._cells = exports.cells_of_type(DATED_KINDS, TIMESTAMP)
        date_cells_df = decoded_df.select(
            "file_id", F.posexplode(self._cells).alias("number", "cell")
        )
        vote_totals = [
            F.sum(F.when(F.col("number") == index, _day_order_vote(F.col("cell"))))
            for index in range(
                max(len(kind.columns_of(TIMESTAMP)) for kind in DATED_KINDS)
            )
        ]
        orders = [
            F.when(total > 0, DAY_FIRST)
            .when(total < 0, MONTH_FIRST)
            .otherwise(UNDECIDED)
            for total in vote_totals
        ]
        self._orders = materialize(
            date_cells_df.groupBy("file_id").agg(F.array(*orders).alias("day_orders"))
        )

    def reread(self) -> DataFrame:
        """Return the decoded files with their dates and ``bad_value`` recomputed using each file's convention."""
        return exports.with_parsed_values(
            self._with_orders(self._decoded), self._kinds, _parse_date_cell
        ).drop("day_orders")

    def cells(self) -> DataFrame:
        """Return one row per non-null, non-blank date cell, with how it was parsed and its ``outcome``.

        The outcome is ``unreadable``; ``ambiguous`` if the two orders give different dates; ``conflicting`` if the
        cell's only valid order didn't win the vote; or otherwise ``parsed``. ``raw_text`` is null for a serial date.
        """
        cell, index = F.col("cell"), F.col("number")
        vote = _day_order_vote(cell)
        order = F.col("day_order")
        outcome = (
            F.when(F.isnull("parsed_at"), "unreadable")
            .when(
                _parse_text_date(cell, day_first=True)
                != _parse_text_date(cell, day_first=False),
                "ambiguous",
            )
            .when(
                ((vote > 0) & (order != DAY_FIRST))
                | ((vote < 0) & (order != MONTH_FIRST)),
                "conflicting",
            )
            .otherwise("parsed")
        )
        dates_df = self._decoded.select(
            "file_id", "row_no", "kind", "date_system", self._cells.alias("dates")
        )
        return (
            self._with_orders(dates_df)
            .select("*", F.posexplode("dates").alias("number", "cell"))
            .filter("trim(cell.text) <> ''")
            .withColumns(
                {
                    "day_order": F.get("day_orders", index),
                    "parsed_at": _parse_date_cell(cell, index),
                }
            )
            .select(
                "file_id",
                "row_no",
                F.get(_column_names(), index).alias("column_name"),
                F.expr("if(cell.is_number, NULL, cell.text) AS raw_text"),
                "date_system",
                "day_order",
                "parsed_at",
                outcome.alias("outcome"),
            )
        )

    def unusual_files(self) -> DataFrame:
        """Return the valid files that default parsing misreads: those with 1904 dates or ``day_first_columns``."""
        day_first_columns = F.filter(
            _column_names(), lambda _, index: F.get("day_orders", index) == DAY_FIRST
        )
        valid_files_df = (
            exports.get_validation_results(self._decoded)
            .filter("status = 'ok'")
            .join(self._orders, "file_id", "left")
        )
        conventions_df = valid_files_df.select(
            *exports.FILE_COLUMNS,
            "date_system",
            day_first_columns.alias("day_first_columns")
        )
        return conventions_df.filter(
            "date_system = 1904 OR size(day_first_columns) > 0"
        )

    def _with_orders(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self._orders, ["file_id"], ["row_no"])


def _column_names() -> Column:
    names_by_kind = [
        F.when(F.col("kind") == kind.name, F.lit(kind.columns_of(TIMESTAMP)))
        for kind in DATED_KINDS
    ]
    return F.coalesce(*names_by_kind, F.array())


def _parse_text_date(cell: Column, day_first: bool) -> Column:
    return F.when(~cell["is_number"], parse_mixed_date(cell["text"], day_first))


def _day_order_vote(cell: Column) -> Column:
    """Return 1 if the cell parses only day first, -1 if only month first, and 0 if in both orders or neither."""
    day_first_vote, month_first_vote = (
        _parse_text_date(cell, day_first).isNotNull().cast("int")
        for day_first in (True, False)
    )
    return day_first_vote - month_first_vote


def _parse_date_cell(cell: Column, number: Column) -> Column:
    day_first_date = _parse_text_date(cell, day_first=True)
    month_first_date = _parse_text_date(cell, day_first=False)
    return (
        F.when(
            cell["is_number"],
            from_serial_days(cell["text"].try_cast(NUMBER), F.col("date_system")),
        )
        .when(
            F.get("day_orders", number) == DAY_FIRST,
            F.coalesce(day_first_date, month_first_date),
        )
        .otherwise(F.coalesce(month_first_date, day_first_date))
    )
