"""The reports of all download folders, computed from their raw exports in one plan."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlemast.operators import proximity, report
from idlemast.operators.keyed import salted_join
from idlemast.rules import Rules
from idlemast.schemas import ADDED_HEADERS, SITE_HEADERS
from idlemast.sources import exports, landing
from idlemast.sources.csv_files import write_csv
from idlemast.sources.date_conventions import DateConventions
from idlemast.sources.export_kinds import KINDS, SITES, ExportKind
from idlemast.sources.folder_outputs import (
    PARTITION_KEY,
    range_partition_by_folder,
    folder_partition_key,
    find_oversized_folders,
    read_csv_exports,
    write_csv_exports,
)
from idlemast.sources.outputs import format_display_date, publish, request_stamp, staged
from idlemast.workspace import materialize

# The required site columns that the readers of a report see.
_DISPLAY_SITE_COLUMNS = (
    "site_no",
    "date_start",
    "latitude",
    "longitude",
    "acquisition_name",
)


class PortfolioReports:
    """Chooses and opens each folder's exports, lists the ``rejected_folders``, and computes the others' reports.

    The methods write those reports in their three forms, each folder's under its own key. With ``infer_dates`` each
    file's dates are read in its own convention, and the unusual files are listed under ``date_conventions``.
    """

    def __init__(
        self,
        files: DataFrame,
        output_dir: str,
        as_of: date,
        fallback_day: date,
        rules: Rules,
        infer_dates: bool,
    ) -> None:
        self._output_dir = output_dir
        self._as_of = as_of
        self._rules = rules
        self._names = {
            "report": f"folder_reports/as_of={as_of}",
            "display": f"folder_displays/{format_display_date(as_of)}",
            "request": f"folder_requests/{request_stamp(as_of)}",
        }
        any_fallback = F.expr(
            "bool_or(is_fallback) OVER (PARTITION BY folder) AS used_fallback"
        )
        chosen = materialize(
            landing.select_exports(files, as_of, fallback_day).select("*", any_fallback)
        )
        decoded = exports.decode(
            files, chosen=chosen.select("file_id", "used_fallback")
        )
        if infer_dates:
            conventions = DateConventions(decoded)
            publish(conventions.unusual_files(), output_dir, "date_conventions", as_of)
            decoded = materialize(conventions.reread(), partition_by=["kind"])
        rejected = publish(
            _find_rejected_exports(chosen, decoded),
            output_dir,
            "rejected_folders",
            as_of,
        )
        # Every row of a report starts from a tower list, so no other input needs this join.
        tower_lists = decoded.filter(F.col("kind") == SITES.name).join(
            rejected, "folder", "left_anti"
        )
        inputs = {
            kind.name: _to_report_input(tower_lists if kind is SITES else decoded, kind)
            for kind in KINDS
        }
        self._rows = materialize(
            report.build_enriched_sites(
                report.ReportInputs(**inputs), as_of, rules, by=["folder"]
            )
        )
        self._headers = exports.get_validation_results(tower_lists).select(
            "folder", _display_header_row()
        )

    def write_reports(self) -> DataFrame:
        """Write each report as Parquet in site number order, and return the rows of all.

        The files also hold ``extra_columns``, a map of the tower list's further columns by their headers. They
        aren't read back, which would take a listing of every folder.
        """
        leading = "folder, site_no, used_fallback"
        reports = self._rows.withColumn("extra_columns", _extra_columns()).selectExpr(
            *leading.split(", "),
            f"* EXCEPT ({leading}, site_name, headers, other_cells)",
        )
        with staged(
            reports.sparkSession, self._output_dir, self._names["report"]
        ) as staging:
            range_partition_by_folder(reports, "site_no").write.partitionBy(
                PARTITION_KEY
            ).parquet(staging)
        return reports.drop("extra_columns")

    def write_requests(self) -> None:
        """Write each folder's proximity request as CSV."""
        requests = range_partition_by_folder(
            proximity.proximity_request(self._rows, self._rules, by=["folder"]),
            "SiteNumber",
        )
        write_csv(
            requests.drop("folder"),
            self._output_dir,
            self._names["request"],
            partition_by=[PARTITION_KEY],
        )

    def write_displays(self) -> None:
        """Write each report for people, with its site columns in sheet order. An empty report has only its header."""
        # Asked at once, this short count doesn't queue behind the other forms' writes.
        long_ones = find_oversized_folders(self._rows)
        columns = [*_DISPLAY_SITE_COLUMNS, *ADDED_HEADERS]
        texts = report.format_display_columns(self._rows, columns)
        shown = F.map_from_arrays(
            F.lit([report.DISPLAY_HEADERS[name] for name in columns]), F.array(*texts)
        )
        # The generator has the map built once per row instead of once per cell.
        by_header = F.explode(F.array(F.map_concat(shown, _extra_columns()))).alias(
            "by_header"
        )
        rows = self._rows.select("folder", "site_no", _display_header_row(), by_header)
        cells = F.expr("transform(header, name -> by_header[name]) AS cells")
        with staged(
            rows.sparkSession, self._output_dir, self._names["display"]
        ) as staging:
            write_csv_exports(
                self._headers,
                rows.select("folder", "site_no", cells),
                long_ones,
                staging,
            )

    def proof_sheet(self) -> DataFrame:
        """From the written displays: each row's place, header row and extra cells, and a few of its columns."""
        width = self._headers.agg(F.expr("coalesce(max(size(header)), 1)")).first()[0]
        sheets = read_csv_exports(
            self._rows.sparkSession,
            f"{self._output_dir}/{self._names['display']}",
            width,
        )
        shown_types = report.for_display(
            self._rows.select(*report.VERIFICATION_COLUMNS)
        ).dtypes

        def cell(name: Column | str) -> Column:
            return F.get("cells", F.array_position("header", name).cast("int") - 1)

        site_no, *values = [cell(header).cast(kind) for header, kind in shown_types]
        extra_cells = F.transform(
            F.array_except("header", F.lit([*report.DISPLAY_HEADERS.values()])), cell
        )
        return salted_join(
            sheets,
            self._headers.select("folder", folder_partition_key()),
            [PARTITION_KEY],
            spread_by=["row_no"],
        ).select(
            "folder",
            F.lit(format_display_date(self._as_of)).alias("report_stamp"),
            "row_no",
            site_no.alias("site_no"),
            F.array_join("header", "|").alias("headers"),
            F.when(F.size(extra_cells) > 0, F.array_join(extra_cells, "|", "")).alias(
                "extra_values"
            ),
            *[
                value.alias(name)
                for value, name in zip(values, report.VERIFICATION_COLUMNS[1:])
            ],
        )

    def write_paths(self, form: str) -> None:
        """List under ``folder_paths`` where each folder's ``report``, ``display`` or ``request`` lies.

        Paths are relative to the output folder. A folder without vacant towers has only a display.
        """
        written = (
            self._headers
            if form == "display"
            else self._rows.select("folder").distinct()
        )
        path = F.concat(
            F.lit(f"{self._names[form]}/{PARTITION_KEY}="), folder_partition_key()
        ).alias("path")
        publish(
            written.select("folder", path),
            self._output_dir,
            f"folder_paths/form={form}",
            self._as_of,
        )


def _to_report_input(decoded: DataFrame, kind: ExportKind) -> DataFrame:
    own = (
        ["used_fallback", "headers", exports.other_cells(kind)] if kind is SITES else []
    )
    rows = exports.get_typed_rows(decoded, kind, ["folder", *own]).drop("bad_value")
    return rows.withColumnsRenamed(
        {"row_no": "src_order", "created_at": "created_date"}
    )


def _find_rejected_exports(chosen: DataFrame, decoded: DataFrame) -> DataFrame:
    """One row for each folder and kind of export that stands in the way of a report."""
    verdict = [F.max(name).alias(name) for name in ("status", "missing_headers")]
    bad_rows = F.expr("nullif(count_if(bad_value), 0) AS bad_rows")
    opened = (
        decoded.filter("status IS NOT NULL OR bad_value")
        .groupBy("file_id")
        .agg(*verdict, bad_rows)
    )
    reason = "CASE WHEN file_id IS NULL THEN 'no_file' WHEN bad_rows > 0 THEN 'bad_value' ELSE status END AS reason"
    return (
        chosen.join(opened, "file_id", "left")
        .selectExpr(
            "folder", "kind", "file_name", reason, "missing_headers", "bad_rows"
        )
        .filter("reason <> 'ok'")
    )


def _display_header_row() -> Column:
    """A display's header row, from the ``headers`` of its tower list."""
    hidden = [
        header
        for name, header in SITE_HEADERS.items()
        if name not in _DISPLAY_SITE_COLUMNS
    ]
    return F.concat(
        F.array_except("headers", F.lit(hidden)), F.lit([*ADDED_HEADERS.values()])
    ).alias("header")


def _extra_columns() -> Column:
    return F.map_from_arrays(
        F.array_except("headers", F.lit([*SITE_HEADERS.values()])), "other_cells"
    )
