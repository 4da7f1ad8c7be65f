"""Jobs that process a landing zone of download folders. Each folder contains the exports of one portfolio."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from idlemast.plans import DEFAULT_EXPORT_DATE
from idlemast.plans.exports.portfolios import PortfolioReports
from idlemast.rules import DEFAULT_RULES, Rules
from idlemast.sources import export_kinds, exports, landing
from idlemast.sources.date_conventions import DATED_KINDS, DateConventions
from idlemast.sources.export_kinds import ExportKind
from idlemast.sources.outputs import publish, quarantine
from idlemast.workspace import resolve_output_dir, run_concurrently


def dated_snapshot(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    fallback_day: date | None = None,
) -> DataFrame:
    """Select the site, lease, deal and decommissioning exports dated ``as_of`` in each folder.

    If an export is missing, the one dated ``fallback_day`` is used and flagged. ``fallback_day`` defaults to one
    week before ``as_of``; set it to ``as_of`` to disable the fallback.
    """
    return landing.dated_snapshot(
        landing.read_landing(spark, data_dir),
        as_of,
        _resolve_fallback_date(as_of, fallback_day),
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the latest numbered download of the financial, proximity and carrier-need exports in each folder."""
    return landing.latest_snapshot(landing.read_landing(spark, data_dir))


def export_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_EXPORT_DATE,
) -> DataFrame:
    """Validate that each file is readable and has the expected headers, and write failures to ``rejected_files``.

    The ``checked_files`` table also records each valid workbook's ``date_system``, because workbooks that use the
    1904 date system require date inference.
    """
    output_path = resolve_output_dir(spark, output_dir, "export_validation")
    results = publish(
        exports.validate_files(landing.read_landing(spark, data_dir)),
        output_path,
        "checked_files",
        as_of,
    )
    results = results.drop("date_system")
    publish(
        results.filter("status NOT IN ('ok', 'ignored')").drop("data_rows"),
        output_path,
        "rejected_files/all",
        as_of,
    )
    return results


def scan_site_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_EXPORT_DATE,
) -> DataFrame:
    """Load all site workbooks into one typed table."""
    return _scan(spark, data_dir, output_dir, as_of, export_kinds.SITES)


def scan_lease_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_EXPORT_DATE,
) -> DataFrame:
    """Load all lease workbooks, flagging unparseable termination dates so they aren't treated as open-ended."""
    return _scan(spark, data_dir, output_dir, as_of, export_kinds.LEASES)


def scan_financial_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_EXPORT_DATE,
) -> DataFrame:
    """Load all financial workbooks, with amounts exact to the cent."""
    return _scan(spark, data_dir, output_dir, as_of, export_kinds.FINANCIALS)


def scan_proximity_sheet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_EXPORT_DATE,
) -> DataFrame:
    """Load the data sheet of each proximity export from the mapping tool, keyed by the queried tower."""
    return _scan(spark, data_dir, output_dir, as_of, export_kinds.NEIGHBORS)


def scan_deal_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_EXPORT_DATE,
) -> DataFrame:
    """Load all deal CSV files using each file's own header, regardless of column order and quoting."""
    return _scan(spark, data_dir, output_dir, as_of, export_kinds.DEALS)


def scan_decom_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_EXPORT_DATE,
) -> DataFrame:
    """Load all decommissioning CSV files and parse their mixed-format creation dates."""
    return _scan(spark, data_dir, output_dir, as_of, export_kinds.DECOM)


def scan_need_csv_latin1(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_EXPORT_DATE,
) -> DataFrame:
    """Load all carrier-need CSV files as Latin-1 to preserve accented characters and non-breaking spaces."""
    return _scan(spark, data_dir, output_dir, as_of, export_kinds.NEEDS)


def infer_export_dates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_EXPORT_DATE,
) -> DataFrame:
    """Parse site, lease and decommissioning dates using each file's inferred convention, and report the confidence.

    Files that use the 1904 date system or day-first dates are listed in ``date_conventions``.
    """
    conventions = DateConventions(
        exports.decode(landing.read_landing(spark, data_dir), DATED_KINDS), DATED_KINDS
    )
    publish(
        conventions.unusual_files(),
        resolve_output_dir(spark, output_dir, "export_dates"),
        "date_conventions",
        as_of,
    )
    return conventions.cells()


def vacancy_report_from_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_EXPORT_DATE,
    fallback_day: date | None = None,
    rules: Rules = DEFAULT_RULES,
    infer_dates: bool = False,
) -> DataFrame:
    """Publish a report for each download folder directly from its raw exports, using one query plan for all folders.

    A folder is listed in ``rejected_folders`` and gets no report if an export is missing, or if a selected export
    is invalid or contains an unparseable value. Every other folder gets a report in ``folder_reports``, a
    display-formatted report in ``folder_displays`` and a proximity request in ``folder_requests``. The
    ``folder_paths`` table maps each folder name to all three outputs. Files that aren't selected are never opened.

    Dates are parsed month-first in the 1900 date system, or as in ``infer_export_dates`` if ``infer_dates`` is set.
    """
    reports = _create_portfolio_reports(
        spark, data_dir, output_dir, as_of, fallback_day, rules, infer_dates
    )
    path_writers = [
        partial(reports.write_paths, output_type)
        for output_type in ("report", "display", "request")
    ]
    return run_concurrently(
        spark,
        reports.write_reports,
        reports.write_displays,
        reports.write_requests,
        *path_writers,
    )[0]


def readable_report_from_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_EXPORT_DATE,
    fallback_day: date | None = None,
    rules: Rules = DEFAULT_RULES,
    infer_dates: bool = False,
) -> DataFrame:
    """Write only the display-formatted report: one CSV export per folder, including that folder's extra site columns.

    Exports are written to ``folder_displays/<MM-dd-yy>``, and ``folder_paths`` maps each folder name to its export.
    Returns the verification columns, read back from the written files.
    """
    reports = _create_portfolio_reports(
        spark, data_dir, output_dir, as_of, fallback_day, rules, infer_dates
    )
    run_concurrently(
        spark, reports.write_displays, partial(reports.write_paths, "display")
    )
    return reports.proof_sheet()


def _create_portfolio_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    as_of: date,
    fallback_day: date | None,
    rules: Rules,
    infer_dates: bool,
) -> PortfolioReports:
    files = landing.read_landing(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir, "folder_reports")
    return PortfolioReports(
        files,
        output_path,
        as_of,
        _resolve_fallback_date(as_of, fallback_day),
        rules,
        infer_dates,
    )


def _resolve_fallback_date(as_of: date, fallback_day: date | None) -> date:
    return fallback_day or as_of - timedelta(weeks=1)


def _scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    as_of: date,
    kind: ExportKind,
) -> DataFrame:
    """Read each file of the given kind once, record rejected files, quarantine bad rows and return the typed rows."""
    output_path = resolve_output_dir(spark, output_dir, f"scan_{kind.name}")
    decoded = exports.decode(landing.read_landing(spark, data_dir), [kind])
    steps = [
        lambda: exports.get_typed_rows(decoded, kind),
        lambda: publish(
            exports.rejected_files(decoded),
            output_path,
            f"rejected_files/{kind.name}",
            as_of,
        ),
    ]
    if kind.types:
        steps.append(
            lambda: quarantine(
                exports.bad_rows(decoded, kind),
                output_path,
                f"{kind.name}_files",
                as_of,
            )
        )
    return run_concurrently(spark, *steps)[0]
