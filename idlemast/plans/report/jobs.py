"""Jobs that publish the vacancy report or return one of its components."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlemast.functions.geo import COORDINATE_COLUMNS
from idlemast.operators import enrich, proximity, report
from idlemast.operators.bloom import bloom_prefilter
from idlemast.plans import DEFAULT_EXPORT_DATE
from idlemast.plans.history.published import publish_report
from idlemast.plans.inputs import (
    load_report_inputs,
    load_vacant_durations,
    vacant_towers,
)
from idlemast.rules import DEFAULT_RULES, Rules
from idlemast.schemas import REQUIRED_COLUMNS, require_columns
from idlemast.sources.csv_files import read_csv, with_row_numbers, write_csv
from idlemast.sources.outputs import format_display_date, quarantine, request_stamp
from idlemast.sources.tables import Tables
from idlemast.workspace import materialize, resolve_output_dir, run_concurrently

# The proximity request also needs each tower's name and coordinates.
_REQUIRED_PUBLISH_COLUMNS = {
    **REQUIRED_COLUMNS,
    "sites": (*REQUIRED_COLUMNS["sites"], "site_name", *COORDINATE_COLUMNS),
}


def vacancy_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the full report for one date and return its rows.

    Writes ``report/as_of=<date>``, sorted by site number, and ``proximity_request/<yyyyMMdd>``. Projects with an
    unparseable date are written to ``quarantine/decom`` but are still included in the report as undated.
    """
    inputs = load_report_inputs(spark, data_dir)
    require_columns(inputs._asdict(), _REQUIRED_PUBLISH_COLUMNS)
    output_root = resolve_output_dir(spark, output_dir, "vacancy_report")
    enriched_df, _ = run_concurrently(
        spark,
        lambda: materialize(report.build_enriched_sites(inputs, as_of, rules)),
        lambda: quarantine(
            enrich.find_invalid_project_dates(inputs.decom), output_root, "decom", as_of
        ),
    )
    published_df, _ = run_concurrently(
        spark,
        lambda: publish_report(enriched_df.drop("site_name"), output_root, as_of),
        lambda: _write_request(enriched_df, output_root, as_of, rules),
    )
    return published_df


def write_proximity_request(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the mapping tool's request CSV for structures near each vacant tower, and read it back."""
    vacant_df = vacant_towers(Tables(spark, data_dir), as_of, rules)
    written_df = _write_request(
        vacant_df,
        resolve_output_dir(spark, output_dir, "proximity_request"),
        as_of,
        rules,
    )
    request_df = written_df.toDF(
        "site_number", "site_name", *COORDINATE_COLUMNS, "radius"
    ).fillna({"site_number": ""})
    return request_df.select(F.lit(request_stamp(as_of)).alias("request_stamp"), "*")


def write_report_display(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export the human-readable report as CSV under ``report_display/<MM-dd-yy>``, sorted by site number.

    Returns the row numbers and a subset of the columns, read back from the exported files for verification.
    """
    report_df = report.vacancy_report(
        load_report_inputs(spark, data_dir), as_of, rules
    ).orderBy("site_no")
    display_df = report.for_display(report_df)
    stamp = format_display_date(as_of)
    folder = write_csv(
        display_df,
        resolve_output_dir(spark, output_dir, "report_display"),
        f"report_display/{stamp}",
    )
    export_df = (
        read_csv(spark, folder, display_df.schema)
        .toDF(*report_df.columns)
        .select(*report.VERIFICATION_COLUMNS)
    )
    return with_row_numbers(export_df, "row_no").select(
        F.lit(stamp).alias("report_stamp"), "row_no", *export_df.columns
    )


def with_open_deals(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each vacant tower's open deal count and per-carrier deal flags."""
    return enrich.with_open_deals(
        *_load_towers_and_input(Tables(spark, data_dir), "deals", as_of, rules), rules
    )


def with_carrier_need(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each vacant tower's need scores and the number of carriers that need it."""
    return enrich.with_carrier_need(
        *_load_towers_and_input(Tables(spark, data_dir), "needs", as_of, rules), rules
    )


def with_decommissioning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each vacant tower's latest decommissioning project, and quarantine projects with unparseable dates."""
    tables = Tables(spark, data_dir)
    quarantine(
        enrich.find_invalid_project_dates(tables.decom),
        resolve_output_dir(spark, output_dir, "decom"),
        "decom",
        as_of,
    )
    return enrich.with_decommissioning(
        *_load_towers_and_input(tables, "decom", as_of, rules)
    )


def with_financials(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each vacant tower's rent, expenses and cash flow, which show the value of leasing or removing it."""
    return enrich.with_financials(
        *_load_towers_and_input(Tables(spark, data_dir), "financials", as_of, rules)
    )


def with_nearby_carriers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each major carrier's nearest high-rent structure per vacant tower, from the mapping tool's results."""
    return proximity.with_nearby_carriers(
        *_load_towers_and_input(Tables(spark, data_dir), "neighbors", as_of, rules),
        rules,
    )


def nearest_per_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest structure per searched tower and owner from the mapping tool's results."""
    return proximity.get_nearest_per_owner(Tables(spark, data_dir).neighbors)


def parse_mixed_dates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_EXPORT_DATE,
) -> DataFrame:
    """Parse mixed-format project creation dates and quarantine the rows that fail to parse."""
    decom_df = Tables(spark, data_dir).decom
    quarantine(
        enrich.find_invalid_project_dates(decom_df),
        resolve_output_dir(spark, output_dir, "decom"),
        "decom",
        as_of,
    )
    return enrich.parse_project_dates(decom_df).select(
        "src_order", "created_date", "created_at", "outcome"
    )


def _load_towers_and_input(
    tables: Tables, table_name: str, as_of: date, rules: Rules
) -> tuple[DataFrame, DataFrame]:
    """Return the reported towers' site numbers and an input table, Bloom-prefiltered on that join key."""
    towers_df = load_vacant_durations(tables, as_of, rules).select("site_no")
    return towers_df, bloom_prefilter(
        getattr(tables, table_name), towers_df, ["site_no"]
    )


def _write_request(
    vacant_df: DataFrame, output_dir: str, as_of: date, rules: Rules
) -> DataFrame:
    request_df = proximity.proximity_request(vacant_df, rules)
    folder = write_csv(
        request_df, output_dir, f"proximity_request/{request_stamp(as_of)}"
    )
    return read_csv(vacant_df.sparkSession, folder, request_df.schema)
