"""Build the full vacancy report and format it for display."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlemast.functions.dates import AsOf, format_report_date
from idlemast.functions.text import quoted
from idlemast.operators import enrich, proximity, vacancy
from idlemast.operators.bloom import MAX_USEFUL_KEYS, is_large, bloom_prefilter
from idlemast.rules import DEFAULT_RULES, Rules
from idlemast.schemas import (
    ADDED_HEADERS,
    BACK_OFFICE_HEADERS,
    SITE_HEADERS,
    require_columns,
)
from idlemast.workspace import materialize

# Site columns that are only needed to evaluate the vacancy rules.
_RULE_COLUMNS = (
    "src_order",
    "status_of_progress",
    "site_cluster_name",
    "othvr_date",
    "display_on_web",
)

# Display headers that report users expect, in report order. Any other column is shown in title case.
DISPLAY_HEADERS = {**SITE_HEADERS, **ADDED_HEADERS}

# Columns that the display report job returns for verification, chosen to cover every input.
VERIFICATION_COLUMNS = (
    "site_no",
    "vacancy_status",
    "termination_date",
    "vacant_since",
    "vacant_months",
    "open_deals",
    "tmo_deal",
    "att_need",
    "carriers_with_need",
    "decom_date",
    "monthly_site_tcf_incl_cam",
    "vzw_nearby",
)


class ReportInputs(NamedTuple):
    """The seven input tables of the vacancy report."""

    sites: DataFrame
    leases: DataFrame
    deals: DataFrame
    needs: DataFrame
    decom: DataFrame
    financials: DataFrame
    neighbors: DataFrame


def vacancy_report(
    inputs: ReportInputs,
    as_of: AsOf,
    rules: Rules = DEFAULT_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the vacancy report, with one row per vacant tower.

    Each row has the vacancy duration, deals, carrier need, decommissioning status, financials and nearby carriers.
    Unrecognized site columns pass through. All joins use the site number as the join key, so each input is shuffled
    once. Most rows of the five enrichment inputs belong to leased towers, so if any input is too large to broadcast,
    the vacant towers are materialized first and a Bloom filter of their keys prefilters that input at scan time.
    """
    return build_enriched_sites(inputs, as_of, rules, by).drop("site_name")


def build_enriched_sites(
    inputs: ReportInputs,
    as_of: AsOf,
    rules: Rules = DEFAULT_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the vacancy report, retaining the ``site_name`` column that proximity requests need."""
    require_columns(inputs._asdict())
    report = vacancy.report_sites(inputs.sites, inputs.leases, as_of, rules, by)
    report = report.drop(*_RULE_COLUMNS, *BACK_OFFICE_HEADERS, "vacant_days")
    enrichment_dfs = [
        inputs.deals,
        inputs.needs,
        inputs.decom,
        inputs.financials,
        inputs.neighbors,
    ]
    if any(map(is_large, enrichment_dfs)):
        report = materialize(report)
        if report.count() <= MAX_USEFUL_KEYS:
            enrichment_dfs = [
                bloom_prefilter(df, report, [*by, "site_no"]) for df in enrichment_dfs
            ]
    deals, needs, decom, financials, neighbors = enrichment_dfs
    report = enrich.with_open_deals(report, deals, rules, by)
    report = enrich.with_carrier_need(report, needs, rules, by)
    report = enrich.with_decommissioning(report, decom, by)
    report = enrich.with_financials(report, financials, by=by)
    return proximity.with_nearby_carriers(report, neighbors, rules, by)


def for_display(report: DataFrame) -> DataFrame:
    """Format dates month-first and rename columns to their display headers."""
    formatted = report.withColumns(_format_display_dates(report))
    return formatted.toDF(
        *[
            DISPLAY_HEADERS.get(name, name.replace("_", " ").title())
            for name in report.columns
        ]
    )


def format_display_columns(report: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return the given columns as strings, formatted as in ``for_display``."""
    formatted_dates = _format_display_dates(report)
    return [
        formatted_dates.get(name, F.col(quoted(name))).cast("string")
        for name in columns
    ]


def _format_display_dates(report: DataFrame) -> dict[str, Column]:
    date_columns = [
        name
        for name, data_type in report.dtypes
        if data_type in ("date", "timestamp_ntz")
    ]
    return {name: format_report_date(F.col(quoted(name))) for name in date_columns}
