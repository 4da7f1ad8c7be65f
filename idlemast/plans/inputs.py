"""Input loaders shared across jobs."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from idlemast.functions.geo import COORDINATE_COLUMNS
from idlemast.operators import vacancy
from idlemast.operators.report import ReportInputs
from idlemast.rules import Rules
from idlemast.sources.tables import Tables
from idlemast.workspace import materialize, run_concurrently


def vacant_towers(tables: Tables, as_of: date, rules: Rules) -> DataFrame:
    """Return the vacant towers included in the report, with all their columns."""
    return vacancy.report_sites(tables.sites, tables.leases, as_of, rules)


def load_vacant_durations(tables: Tables, as_of: date, rules: Rules) -> DataFrame:
    """Return each reported tower's site number and vacancy duration, for jobs that need no other site columns."""
    return vacancy.compute_report_durations(tables.sites, tables.leases, as_of, rules)


def load_vacant_positions(tables: Tables, as_of: date, rules: Rules) -> DataFrame:
    """Return each reported tower's site number and coordinates, materialized for jobs that reuse them."""
    return materialize(
        vacant_towers(tables, as_of, rules).select("site_no", *COORDINATE_COLUMNS)
    )


def load_report_inputs(spark: SparkSession, data_dir: str) -> ReportInputs:
    """Load the report's seven input tables, listing and opening their files concurrently."""
    tables = Tables(spark, data_dir)
    return ReportInputs(
        *run_concurrently(
            spark, *[partial(tables.read, name) for name in ReportInputs._fields]
        )
    )
