"""Jobs that search, cluster and match towers and structures by location."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from idlemast.functions.geo import COORDINATE_COLUMNS
from idlemast.operators import geography, proximity, relocation, vacancy
from idlemast.plans import DEFAULT_EXPORT_DATE
from idlemast.plans.inputs import load_vacant_positions, vacant_towers
from idlemast.rules import DEFAULT_RULES, Rules
from idlemast.sources.tables import Tables


def radius_join(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find all structures within the search radius of each vacant tower, without the external mapping tool."""
    tables = Tables(spark, data_dir)
    return proximity.radius_join(
        load_vacant_positions(tables, as_of, rules),
        tables.structures,
        rules.radius_miles,
    )


def nearby_carriers_live(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find each major carrier's nearest structure to each vacant tower, using a proximity search in the same run."""
    tables = Tables(spark, data_dir)
    vacant = load_vacant_positions(tables, as_of, rules)
    return proximity.with_live_nearby_carriers(vacant, tables.structures, rules).drop(
        *COORDINATE_COLUMNS
    )


def vacancy_hotspots(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute vacancy counts per grid cell and a vacancy rate smoothed over the neighboring cells."""
    tables = Tables(spark, data_dir)
    return geography.vacancy_hotspots(
        vacancy.get_towers_in_scope(tables.sites, tables.leases, as_of, rules)
    )


def vacant_site_groups(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Cluster neighboring vacant towers into groups that can be marketed or removed together."""
    tables = Tables(spark, data_dir)
    return geography.vacant_site_groups(
        vacant_towers(tables, as_of, rules), tables.financials, rules.radius_miles
    )


def redundant_vacant_towers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Identify vacant towers that could be removed because a cheaper nearby tower is retained."""
    tables = Tables(spark, data_dir)
    return geography.find_redundant_vacant_towers(
        vacant_towers(tables, as_of, rules), tables.financials, rules.radius_miles
    )


def relocation_matching(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Match carriers on high-rent structures to vacant towers, one-to-one to avoid double counting."""
    tables = Tables(spark, data_dir)
    return relocation.match_relocations(
        vacant_towers(tables, as_of, rules), tables.structures, rules
    )


def nearest_occupied_towers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_EXPORT_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find the three nearest leased towers to each vacant tower, as comparables for setting an asking rent."""
    tables = Tables(spark, data_dir)
    vacant = vacant_towers(tables, as_of, rules)
    return geography.find_nearest_occupied_towers(
        vacant, tables.sites, tables.leases, tables.financials
    )


def merge_structure_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the yearly editions of the carrier lists into physical structures, by owner and location."""
    return geography.merge_structure_editions(Tables(spark, data_dir).structures)
