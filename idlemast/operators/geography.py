"""Spatial analysis of vacant towers relative to each other, to leased towers and to carrier structures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlemast.functions.geo import COORDINATE_COLUMNS, has_valid_coordinates
from idlemast.functions.money import total
from idlemast.functions.text import owner_first_word
from idlemast.operators import enrich
from idlemast.operators.greedy import greedy_cover
from idlemast.operators.keyed import deduplicate_by_key, salted_join
from idlemast.operators.linkage import with_linked_group
from idlemast.operators.namesakes import find_similar_name_pairs
from idlemast.operators.nearest import find_nearest_neighbors
from idlemast.operators.tenancy import get_leased_towers
from idlemast.schemas import OPERATING_EXPENSES_COLUMN
from idlemast.workspace import materialize


def vacancy_hotspots(towers: DataFrame, cells_per_degree: int = 32) -> DataFrame:
    """Count towers per grid cell and compute the vacancy rate over each cell and its eight neighbors.

    ``towers`` is the output of ``get_towers_in_scope``.
    """
    num_grid_columns = 360 * cells_per_degree
    cell_counts = (
        towers.filter(has_valid_coordinates())
        .groupBy(
            F.expr(f"int(floor(latitude * {cells_per_degree})) AS home_row"),
            F.expr(f"int(floor(longitude * {cells_per_degree})) AS home_col"),
        )
        .agg(F.expr("count(*) AS n_towers"), F.expr("count_if(is_vacant) AS n_vacant"))
    )
    return (
        cell_counts.selectExpr("*", "explode(array(-1, 0, 1)) AS north")
        .selectExpr("*", "explode(array(-1, 0, 1)) AS east")
        .groupBy(
            F.expr("home_row + north AS cell_row"),
            F.expr(f"pmod(home_col + east, {num_grid_columns}) AS cell_col"),
        )
        .agg(
            F.expr("sum(n_towers) FILTER (WHERE north = 0 AND east = 0) AS towers"),
            F.expr("sum(n_vacant) FILTER (WHERE north = 0 AND east = 0) AS vacant"),
            F.expr("sum(n_towers) AS area_towers"),
            F.expr("sum(n_vacant) AS area_vacant"),
        )
        .filter("towers > 0")
        .withColumn("area_rate", F.expr("area_vacant / area_towers"))
    )


def vacant_site_groups(
    vacant: DataFrame, financials: DataFrame, radius_miles: float
) -> DataFrame:
    """Cluster vacant towers by single linkage, and return each with its cluster's label, size and total expenses."""
    with_expenses = enrich.with_financials(
        vacant.select("site_no", "src_order", *COORDINATE_COLUMNS),
        financials,
        [OPERATING_EXPENSES_COLUMN],
    )
    members = materialize(
        with_linked_group(materialize(with_expenses), "src_order", radius_miles)
    )
    groups = members.groupBy("linked_group").agg(
        F.expr("min(site_no) AS group_site_no"),
        F.expr("count(*) AS group_size"),
        total(OPERATING_EXPENSES_COLUMN).alias("group_expenses"),
    )
    labelled = salted_join(members, groups, ["linked_group"])
    return labelled.select("site_no", "group_site_no", "group_size", "group_expenses")


def merge_structure_editions(
    structures: DataFrame, radius_miles: float = 0.02
) -> DataFrame:
    """Resolve each listing to a physical structure by single-linkage clustering of each owner's listings."""
    listings = structures.select(
        "src_order", owner_first_word().alias("owner"), *COORDINATE_COLUMNS
    )
    members = materialize(
        with_linked_group(listings, "src_order", radius_miles, by=["owner"]).drop(
            *COORDINATE_COLUMNS
        )
    )
    entities = members.groupBy("linked_group").agg(
        F.expr("min(src_order) AS entity_order"), F.expr("count(*) AS listings")
    )
    return salted_join(members, entities, ["linked_group"]).select(
        "src_order", "owner", "entity_order", "listings"
    )


def find_redundant_vacant_towers(
    vacant: DataFrame, financials: DataFrame, radius_miles: float
) -> DataFrame:
    """Mark the cheapest of nearby vacant towers as kept and the rest as covered. Null expenses rank last."""
    with_expenses = enrich.with_financials(
        vacant, financials, [OPERATING_EXPENSES_COLUMN]
    )
    priority = F.expr(
        f"struct({OPERATING_EXPENSES_COLUMN} IS NULL AS unknown, {OPERATING_EXPENSES_COLUMN} AS expenses)"
    )
    return greedy_cover(
        with_expenses.withColumn("priority", priority), "site_no", radius_miles
    )


def find_nearest_occupied_towers(
    vacant: DataFrame,
    sites: DataFrame,
    leases: DataFrame,
    financials: DataFrame,
    count: int = 3,
) -> DataFrame:
    """Return each vacant tower's ``count`` nearest actively leased towers and their rent, with no distance limit."""
    occupied = deduplicate_by_key(sites, "site_no").join(
        get_leased_towers(leases), "site_no"
    )
    targets = occupied.withColumnRenamed("site_no", "occupied_site_no")
    nearest = find_nearest_neighbors(
        vacant, targets, count, "site_no", "occupied_site_no"
    )
    rents = deduplicate_by_key(financials, "site_no").selectExpr(
        "site_no AS occupied_site_no", "gross_monthly_rent"
    )
    with_rent = salted_join(
        materialize(nearest), rents, ["occupied_site_no"], "left", spread_by=["site_no"]
    )
    return with_rent.select(
        "site_no", "place", "occupied_site_no", "distance", "gross_monthly_rent"
    )


def find_duplicate_tower_candidates(
    sites: DataFrame, leases: DataFrame, radius_miles: float = 0.03
) -> DataFrame:
    """Return pairs of site numbers that may be the same tower, with an active-lease flag for each side."""
    towers = deduplicate_by_key(sites, "site_no").join(
        get_leased_towers(leases).selectExpr("*", "1 AS mark"), "site_no", "left"
    )
    # Pack the lease flag into a struct with the site number to avoid two joins skewed by towers that are in many pairs.
    flagged = towers.withColumn(
        "site_no", F.expr("struct(site_no, mark IS NOT NULL AS leased)")
    )
    return find_similar_name_pairs(flagged, radius_miles).selectExpr(
        *[f"site_{side}.site_no AS site_{side}" for side in "ab"],
        "distance",
        "name_edits",
        *[f"site_{side}.leased AS leased_{side}" for side in "ab"],
    )
