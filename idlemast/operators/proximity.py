"""Find carriers' high-rent structures near our towers. Each one is a potential tenant relocation."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlemast.functions.geo import COORDINATE_COLUMNS
from idlemast.functions.text import owner_first_word
from idlemast.operators.conform import conform_input
from idlemast.operators.grid import (
    CELL_COLUMNS,
    assign_target_cells,
    pairs_within,
    explode_probe_cells,
    filter_within_radius,
)
from idlemast.operators.keyed import salted_join, drop_null_keys
from idlemast.operators.nearest import find_nearest_neighbors, sum_within_radius
from idlemast.rules import DEFAULT_RULES, Rules
from idlemast.workspace import materialize, run_concurrently

# Cells with more than this many points for one owner use a tree search instead of pairwise comparison.
CROWDED_CUBE = 64


def proximity_request(
    towers: DataFrame, rules: Rules = DEFAULT_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Build the per-tower search request for the external mapping tool, using the column headers it expects."""
    return towers.selectExpr(
        *by,
        "site_no AS SiteNumber",
        "site_name AS SiteName",
        "latitude AS Latitude",
        "longitude AS Longitude",
        f"{rules.radius_miles}D AS Radius",
    )


def get_nearest_per_owner(neighbors: DataFrame) -> DataFrame:
    """Return the nearest listing and the listing count per tower and owner from the mapping tool's results."""
    return (
        _filter_valid_listings(neighbors)
        .groupBy("site_no", "owner")
        .agg(
            F.expr(
                "min(struct(distance, src_order, site_owner, neighbor_name)) AS nearest"
            ),
            F.count("*").alias("n"),
        )
        .selectExpr("site_no", "owner", "nearest.*", "n AS listings")
        .select(
            "site_no",
            "owner",
            "src_order",
            "site_owner",
            "neighbor_name",
            "distance",
            "listings",
        )
    )


def pivot_nearest_structures(
    neighbors: DataFrame, rules: Rules = DEFAULT_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Pivot the mapping tool's results to one row per tower with the name of each major carrier's nearest structure.

    The tool's distances are used as is, even beyond the radius. Every carrier gets a column, even if it has no
    listings.
    """
    listings = _filter_valid_listings(neighbors).withColumnRenamed(
        "src_order", "structure_order"
    )
    distance_cols = [f"{prefix}_miles" for prefix in rules.nearby_owners]
    return _pivot_carriers(listings, rules, [*by, "site_no"]).drop(*distance_cols)


def with_nearby_carriers(
    towers: DataFrame,
    neighbors: DataFrame,
    rules: Rules = DEFAULT_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<carrier>_nearby``, the name of each major carrier's nearest structure, from the mapping tool's results."""
    return towers.join(
        pivot_nearest_structures(neighbors, rules, by), [*by, "site_no"], "left"
    )


def radius_join(
    towers: DataFrame, structures: DataFrame, radius_miles: float
) -> DataFrame:
    """Join each tower to every structure within the radius, with the distance in miles."""
    listings = conform_input(structures, "structures").selectExpr(
        "src_order AS structure_order",
        "site_owner",
        "neighbor_name",
        *COORDINATE_COLUMNS,
    )
    pairs = pairs_within(
        towers.select("site_no", *COORDINATE_COLUMNS), listings, radius_miles
    )
    return pairs.select(
        "site_no", "structure_order", "site_owner", "neighbor_name", "distance"
    )


def filter_carrier_structures(
    structures: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the major carriers' listings with an added ``owner`` column."""
    listings = conform_input(structures, "structures").withColumn(
        "owner", owner_first_word()
    )
    return listings.filter(F.col("owner").isin(*rules.nearby_owners.values()))


def find_nearest_carrier_structures(
    towers: DataFrame, structures: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the nearest structure and the ``listings`` count within the radius for each tower and major carrier."""
    return merge_nearest_structures(
        _find_carrier_points_in_radius(towers, structures, rules, counted=True)
    )


def merge_nearest_structures(pairs: DataFrame) -> DataFrame:
    """Merge ``find_nearest_carrier_structures`` results computed on different subsets of the structure lists."""
    return (
        pairs.groupBy("site_no", "owner")
        .agg(
            F.expr("min(struct(distance, structure_order, neighbor_name)) AS nearest"),
            F.sum("listings").alias("n"),
        )
        .selectExpr("site_no", "owner", "nearest.*", "n AS listings")
        .select(
            "site_no",
            "owner",
            "structure_order",
            "neighbor_name",
            "distance",
            "listings",
        )
    )


def with_live_nearby_carriers(
    towers: DataFrame, structures: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``<carrier>_nearby`` and ``<carrier>_miles`` by searching the structure lists directly."""
    nearby_pairs = _find_carrier_points_in_radius(
        towers, structures, rules, counted=False
    )
    return towers.join(
        _pivot_carriers(nearby_pairs, rules, ["site_no"]), "site_no", "left"
    )


def find_stale_nearby_names(
    towers: DataFrame,
    neighbors: DataFrame,
    structures: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find the towers and carriers whose nearest structure name differs between the mapping tool and a live search."""
    searched_sites = neighbors.selectExpr("site_no", "true AS searched").distinct()
    stored_names = pivot_nearest_structures(neighbors, rules).selectExpr(
        "site_no", "struct(*) AS stored"
    )
    stack_args = ", ".join(
        f"'{prefix}', stored.{prefix}_nearby, {prefix}_nearby"
        for prefix in rules.nearby_owners
    )
    finding_sql = """
        CASE WHEN searched IS NULL THEN 'not_searched' WHEN stored_name IS NULL THEN 'missing'
             WHEN live_name IS NULL THEN 'gone' ELSE 'different' END AS finding
    """
    return (
        with_live_nearby_carriers(towers, structures, rules)
        .join(stored_names, "site_no", "left")
        .join(searched_sites, "site_no", "left")
        .selectExpr(
            "*",
            f"stack({len(rules.nearby_owners)}, {stack_args}) AS (carrier, stored_name, live_name)",
        )
        .filter("stored_name IS DISTINCT FROM live_name")
        .selectExpr("site_no", "carrier", finding_sql, "stored_name", "live_name")
    )


def _filter_valid_listings(neighbors: DataFrame) -> DataFrame:
    listings = drop_null_keys(
        conform_input(neighbors, "neighbors"), "site_no", "site_owner", "distance"
    )
    return listings.filter("NOT isnan(distance)").withColumn(
        "owner", owner_first_word()
    )


def _find_carrier_points_in_radius(
    towers: DataFrame, structures: DataFrame, rules: Rules, counted: bool
) -> DataFrame:
    """Return pairs of a tower and an owner's point within the radius, always including each owner's nearest.

    An owner's colocated listings are aggregated into one row, since only the first can be nearest. Points in sparse
    cells are all paired. An owner's dense cells yield a single row per tower, with ``listings`` populated only if
    ``counted`` is true.
    """
    radius = rules.radius_miles
    cell_keys = ["owner", *CELL_COLUMNS]
    points = (
        filter_carrier_structures(structures, rules)
        .groupBy("owner", *COORDINATE_COLUMNS)
        .agg(
            F.expr("min(src_order) AS structure_order"),
            F.expr("min_by(neighbor_name, src_order) AS neighbor_name"),
            F.expr("count(*) AS listings"),
        )
    )
    points = materialize(assign_target_cells(points, radius))
    probes = explode_probe_cells(towers.select("site_no", *COORDINATE_COLUMNS), radius)
    dense_cells = (
        points.groupBy(*cell_keys)
        .count()
        .filter(f"count > {CROWDED_CUBE}")
        .drop("count")
    )

    def search_dense_cells(owner: str) -> DataFrame:
        owner_cells = materialize(dense_cells.filter(F.col("owner") == owner))
        dense_points = salted_join(
            points, owner_cells, cell_keys, "left_semi", ["structure_order"]
        ).drop(*CELL_COLUMNS)
        dense_points = materialize(
            dense_points.withColumnsRenamed(
                {f"other_{axis}": axis for axis in COORDINATE_COLUMNS}
            )
        )
        nearby_towers = materialize(
            salted_join(probes, owner_cells, CELL_COLUMNS, "left_semi", ["site_no"])
            .drop(*CELL_COLUMNS)
            .distinct()
        )
        nearest = find_nearest_neighbors(
            nearby_towers, dense_points, 1, "site_no", "structure_order"
        ).filter(F.col("distance") <= radius)
        enriched = salted_join(
            materialize(nearest),
            dense_points.drop("listings"),
            ["structure_order"],
            spread_by=["site_no"],
        )
        return (
            enriched.join(
                sum_within_radius(
                    nearby_towers, dense_points, radius, "site_no", "listings"
                ),
                "site_no",
            )
            if counted
            else enriched
        )

    dense_owners = [
        row.owner for row in dense_cells.select("owner").distinct().collect()
    ]
    sparse_points = (
        salted_join(points, dense_cells, cell_keys, "left_anti", ["structure_order"])
        if dense_owners
        else points
    )
    dense_results = run_concurrently(
        towers.sparkSession,
        *[partial(search_dense_cells, owner) for owner in dense_owners],
    )
    # The density filter bounds the points per cell, so only the tower side needs checking for skew.
    sparse_pairs = filter_within_radius(
        salted_join(probes, sparse_points, CELL_COLUMNS, spread_by=["site_no"]), radius
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        dense_results,
        sparse_pairs,
    )


def _pivot_carriers(listings: DataFrame, rules: Rules, keys: list[str]) -> DataFrame:
    owner = F.col("owner")
    listing = F.struct("distance", "structure_order", "neighbor_name")
    nearest_aggs = [
        F.min(F.when(owner == name, listing)).alias(prefix)
        for prefix, name in rules.nearby_owners.items()
    ]
    select_exprs = []
    for prefix in rules.nearby_owners:
        select_exprs += [
            f"{prefix}.neighbor_name AS {prefix}_nearby",
            f"{prefix}.distance AS {prefix}_miles",
        ]
    carrier_listings = listings.filter(owner.isin(*rules.nearby_owners.values()))
    return (
        carrier_listings.groupBy(*keys)
        .agg(*nearest_aggs)
        .selectExpr(*keys, *select_exprs)
    )
