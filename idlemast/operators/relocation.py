"""Greedy one-to-one matching of carriers' high-rent structures to vacant towers, shortest distance first.

Three techniques avoid generating every pair in a dense area. First, colocated towers or structures are always matched
in key order, so matching runs on points, each with a capacity equal to its member count, and members are then assigned
by rank. Second, where distinct points are dense, short moves are matched first using a smaller radius, which leaves few
points for the longer moves. Third, regions that are still dense, such as a cluster of towers near a cluster of
structures, use a closest-pair search that does not enumerate pairs. That search also handles regions where distance
ties interleave the members of a large colocated group with others, and each member has many candidates.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlemast.functions.geo import AXES, COORDINATE_COLUMNS, has_valid_coordinates
from idlemast.operators.closest_pairs import DISTANCE_DECIMALS, match_closest_pairs
from idlemast.operators.graph import connected_components
from idlemast.operators.greedy import greedy_matching
from idlemast.operators.grid import (
    CELL_COLUMNS,
    assign_target_cells,
    with_cartesian_coords,
    pairs_within,
    explode_probe_cells,
    tile,
)
from idlemast.operators.keyed import (
    deduplicate_by_key,
    lookup_join,
    semi_join,
    salted_join,
)
from idlemast.operators.ordered import with_row_number
from idlemast.operators.proximity import filter_carrier_structures
from idlemast.rules import DEFAULT_RULES, Rules
from idlemast.workspace import materialize, run_concurrently

# Each pass shrinks its radius, if possible, until the grid join averages at most this many candidates per point.
CANDIDATES_PER_POINT = 16

_MOVES_PER_TASK = 100_000
_MOVE_COLUMNS = ("site_no", "owner", "structure_order", "neighbor_no", "distance")
_KEYS = {"left": "site_no", "right": "structure_order"}
_OPPOSITE_SIDE = {"left": "right", "right": "left"}


def match_relocations(
    vacant_towers: DataFrame, structures: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match each major carrier's structures one-to-one with report towers within the radius.

    Pairs are accepted in order of distance, ``site_no`` and ``structure_order``, unless either side is already matched.
    """
    unmatched_structures = filter_carrier_structures(
        deduplicate_by_key(structures, "neighbor_no"), rules
    )
    unmatched_structures = unmatched_structures.selectExpr(
        "owner", "src_order AS structure_order", "neighbor_no", *COORDINATE_COLUMNS
    )
    owner = F.explode(F.lit(sorted(set(rules.nearby_owners.values())))).alias("owner")
    unmatched_towers = vacant_towers.select(owner, "site_no", *COORDINATE_COLUMNS)
    pass_results, current_radius = [], 0.0
    while current_radius < rules.radius_miles:
        towers, listings = run_concurrently(
            vacant_towers.sparkSession,
            partial(_rank_colocated_members, unmatched_towers, "left", "site_no"),
            partial(
                _rank_colocated_members,
                unmatched_structures,
                "right",
                "structure_order",
            ),
        )
        current_radius, is_dense = _choose_next_radius(
            towers, listings, current_radius, rules.radius_miles
        )
        match_fn = _match_with_dense_regions if is_dense else _match_within_radius
        pass_results.append(
            materialize(match_fn(towers, listings, current_radius, rules.radius_miles))
        )
        unmatched_towers = towers.join(
            pass_results[-1], ["owner", "site_no"], "left_anti"
        ).select(*unmatched_towers.columns)
        unmatched_structures = listings.join(
            pass_results[-1], "structure_order", "left_anti"
        ).select(*unmatched_structures.columns)
    return reduce(DataFrame.union, pass_results)


def _choose_next_radius(
    towers: DataFrame, listings: DataFrame, previous_radius: float, radius: float
) -> tuple[float, bool]:
    """Divide ``radius`` by four until it yields few enough candidates, keeping it above ``previous_radius``.

    Returns the chosen radius and whether it still yields too many candidates.
    """
    while True:
        is_dense = (
            _estimate_cell_loads(towers, listings, radius)
            .select(_is_dense())
            .first()[0]
        )
        if not is_dense or radius / 4 <= max(previous_radius, 10**-DISTANCE_DECIMALS):
            return radius, bool(is_dense)
        radius /= 4


def _estimate_cell_loads(
    towers: DataFrame, listings: DataFrame, radius: float
) -> DataFrame:
    """Count the candidate ``pairs`` and ``points`` per owner and grid cell (``cube``), omitting cells with no pairs."""
    probe_cells = explode_probe_cells(towers.filter("left_rank = 1"), radius).select(
        _cube(), F.lit(True).alias("is_tower")
    )
    target_cells = assign_target_cells(
        listings.filter("right_rank = 1"), radius
    ).select(_cube(), F.lit(False))
    pair_count = F.expr("count_if(is_tower) * count_if(NOT is_tower) AS pairs")
    return (
        probe_cells.union(target_cells)
        .groupBy("cube")
        .agg(pair_count, F.count("*").alias("points"))
        .filter("pairs > 0")
    )


def _is_dense() -> Column:
    return (F.sum("pairs") > CANDIDATES_PER_POINT * F.sum("points")).alias("is_crowded")


def _cube() -> Column:
    return F.xxhash64("owner", *CELL_COLUMNS).alias("cube")


def _match_with_dense_regions(
    towers: DataFrame, listings: DataFrame, up_to: float, radius: float
) -> DataFrame:
    """Match like ``_match_within_radius``, but use a closest-pair search in dense regions.

    A region is a connected component of the cells linked by tower probes, so no match can span two regions.
    """

    def with_cell_id(members: DataFrame) -> DataFrame:
        with_cells = assign_target_cells(members, up_to).withColumnsRenamed(
            {f"other_{axis}": axis for axis in COORDINATE_COLUMNS}
        )
        return with_cells.select(*members.columns, _cube())

    sides = towers, listings
    probes = with_cartesian_coords(
        explode_probe_cells(
            with_cell_id(towers.filter("left_rank = 1")).withColumnRenamed("cube", "a"),
            up_to,
        )
    )
    edges = probes.groupBy("a", _cube().alias("b")).agg(
        F.min(tile(up_to)).alias("tile")
    )
    regions = materialize(connected_components(edges).toDF("cube", "crowd"))
    region_density = (
        _estimate_cell_loads(towers, listings, up_to)
        .join(regions, "cube")
        .groupBy("crowd")
        .agg(_is_dense())
    )
    dense_regions = materialize(
        semi_join(
            regions,
            materialize(region_density.filter("is_crowded").select("crowd")),
            ["cube"],
        )
    )

    labeled_sides = [
        lookup_join(with_cell_id(members), dense_regions, ["cube"], [key])
        for members, key in zip(sides, _KEYS.values())
    ]
    sparse_sides = [
        members.filter("crowd IS NULL").drop("cube", "crowd")
        for members in labeled_sides
    ]
    jobs = partial(_match_within_radius, *sparse_sides, up_to, radius), partial(
        _match_dense_members, *labeled_sides, up_to, radius
    )
    return DataFrame.unionByName(*run_concurrently(towers.sparkSession, *jobs))


def _match_dense_members(
    towers: DataFrame, listings: DataFrame, up_to: float, radius: float
) -> DataFrame:
    """Match the members of dense regions (non-null ``crowd``). None of them has a candidate outside its region."""
    group = F.struct("owner", "crowd").alias("group")
    dense_sides = [
        members.filter("crowd IS NOT NULL").select(
            group, F.col(key).alias(end), *COORDINATE_COLUMNS
        )
        for members, (end, key) in zip((towers, listings), _KEYS.items())
    ]
    closest_pairs = match_closest_pairs(*dense_sides, up_to, radius).withColumnsRenamed(
        _KEYS
    )
    return closest_pairs.join(
        listings.filter("crowd IS NOT NULL"), "structure_order"
    ).select(*_MOVE_COLUMNS)


def _match_within_radius(
    towers: DataFrame, listings: DataFrame, up_to: float, radius: float
) -> DataFrame:
    """Greedily match the pairs within ``radius`` whose distance is at most ``up_to`` after rounding both."""
    tower_points = (
        with_cartesian_coords(towers.filter("left_rank = 1"))
        .withColumn("tile", tile(up_to))
        .drop(*AXES)
    )
    listing_points = listings.filter("right_rank = 1").drop("neighbor_no")
    points = pairs_within(
        tower_points,
        listing_points,
        min(up_to + 2 * 10**-DISTANCE_DECIMALS, radius),
        by=["owner"],
    )
    points = points.drop(*COORDINATE_COLUMNS).withColumn(
        "miles", F.round("distance", DISTANCE_DECIMALS)
    )
    points = materialize(
        points.filter(F.col("miles") <= F.round(F.lit(up_to), DISTANCE_DECIMALS))
    )
    if (large_tied_groups := materialize(_find_large_tied_groups(points))).isEmpty():
        return _match_members_by_rank(points, towers, listings)

    edges = points.select(
        _point_node_id("left").alias("a"), _point_node_id("right").alias("b"), "tile"
    )
    regions = materialize(connected_components(edges).toDF("node", "crowd"))
    dense_regions = materialize(
        semi_join(
            regions,
            materialize(
                regions.join(large_tied_groups, "node").select("crowd").distinct()
            ),
            ["node"],
        )
    )

    def with_region_id(df: DataFrame, end: str, spread_by: str) -> DataFrame:
        return lookup_join(
            df.withColumn("node", _point_node_id(end)),
            dense_regions,
            ["node"],
            [spread_by],
        ).drop("node")

    sparse_pairs = materialize(
        with_region_id(points, "left", "structure_order")
        .filter("crowd IS NULL")
        .drop("crowd")
    )
    labeled_sides = with_region_id(towers, "left", "site_no"), with_region_id(
        listings, "right", "structure_order"
    )
    jobs = partial(_match_members_by_rank, sparse_pairs, towers, listings), partial(
        _match_dense_members, *labeled_sides, up_to, radius
    )
    return DataFrame.unionByName(*run_concurrently(towers.sparkSession, *jobs))


def _find_large_tied_groups(points: DataFrame) -> DataFrame:
    """Return the ``node`` of each large colocated group split by a tie whose members would each have many candidates."""
    sized_pairs, side_structs = points, []
    for end, opposite_end in _OPPOSITE_SIDE.items():
        tied_groups = _find_tied_groups(points, end).withColumnRenamed(
            f"{end}_free", f"{end}_parts"
        )
        sized_pairs = sized_pairs.join(tied_groups, f"{end}_point", "left")
        candidate_count = F.expr(f"coalesce({opposite_end}_parts, 1) AS partners")
        side_structs.append(
            F.struct(
                _point_node_id(end).alias("node"),
                F.col(f"{end}_parts").alias("parts"),
                candidate_count,
            )
        )
    large_groups = (
        sized_pairs.select(F.inline(F.array(*side_structs)))
        .filter(F.col("parts") > CANDIDATES_PER_POINT)
        .groupBy("node")
    )
    return (
        large_groups.agg(F.sum("partners").alias("total"))
        .filter(F.col("total") > CANDIDATES_PER_POINT)
        .select("node")
    )


def _point_node_id(end: str) -> Column:
    """Hash one side's point to a graph node ID. A collision only causes two regions to be searched together."""
    return F.xxhash64(F.lit(end), f"{end}_point")


def _match_members_by_rank(
    points: DataFrame, towers: DataFrame, listings: DataFrame
) -> DataFrame:
    """Match the pairs in ``points`` up to the remaining capacity of both sides, then assign members by rank."""
    pairs = _expand_tied_groups(points, points, towers, "left")
    pairs = _expand_tied_groups(pairs, points, listings, "right")
    # ``owner`` contains no spaces, so this key uniquely identifies one owner's capacity at a colocated tower group.
    edges = pairs.selectExpr(
        "*", "owner || ' ' || site_no AS left", "structure_order AS right"
    )
    rank_exprs = [
        f"{end}_last - {end}_free + step AS {end}_rank" for end in ("left", "right")
    ]
    return (
        greedy_matching(edges, ["miles", "site_no", "structure_order"])
        .selectExpr(
            "*", f"explode(sequence(1L, taken, {_MOVES_PER_TASK})) AS first_step"
        )
        .repartition("left", "right", "first_step")
        .selectExpr(
            "*",
            f"explode(sequence(first_step, least(first_step + {_MOVES_PER_TASK - 1}, taken))) AS step",
        )
        .selectExpr("left_point", "right_point", *rank_exprs, "distance")
        .join(towers.drop("owner"), ["left_point", "left_rank"])
        .join(listings, ["right_point", "right_rank"])
        .select(*_MOVE_COLUMNS)
    )


def _rank_colocated_members(members: DataFrame, end: str, key: str) -> DataFrame:
    """Return the members with valid coordinates, adding their point, rank by ``key`` at that point and group size."""
    point_cols = ["owner", *COORDINATE_COLUMNS]
    ranked = with_row_number(
        members.filter(has_valid_coordinates()), point_cols, [key]
    ).withColumn(f"{end}_point", F.struct(*point_cols))
    return materialize(
        ranked.withColumnsRenamed(
            {"place": f"{end}_rank", "place_total": f"{end}_free"}
        )
    )


def _find_tied_groups(points: DataFrame, end: str) -> DataFrame:
    """Return the point and size of each colocated group that ties with another point on distance to a candidate."""
    tie_keys = [f"{_OPPOSITE_SIDE[end]}_point", "miles"]
    ties = points.groupBy(*tie_keys).count().filter("count > 1")
    return (
        points.filter(f"{end}_free > 1")
        .join(ties, tie_keys, "left_semi")
        .select(f"{end}_point", f"{end}_free")
        .distinct()
    )


def _expand_tied_groups(
    pairs: DataFrame, points: DataFrame, members: DataFrame, end: str
) -> DataFrame:
    """Expand tied colocated groups into individual members, and add the rank of each endpoint's last member.

    When two points are equidistant from a third, their members interleave by key, so neither can be a single endpoint.
    """
    point_col, key = f"{end}_point", _KEYS[end]
    tied_members = salted_join(
        members,
        _find_tied_groups(points, end).select(point_col),
        [point_col],
        "left_semi",
        [key],
    )
    tied_members = materialize(
        tied_members.selectExpr(
            point_col, f"{key} AS single", f"{end}_rank AS single_rank"
        )
    )
    column_updates = {
        key: F.coalesce("single", key),
        f"{end}_last": F.coalesce("single_rank", f"{end}_free"),
        f"{end}_free": F.expr(f"if(single IS NULL, {end}_free, 1)"),
    }
    return (
        pairs.join(tied_members, point_col, "left")
        .withColumns(column_updates)
        .drop("single", "single_rank")
    )
