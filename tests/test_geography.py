"""Test spatial operators against brute-force references at the poles, across the antimeridian and in dense areas."""

import math
import random
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from idlemast import catalog
from idlemast.operators import (
    closest_pairs,
    greedy,
    grid,
    linkage,
    namesakes,
    nearest,
    proximity,
    relocation,
)
from idlemast.operators.grid import pairs_within
from idlemast.plans.geography import jobs
from idlemast.rules import DEFAULT_RULES
from tests.brute_force import components, edit_distance, group_by_label, miles
from tests.comparing import assert_rows_equal, records_of, rows_of, run_sql
from tests.portfolios import vacant_tower, write_tables
from tests.work_done import rows_made

pytestmark = pytest.mark.usefixtures("many_tasks")

INVALID_COORDINATES = [(None, 1.0), (math.nan, 1.0), (91.0, 1.0), (1.0, -180.5)]


def generate_points(seed: int, count: int) -> list[dict]:
    """Generate points with edge-case coordinates. About a third are at, or within yards of, a single location."""
    rng = random.Random(seed)
    samplers = [
        lambda: (38.5, -98.0),
        lambda: (rng.gauss(38.5, 1e-5), rng.gauss(-98.0, 1e-5)),
        lambda: (rng.gauss(38.5, 0.02), rng.gauss(-98.0, 0.02)),
        lambda: (rng.gauss(52.0, 0.01), rng.choice([-1, 1]) * rng.uniform(179.96, 180)),
        lambda: (rng.choice([-1, 1]) * rng.uniform(89.98, 90), rng.uniform(-180, 180)),
        lambda: rng.choice(
            [
                (rng.uniform(-90, 90), rng.uniform(-180, 180)),
                rng.choice(INVALID_COORDINATES),
            ]
        ),
    ]
    return [
        dict(zip(("id", "latitude", "longitude"), (point_id, *rng.choice(samplers)())))
        for point_id in range(count)
    ]


def make_points_df(spark, points: list[dict], id_column: str = "id"):
    return spark.createDataFrame(
        points, "id bigint, latitude double, longitude double"
    ).withColumnRenamed("id", id_column)


@pytest.mark.parametrize("radius", [0.02, 0.5, 9000.0])
def test_pairs_within(spark, radius):
    probes = generate_points(1, 150)
    targets = generate_points(2, 200)
    pairs = pairs_within(
        make_points_df(spark, probes, "probe"),
        make_points_df(spark, targets, "target"),
        radius,
    )
    expected = [
        (a["id"], b["id"], miles(a, b))
        for a in probes
        for b in targets
        if miles(a, b) <= radius
    ]
    assert_rows_equal(pairs.select("probe", "target", "distance"), expected)


@pytest.mark.parametrize(
    ("target_count", "leaf_size"),
    [(600, nearest.LEAF_SIZE), (600, 4), (2, nearest.LEAF_SIZE)],
)
def test_nearest_neighbors(spark, monkeypatch, target_count, leaf_size):
    monkeypatch.setattr(nearest, "LEAF_SIZE", leaf_size)
    probes = generate_points(3, 150)
    targets = generate_points(4, target_count)
    expected = [
        (probe["id"], rank, target_id, distance)
        for probe in probes
        for rank, (distance, target_id) in enumerate(
            sorted((miles(probe, b), b["id"]) for b in targets)[:3], 1
        )
        if distance < math.inf
    ]
    input_dfs = make_points_df(spark, probes, "probe"), make_points_df(
        spark, targets, "target"
    )
    result = nearest.find_nearest_neighbors(*input_dfs, 3, "probe", "target")
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("direct_comparisons", [4096, 2])
def test_linked_groups(spark, monkeypatch, direct_comparisons):
    monkeypatch.setattr(linkage, "DIRECT_COMPARISONS", direct_comparisons)
    chain_points = [
        {"id": 1000 + n, "latitude": 10 + n * 0.007, "longitude": 20.0}
        for n in range(400)
        if n != 350
    ]
    points = generate_points(5, 600) + chain_points
    edges = [
        (a["id"], b["id"]) for a, b in combinations(points, 2) if miles(a, b) <= 0.5
    ]
    grouped = linkage.with_linked_group(
        make_points_df(spark, points), "id", 0.5
    ).select("id", "linked_group")
    assert grouped.count() == len(points)
    assert group_by_label(rows_of(grouped)) == components(
        [point["id"] for point in points], edges
    )


def reference_greedy_cover(sorted_points: list[dict], id_column: str) -> list[tuple]:
    selected, rows = [], []
    for point in sorted_points:
        covered_by = next(
            (other[id_column] for other in selected if miles(point, other) <= 0.5), None
        )
        rows.append((point[id_column], covered_by is None, covered_by))
        if covered_by is None:
            selected.append(point)
    return rows


def match(sorted_pairs: list[tuple]) -> list[tuple]:
    accepted, matched_endpoints = [], set()
    for pair in sorted_pairs:
        if matched_endpoints.isdisjoint(endpoints := list(enumerate(pair[:2]))):
            accepted.append(pair)
            matched_endpoints.update(endpoints)
    return accepted


def test_greedy_cover_is_exact_with_low_per_pass_limits(spark, monkeypatch):
    monkeypatch.setattr(greedy, "POINTS_PER_CUBE", 2)
    monkeypatch.setattr(greedy, "RIVALS_PER_POINT", 3)
    points = generate_points(6, 400)
    covered = greedy.greedy_cover(
        make_points_df(spark, points).withColumn("priority", F.expr("id % 7")),
        "id",
        0.5,
    )
    assert_rows_equal(
        covered,
        reference_greedy_cover(sorted(points, key=lambda point: point["id"] % 7), "id"),
    )


def test_greedy_matching_is_exact_with_low_per_pass_limits(spark, monkeypatch):
    monkeypatch.setattr(greedy, "PAIRS_PER_END", 3)
    rng = random.Random(7)
    edges = {
        (rng.choice([0, rng.randrange(80)]), rng.choice([0, rng.randrange(80)]))
        for _ in range(900)
    }
    pairs = [
        (*edge, cost, rng.randrange(2))
        for cost, edge in enumerate(rng.sample(sorted(edges), 300))
    ]
    candidates = spark.createDataFrame(pairs, "left int, right int, cost int, tile int")
    assert_rows_equal(
        greedy.greedy_matching(candidates, ["cost"]).select(*candidates.columns),
        match(pairs),
    )


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
def test_redundant_vacant_towers(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    towers = run_sql(
        f"""FROM ({catalog.get_reference_sql("report_towers")}) JOIN ({catalog.get_reference_sql("with_financials")})
            USING (site_no) ORDER BY monthly_site_operating_expenses NULLS LAST, site_no""",
        data_dir,
    )
    assert_rows_equal(
        jobs.redundant_vacant_towers(spark, data_dir),
        reference_greedy_cover(towers.to_pylist(), "site_no"),
    )


@pytest.fixture
def tied_stacks(tmp_path) -> str:
    """Write groups of co-located towers and co-located structures along the equator, with many tied distances."""
    rng = random.Random(10)
    sites = [
        vacant_tower(
            f"T{n:03}", latitude=0.0, longitude=rng.choice([0, 2, 4, 9.1]) / 1000
        )
        for n in range(90)
    ]
    longitudes = [rng.choice([1, 3, 5, 8.6, 9.9]) / 1000 for _ in range(170)]
    structures = [
        {
            "neighbor_no": f"C{n}",
            "site_owner": rng.choice(["ATT", "Verizon"]),
            "latitude": 0.0,
            "longitude": lon,
        }
        for n, lon in enumerate(longitudes)
    ]
    return write_tables(
        tmp_path, {"sites": sites, "leases": [], "structures": structures}
    )


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables", "tied_stacks"])
def test_relocation_matching(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    candidates = run_sql(
        f"""SELECT site_no, split_part(s.site_owner, ' ', 1) AS owner, structure_order, neighbor_no, distance
            FROM ({catalog.get_reference_sql("radius_join")}) JOIN structures s ON src_order = structure_order
            WHERE owner IN ('ATT', 'T-Mobile', 'Verizon')
              AND src_order = (SELECT min(src_order) FROM structures o WHERE o.neighbor_no = s.neighbor_no)
            ORDER BY round(distance, 6), site_no, structure_order""",
        data_dir,
    )
    pairs = [
        ((row["site_no"], row["owner"]), row["structure_order"], row.values())
        for row in candidates.to_pylist()
    ]
    assert_rows_equal(
        jobs.relocation_matching(spark, data_dir), [row for _, _, row in match(pairs)]
    )


@pytest.mark.parametrize("crowded_cube", [1000, 5])
def test_similar_name_pairs(spark, monkeypatch, crowded_cube):
    monkeypatch.setattr(namesakes, "CROWDED_CUBE", crowded_cube)
    rng = random.Random(8)
    base_names = [
        "".join(rng.choices("abcÉ😀", k=length))
        for length in (1, 3, 9, 23, 46, 47, 48, 49, 50, 70)
    ]

    def perturb_name(name: str) -> str:
        for _ in range(rng.randrange(3)):
            index = rng.choice(
                [0, 23, 24, len(name) - 24, len(name) - 1, rng.randrange(len(name) + 1)]
            )
            name = (
                name[:index] + rng.choice(["", "x"]) + name[index:][rng.randrange(2) :]
            )
        return rng.choice([name, name, name, f" {name.upper()} ", f"{name} east side"])

    towers = [
        point | {"site_name": perturb_name(rng.choice(base_names))}
        for point in generate_points(9, 500)
    ]
    expected = []
    for a, b in combinations(towers, 2):
        name_a, name_b = (tower["site_name"].strip(" ").lower() for tower in (a, b))
        if name_a and name_b and miles(a, b) <= 0.03:
            is_prefix = name_a.startswith(name_b) or name_b.startswith(name_a)
            if is_prefix or (
                abs(len(name_a) - len(name_b)) <= 2
                and edit_distance(name_a, name_b) <= 2
            ):
                expected.append(
                    (a["id"], b["id"], miles(a, b), edit_distance(name_a, name_b))
                )
    towers_df = spark.createDataFrame(
        towers, "id bigint, latitude double, longitude double, site_name string"
    )
    assert_rows_equal(
        namesakes.find_similar_name_pairs(
            towers_df.withColumnRenamed("id", "site_no"), 0.03
        ),
        expected,
    )


def to_neighbor_listings(points):
    """Convert points to structure listings split between two owners."""
    owner_expr = "if(id % 4 = 0, 'Verizon', 'ATT') AS site_owner"
    neighbor_exprs = ["string(id) AS neighbor_no", "'M' AS neighbor_name"]
    return points.selectExpr(
        "id AS src_order", owner_expr, *neighbor_exprs, "latitude", "longitude"
    )


def crowd(spark, count: int, width_degrees: float, seed: int):
    """Generate `count` pseudorandom points in a square with sides of `width_degrees`."""
    offsets = [
        f"pmod(xxhash64(id, {seed}, {axis}), 1000000) / 1e6 * {width_degrees}D"
        for axis in (0, 1)
    ]
    return spark.range(count).selectExpr(
        "id", f"38.5 + {offsets[0]} AS latitude", f"-98 + {offsets[1]} AS longitude"
    )


def test_nearest_carriers_and_listing_counts_are_exact_in_dense_cells(
    spark, monkeypatch
):
    monkeypatch.setattr(proximity, "CROWDED_CUBE", 20)
    monkeypatch.setattr(nearest, "LEAF_SIZE", 8)
    towers = generate_points(11, 120)
    structures = generate_points(12, 900)
    expected = []
    for tower, owner in product(towers, ["ATT", "Verizon"]):
        owner_structures = [
            s for s in structures if (s["id"] % 4 == 0) == (owner == "Verizon")
        ]
        if nearby := sorted(
            (miles(tower, s), s["id"])
            for s in owner_structures
            if miles(tower, s) <= 0.5
        ):
            expected.append(
                (tower["id"], owner, nearby[0][1], "M", nearby[0][0], len(nearby))
            )
    result = proximity.find_nearest_carrier_structures(
        make_points_df(spark, towers, "site_no"),
        to_neighbor_listings(make_points_df(spark, structures)),
    )
    assert_rows_equal(result, expected)


def test_dense_cluster_search_avoids_join_explosion(spark):
    towers = crowd(spark, 1000, 0.002, 1).withColumnRenamed("id", "site_no")
    structures = crowd(spark, 8000, 0.002, 2)
    with rows_made(spark, "Join") as join_row_counts:
        result = proximity.find_nearest_carrier_structures(
            towers, to_neighbor_listings(structures).filter("site_owner = 'ATT'")
        )
        assert_rows_equal(result.groupBy("listings").count(), [(6000, 1000)])
    assert 1000 <= max(join_row_counts) < 1000 * 150


def test_matching_colocated_points_avoids_join_explosion(spark):
    towers = crowd(spark, 3000, 0, 1).selectExpr(
        "format_string('T%04d', id) AS site_no", "latitude", "longitude"
    )
    with rows_made(spark, "Join") as join_row_counts:
        matches = relocation.match_relocations(
            towers, to_neighbor_listings(crowd(spark, 8000, 0, 2))
        ).filter("owner = 'Verizon'")
        assert_rows_equal(
            matches.select("site_no", "structure_order"),
            [(f"T{n:04}", 4 * n) for n in range(2000)],
        )
    assert 2000 <= max(join_row_counts) <= 3000 * len(DEFAULT_RULES.nearby_owners)


def test_dense_cluster_is_matched_shortest_distance_first(spark):
    towers = crowd(spark, 400, 0.002, 1)
    structures = crowd(spark, 500, 0.002, 2).filter("id % 4 > 0")
    pairs = product(records_of(towers), records_of(structures))
    sorted_pairs = sorted(
        (round(miles(tower, structure), 6), str(tower["id"]), structure["id"])
        for tower, structure in pairs
    )
    with rows_made(spark, "Join") as join_row_counts:
        matches = relocation.match_relocations(
            towers.withColumn("site_no", F.expr("string(id)")),
            to_neighbor_listings(structures),
        )
    assert_rows_equal(
        matches.select("site_no", "structure_order"),
        match([pair[1:] for pair in sorted_pairs]),
    )
    assert 400 <= max(join_row_counts) < len(sorted_pairs) / 8


def reference_moves(towers, structures) -> list[tuple]:
    pairs = [
        (miles(a, b), str(a["id"]), b["id"])
        for a, b in product(records_of(towers), records_of(structures))
    ]
    return match(
        [
            pair[1:]
            for pair in sorted(
                (round(distance, 6), *ids)
                for distance, *ids in pairs
                if distance <= 0.5
            )
        ]
    )


def test_matching_adjacent_clusters_avoids_join_explosion(spark):
    def add_remote_cluster(points, seed: int):
        return points.union(
            crowd(spark, 12, 0.02, seed).selectExpr(
                "id + 5000", "latitude + 1", "longitude"
            )
        )

    towers = add_remote_cluster(crowd(spark, 600, 0.0005, 1), 3)
    structures = crowd(spark, 800, 0.0005, 2).withColumn(
        "latitude", F.col("latitude") + 0.004
    )
    structures = add_remote_cluster(structures, 4).filter("id % 4 > 0")
    with rows_made(spark, "Join") as join_row_counts:
        matches = relocation.match_relocations(
            towers.withColumn("site_no", F.expr("string(id)")),
            to_neighbor_listings(structures),
        )
    assert_rows_equal(
        matches.select("site_no", "structure_order"),
        reference_moves(towers, structures),
    )
    assert 600 <= max(join_row_counts) < 30 * 600


def make_equator_points(spark, count: int, longitude_expr: str):
    """Create points on the equator, plus a small remote cluster.

    `longitude_expr` is a SQL expression over `id` that gives the longitude in thousandths of a degree.
    """
    points = spark.range(count).selectExpr(
        "id", "0D AS latitude", f"({longitude_expr}) / 1000D AS longitude"
    )
    return points.union(
        crowd(spark, 12, 0.02, count).selectExpr("id + 5000", "latitude", "longitude")
    )


@pytest.mark.parametrize(
    ("tower_places", "structure_places"),
    [
        ("id % 2 * 2", "id % 2 * 2 + 1"),
        ("if(id = 7, 2, 0)", "if(id = 1, 1, -id / 200D)"),
    ],
    ids=["stacks face stacks", "a stack faces single points"],
)
def test_matching_equidistant_colocated_groups_avoids_join_explosion(
    spark, tower_places, structure_places
):
    towers = make_equator_points(spark, 400, tower_places)
    structures = make_equator_points(spark, 600, structure_places).filter("id % 4 > 0")
    with rows_made(spark, "Join") as join_row_counts:
        matches = relocation.match_relocations(
            towers.withColumn("site_no", F.expr("string(id)")),
            to_neighbor_listings(structures),
        )
    assert_rows_equal(
        matches.select("site_no", "structure_order"),
        reference_moves(towers, structures),
    )
    assert 400 <= max(join_row_counts) < 30 * 400


def test_ties_between_small_colocated_groups_are_broken_by_id(spark):
    towers = make_equator_points(spark, 24, "id % 3 * 2")
    structures = make_equator_points(spark, 36, "id % 3 * 2 + 1").filter("id % 4 > 0")
    matches = relocation.match_relocations(
        towers.withColumn("site_no", F.expr("string(id)")),
        to_neighbor_listings(structures),
    )
    assert_rows_equal(
        matches.select("site_no", "structure_order"),
        reference_moves(towers, structures),
    )


@pytest.mark.parametrize(
    "per_task", [10_000, 280], ids=["in one task", "front by front"]
)
def test_closest_pairs_are_exact_with_colocated_tied_and_out_of_range_points(
    spark, monkeypatch, per_task
):
    monkeypatch.setattr(closest_pairs, "MEMBERS_PER_TASK", per_task)

    def make_cluster(count: int, seed: int, latitude_offset: float):
        snapped = [
            f"if(id % 3 = 0, round({axis}, 3), {axis}) AS {axis}"
            for axis in ("latitude", "longitude")
        ]
        points = crowd(spark, count, 0.003, seed).selectExpr("id", *snapped)
        return points.withColumn("latitude", F.col("latitude") + latitude_offset)

    towers = make_cluster(200, 1, 0)
    structures = make_cluster(180, 2, 0.0065)
    left = towers.selectExpr(
        "1 AS group", "string(id) AS left", "latitude", "longitude"
    )
    right = structures.selectExpr("1 AS group", "id AS right", "latitude", "longitude")
    left_only_group = left.limit(3).withColumn("group", F.lit(2))
    with rows_made(spark, "FlatMapGroupsInArrow") as rows_per_pass:
        result = closest_pairs.match_closest_pairs(
            left.union(left_only_group), right, 0.5, 0.5
        )
    expected = reference_moves(towers, structures)
    assert_rows_equal(result.select("left", "right"), expected)
    assert 60 < len(expected) < 180 and (max(rows_per_pass) < len(expected)) == (
        per_task == 280
    )


def test_matching_long_names_with_common_prefix_and_suffix_avoids_join_explosion(spark):
    name_expr = "if(id % 9 = 0, 'x', '') || repeat('north tower ', 3) || sha(string(id div 2)) || repeat(' on the hill', 3)"
    towers = crowd(spark, 1000, 0, 1).selectExpr(
        "id AS site_no", f"{name_expr} AS site_name", "latitude", "longitude"
    )
    with rows_made(spark, "Join") as join_row_counts:
        pairs = namesakes.find_similar_name_pairs(towers, 0.03).select(
            "site_a", "site_b"
        )
        assert_rows_equal(pairs, [(n, n + 1) for n in range(0, 1000, 2)])
    assert 1000 <= max(join_row_counts) < 1000 * 200


def test_skewed_grid_cell_is_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(grid, "_CELL_SLICE_ROWS", 100)
    pairs = pairs_within(
        crowd(spark, 2000, 0, 1).withColumnRenamed("id", "site_no"),
        crowd(spark, 3, 0, 2),
        0.5,
    )
    partition_sizes = [
        count for _, count in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 3000
