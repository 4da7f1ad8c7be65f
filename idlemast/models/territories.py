"""Cluster towers into compact territories using k-means on the unit sphere.

Spark ML's k-means depends on partitioning and may return fewer clusters than requested, but territories must be
reproducible and match the requested count. Centers are therefore initialized from a one-degree grid of tower counts,
which has a bounded size, and each Lloyd iteration then runs as one aggregation over all towers.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from idlemast.functions.geo import (
    AXES,
    COORDINATE_COLUMNS,
    to_cartesian,
    has_valid_coordinates,
)
from idlemast.workspace import materialize

Points = list[list[float]]

_RESTARTS = 8
_MAX_ITERATIONS = 200
# Clustering has converged when at most this fraction of towers would be reassigned.
_CONVERGENCE_TOLERANCE = 0.002


def cluster_sales_territories(
    towers: DataFrame, num_territories: int = 12, seed: int = 0
) -> DataFrame:
    """Return the towers with valid coordinates, each with a zero-based ``territory`` and that territory's center.

    Produces ``num_territories`` territories unless there are fewer distinct tower locations.
    """
    points = materialize(
        towers.filter(has_valid_coordinates())
        .select("site_no", *COORDINATE_COLUMNS)
        .withColumns(_unit_vector())
    )
    centers, means = _run_lloyd_iterations(
        points,
        _init_centers(points, num_territories, np.random.default_rng(seed)),
        num_territories,
    )
    return (
        points.withColumn("territory", _nearest_center_index(centers))
        .withColumn("mean", F.get(F.lit(means), "territory"))
        .selectExpr(
            "site_no",
            *COORDINATE_COLUMNS,
            "territory",
            "degrees(atan2(mean[2], hypot(mean[0], mean[1]))) AS center_latitude",
            "degrees(atan2(mean[1], mean[0])) AS center_longitude",
        )
    )


def _run_lloyd_iterations(
    points: DataFrame, centers: Points, k: int
) -> tuple[Points, Points]:
    """Run Lloyd's algorithm and return the centers that define the final clusters, and those clusters' means."""
    previous_centers, has_all_centers = centers, False
    for _ in range(_MAX_ITERATIONS):
        clusters = _summarize_clusters(points, centers, previous_centers)
        reassigned = sum(cluster.moved for cluster in clusters)
        total = sum(cluster.towers for cluster in clusters)
        if not clusters or (
            has_all_centers and reassigned <= _CONVERGENCE_TOLERANCE * total
        ):
            return previous_centers, centers
        added_centers = (
            _find_farthest_points(points, centers)[: k - len(clusters)]
            if len(clusters) < k
            else []
        )
        previous_centers = [centers[cluster.center] for cluster in clusters]
        has_all_centers = not added_centers
        centers = [cluster.mean for cluster in clusters] + added_centers
    raise RuntimeError(
        f"The territories did not settle in {_MAX_ITERATIONS} iterations."
    )


def _unit_vector() -> dict[str, Column]:
    """Return unit vector components, rounded so equivalent points (e.g. longitudes 180 and -180) compare equal."""
    return {
        axis: F.rint(value * 1e14) / 1e14
        for axis, value in to_cartesian(radius=1.0).items()
    }


def _init_centers(points: DataFrame, k: int, rng: np.random.Generator) -> Points:
    """Return the best centers from several k-means++ runs on the tower count grid (at most 181 by 361 cells)."""
    cells = points.groupBy(*map(F.floor, COORDINATE_COLUMNS)).agg(
        F.count("*"), *[F.round(F.avg(axis), 9) for axis in AXES]
    )
    summary = np.array(sorted(cells.collect()), dtype=float)
    if not len(summary):
        return [[0.0, 0.0, 1.0]]
    runs = [
        _weighted_k_means(summary[:, 3:], summary[:, 2], k, rng)
        for _ in range(_RESTARTS)
    ]
    return min(runs)[1]


def _weighted_k_means(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, Points]:
    centers = []
    min_sq_distances = np.full(len(cells), 4.0)
    while len(centers) < k and min_sq_distances.any():
        centers.append(
            rng.choice(
                cells, p=weights * min_sq_distances / (weights @ min_sq_distances)
            )
        )
        min_sq_distances = np.minimum(
            min_sq_distances, ((cells - centers[-1]) ** 2).sum(axis=1)
        )
    cost = np.inf
    while True:
        sq_distances = ((cells[:, None] - np.array(centers)) ** 2).sum(axis=2)
        nearest, new_cost = sq_distances.argmin(axis=1), weights @ sq_distances.min(
            axis=1
        )
        if new_cost >= cost * (1 - 1e-4):
            return new_cost, np.array(centers).tolist()
        cluster_masks = [nearest == center for center in np.unique(nearest)]
        cost = new_cost
        centers = [
            np.average(cells[mask], axis=0, weights=weights[mask])
            for mask in cluster_masks
        ]


def _squared_distances_sql(centers: Points) -> str:
    sq_distances = [
        " + ".join(
            f"pow({axis} - ({value!r}D), 2)" for axis, value in zip(AXES, center)
        )
        for center in centers
    ]
    return f"array({', '.join(sq_distances)})"


def _nearest_center_index(centers: Points) -> Column:
    sq_distances = _squared_distances_sql(centers)
    return F.expr(f"int(array_position({sq_distances}, array_min({sq_distances}))) - 1")


def _summarize_clusters(
    points: DataFrame, centers: Points, previous_centers: Points
) -> list[Row]:
    """Return the size, reassignment count and mean of each non-empty cluster."""
    clusters = points.groupBy(_nearest_center_index(centers).alias("center")).agg(
        F.count("*").alias("towers"),
        F.count_if(
            _nearest_center_index(centers) != _nearest_center_index(previous_centers)
        ).alias("moved"),
        F.array(*map(F.avg, AXES)).alias("mean"),
    )
    return sorted(clusters.collect())


def _find_farthest_points(points: DataFrame, centers: Points) -> Points:
    """Return candidate centers: the farthest point of each cluster with several distinct points, farthest first."""
    clusters = points.withColumn("point", F.array(*AXES)).groupBy(
        _nearest_center_index(centers)
    )
    farthest = F.expr(
        f"max(struct(array_min({_squared_distances_sql(centers)}) AS gap, point)) AS farthest"
    )
    splittable = clusters.agg(
        farthest, F.expr("min(point) <> max(point) AS divisible")
    ).filter("divisible")
    return [
        row.point
        for row in sorted(splittable.select("farthest.*").collect(), reverse=True)
    ]
