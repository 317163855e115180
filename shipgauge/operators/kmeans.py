"""Deterministic k-means implemented with DataFrame aggregations.

Initial centroids are sampled using a hash of each row's key, and sums use fixed-point arithmetic,
so the result is independent of partitioning and row order. Multiple runs share each pass over the
points, and only per-centroid results are collected to the driver.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Centroids = list[list[float]]

_FIXED_POINT_TYPE = "decimal(28,9)"


def _assign_nearest_centroid(points: DataFrame, runs: list[Centroids]) -> DataFrame:
    """Return each point once per ``run``, with its nearest ``cluster`` and ``squared`` distance."""
    all_centroids = F.from_json(F.lit(json.dumps(runs)), "array<array<array<double>>>")
    squared_distances = """transform(centres, centre -> aggregate(
        zip_with(point, centre, (a, b) -> (a - b) * (a - b)), 0D, (total, term) -> total + term))"""
    return (
        points.select("*", F.posexplode(all_centroids).alias("run", "centres"))
        .withColumn("squares", F.expr(squared_distances))
        .selectExpr(
            *points.columns,
            "run",
            "int(array_position(squares, array_min(squares)) - 1) AS cluster",
            "array_min(squares) AS squared",
        )
    )


def _starts(
    points: DataFrame, key: str, n_clusters: int, n_runs: int
) -> list[Centroids]:
    """Initialize each run's centroids with k-means++.

    Points are sampled in proportion to their squared distance from the nearest existing centroid.
    """
    runs: list[Centroids] = [[] for _ in range(n_runs)]
    for draw in range(n_clusters):
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key, "run", F.lit(str(draw))), 11) + 1
        ) / 2**53
        sample_key = -F.log(uniform) / F.coalesce("squared", F.lit(1.0))
        candidates = _assign_nearest_centroid(points, runs).where(
            "squared IS DISTINCT FROM 0"
        )
        for run, point in (
            candidates.groupBy("run").agg(F.min_by("point", sample_key)).collect()
        ):
            runs[run].append(point)
    return runs


def _lloyd_step(
    points: DataFrame, runs: list[Centroids]
) -> tuple[list[Centroids], list[float]]:
    """Return each run's updated centroids (the cluster means) and its cost before the update."""
    terms = [
        F.col("squared"),
        *(F.col("point")[axis] for axis in range(len(runs[0][0]))),
    ]
    sums = [F.sum(term.cast(_FIXED_POINT_TYPE)).cast("double") for term in terms]
    totals = (
        _assign_nearest_centroid(points, runs)
        .groupBy("run", "cluster")
        .agg(F.count("*"), *sums)
    )
    updated_centroids = [list(centroids) for centroids in runs]
    costs = [0.0] * len(runs)
    for run, cluster, count, cost, *coordinate_sums in sorted(totals.collect()):
        updated_centroids[run][cluster] = [total / count for total in coordinate_sums]
        costs[run] += cost
    return updated_centroids, costs


def with_clusters(
    points: DataFrame,
    key: str,
    n_clusters: int,
    n_runs: int = 5,
    max_iterations: int = 20,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Assign each ``point`` (a numeric array) its ``cluster`` from the lowest-cost k-means run.

    Identical points share a cluster, so there are never more clusters than distinct points.
    Iteration stops early when no run's relative cost improvement exceeds ``tolerance``. ``points``
    is read in every iteration, so it should be materialized.
    """
    runs = _starts(points, key, n_clusters, n_runs)
    costs = [float("inf")] * n_runs
    for _ in range(max_iterations if runs[0] else 0):
        prev_costs = costs
        runs, costs = _lloyd_step(points, runs)
        if all(
            cost >= prev_cost * (1 - tolerance)
            for cost, prev_cost in zip(costs, prev_costs)
        ):
            break
    return _assign_nearest_centroid(points, [runs[costs.index(min(costs))]]).drop(
        "run", "squared"
    )
