"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in the length of the longest chain, and the edge count never grows. Neighbours are
only aggregated or joined, never collected, so high-degree nodes are not a bottleneck.
"""

from __future__ import annotations

from itertools import chain, repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipgauge.operators.joins import skew_safe_join
from shipgauge.sources.workspace import iterate


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add the endpoint's minimum neighbour as ``least``, or null if it has no smaller neighbour."""
    minimums = edges.groupBy(F.col("high").alias(endpoint_col)).agg(
        F.min("low").alias("least")
    )
    return skew_safe_join(edges, minimums, endpoint_col)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "low").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = _with_min_neighbour(edges, "high")
    return edges_with_min.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    )


def _run_star_contraction(edges: DataFrame) -> DataFrame:
    return _small_star(_large_star(edges)).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees.where("is_high = 1 AND edges > 1").isEmpty()


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` in an edge list to its ``component``, identified by its minimum node.

    Isolated nodes and the minimum node of each component are omitted.
    """
    edges = df.where(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    steps = chain(
        [lambda initial_edges: initial_edges.distinct()], repeat(_run_star_contraction)
    )
    return iterate(edges, steps, until=_is_star_forest).selectExpr(
        "high AS node", "low AS component"
    )
