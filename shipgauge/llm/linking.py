"""Shared near-duplicate detection utilities: blockwise comparison and connected components."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipgauge.llm.tasks import ship_package
from shipgauge.operators.components import connected_components
from shipgauge.operators.joins import skew_safe_join
from shipgauge.sources.workspace import materialize


class UnionFind:
    """Vectorized union-find over the row indices of one comparison.

    Reduces any number of edges to fewer than the number of rows while preserving connectivity.
    """

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def union(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def compare_in_blocks(
    df: DataFrame,
    group_cols: Sequence[str],
    compare: Callable[[pa.Table, np.ndarray | None], pa.Table],
    schema: str,
    block_size: int,
) -> DataFrame:
    """Apply ``compare`` so that each pair of rows in a group is covered by exactly one call.

    Rows are identified by the ``node`` column. A group of up to ``block_size`` rows takes a single
    call, ``compare(table, None)``. Larger groups are hash-partitioned into blocks of about that
    size, with one call per block and per pair of blocks, each of which can run in any task. For a
    pair, the second argument is a mask of the first block's rows, which must be compared only
    with the rows of the second block.
    """
    ship_package(df.sparkSession)
    block_counts = df.groupBy(*group_cols).agg(
        F.ceil(F.count("*") / block_size).alias("n_blocks")
    )
    large_groups = materialize(block_counts.where("n_blocks > 1"))
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    replicated = (
        skew_safe_join(df, large_groups, group_cols)
        .withColumn("block", F.pmod(F.xxhash64("node"), n_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
    )
    pair_id = F.least("block", "partner") * n_blocks + F.greatest("block", "partner")
    is_first = F.when(
        F.col("block") != F.col("partner"), F.col("block") < F.col("partner")
    )
    paired = replicated.select(
        *df.columns, pair_id.alias("meeting"), is_first.alias("is_first")
    )

    def compare_group(table: pa.Table) -> pa.Table:
        first_block_mask = table["is_first"]
        return compare(
            table, None if first_block_mask.null_count else first_block_mask.to_numpy()
        )

    return paired.groupBy(*group_cols, "meeting").applyInArrow(compare_group, schema)


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node and id in its connected component.

    These are returned as ``component`` and ``component_id``. ``nodes`` has one row of ``node`` and
    ``least_id`` per node; ``edges`` connects ``node`` to ``other``. Isolated nodes are omitted.
    """
    members = connected_components(edges, "node", "other")
    members = members.union(members.select("component", "component").distinct())
    members = materialize(
        skew_safe_join(members, nodes.select("node", "least_id"), "node", "inner")
    )
    component_ids = members.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    return skew_safe_join(members.drop("least_id"), component_ids, "component", "inner")
