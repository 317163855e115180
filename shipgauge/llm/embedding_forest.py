"""Near-duplicate embedding detection using a forest of random-projection spill trees.

Each tree node splits its vectors by a random hyperplane through the origin, routing those near
the plane to both children. The planes are derived from a seed, so every task can traverse the
whole forest independently, with nothing to fit or broadcast.

Because a vector is replicated to many leaves, the first pass compares only 32-byte sketches.
Vectors with a nearby sketch become candidates. Only the candidates are routed with their full
embeddings, and pairs that pass the exact cosine check are merged into connected components.

The full edge list is never materialized. Each link is counted in the first leaf its two vectors
share, and each leaf emits only enough links to preserve connectivity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipgauge.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    build_list_array,
    flatten_list_array,
    lengths_to_offsets,
)
from shipgauge.llm.columns import hash_128
from shipgauge.llm.linking import UnionFind, compare_in_blocks, assign_component_ids
from shipgauge.llm.tasks import map_column
from shipgauge.operators.joins import skew_safe_join
from shipgauge.sources.workspace import materialize

MIN_TREES = 8
SKETCH_BITS = 256

_PLANES_PER_LEVEL = 4
_ROWS_PER_CHUNK = 512
# Margin for the float32 prefilter, so that rounding error cannot reject a true match.
_SCREENING_TOLERANCE = 1e-3
# Fraction of the false-negative budget (1 - recall) given to sketches; the trees get the rest.
_SKETCH_SHARE = 0.01


@dataclass(frozen=True)
class ForestConfig:
    """Forest parameters. ``spill`` is the split overlap, in standard deviations of a projection."""

    trees: int
    depth: int
    spill: float = 0.1
    seed: int = 0

    @classmethod
    def sized_for(
        cls,
        n_vectors: int,
        threshold: float,
        recall: float,
        leaf_size: int,
        spill: float = 0.1,
    ) -> ForestConfig:
        """Choose the depth for ``leaf_size`` and the tree count for ``recall`` at the threshold.

        The probability that a plane separates two vectors depends only on their angle, so the
        ``recall`` holds for any data distribution and is higher for more similar pairs.
        """
        depth = _compute_tree_depth(n_vectors, leaf_size, spill)
        miss_rate = 1 - (1 - _compute_split_probability(threshold, spill)) ** depth
        n_trees = math.ceil(math.log(1 - recall, miss_rate)) if miss_rate else 1
        return cls(max(n_trees, MIN_TREES), depth, spill)

    def pruned_for(self, n_vectors: int, leaf_size: int) -> ForestConfig:
        """Reduce the tree depth for fewer vectors. Vectors that shared a leaf still do."""
        return replace(
            self,
            depth=min(
                self.depth, _compute_tree_depth(n_vectors, leaf_size, self.spill)
            ),
        )

    def leaves(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all leaf assignments as parallel arrays of row indices and leaf IDs."""
        all_rows, all_leaves = [], []
        for tree in range(self.trees):
            projections = _project(
                unit_vectors, self.depth * _PLANES_PER_LEVEL, (self.seed, 1, tree)
            )
            rows = np.arange(len(unit_vectors))
            nodes = np.full(len(unit_vectors), tree)
            for level in range(self.depth):
                # Nodes at the same level share a few planes, assigned round-robin.
                projection = projections[
                    rows, level * _PLANES_PER_LEVEL + nodes % _PLANES_PER_LEVEL
                ]
                left = projection < self.spill
                right = projection >= -self.spill
                rows = np.concatenate([rows[left], rows[right]])
                nodes = np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])
            all_rows.append(rows)
            all_leaves.append(nodes)
        return np.concatenate(all_rows), np.concatenate(all_leaves)

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bit-packed SimHash sketch, using planes independent of the trees."""
        return np.packbits(
            _project(unit_vectors, SKETCH_BITS, (self.seed, 2)) > 0, axis=1
        )


def compute_sketch_radius(cosine: float, miss_rate: float) -> int:
    """Return the Hamming radius exceeded at this cosine with probability at most ``miss_rate``."""
    p_flip, p_tail = math.acos(cosine) / math.pi, 0.0
    for n in range(SKETCH_BITS, 1, -1):
        p_tail += (
            math.comb(SKETCH_BITS, n) * p_flip**n * (1 - p_flip) ** (SKETCH_BITS - n)
        )
        if p_tail > miss_rate:
            return n
    return 1


def _compute_tree_depth(n_vectors: int, leaf_size: int, spill: float) -> int:
    reduction_factor = 2 / (1 + math.erf(spill / math.sqrt(2)))
    return max(math.ceil(math.log(max(n_vectors, 1) / leaf_size, reduction_factor)), 1)


def _compute_split_probability(cosine: float, spill: float) -> float:
    """Return the probability that two unit vectors project to opposite sides of the spill band."""
    sine = math.sqrt(max(1 - cosine * cosine, 1e-12))
    grid = np.linspace(spill, spill + 6, 2000)
    density = np.exp(-grid * grid / 2) / math.sqrt(2 * math.pi)
    p_other_below = [
        math.erfc((spill + cosine * x) / sine / math.sqrt(2)) / 2 for x in grid
    ]
    return 2 * float(np.trapezoid(density * p_other_below, grid))


@lru_cache(64)
def _generate_normals(
    n_planes: int, dimension: int, seed: tuple[int, ...]
) -> np.ndarray:
    return np.random.default_rng([dimension, *seed]).standard_normal(
        (n_planes, dimension)
    )


def _project(
    unit_vectors: np.ndarray, n_planes: int, seed: tuple[int, ...]
) -> np.ndarray:
    """Project each vector onto the first ``n_planes`` normals generated from ``seed``."""
    return unit_vectors @ _generate_normals(n_planes, unit_vectors.shape[1], seed).T


def _to_scaled_matrix(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors and their norms, scaled by powers of two to avoid overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _route_to_leaves(vectors: pa.Array, forest: ForestConfig) -> list[pa.Array]:
    """Return the leaf IDs and sketch of each vector."""
    dimensions = vectors.value_lengths().to_numpy()
    row_ids = []
    leaves = []
    sketches = np.empty((len(vectors), SKETCH_BITS // 8), np.uint8)
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        matrix, norms = _to_scaled_matrix(vectors.take(indices))
        unit_vectors = matrix / norms[:, None]
        rows, leaf_ids = forest.leaves(unit_vectors)
        row_ids.append(indices[rows])
        leaves.append(leaf_ids)
        sketches[indices] = forest.sketches(unit_vectors)
    row_ids = np.concatenate(row_ids)
    leaves = np.concatenate(leaves)
    return [
        build_list_array(
            leaves[row_ids.argsort(kind="stable")],
            lengths_to_offsets(np.bincount(row_ids)),
        ),
        build_binary_array(
            sketches.ravel(), np.arange(len(vectors) + 1) * sketches.shape[1]
        ),
    ]


def _explode_leaf_members(
    nodes: DataFrame, forest: ForestConfig, extra_cols: list[str]
) -> DataFrame:
    """Return one row per node and ``leaf``, with the node's ``size``, ``leaves`` and ``sketch``."""
    with_size = nodes.withColumn("size", F.size("embedding"))
    route = partial(_route_to_leaves, forest=forest)
    schema = "leaves array<bigint>, sketch binary"
    routed = map_column(
        with_size, F.col("embedding"), route, schema, ["node", "size", *extra_cols]
    )
    return routed.withColumn("leaf", F.explode("leaves"))


def _iter_comparison_chunks(
    n_rows: int, is_first: np.ndarray | None
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each chunk of row indices, the rows to compare it with, and a mask of valid pairs."""
    rows = np.arange(n_rows)
    left = rows if is_first is None else rows[is_first]
    for start in range(0, len(left), _ROWS_PER_CHUNK):
        chunk = left[start : start + _ROWS_PER_CHUNK]
        if is_first is None:
            yield chunk, rows[start:], chunk[:, None] < rows[start:]
        else:
            yield chunk, rows[~is_first], np.True_


def _filter_by_sketch_distance(
    members: pa.Table, is_first: np.ndarray | None, radius: int
) -> pa.Table:
    """Return nodes whose sketch is within Hamming distance ``radius`` of another in this leaf."""
    packed, _ = flatten_binary_array(members["sketch"].combine_chunks())
    signs = np.unpackbits(packed).reshape(-1, SKETCH_BITS).astype(np.float32) * 2 - 1
    has_neighbor = np.zeros(len(signs), bool)
    for chunk, right, pair_mask in _iter_comparison_chunks(len(signs), is_first):
        is_close = pair_mask & (
            signs[chunk] @ signs[right].T >= SKETCH_BITS - 2 * radius
        )
        has_neighbor[chunk] |= is_close.any(axis=1)
        has_neighbor[right] |= is_close.any(axis=0)
    return members.select(["node"]).filter(has_neighbor)


def select_candidates(
    nodes: DataFrame, forest: ForestConfig, radius: int, block_size: int
) -> DataFrame:
    """Return the (``node``, ``embedding``) rows that share a leaf with a nearby sketch."""
    # A 64-bit key is sufficient: a collision only adds a false-positive candidate.
    short_key = F.xxhash64("node")
    members = _explode_leaf_members(
        nodes.withColumn("node", short_key), forest, []
    ).drop("leaves")
    prefilter = partial(_filter_by_sketch_distance, radius=radius)
    matched = compare_in_blocks(
        members, ["size", "leaf"], prefilter, "node bigint", block_size
    )
    candidate_keys = matched.select(F.col("node").alias("short_name")).distinct()
    return nodes.join(
        materialize(candidate_keys), short_key == F.col("short_name"), "left_semi"
    )


def _shares_earlier_leaf(
    leaves: pa.Array, left_rows: np.ndarray, right_rows: np.ndarray, leaf: int
) -> np.ndarray:
    """Return a mask of the (left, right) row pairs that share a leaf with an ID below ``leaf``."""
    sides = [flatten_list_array(leaves.take(rows)) for rows in (left_rows, right_rows)]
    shared_leaves = np.intersect1d(*(leaf_ids for leaf_ids, _ in sides))
    shared_leaves = shared_leaves[shared_leaves < leaf]
    memberships = []
    for leaf_ids, offsets in sides:
        leaf_ids, row_ids = leaf_ids.to_numpy(), np.arange(len(offsets) - 1).repeat(
            np.diff(offsets)
        )
        is_shared = np.isin(leaf_ids, shared_leaves)
        membership = np.zeros((len(offsets) - 1, len(shared_leaves)), np.float32)
        membership[
            row_ids[is_shared], np.searchsorted(shared_leaves, leaf_ids[is_shared])
        ] = 1
        memberships.append(membership)
    return memberships[0] @ memberships[1].T > 0


def _link_similar_vectors(
    members: pa.Table, is_first: np.ndarray | None, threshold: float
) -> pa.Table:
    """Return the link count and local component root of each vector with new links in this leaf."""
    matrix, norms = _to_scaled_matrix(members["embedding"].combine_chunks())
    unit_vectors = (matrix / norms[:, None]).astype(np.float32)
    leaves = members["leaves"].combine_chunks()
    leaf = members["leaf"][0].as_py()
    copies = members["copies"].to_numpy()

    n_links = np.zeros(len(matrix), np.int64)
    components = UnionFind(len(matrix))
    for chunk, right, pair_mask in _iter_comparison_chunks(len(matrix), is_first):
        is_close = pair_mask & (
            unit_vectors[chunk] @ unit_vectors[right].T
            >= threshold - _SCREENING_TOLERANCE
        )
        left_mask = is_close.any(axis=1)
        right_mask = is_close.any(axis=0)
        if not left_mask.any():
            continue
        left_rows = chunk[left_mask]
        right_rows = right[right_mask]
        cosines = (
            matrix[left_rows]
            @ matrix[right_rows].T
            / np.outer(norms[left_rows], norms[right_rows])
        )
        is_link = is_close[left_mask][:, right_mask] & (cosines >= threshold)
        is_link &= ~_shares_earlier_leaf(leaves, left_rows, right_rows, leaf)
        n_links[left_rows] += is_link @ copies[right_rows]
        n_links[right_rows] += copies[left_rows] @ is_link
        left_idx, right_idx = np.nonzero(is_link)
        components.union(left_rows[left_idx], right_rows[right_idx])

    linked = np.flatnonzero(n_links)
    nodes = members["node"]
    roots = nodes.take(components.roots[linked])
    return pa.table(
        {"node": nodes.take(linked), "other": roots, "n_links": n_links[linked]}
    )


def _hash_vector(vector: Column) -> Column:
    """Return a vector's 128-bit hash, or null unless the vector is finite and nonzero."""
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    halves = (F.lpad(F.hex(half), 16, "0") for half in hash_128(vector))
    return F.when(
        is_finite & F.exists(vector, lambda x: x != 0), F.unhex(F.concat(*halves))
    )


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    leaf_size: int = 512,
    block_size: int = 2048,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    Two rows are linked only if their double-precision cosine similarity is at least ``threshold``;
    a pair exactly at the threshold is found with probability ``recall``. ``component_id`` is the
    minimum ID in the connected component, and rows with that ID are ``kept``. Leaves with more
    than ``block_size`` vectors are split into blocks and compared exhaustively.

    Identical vectors, including duplicate rows, are compared once but linked and counted as usual.
    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked,
    nor are vectors of different dimensions. A row with a null ID can be linked but is never kept.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must be in (0, 1], and the recall in (0, 1)")
    hashed = vectors.select(
        "vec_id", "embedding", _hash_vector(F.col("embedding")).alias("node")
    )
    nodes = materialize(
        hashed.where("node IS NOT NULL")
        .groupBy("node")
        .agg(
            F.min("vec_id").alias("least_id"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
    )
    sketch_miss_rate = _SKETCH_SHARE * (1 - recall)
    forest = ForestConfig.sized_for(
        nodes.count(), threshold, recall + sketch_miss_rate, leaf_size
    )
    radius = compute_sketch_radius(threshold, sketch_miss_rate)
    candidates = materialize(select_candidates(nodes, forest, radius, block_size))
    pruned_forest = forest.pruned_for(candidates.count(), leaf_size)
    members = _explode_leaf_members(
        candidates, pruned_forest, ["copies", "embedding"]
    ).drop("sketch")
    link_fn = partial(_link_similar_vectors, threshold=threshold)
    schema = "node binary, other binary, n_links bigint"
    links = materialize(
        compare_in_blocks(members, ["size", "leaf"], link_fn, schema, block_size)
    )

    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("partners"))
    linked_nodes = assign_component_ids(nodes, links).join(link_counts, "node")
    components = nodes.drop("embedding").join(linked_nodes, "node", "left")
    component_id = F.coalesce("component_id", "least_id", "vec_id")
    return skew_safe_join(hashed.drop("embedding"), components, "node").select(
        "vec_id",
        (F.zeroifnull("partners") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.cast("long").alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )
