"""Test embedding neighbour counts and clusters against the full cosine similarity matrix."""

import math

import numpy as np
import pyarrow as pa
import pytest

from shipgauge.llm.embedding_forest import (
    ForestConfig,
    cluster_embeddings,
    select_candidates,
    compute_sketch_radius,
)
from shipgauge.llm.queries import embedding_components
from tests.compare import assert_rows_equal
from tests.llm.by_definition import min_component_ids
from tests.llm.corpora import make_df, read_sample_rows

VECTORS_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def vectors_at_cosine(rng, unit_vectors, cosine):
    """Return a random unit vector with the given cosine similarity to each input vector."""
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = unit(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def all_pairs_result(ids, vectors):
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.95) & ~np.eye(
        len(ids), dtype=bool
    )
    components = min_component_ids(ids, np.argwhere(np.triu(adjacency)).tolist())
    rows = zip(ids, adjacency.sum(axis=1).tolist(), components)
    return [(*row, row[0] == row[2]) for row in rows]


@pytest.mark.parametrize("n_vectors", [10**4, 10**7, 10**10])
def test_forest_of_any_size_meets_target_recall_at_threshold(n_vectors):
    rng = np.random.default_rng(1)
    forest = ForestConfig.sized_for(
        n_vectors, threshold=0.95, recall=0.999, leaf_size=512
    )
    vectors = unit(rng.standard_normal((2000, 64)))
    assignments = [
        set(zip(*forest.leaves(side)))
        for side in (vectors, vectors_at_cosine(rng, vectors, 0.95))
    ]
    assert len({row for row, _ in assignments[0] & assignments[1]}) >= 0.995 * len(
        vectors
    )


def test_pruned_trees_assign_vectors_to_ancestors_of_original_leaves():
    vectors = unit(np.random.default_rng(3).standard_normal((300, 16)))
    forest = ForestConfig(trees=5, depth=9)
    pruned = forest.pruned_for(n_vectors=2000, leaf_size=512)
    rows, leaves = forest.leaves(vectors)
    assert pruned.depth == 3
    assert set(zip(rows, leaves >> 6)) == set(zip(*pruned.leaves(vectors)))


@pytest.mark.parametrize("cosine", [0.8, 0.95, 0.999])
def test_sketch_false_negative_rate_is_bounded(cosine):
    rng = np.random.default_rng(4)
    forest = ForestConfig(trees=1, depth=1)
    vectors = unit(rng.standard_normal((20_000, 64)))
    differing_bits = forest.sketches(vectors) ^ forest.sketches(
        vectors_at_cosine(rng, vectors, cosine)
    )
    distances = np.bitwise_count(differing_bits).sum(axis=1)
    radius = compute_sketch_radius(cosine, 0.01)
    assert np.mean(distances > radius) < 0.012 < np.mean(distances > radius - 2)


@pytest.mark.parametrize("block_size", [2048, 200])
def test_only_vectors_with_a_near_neighbour_are_candidates(spark, block_size):
    rng = np.random.default_rng(5)
    base = unit(rng.standard_normal((1000, 64)))
    vectors = np.vstack([vectors_at_cosine(rng, base[:20], 0.95), base])
    vectors_df = make_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    nodes_df = vectors_df.selectExpr("vec_id AS node", "embedding")
    candidates_df = select_candidates(
        nodes_df,
        ForestConfig(trees=8, depth=2),
        compute_sketch_radius(0.95, 1e-5),
        block_size,
    )
    assert_rows_equal(candidates_df.select("node"), [(n,) for n in range(40)])


@pytest.mark.parametrize(("leaf_size", "block_size"), [(512, 2048), (128, 100)])
def test_edges_are_counted_once_across_trees_and_blocks(spark, leaf_size, block_size):
    rng = np.random.default_rng(2)
    base = unit(rng.standard_normal((500, 32)))
    chain = [base[1:2]]
    for _ in range(20):
        chain.append(vectors_at_cosine(rng, chain[-1], 0.96))
    dense_cluster = vectors_at_cosine(rng, base[[0] * 600], 0.975)
    near = vectors_at_cosine(rng, base[:150], 0.9501)
    far = vectors_at_cosine(rng, base[150:300], 0.9499)
    vectors = np.vstack(
        [base, 3 * near, far, dense_cluster, dense_cluster[[0] * 40], *chain]
    )
    ids = rng.permutation(len(vectors)).tolist()
    vectors_df = make_df(spark, list(zip(ids, vectors.tolist())), VECTORS_SCHEMA)
    clusters_df = cluster_embeddings(
        vectors_df, recall=0.99999, leaf_size=leaf_size, block_size=block_size
    )
    assert_rows_equal(clusters_df, all_pairs_result(ids, vectors))


def test_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = list(enumerate(invalid_vectors, 100))
    rows += [
        (1, [1e300, 1e300]),
        (2, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
        (3, [1.0, 1.0, 0.0]),
    ]
    rows += [(4, [-1.0, -1.0])] * 2 + [(None, None)]
    rows += [
        (5, [1.0, 0.0, 0.0, 0.0, 0.0]),
        (6, [19.0, 6.0, 1.0, 1.0, 1.0]),
    ]  # Cosine is exactly 0.95
    expected = [(n, 0, n, True) for n in range(100, 100 + len(invalid_vectors))]
    expected += [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (None, 2, 1, False),
        (3, 0, 3, True),
    ]
    expected += [(4, 1, 4, True)] * 2 + [
        (None, 0, None, False),
        (5, 1, 5, True),
        (6, 1, 5, False),
    ]
    assert_rows_equal(
        cluster_embeddings(make_df(spark, rows, VECTORS_SCHEMA)), expected
    )


def test_empty_table(spark):
    assert cluster_embeddings(make_df(spark, [], VECTORS_SCHEMA)).isEmpty()


def test_sample_matches_all_pairs(spark, sample_dir):
    ids, vectors = zip(
        *read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    )
    assert_rows_equal(
        embedding_components(spark, sample_dir),
        all_pairs_result(ids, np.array(vectors)),
    )
