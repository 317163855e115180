"""Test SimHash clustering against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from shipgauge.llm import simhash
from shipgauge.llm.queries import simhash_components
from shipgauge.operators.frames import create_literal_df
from tests.compare import assert_rows_equal
from tests.llm import by_definition
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    CLASHING_NAMES,
    make_df,
    random_text,
    read_sample_rows,
)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def test_fingerprints_match_reference():
    long_text = random_text(random.Random(1), 300) + " same" * 70_000
    for text in [*EDGE_CASE_TEXTS, "A b C", "a tie of two", long_text]:
        assert simhash.fingerprint(
            (text or "").encode(), 3
        ) == by_definition.fingerprint(text)


def test_tile_pairs_are_skipped_only_when_popcount_gap_exceeds_radius():
    fingerprints = np.random.default_rng(1).integers(0, 1 << 64, 10_000, np.uint64)
    tiles = simhash.split_into_tiles(fingerprints, np.arange(len(fingerprints)))
    compared = np.zeros((len(fingerprints), len(fingerprints)), bool)
    for left, right in simhash.iter_candidate_tile_pairs(tiles, tiles, 3):
        compared[np.ix_(left.rows, right.rows)] = compared[
            np.ix_(right.rows, left.rows)
        ] = True
    popcounts = np.bitwise_count(fingerprints).astype(np.int8)
    assert (
        compared[np.abs(popcounts[:, None] - popcounts) <= 3].all()
        and compared.mean() < 0.6
    )


@pytest.mark.parametrize(
    ("radius", "shelf_size"), [(3, 8192), (3, 16), (6, 64), (0, 64)]
)
def test_clusters_match_all_pairs_regardless_of_bucketing(spark, radius, shelf_size):
    rng = random.Random(2)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    fingerprints = [rng.getrandbits(64) for _ in range(400)] + [
        0,
        0,
        7,
        15,
        (1 << 64) - 1,
    ]
    fingerprints += [
        flip_bits(value, rng.choice([radius, radius + 1])) for value in fingerprints
    ]
    fingerprints += [flip_bits(fingerprints[0], 3) for _ in range(400)] + [
        fingerprints[1]
    ] * 100
    for _ in range(30):
        fingerprints.append(flip_bits(fingerprints[-1], radius))
    rows = list(zip(rng.sample(range(10**6), len(fingerprints)), fingerprints))
    signed_rows = [(doc_id, to_signed_int64(value)) for doc_id, value in rows]
    fingerprints_df = create_literal_df(
        spark, signed_rows, "doc_id bigint, fingerprint bigint"
    )
    assert_rows_equal(
        simhash.cluster_fingerprints(fingerprints_df, radius, shelf_size).select(
            "doc_id", "component_id"
        ),
        zip(dict(rows), by_definition.fingerprint_components(rows, radius)),
    )


@pytest.fixture
def odd_documents(spark):
    rng = random.Random(3)
    long_text = random_text(rng, 5000)
    second_text = random_text(rng, 50)
    third_text = random_text(rng, 50)
    rows = [
        (5, long_text),
        (4, long_text.upper() + " more", "b"),
        (4, long_text.upper() + " more", "a"),
    ]
    rows += [
        (None, long_text),
        (4, second_text),
        (None, third_text),
        (None, third_text),
        (9, None),
        (8, " "),
        (10, ""),
    ]
    return rows, make_df(spark, rows)


def test_assigns_edge_case_rows_to_clusters(odd_documents):
    rows, docs_df = odd_documents
    components = [4, 4, 4, 4, 4, None, None, 8, 8, 8]
    assert_rows_equal(
        simhash.cluster_by_simhash(docs_df).select("doc_id", "component_id"),
        zip((row[0] for row in rows), components),
    )


def test_keeps_exactly_one_row_per_cluster(odd_documents):
    rows, docs_df = odd_documents
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [
        (*rows[n], None, None, None)[:5] + tuple(CLASHING_NAMES) for n in (2, 4, 5, 8)
    ]
    assert_rows_equal(deduped_df, expected)


def test_empty_table(spark):
    assert simhash.drop_near_duplicates(make_df(spark, [])).isEmpty()


def test_sample_components_match_all_pairs(spark, sample_dir):
    documents = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    rows = [(doc_id, by_definition.fingerprint(text)) for doc_id, text in documents]
    components = by_definition.fingerprint_components(rows)
    assert len(set(components)) < len(rows)
    assert_rows_equal(
        simhash_components(spark, sample_dir),
        [
            (doc_id, f"{value:016x}", component_id)
            for (doc_id, value), component_id in zip(rows, components)
        ],
    )
