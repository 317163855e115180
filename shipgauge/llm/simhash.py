"""SimHash near-duplicate detection using exact, tiled Hamming distance comparisons.

Fingerprints are sorted by population count and split into tiles. Each pair of tiles is compared
with one XOR and one bit count. Tiles whose population counts differ by more than the radius are
skipped, since they cannot contain a match.

To distribute the work without comparing all tiles in the corpus, fingerprints are bucketed first.
Two that differ in at most r bits must agree on one of r + 1 disjoint bands of bits, so each is
assigned to one bucket per band, and tiles are built per bucket. Bucketing misses no matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from shipgauge.llm.columns import ROW_KEY, text_key, sanitize_text
from shipgauge.llm.linking import UnionFind, compare_in_blocks, assign_component_ids
from shipgauge.llm.tasks import map_column
from shipgauge.operators.frames import column_named
from shipgauge.operators.joins import skew_safe_join
from shipgauge.sources.workspace import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
TILE_SIZE = 256
_SHINGLES_PER_BATCH = 50_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingle hashes."""
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while hashes := [
        xxh64_digest(shingle, HASH_SEED)
        for shingle in islice(shingles, _SHINGLES_PER_BATCH)
    ]:
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(hashes)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes(), "big")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    fingerprints = [
        fingerprint(text, shingle_words) for text in texts.cast(pa.binary()).to_pylist()
    ]
    return [np.array(fingerprints, np.uint64).view(np.int64)]


class Tile(NamedTuple):
    """A batch of row indices and fingerprints, with their minimum and maximum population counts."""

    rows: np.ndarray
    prints: np.ndarray
    fewest: int
    most: int


def split_into_tiles(fingerprints: np.ndarray, rows: np.ndarray) -> list[Tile]:
    """Split the given rows into tiles in ascending order of population count."""
    counts = np.bitwise_count(fingerprints)
    sorted_rows = rows[np.argsort(counts[rows], kind="stable")]
    chunks = (
        sorted_rows[start : start + TILE_SIZE]
        for start in range(0, len(rows), TILE_SIZE)
    )
    return [
        Tile(idx, fingerprints[idx], int(counts[idx[0]]), int(counts[idx[-1]]))
        for idx in chunks
    ]


def iter_candidate_tile_pairs(
    left: list[Tile], right: list[Tile], radius: int
) -> Iterator[tuple[Tile, Tile]]:
    """Yield each distinct pair of tiles whose population count ranges are within ``radius``."""
    for index, tile_a in enumerate(left):
        for tile_b in right[index:] if right is left else right:
            if (
                tile_b.fewest - tile_a.most <= radius
                and tile_a.fewest - tile_b.most <= radius
            ):
                yield tile_a, tile_b


def _link_within_bucket(
    shelf: pa.Table, is_first: np.ndarray | None, radius: int
) -> pa.Table:
    """Return a reduced edge list with the same connectivity as all matching pairs in a bucket."""
    nodes = shelf["node"].to_numpy()
    fingerprints = nodes.view(np.uint64)
    rows = np.arange(len(nodes))
    if is_first is None:
        left = right = split_into_tiles(fingerprints, rows)
    else:
        left = split_into_tiles(fingerprints, rows[is_first])
        right = split_into_tiles(fingerprints, rows[~is_first])
    components = UnionFind(len(nodes))
    for tile_a, tile_b in iter_candidate_tile_pairs(left, right, radius):
        matches = np.flatnonzero(
            np.bitwise_count(tile_a.prints[:, None] ^ tile_b.prints) <= radius
        )
        if matches.size:
            indices_a, indices_b = np.divmod(matches, len(tile_b.rows))
            components.union(tile_a.rows[indices_a], tile_b.rows[indices_b])
    has_parent = components.roots != rows
    return pa.table(
        {"node": nodes[has_parent], "other": nodes[components.roots[has_parent]]}
    )


def _build_fingerprint_links(
    nodes: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Build edges between distinct fingerprints.

    The number of buckets grows with the input, without missing any matches.
    """
    band_bits = FINGERPRINT_BITS // (radius + 1)
    bucket_bits = min(
        band_bits, math.ceil(math.log2(max(nodes.count() / bucket_size, 1)))
    )
    bucket_keys = [
        F.shiftrightunsigned("node", band * band_bits).bitwiseAND(
            (1 << bucket_bits) - 1
        )
        for band in range(radius + 1)
    ]
    bucketed = nodes.select(
        "node", F.posexplode(F.array(*bucket_keys)).alias("field", "shelf")
    )
    compare = partial(_link_within_bucket, radius=radius)
    schema = "node bigint, other bigint"
    return compare_in_blocks(
        bucketed, ["field", "shelf"], compare, schema, 4 * bucket_size
    )


def cluster_fingerprints(
    fingerprints: DataFrame, radius: int = 3, bucket_size: int = 8192
) -> DataFrame:
    """Cluster rows of ``doc_id`` and 64-bit ``fingerprint``, adding a ``component_id`` column.

    ``class_print`` is the cluster's minimum fingerprint, and identifies it even when ids are null or
    duplicated. Identical fingerprints are deduplicated before comparison. ``bucket_size`` is the
    target number of fingerprints per bucket and does not affect the result.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"the radius must be from 0 to {FINGERPRINT_BITS - 1}")
    grouped = fingerprints.groupBy(F.col("fingerprint").alias("node"))
    nodes = materialize(grouped.agg(F.min("doc_id").alias("least_id")))
    components = assign_component_ids(
        nodes, _build_fingerprint_links(nodes, radius, bucket_size)
    )
    clusters = skew_safe_join(nodes, components, "node").selectExpr(
        "node AS fingerprint",
        "coalesce(component_id, least_id) AS component_id",
        "coalesce(component, node) AS class_print",
    )
    return skew_safe_join(fingerprints, clusters, "fingerprint")


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Cluster near-duplicate documents by SimHash.

    Return each row's ``doc_id``, ``text_key``, ``fingerprint``, ``component_id`` and ``class_print``.

    Text is split on ASCII whitespace, with A-Z lowercased. Text shorter than a shingle forms a single
    shingle; null or empty text has fingerprint zero, which is matched like any other. Fingerprints
    match if their Hamming distance is at most ``radius``, and ``component_id`` is the minimum id in
    the connected component. Duplicate rows are preserved. Rows with a null id are clustered too,
    but a cluster containing only such rows has a null ``component_id``.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    keyed = docs.select("doc_id", text_key(), "text")
    hash_batch = partial(_compute_fingerprints, shingle_words=shingle_words)
    fingerprints = materialize(
        map_column(keyed, sanitize_text(), hash_batch, "fingerprint bigint", ROW_KEY)
    )
    return cluster_fingerprints(fingerprints, radius)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row per ``cluster_by_simhash`` cluster, preserving all columns.

    The row with the lowest id is kept, with null ids sorted last. Ties are broken by a hash of the
    text, then by the remaining columns.
    """
    clusters = cluster_by_simhash(docs, shingle_words, radius)
    # A non-null key lets the aggregation and the join share a single shuffle of the texts.
    key = F.struct(
        F.col("doc_id").isNull().alias("has_no_id"),
        F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
        "text_key",
    )
    canonical_keys = (
        clusters.groupBy("class_print").agg(F.min(key).alias("key")).select("key.*")
    )
    row_struct = F.struct(*map(column_named, docs.columns)).alias("row")
    keyed = docs.select("doc_id", text_key(), row_struct).select(
        key.alias("key"), "row"
    )
    first_row = F.min_by("row", F.to_json(F.col("row").dropFields("text"))).alias("row")
    deduped = (
        keyed.select("key.*", "row").groupBy(*canonical_keys.columns).agg(first_row)
    )
    return deduped.join(canonical_keys, canonical_keys.columns, "left_semi").select(
        "row.*"
    )
