"""Exact distinct counts of co-occurring members, without a full self-join.

A member's partners are the other members of its groups. Large groups are never expanded into
pairs: their members get dense indices, each group is encoded as a few bitmaps, and groups are
unioned with a bitwise OR. The union is computed once per *cohort*, the set of members that belong
to the same large groups. Small groups are self-joined, producing a bounded number of rows per
membership, and a partner found there is counted only if its bit is not already set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipgauge.operators.frames import union_by_name
from shipgauge.operators.joins import skew_safe_join
from shipgauge.sources.workspace import materialize

MAX_SMALL_GROUP_SIZE = 32
BITMAP_BITS = 32_768

_HAS_BIT = "getbit(int(conv(hex(substring(bitmap, int(bit div 8) + 1, 1)), 16, 10)), bit % 8) = 1"


def _index_members(large: DataFrame) -> DataFrame:
    """Assign each large-group ``member`` a ``cohort``, a bitmap ``page`` and a ``bit`` position."""
    # Use a 128-bit fingerprint of each member's groups to avoid collecting them.
    hash_exprs = (f"bit_xor(xxhash64({seed}, group))" for seed in (1, 2))
    cohort = F.expr(f"concat_ws(':', {', '.join(hash_exprs)}) AS cohort")
    members = materialize(large.groupBy("member").agg(cohort))
    # Index members within each hash bucket. A bucket that overflows its page continues on another.
    n_buckets = 1 + members.count() // (BITMAP_BITS * 9 // 10)
    bucket = F.pmod(F.xxhash64("member"), n_buckets)
    index = F.row_number().over(Window.partitionBy(bucket).orderBy("member")) - 1
    page = bucket + n_buckets * F.floor(index / BITMAP_BITS)
    return materialize(members.withColumns({"page": page, "bit": index % BITMAP_BITS}))


def _build_cohort_bitmaps(large: DataFrame, members: DataFrame) -> DataFrame:
    """Build a ``bitmap`` per ``cohort`` and ``page`` of the members of the cohort's large groups."""
    indexed = skew_safe_join(large, members, "member", "inner")
    bitmaps = indexed.groupBy("group", "page").agg(
        F.bitmap_construct_agg("bit").alias("bitmap")
    )
    joined = skew_safe_join(
        indexed.select("cohort", "group").distinct(), bitmaps, "group", "inner"
    )
    return joined.groupBy("cohort", "page").agg(
        F.bitmap_or_agg("bitmap").alias("bitmap")
    )


def _find_small_group_only_pairs(
    small: DataFrame, members: DataFrame, bitmaps: DataFrame
) -> DataFrame:
    """Return the distinct member/partner pairs that share a small group but no large group."""
    partners = small.selectExpr("group", "member AS partner")
    candidates = skew_safe_join(small, partners, "group", "inner").where(
        "member != partner"
    )
    cohorts = members.select("member", "cohort")
    pairs = skew_safe_join(
        candidates.select("member", "partner").distinct(), cohorts, "member"
    )
    pairs = skew_safe_join(
        pairs, members.selectExpr("member AS partner", "page", "bit"), "partner"
    )
    return skew_safe_join(pairs, bitmaps, ["cohort", "page"]).where(
        f"({_HAS_BIT}) IS NOT TRUE"
    )


def count_partners(
    memberships: DataFrame, size_threshold: int = MAX_SMALL_GROUP_SIZE
) -> DataFrame:
    """Return each ``member`` with its count of distinct ``partners``.

    ``memberships`` must contain distinct ``member`` and ``group`` pairs with the group's ``size``,
    which must be at least 2. Groups up to ``size_threshold`` are treated as small; the threshold
    does not affect the result.
    """
    memberships = materialize(memberships)
    is_large = F.col("size") > size_threshold
    members = _index_members(memberships.where(is_large))
    bitmaps = _build_cohort_bitmaps(memberships.where(is_large), members)

    cohort_counts = bitmaps.groupBy("cohort").agg(
        (F.sum(F.bitmap_count("bitmap")) - 1).alias("met")
    )
    large_counts = skew_safe_join(members, cohort_counts, "cohort", "inner").select(
        "member", "met"
    )
    small_pairs = _find_small_group_only_pairs(
        memberships.where(~is_large), members, bitmaps
    )
    partner_counts = union_by_name(
        [large_counts, small_pairs.selectExpr("member", "1L AS met")]
    )
    return partner_counts.groupBy("member").agg(F.sum("met").alias("partners"))
