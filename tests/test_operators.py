"""Test the distributed operators against brute-force Python reference implementations."""

import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from shipgauge.operators import partners
from shipgauge.operators.components import connected_components
from shipgauge.operators.frames import create_literal_df, union_by_name
from shipgauge.operators.joins import skew_safe_join
from shipgauge.operators.kmeans import with_clusters
from shipgauge.operators.overlap import compute_peak_overlap
from shipgauge.operators.partners import count_partners
from shipgauge.operators.quantiles import compute_medians
from shipgauge.operators.ranking import with_rank_stats
from shipgauge.operators.versions import get_newer_records
from tests.brute_force import min_connected_nodes
from tests.compare import assert_rows_equal


def test_skew_safe_join_matches_nulls_only_when_enabled(spark):
    df = create_literal_df(spark, [("a",), ("",), (None,)], "key string")
    lookup_df = create_literal_df(spark, [("a", 1), (None, 2)], "key string, value int")
    assert_rows_equal(
        skew_safe_join(df, lookup_df, "key"), [("a", 1), ("", None), (None, None)]
    )
    assert_rows_equal(
        skew_safe_join(df, lookup_df, "key", nulls_match=True),
        [("a", 1), ("", None), (None, 2)],
    )
    assert_rows_equal(
        skew_safe_join(df, lookup_df, "key", "left_anti"), [("",), (None,)]
    )
    totals_df = lookup_df.selectExpr("sum(value) AS total")
    assert_rows_equal(skew_safe_join(df, totals_df, []), [("a", 3), ("", 3), (None, 3)])


def test_skew_safe_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        skew_safe_join(spark.range(1), create_literal_df(spark, [(0,)], "id int"), "id")


@pytest.mark.parametrize("within", [[], ["team"]])
def test_rank_stats_across_many_buckets(spark, within):
    rng = random.Random(1)
    cents = [rng.choice([-1, 1, 1]) * int(10 ** rng.uniform(0, 15)) for _ in range(300)]
    cents += [10**9 + offset for offset in range(50)] + [500] * 200 + [0]
    values = [Decimal(amount).scaleb(-2) for amount in cents] + [None] * 5
    rows = [(rng.choice(["a", "b", None]), value) for value in values]

    def reference_rank_stats(team, value):
        group_values = [v or 0 for t, v in rows if t == team or not within]
        running_total = (
            None if value is None else sum(v for v in group_values if v >= value)
        )
        return (
            team,
            value,
            len({v for v in group_values if v >= (value or 0)}),
            running_total,
            sum(group_values),
        )

    df = create_literal_df(spark, rows, "team string, value decimal(22,2)").repartition(
        5
    )
    assert_rows_equal(
        with_rank_stats(df, "value", within),
        [reference_rank_stats(*row) for row in rows],
    )


def test_peak_overlap_across_time_buckets(spark):
    rng = random.Random(2)
    days = [datetime(2017, 1, 1) + timedelta(days=n) for n in range(400)]
    rows = [
        ("touching", days[0], days[1]),
        ("touching", days[1], days[2]),
        ("open", days[0], None),
    ]
    for _ in range(400):
        key, start = rng.choice(["a", "a", "b", None]), rng.randrange(5, 300)
        rows.append((key, days[start], days[start + rng.randint(-3, 90)]))

    intervals_by_key = defaultdict(list)
    for key, start, end in rows:
        if end and end > start:
            intervals_by_key[key].append((start, end))
    expected = []
    for key, intervals in intervals_by_key.items():
        overlap_counts = {
            day: sum(start <= day < end for start, end in intervals) for day in days
        }
        peak_at = max(days, key=overlap_counts.get)
        expected.append((key, len(intervals), overlap_counts[peak_at], peak_at))

    df = spark.createDataFrame(
        rows, "key string, starts timestamp_ntz, ends timestamp_ntz"
    )
    assert_rows_equal(compute_peak_overlap(df, "key", "starts", "ends"), expected)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(400, 600)),
        (7, 7),
        (700, 700),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(150)
    ] * 2
    expected = [
        (node, root)
        for node, root in min_connected_nodes(edges).items()
        if node != root
    ]
    edges_df = create_literal_df(spark, [*edges, (5, None)], "a int, b int")
    assert_rows_equal(connected_components(edges_df, "a", "b"), expected)


@pytest.mark.parametrize("max_listed", [1, 5, 1000])
def test_partner_counts_are_exact_for_any_group_size_threshold(spark, max_listed):
    rng = random.Random(4)
    groups = [set(range(60)), set(range(40, 100)), set(range(40, 100)), {200, 201}]
    groups += [
        set(rng.sample(range(150), rng.choice([2, 2, 3, 5, 6, 12]))) for _ in range(80)
    ]
    peers_by_member = defaultdict(set)
    for group in groups:
        for member in group:
            peers_by_member[member] |= group
    rows = [
        (member, n, len(group)) for n, group in enumerate(groups) for member in group
    ]
    memberships_df = create_literal_df(
        spark, rows, "member int, group int, size bigint"
    )
    expected = [(member, len(peers) - 1) for member, peers in peers_by_member.items()]
    assert_rows_equal(count_partners(memberships_df, max_listed), expected)


def test_partner_counts_avoid_pair_explosion_in_large_groups(spark):
    """Two groups have ten billion pairs each; 40-member groups add many distinct membership sets."""
    members_df = spark.range(150_000).toDF("member")
    memberships_df = union_by_name(
        [
            members_df.where("member < 100000").selectExpr(
                "*", "-1L AS group", "100000L AS size"
            ),
            members_df.where("member >= 50000").selectExpr(
                "*", "-2L AS group", "100000L AS size"
            ),
            members_df.selectExpr("*", "member div 40 AS group", "40L AS size"),
        ]
    )
    histogram_df = count_partners(memberships_df).groupBy("partners").count()
    assert_rows_equal(histogram_df, [(99_999, 100_000), (149_999, 50_000)])


def test_partner_counts_do_not_materialize_pairs_for_overlapping_groups(
    spark, monkeypatch
):
    rng = random.Random(5)
    materialized_dfs = []
    original_materialize = partners.materialize

    def spy_materialize(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(partners, "materialize", spy_materialize)
    groups = [set(rng.sample(range(2000), 500)) for _ in range(20)]
    rows = [(member, n, 500) for n, group in enumerate(groups) for member in group]
    counts_df = count_partners(
        create_literal_df(spark, rows, "member int, group int, size bigint")
    )
    peers_by_member = {
        member: set().union(*(g for g in groups if member in g))
        for member, _, _ in rows
    }
    assert_rows_equal(
        counts_df,
        [(member, len(peers) - 1) for member, peers in peers_by_member.items()],
    )
    assert max(df.count() for df in materialized_dfs) <= len(rows)


@pytest.mark.parametrize("cell_width", [0.01, 1000])
def test_medians_are_exact_for_any_bucket_width(spark, cell_width):
    rng = random.Random(6)
    groups = {
        n: [round(rng.gauss(0, 1), n % 3 * 4) for _ in range(n)] for n in range(1, 30)
    }
    groups[0] = [rng.random() for _ in range(1000)]
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_literal_df(
        spark, [*rows, (None, 1.0), (-1, None)], "key int, value double"
    )
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_rows_equal(compute_medians(df, "value", ["key"], cell_width), expected)


def test_clusters_are_independent_of_partition_count(spark):
    def get_assignments(num_partitions):
        point_expr = "array(id % 4 * 10 + sin(id), cos(id)) AS point"
        points_df = spark.range(2000, numPartitions=num_partitions).selectExpr(
            "id", point_expr
        )
        clustered_df = with_clusters(points_df, "id", 4)
        assert clustered_df.rdd.getNumPartitions() == num_partitions
        return {(row.id % 4, row.cluster) for row in clustered_df.collect()}

    assignments = get_assignments(7)
    assert assignments == get_assignments(2) and sorted(
        cluster for _, cluster in assignments
    ) == [0, 1, 2, 3]


def test_only_newer_versions_supersede_stored_records(spark):
    schema = "key string, at int, number int"
    stored_rows = [("old", 1, 9), ("tie", 2, 1), ("same", 2, 2), ("new", 3, 0)]
    stored_rows += [("raw", None, None)] * 2
    keys = ["old", "tie", "same", "new", "raw", "absent"]
    incoming_rows = [(key, changed_at, 2) for key in keys for changed_at in (1, 2, 2)]
    input_dfs = create_literal_df(spark, incoming_rows, schema), create_literal_df(
        spark, stored_rows, schema
    )
    assert_rows_equal(
        get_newer_records(*input_dfs, ["key"], ["at", "number"]),
        [(key, 2, 2) for key in ("old", "tie", "raw", "absent")],
    )
