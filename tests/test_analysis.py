"""Compare iterative and approximate analyses with brute-force results on the same item rows."""

import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from shipgauge import ALL_DATES, View
from shipgauge.analysis import distance, estimates, shared_orders, significance
from tests.brute_force import min_connected_nodes
from tests.compare import assert_rows_equal, fetch_sql_rows
from tests.marketplace import TOO_EARLY, customer, item, order, seller


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def fetch_handovers(folder):
    query = "SELECT order_id, seller_id, handover_on_time FROM result WHERE seller_id IS NOT NULL"
    return fetch_sql_rows(folder, "period_items", query)


def test_supplier_groups(spark, folder):
    rows = fetch_handovers(folder)
    sellers_by_order = defaultdict(set)
    on_time_flags = defaultdict(list)
    for order_id, seller_id, _ in rows:
        sellers_by_order[order_id].add(seller_id)
    group_by_seller = min_connected_nodes(sellers_by_order.values())
    for _, seller_id, on_time in rows:
        if on_time is not None:
            on_time_flags[group_by_seller[seller_id]].append(on_time)
    group_sizes = Counter(group_by_seller.values())
    rates = {group: sum(flags) / len(flags) for group, flags in on_time_flags.items()}
    assert_rows_equal(
        shared_orders.shared_order_supplier_groups(spark, folder),
        [
            (seller_id, group, group_sizes[group], rates.get(group))
            for seller_id, group in group_by_seller.items()
        ],
    )


def test_late_handover_blame(spark, folder):
    known_handovers = [row for row in fetch_handovers(folder) if row[2] is not None]
    order_counts = Counter(
        seller_id for _, seller_id in {row[:2] for row in known_handovers}
    )
    late_sellers = defaultdict(set)
    for order_id, seller_id, on_time in known_handovers:
        if not on_time:
            late_sellers[order_id].add(seller_id)

    rates = dict.fromkeys(order_counts, 1.0)
    for _ in range(10):
        blame = dict.fromkeys(order_counts, 0.0)
        for sellers in late_sellers.values():
            rate_sum = sum(rates[seller_id] for seller_id in sellers)
            for seller_id in sellers:
                blame[seller_id] += rates[seller_id] / rate_sum
        rates = {
            seller_id: blame[seller_id] / order_counts[seller_id]
            for seller_id in order_counts
        }

    late_counts = Counter(
        seller_id for sellers in late_sellers.values() for seller_id in sellers
    )
    expected = [
        (key, order_counts[key], late_counts[key], blame[key], rates[key])
        for key in order_counts
    ]
    assert_rows_equal(shared_orders.late_handover_blame(spark, folder), expected)


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact_query = """
        SELECT period, count(*), count(DISTINCT seller_id), count(DISTINCT order_id),
               count(DISTINCT customer_unique_id)
        FROM (SELECT *, unnest([year_month, year_month[:4], 'all']) AS period FROM result)
        GROUP BY period ORDER BY period"""
    approx_rows = sorted(estimates.approx_active_counts(spark, folder).collect())
    for actual, expected in zip(
        approx_rows, fetch_sql_rows(folder, "period_items", exact_query), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_stored_monthly_sketches_merge_into_other_periods(spark, staged, tmp_path):
    months = ["2018-01-05", "2018-02-05", "2018-06-05"]
    folder = staged(
        orders=[order(day, day) for day in months],
        order_items=[
            item(day, seller_id) for day in months for seller_id in ("", day, None)
        ],
    )
    estimates.approx_active_counts(spark, folder, target=str(tmp_path))
    sketches_df = spark.read.parquet(f"{tmp_path}/monthly_sketches")
    first_quarter_df = estimates.combine_sketches(
        sketches_df.where("quarter(month_start) = 1")
    )
    assert_rows_equal(first_quarter_df, [(6, 3, 2, 0)])


def test_undated_items_are_counted_once(spark, staged):
    folder = staged(orders=[order("o", None)], order_items=[item("o")])
    counts_df = estimates.approx_active_counts(spark, folder, View(dates=ALL_DATES))
    assert_rows_equal(
        counts_df.select("period", "order_items"), [(None, 1), ("all", 1)]
    )


def test_finds_hot_spots_with_more_prefixes_than_counters(spark, staged):
    prefixes = (
        ["early"] * 40
        + [f"{n:05d}" for n in range(1881)]
        + ["last"] * 40
        + ["near"] * 39
    )
    folder = staged(
        orders=[
            order("o", customer=f"c{n}", promised=TOO_EARLY)
            for n in range(len(prefixes))
        ],
        customers=[
            customer(f"c{n}", zip_prefix=prefix) for n, prefix in enumerate(prefixes)
        ],
    )
    hot_spots_df = estimates.approx_late_hot_spots(
        spark, folder, min_share=Decimal("0.02")
    )
    assert_rows_equal(hot_spots_df, [("early", 40, 2000), ("last", 40, 2000)])


def assert_shares_within_tolerance(spark, folder):
    revenue_query = "SELECT seller_id, revenue_brl FROM result WHERE revenue_brl > 0"
    revenues = dict(fetch_sql_rows(folder, "supplier_measures", revenue_query))
    rows = estimates.approx_abc_classes(spark, folder).collect()
    assert_rows_equal([row[:2] for row in rows], revenues.items())
    for _, seller_revenue, share, abc_class in rows:
        exact_share = sum(
            amount for amount in revenues.values() if amount >= seller_revenue
        ) / sum(revenues.values())
        assert 0 <= share <= 1 and share == pytest.approx(float(exact_share))
        assert abc_class == ("A" if share <= 0.8 else "B" if share <= 0.95 else "C")
    revenue_levels = sorted({(-row.revenue_brl, row.cumulative_share) for row in rows})
    shares = [share for _, share in revenue_levels]
    assert len(revenue_levels) == len(set(revenues.values())) and shares == sorted(
        shares
    )


def test_estimated_shares(spark, folder):
    assert_shares_within_tolerance(spark, folder)


@pytest.mark.parametrize(
    "step", [0.01, 40], ids=["crowded in one band", "a few per band"]
)
def test_estimated_shares_of_similar_revenues(spark, staged, step):
    items = [item("o", f"s{n}", f"{100_000 + n * step:.2f}") for n in range(1500)]
    assert_shares_within_tolerance(
        spark, staged(orders=[order("o")], order_items=items)
    )


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_rate_and_mix_effects_sum_to_otd_change(spark, request, data):
    folder = request.getfixturevalue(data)
    otd_by_period = dict(
        fetch_sql_rows(
            folder, "period_comparison", "SELECT period, customer_otd FROM result"
        )
    )
    state_rows = significance.otd_change_attribution(spark, folder).collect()
    total_effect = sum(row.rate_effect + row.mix_effect for row in state_rows)
    assert total_effect == pytest.approx(
        otd_by_period["2018 Jan-Aug"] - otd_by_period["2017 Jan-Aug"]
    )


def test_otd_status_is_inconclusive_for_single_order_with_many_items(spark, staged):
    order_ids = [f"o{n}" for n in range(100)]
    folder = staged(
        orders=[order(key) for key in order_ids],
        order_items=[item(key, "steady") for key in order_ids]
        + [item("o0", "once")] * 100,
    )
    confidence_df = significance.supplier_otd_confidence(spark, folder)
    assert_rows_equal(
        confidence_df.selectExpr(
            "seller_id", "round(otd_low, 4)", "otd_status", "is_settled"
        ),
        [("steady", 0.963, 1, True), ("once", 0.2065, 1, False)],
    )


def test_distance_bands_use_median_coordinates(spark, staged):
    points = [("02000", lat, "0") for lat in ("-1", "0", "0", "80")]
    points += [
        ("far", "2", "0"),
        ("far", "4", "0"),
        ("far", "9", "x"),
        ("far", "90.001", "0"),
    ]
    prefixes = {"near": "02000", "far": "far", "lost": "2000"}
    folder = staged(
        geolocation=points,
        sellers=[seller("s1")] * 2,
        customers=[
            customer(key, zip_prefix=prefix) for key, prefix in prefixes.items()
        ],
        orders=[order(key, customer=key) for key in prefixes],
        order_items=[
            *map(item, prefixes),
            item("far", limit=TOO_EARLY, freight="2"),
            item("far", "unlisted"),
        ],
    )
    assert_rows_equal(
        distance.delivery_by_distance(spark, folder),
        [
            (0, 1, 0.0, 9.0, 1.0, 1.0, 1.0),
            (250, 2, math.radians(3) * 6371, 9.0, 0.5, 1.0, 1.5),
            (None, 2, None, 9.0, 1.0, 1.0, 1.0),
        ],
    )
