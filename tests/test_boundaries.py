"""Report tests for boundary values and ties, which random data rarely covers."""

from shipgauge import Policy, View
from shipgauge.analysis import capacity, impact, lead_time
from shipgauge.reports import overview, scorecard, validation
from tests.compare import assert_rows_equal
from tests.marketplace import TOO_EARLY, customer, item, order, review


def make_deliveries(on_time_count, late_count, purchased="2018-03-01", **overrides):
    on_time_order = order("o", purchased, **overrides)
    return [on_time_order] * on_time_count + [
        order("o", purchased, promised=TOO_EARLY, **overrides)
    ] * late_count


def test_states_at_min_orders_are_ranked_with_gaps_after_ties(spark, staged):
    counts_by_state = {"A": (1, 1), "B": (2, 2), "C": (2, 0), "SMALL": (0, 1)}
    orders = [order("o", customer="unlisted", delivered=None)] * 2
    for state, counts in counts_by_state.items():
        orders += make_deliveries(*counts, customer=state)
    folder = staged(
        orders=orders, customers=[customer(state, state) for state in counts_by_state]
    )
    states_df = overview.worst_states(spark, folder, View(Policy(min_state_orders=2)))
    ranks = dict(states_df.select("state", "worst_rank").collect())
    assert ranks == {"A": 1, "B": 1, "C": 3, "SMALL": None, None: None}


def test_otd_target_is_inclusive_and_tied_worst_months_are_flagged(spark, staged):
    orders = (
        make_deliveries(23, 2, "2018-01-31")
        + make_deliveries(46, 4, "2018-02-01")
        + make_deliveries(1, 0)
    )
    trend_df = overview.monthly_otd_trend(spark, staged(orders=orders))
    assert_rows_equal(
        trend_df.where("is_worst").select("year_month", "customer_meets_target"),
        [("2018-01", True), ("2018-02", True)],
    )


def test_supplier_at_both_risk_thresholds_is_ok(spark, staged):
    folder = staged(
        orders=[order("o"), order("criticised")],
        order_items=[item("o")] * 39
        + [item("o", limit=TOO_EARLY)] * 5
        + [item("criticised")] * 6,
        order_reviews=[review("o", "3"), review("criticised", "2")],
    )
    assert_rows_equal(
        scorecard.supplier_risk_matrix(spark, folder), [("s1", 500, 0.9, 0.12, "ok")]
    )


def test_state_seen_only_before_the_period_counts_overall_but_has_no_series(
    spark, staged
):
    folder = staged(
        orders=make_deliveries(0, 1, "2016-10-31", customer="gone")
        + make_deliveries(0, 1, "2016-11-01", customer="gone")
        + make_deliveries(1, 0, "2017-01-31", customer="here"),
        customers=[customer("gone", "RJ"), customer("here", "SP")],
    )
    rolling_df = overview.customer_otd_rolling(spark, folder)
    assert rolling_df.count() == 2 * 20
    assert_rows_equal(
        rolling_df.where("year_month = '2017-01'").drop("year_month"),
        [("all", None, 2, 1, 0.5), ("state", "SP", 1, 1, 1.0)],
    )


def test_negative_revenue_yoy_rounds_half_away_from_zero(spark, staged):
    folder = staged(
        orders=[order("then", "2017-08-31"), order("now", "2018-08-31")],
        order_items=[item("then", price="200.00"), item("now", price="199.97")],
    )
    assert (
        validation.validate_measures_period(spark, folder).first().revenue_yoy
        == -0.0002
    )


def test_load_correlation_requires_three_months_and_nonzero_variance(spark, staged):
    points_by_seller = {
        "rising": [(10, 1), (20, 2), (30, 3)],
        "two months": [(10, 1), (20, 2)],
        "same load": [(10, 1), (10, 2), (10, 3)],
        "same speed": [(10, 2), (20, 2), (30, 2)],
        "unrelated": [(10, 1), (20, 4), (30, 1)],
    }
    orders, items = [], []
    for seller_id, monthly_points in points_by_seller.items():
        for month, (item_count, handover_days) in enumerate(monthly_points, start=1):
            order_id = f"{seller_id} {month}"
            month_start = f"2018-0{month}-01"
            orders.append(
                order(
                    order_id,
                    month_start,
                    approved=month_start,
                    carrier=f"2018-0{month}-0{1 + handover_days}",
                )
            )
            items += [item(order_id, seller_id)] * item_count
    assert_rows_equal(
        capacity.supplier_load_correlation(
            spark, staged(orders=orders, order_items=items)
        ),
        [
            ("rising", 3, 0.1, 1.0),
            ("two months", 2, None, None),
            ("same load", 3, None, None),
            ("same speed", 3, 0.0, None),
            ("unrelated", 3, 0.0, 0.0),
        ],
    )


def test_peak_strain_window_bounds_are_inclusive(spark, staged):
    days = [
        "2017-08-25",
        "2017-08-26",
        "2017-11-23",
        "2017-11-24",
        "2018-02-21",
        "2018-02-22",
    ]
    folder = staged(
        orders=[order(day, day) for day in days],
        order_items=[item(day) for day in days] * 5,
    )
    strain_df = capacity.supplier_peak_strain(spark, folder)
    assert_rows_equal(
        strain_df.select("items_before", "items_after", "is_strained"),
        [(10, 10, False)],
    )


def test_quarter_after_gap_has_no_previous_class_or_status(spark, staged):
    days = ["2016-12-31", "2017-01-01", "2017-06-30", "2017-10-01"]
    folder = staged(
        orders=[order(day, day) for day in days],
        order_items=[item(day) for day in days],
    )
    transitions_df = capacity.supplier_quarterly_moves(spark, folder)
    assert_rows_equal(
        transitions_df.select(
            "year_quarter", "previous_abc_class", "previous_otd_status"
        ),
        [("2017-Q1", None, None), ("2017-Q2", "C", 1), ("2017-Q4", None, None)],
    )


def test_promise_calibration_finds_minimum_shift_to_meet_target(spark, staged):
    delivery_dates = ["2018-03-10"] * 22 + ["2018-03-17"] + ["2018-03-30"] * 2
    folder = staged(
        orders=[
            order("o", delivered=day, promised="2018-03-15") for day in delivery_dates
        ]
    )
    assert_rows_equal(lead_time.promise_calibration(spark, folder), [(None, 25, -5, 2)])


def test_repeat_purchase_requires_later_date_within_window(spark, staged):
    purchase_dates = {
        "just in time": ["2018-01-01", "2018-01-11"],
        "too late": ["2018-01-01", "2018-01-12"],
        "same day": ["2018-08-21", "2018-08-21"],
        "too recent to tell": ["2018-08-22", "2018-08-23"],
    }
    folder = staged(
        orders=[
            order("o", day, customer=name)
            for name, days in purchase_dates.items()
            for day in days
        ],
        customers=[customer(name, buyer=name) for name in purchase_dates],
    )
    repeat_purchases_df = impact.repeat_purchase_after_delay(
        spark, folder, within_days=10
    )
    assert_rows_equal(repeat_purchases_df, [(1, 3, 1, 1 / 3)])
