"""Tests for measure and filter semantics, using hand-computed expected values."""

from datetime import date
from decimal import Decimal

import pytest

from shipgauge import ALL_DATES, Period, Policy, Target, View, measure, open_slice
from shipgauge.plans.evaluate import measure_periods, measure_with_subtotals
from shipgauge.plans.measures import ROW_COUNTS, catalogue
from shipgauge.plans.slicing import ATTRIBUTES, RELATED_DIMENSIONS
from shipgauge.reports import delivery, detail, kpis, overview, scorecard, selections
from tests.compare import assert_rows_equal, fetch_sql_rows
from tests.marketplace import TOO_EARLY, customer, item, order, review, seller


@pytest.fixture
def earning(staged):
    """Return a factory that stages items for suppliers s0, s1, ... with the given revenues."""

    def stage_data(*revenues):
        items = [item("o", f"s{n}", revenue) for n, revenue in enumerate(revenues)]
        return staged(orders=[order("o")], order_items=items)

    return stage_data


def make_seller_items(seller_id, on_time_count, late_count, order_id="o"):
    on_time_item = item(order_id, seller_id)
    late_item = item(order_id, seller_id, limit=TOO_EARLY)
    return [on_time_item] * on_time_count + [late_item] * late_count


@pytest.mark.parametrize(
    ("revenues", "expected"),
    [
        (
            ["50", "20", "20", "10"],
            [(1, 0.5, "A"), (2, 0.9, "B"), (2, 0.9, "B"), (3, 1.0, "C")],
        ),
        (["0.80", "0.15", "0.05"], [(1, 0.8, "A"), (2, 0.95, "B"), (3, 1.0, "C")]),
        (["7"], [(1, 1.0, "C")]),
        (
            ["5", None, "0", "-1"],
            [(1, 1.25, "C"), (2, None, None), (2, 1.25, "C"), (3, 1.0, "C")],
        ),
        (["5", "-5"], [(1, None, None), (2, None, None)]),
        (["-1", "-9"], [(1, 0.1, "A"), (2, 1.0, "C")]),
    ],
)
def test_abc_ranking(spark, earning, revenues, expected):
    ranking_df = scorecard.supplier_abc_ranking(spark, earning(*revenues)).drop(
        "revenue_brl"
    )
    assert_rows_equal(ranking_df, [(f"s{n}", *row) for n, row in enumerate(expected)])


def test_otd_status_and_min_volume_use_policy_thresholds(spark, staged):
    items = [
        *make_seller_items("green", 19, 1),
        *make_seller_items("amber", 18, 2),
        *make_seller_items("red", 17, 3),
    ]
    items += [*make_seller_items("never", 0, 20), *make_seller_items("small", 19, 0)]
    items += [item("o", None, limit=None)] * 20
    data_dir = staged(orders=[order("o")], order_items=items)

    def get_otd_statuses(view):
        scorecard_df = scorecard.supplier_scorecard(spark, data_dir, view)
        return dict(scorecard_df.select("seller_id", "otd_status").collect())

    assert get_otd_statuses(View()) == {
        "green": 1,
        "amber": 2,
        "red": 3,
        "never": 3,
        None: None,
    }
    lenient_view = View(Policy(min_items=19, green_otd=0.9, amber_otd=0.85))
    assert get_otd_statuses(lenient_view) == {
        "green": 1,
        "amber": 1,
        "red": 2,
        "never": 3,
        None: None,
        "small": 1,
    }


@pytest.mark.parametrize(("limit", "quadrant"), [(0.12, "critical"), (0.16, "late")])
def test_risk_threshold_is_exclusive_and_configurable(spark, staged, limit, quadrant):
    data_dir = staged(
        orders=[order("o"), order("criticised")],
        order_items=make_seller_items("s", 21, 0)
        + make_seller_items("s", 0, 4, "criticised"),
        order_reviews=[review("o", "3"), review("criticised", "2")],
    )
    risk_df = scorecard.supplier_risk_matrix(
        spark, data_dir, View(Policy(risky_complaint_rate=limit))
    )
    assert risk_df.first().quadrant == quadrant


def test_measures_preserve_grain_and_null_delivery_is_not_late(spark, staged):
    data_dir = staged(
        orders=[
            order("many items"),
            order("late", promised=TOO_EARLY),
            order("no items", status="canceled", delivered=None),
        ],
        order_items=[item("many items")] * 9 + [item("late", None)],
    )
    expected = {
        "orders": 3,
        "late_orders": 1,
        "customer_otd": 0.5,
        "cancellation_rate": 1 / 3,
        "avg_order_value": 50.0,
        "active_suppliers": 2,
        "freight_share": 1 / 11,
        "complaint_rate": None,
        "revenue_rank": None,
    }
    assert_rows_equal(
        measure(open_slice(spark, data_dir), list(expected)), [expected.values()]
    )


def test_prior_year_measures_read_outside_date_filter(spark, staged):
    sales = {
        "2016-02-29": "100",
        "2017-02-10": "150",
        "2016-10-05": "40",
        "2017-03-01": "5",
    }
    data_dir = staged(
        orders=[order(day, day) for day in sales],
        order_items=[item(day, price=price) for day, price in sales.items()],
    )
    data_slice = open_slice(spark, data_dir, View().in_year(2017))
    assert_rows_equal(
        measure(data_slice, ["revenue_py_brl", "revenue_yoy"], ["year_month"]),
        [("2017-02", 100, 0.5), ("2017-03", None, None), ("2017-10", 40, -1.0)],
    )
    february_slice = data_slice.seen_as(
        View().during(Period.of("2017-02-01", "2017-02-28"))
    )
    assert_rows_equal(measure(february_slice, ["revenue_py_brl"]), [(100,)])


def test_rolling_otd_uses_three_month_window_ending_on_last_selected_day(spark, staged):
    on_time_dates = ["2018-01-15", "2018-03-01"]
    late_dates = ["2018-03-02", "2018-03-31", "2018-04-30"]
    orders = [order("o", day) for day in on_time_dates]
    orders += [order("o", day, promised=TOO_EARLY) for day in late_dates]
    data_slice = open_slice(spark, staged(orders=orders))

    def get_rolling_otd(start, end, *group_by):
        return measure(
            data_slice.seen_as(View().during(Period.of(start, end))),
            ["rolling_otd"],
            group_by,
        )

    assert_rows_equal(
        get_rolling_otd("2018-02-01", "2018-04-30", "month_no"),
        [(2, 1.0), (3, 0.5), (4, 0.25)],
    )
    assert_rows_equal(
        get_rolling_otd("2018-01-01", "2018-06-30", "quarter"),
        [("Q1", 0.5), ("Q2", 0.0)],
    )
    assert_rows_equal(get_rolling_otd("2017-01-01", "2018-04-30"), [(0.25,)])
    assert_rows_equal(
        get_rolling_otd("2018-04-14", "2018-04-15", "calendar_date"),
        [(date(2018, 4, 14), 0.5), (date(2018, 4, 15), 1 / 3)],
    )


@pytest.fixture
def two_regions(staged):
    return staged(
        orders=[
            order("o", customer="near"),
            order("far", customer="far"),
            order("undated", None),
        ],
        customers=[customer("near", "sp"), customer("far", "SP ")],
        sellers=[seller("big", "RJ"), seller("mid"), seller("mid"), seller("tiny")],
        products=[("p1", None, "500")],
        order_items=make_seller_items("big", 0, 6)
        + make_seller_items("mid", 0, 3)
        + make_seller_items("tiny", 0, 1, "far"),
    )


def test_filters_propagate_only_to_related_tables(spark, two_regions):
    def get_counts(view):
        data_slice = open_slice(spark, two_regions, view)
        *counts, checked_rows = measure(
            data_slice, ["orders", "order_items", "dq_checked_rows"]
        ).first()
        assert checked_rows == 8 * 3 + 2 * 10 + 2 * 1
        return counts

    assert get_counts(View()) == [2, 10]
    assert get_counts(View().during(ALL_DATES)) == [3, 10]
    assert get_counts(View().in_year(2018, quarter=2)) == [0, 0]
    assert get_counts(View().for_role("SP")) == [1, 9]
    assert get_counts(View().where("seller", "state = 'SP'")) == [2, 4]
    assert get_counts(View().where("product", "weight_g >= 1000")) == [2, 0]
    assert get_counts(View().in_segment("B", "Red")) == [2, 3]
    assert get_counts(View().for_role("SP").for_suppliers("tiny", "mid")) == [1, 3]


def test_grouping_by_unrelated_attribute_repeats_table_total(spark, two_regions):
    data_slice = open_slice(spark, two_regions)
    assert_rows_equal(
        measure(
            data_slice, ["orders", "order_items", "dq_checks_failed"], ["seller_state"]
        ),
        [("RJ", 2, 6, 4), ("SP", 2, 4, 4)],
    )
    assert_rows_equal(
        measure(data_slice, ["orders"], ["abc_segment"]), [("A", 2), ("B", 2), ("C", 2)]
    )


@pytest.mark.parametrize("data", ["odd_dir", "odd_mart"])
@pytest.mark.parametrize(
    "by", [[], ["customer_state"], ["customer_state", "customer_city"]]
)
def test_role_is_equivalent_to_customer_state_filter(spark, request, data, by):
    def collect_measures(view):
        data_slice = open_slice(spark, request.getfixturevalue(data), view)
        return measure(
            data_slice, ["orders", "revenue_py_brl", "rolling_otd"], by
        ).collect()

    non_null_city_view = View().where("customer", "city IS NOT NULL")
    expected = collect_measures(non_null_city_view.where("customer", "state = 'SP'"))
    assert_rows_equal(collect_measures(non_null_city_view.for_role("SP")), expected)


def test_seller_filter_changes_ranking_scope_but_supplier_selection_does_not(
    spark, two_regions
):
    def get_ranking(view):
        measures = [
            "revenue_rank",
            "cumulative_share",
            "late_share",
            "cumulative_late_share",
        ]
        return measure(open_slice(spark, two_regions, view), measures, ["seller_id"])

    assert_rows_equal(
        get_ranking(View().for_suppliers("mid")), [("mid", 2, 0.9, 0.3, 0.9)]
    )
    assert_rows_equal(
        get_ranking(View().in_segment(abc="B")), [("mid", 2, 0.9, 0.3, 0.9)]
    )
    assert_rows_equal(
        get_ranking(View().where("seller", "state = 'SP'")),
        [("mid", 1, 0.75, 0.3, 0.75), ("tiny", 2, 1.0, 0.1, 1.0)],
    )


def test_supplier_detail_returns_selected_supplier(spark, two_regions):
    detail_df = detail.supplier_detail(spark, two_regions, View().for_suppliers("mid"))
    assert_rows_equal(detail_df, [("mid", "town", "SP", 3, 30, 0.0, 3, 2.0, None)])


def test_slice_reports_accept_filter_parameters(spark, two_regions):
    slices_df = selections.slice_by_dimension(
        spark, two_regions, filters={"seller": "state = 'RJ'"}
    )
    assert_rows_equal(
        slices_df,
        [
            ("none", 3, 10, 100),
            ("date", 2, 10, 100),
            ("seller", 3, 6, 60),
            ("all", 2, 6, 60),
        ],
    )
    padded_state_df = selections.region_role_overview(spark, two_regions, state="SP ")
    assert padded_state_df.first().revenue_brl == 10


def test_kpi_status_uses_policy_targets(spark, two_regions):
    targets = (Target("orders", ">=", 2), Target("late_handovers", "<=", 9))
    status_df = overview.kpi_target_status(
        spark, two_regions, View(Policy(targets=targets))
    )
    assert_rows_equal(
        status_df,
        [("orders", 2.0, ">=", 2.0, True), ("late_handovers", 10.0, "<=", 9.0, False)],
    )


@pytest.mark.parametrize(("suppliers", "top"), [(30, 3), (31, 4)])
def test_worst_decile_excludes_ties_beyond_cutoff(spark, staged, suppliers, top):
    items = [
        row
        for n in range(suppliers)
        for row in make_seller_items(f"s{n}", 1, 5 if n == 0 else 2)
    ]
    data_dir = staged(orders=[order("o")], order_items=items)
    total_late = 2 * suppliers + 3
    top_late = 2 * top + 3
    assert_rows_equal(
        delivery.late_handover_concentration(spark, data_dir),
        [(suppliers, top, total_late, top_late, top_late / total_late)],
    )


def test_pareto_share_includes_ties_beyond_cutoff(spark, staged):
    items = (
        make_seller_items(None, 0, 2)
        + make_seller_items("b", 0, 2)
        + make_seller_items("z", 0, 5)
        + make_seller_items("a", 0, 1)
    )
    data_dir = staged(orders=[order("o")], order_items=items)
    pareto_df = delivery.late_handover_pareto(spark, data_dir, top=2)
    assert_rows_equal(pareto_df, [(1, "z", 5, 0.5), (2, "b", 2, 0.9)])


def test_combined_measures_match_individual_reports(spark, odd_dir):
    measures_df = kpis.measures_on_request(spark, odd_dir, by=["seller_id"])
    assert len(catalogue()) == 34 and measures_df.columns == ["seller_id", *catalogue()]
    all_rows = measures_df.collect()
    active_rows = [row for row in all_rows if row.order_items]
    prior_year_only_sql = """
        SELECT seller_id FROM result WHERE purchase_date BETWEEN '2016-01-01' AND '2018-08-31'
        GROUP BY seller_id HAVING max(purchase_date) < '2017-01-01'"""
    assert_rows_equal(
        [row[:1] for row in all_rows if not row.order_items],
        fetch_sql_rows(odd_dir, "fact_order_items", prior_year_only_sql),
    )
    for name, columns in {
        "supplier_abc_ranking": ["seller_id", *scorecard.RANKING_MEASURES],
        "supplier_late_shares": ["seller_id", "late_share", "cumulative_late_share"],
        "supplier_measures": ["seller_id", "order_items", "supplier_otd", "otd_status"],
        "executive_summary": ["orders", "customer_otd", "complaint_rate"],
    }.items():
        expected = fetch_sql_rows(
            odd_dir, name, f"SELECT {', '.join(columns)} FROM result"
        )
        assert_rows_equal(
            {tuple(row[column] for column in columns) for row in active_rows}, expected
        )


def test_default_request_ranks_suppliers_within_each_year(spark, odd_dir):
    yearly_rank_sql = """
        SELECT seller_id, year(purchase_date), sum(price_brl), dense_rank() OVER (
            PARTITION BY year(purchase_date) ORDER BY sum(price_brl) DESC)
        FROM result GROUP BY 1, 2 HAVING sum(price_brl) > 0"""
    positive_revenue_df = kpis.measures_on_request(spark, odd_dir).where(
        "revenue_brl > 0"
    )
    assert_rows_equal(
        positive_revenue_df.select("seller_id", "year", "revenue_brl", "revenue_rank"),
        fetch_sql_rows(odd_dir, "period_items", yearly_rank_sql),
    )


@pytest.mark.parametrize("attribute", ATTRIBUTES)
def test_grouped_counts_sum_to_grand_total(spark, odd_mart, attribute):
    dimension = ATTRIBUTES[attribute].dimension
    measures = [
        name
        for table, name in ROW_COUNTS.items()
        if dimension in RELATED_DIMENSIONS[table]
    ]
    measures += ["dq_failed_rows"] if dimension == "check" else []
    data_slice = open_slice(spark, odd_mart, View().during(ALL_DATES))
    groups = measure(data_slice, measures, [attribute]).collect()
    assert len(groups) > 1
    assert_rows_equal(
        measure(data_slice, measures),
        [[sum(row[name] for row in groups) for name in measures]],
    )


def test_complaint_rate_by_on_time_flag_matches_lift_report(spark, odd_mart):
    rates_df = measure(
        open_slice(spark, odd_mart), ["complaint_rate"], ["delivery_on_time"]
    )
    lift = delivery.complaint_lift(spark, odd_mart).first()
    assert_rows_equal(
        rates_df.dropna(),
        [(0, lift.complaint_rate_late), (1, lift.complaint_rate_on_time)],
    )


def test_seller_attributes_partition_ranking_only_when_requested(spark, two_regions):
    def get_ranks(**kwargs):
        group_by = ["seller_id", "seller_state"]
        return kpis.measures_on_request(
            spark, two_regions, View(), ["revenue_rank"], group_by, **kwargs
        )

    assert_rows_equal(
        get_ranks(), [("big", "RJ", 1), ("mid", "SP", 2), ("tiny", "SP", 3)]
    )
    state_ranks_df = get_ranks(within=["seller_state"])
    assert_rows_equal(
        state_ranks_df, [("big", "RJ", 1), ("mid", "SP", 1), ("tiny", "SP", 2)]
    )


def test_segment_filter_accepts_multiple_values(spark, staged):
    prices = {"a": "80", "b": "15", "c": "5", "unpriced": None, "unlisted": None}
    data_dir = staged(
        orders=[order("o")],
        order_items=[item("o", key, price) for key, price in prices.items()],
        sellers=[seller(key) for key in prices if key != "unlisted"],
    )

    def get_seller_ids(view):
        rows = measure(
            open_slice(spark, data_dir, view), ["order_items"], ["seller_id"]
        ).collect()
        return {row.seller_id for row in rows}

    assert get_seller_ids(View().in_segment(["A", "B"], ["Green", "Red"])) == {"a", "b"}
    assert get_seller_ids(View().where("seller", "abc_segment IN ('A', 'C')")) == {
        "a",
        "c",
    }
    assert get_seller_ids(View().in_segment(["B", "none"])) == {
        "b",
        "unpriced",
        "unlisted",
    }


@pytest.fixture
def three_springs(staged):
    days = ["2018-03-20", "2019-03-20", "2019-05-01", "2020-03-10"]
    orders = [order(day, day) for day in days]
    orders[2] = order(days[2], days[2], promised=TOO_EARLY)
    return staged(
        orders=[*orders, order("undated", None)], order_items=[*map(item, days)]
    )


def test_all_dates_covers_full_fact_date_range(spark, three_springs):
    data_slice = open_slice(spark, three_springs, View(dates=ALL_DATES))
    monthly_df = measure(
        data_slice, ["revenue_brl", "revenue_py_brl", "rolling_otd"], ["year_month"]
    )
    assert_rows_equal(
        monthly_df.where("revenue_brl IS NOT NULL").drop("revenue_brl"),
        [
            ("2018-03", None, 1.0),
            ("2019-03", 10, 1.0),
            ("2019-05", None, 0.5),
            ("2020-03", 10, 1.0),
        ],
    )
    trend_df = overview.monthly_revenue_trend(spark, three_springs, data_slice.view)
    assert trend_df.where("year_month IS NOT NULL").count() == 25


def test_all_dates_handles_min_and_max_dates(spark, odd_mart):
    data_slice = open_slice(spark, odd_mart, View(dates=ALL_DATES))
    yearly_rows = measure(
        data_slice, ["orders", "revenue_py_brl", "rolling_otd"], ["year"]
    ).collect()
    assert {1, 2, 9999} <= {row.year for row in yearly_rows}


def test_date_attribute_filters_do_not_restrict_lookback_windows(spark, three_springs):
    view = View(dates=ALL_DATES).where(
        "date", "year IN (2019, 2020) AND quarter = 'Q1'"
    )
    measures = ["orders", "revenue_brl", "revenue_py_brl"]
    assert_rows_equal(
        measure(open_slice(spark, three_springs, view), measures), [(2, 20, 20)]
    )
    assert overview.monthly_revenue_trend(spark, three_springs, view).count() == 6

    may_view = View(dates=ALL_DATES).where("date", "year_month = '2019-05'")
    rolling_df = overview.customer_otd_rolling(spark, three_springs, may_view).where(
        "grain = 'all'"
    )
    assert_rows_equal(rolling_df, [("all", None, "2019-05", 2, 1, 0.5)])
    filters = {"date": "month_no = 3"}
    slices_df = selections.slice_by_dimension(
        spark, three_springs, View(dates=ALL_DATES), filters
    )
    assert_rows_equal(
        slices_df, [("none", 5, 4, 40), ("date", 3, 3, 30), ("all", 3, 3, 30)]
    )


def test_empty_date_selection_returns_no_rows(spark, odd_mart):
    empty_view = View().in_year(2030)
    assert selections.slice_year_quarter(spark, odd_mart, empty_view).isEmpty()
    assert overview.monthly_revenue_trend(spark, odd_mart, empty_view).isEmpty()
    assert overview.customer_otd_rolling(spark, odd_mart, empty_view).isEmpty()


def test_invalid_requests_raise_descriptive_errors(spark, odd_mart):
    data_slice = open_slice(spark, odd_mart)
    with pytest.raises(ValueError, match="unknown measure 'profit'"):
        measure(data_slice, ["profit"])
    with pytest.raises(ValueError, match="unknown attributes"):
        measure(data_slice, ["orders"], ["colour"])
    with pytest.raises(ValueError, match="quality checks"):
        measure(data_slice, ["orders"], ["check_id", "year"])
    for name in ("rolling_otd", "abc_class"):
        with pytest.raises(ValueError, match=f"{name} cannot be rolled up"):
            measure_with_subtotals(
                data_slice, [name], {"all": [], "month": ["year_month"]}
            )
    with pytest.raises(ValueError, match="distinct counts"):
        measure_periods(
            data_slice,
            ["active_suppliers"],
            {(2017,): Period.of_year(2017)},
            "year int",
        )
    with pytest.raises(ValueError, match="unknown dimension"):
        View().where("carrier", "true")
    with pytest.raises(ValueError, match="class_a_share"):
        Policy(class_a_share=Decimal("0.99"))
