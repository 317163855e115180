"""Compare data quality checks and reports with hand-calculated results on small synthetic data."""

import pytest

from shipgauge import View
from shipgauge.analysis import impact, lead_time
from shipgauge.jobs import findings, profiling
from shipgauge.reports import delivery, kpis, quality, scorecard, validation
from tests.compare import assert_rows_equal
from tests.marketplace import (
    TOO_EARLY,
    customer,
    item,
    order,
    review,
    seller,
    write_staging,
)

# Each order ID lists the checks the row fails. For passing rows, it describes the case covered.
ORDERS = [
    order("passes"),
    order("1", delivered=None),
    order("no status, no date", status=None, delivered=None),
    order("2"),
    order("3"),
    order(None),
    order("4", "2018-03"),
    order("4 ", None),
    order("5", approved="2018-03-03 12:00:01"),
    order("at the same second", "2018-03-03 12:00:00", approved="2018-03-03 12:00:00"),
    order("6", "2018-04-01", approved=None),
    order("7", delivered="2018-03-03 11:59:59"),
    order("never handed over", carrier=None),
    order("8", status="shipped"),
    order("no status", status=None),
    order("5 6 8", status="canceled", carrier=TOO_EARLY),
]


@pytest.fixture(scope="module")
def faulty(tmp_path_factory):
    order_ids = [row[0] for row in ORDERS]
    items = [item(key) for key in order_ids if key != "2"]
    items += [item("passes", price=price) for price in ("0.01", "0", "-1", None, "1,5")]
    items += [item("passes", "unlisted"), item("passes", None)]
    reviews = [
        review(key, "5", f"r{n}") for n, key in enumerate(order_ids) if key != "3"
    ]
    reviews += [reviews[0], review("passes", "1", "r0"), review("passes", "5", None)]
    categories = {"passes": "casa", "11": None, "12": "pc_gamer", "11 12": "outra"}
    return write_staging(
        tmp_path_factory.mktemp("faulty"),
        orders=ORDERS,
        order_items=items,
        order_reviews=reviews,
        sellers=[seller("s1")] * 2,
        products=[(key, category, "1") for key, category in categories.items()],
        category_translation=[("casa", "home")],
    )


def test_findings_list_failing_rows_per_check(spark, faulty):
    assert_rows_equal(
        findings.dq_order_findings(spark, faulty).drop("order_status"),
        [
            *[(1, "1"), (2, "2"), (2, None), (3, "3"), (3, None), (4, "4"), (4, "4 ")],
            *[
                (5, "5"),
                (5, "5 6 8"),
                (6, "6"),
                (6, "5 6 8"),
                (7, "7"),
                (8, "8"),
                (8, "5 6 8"),
            ],
        ],
    )
    assert_rows_equal(
        findings.dq_item_findings(spark, faulty).select(
            "check_id", "seller_id", "price_brl"
        ),
        [(9, "s1", price) for price in (0, -1, None, None)]
        + [(13, "unlisted", 10), (13, None, 10)],
    )
    assert_rows_equal(
        findings.dq_product_findings(spark, faulty).select("check_id", "product_id"),
        [(11, "11"), (11, "11 12"), (12, "12"), (12, "11 12")],
    )


def test_dq_report_counts_failed_and_total_rows(spark, faulty):
    failed_counts = [1, 2, 2, 2, 2, 2, 1, 2, 4, 3, 2, 2, 2]
    total_counts = [16] * 8 + [22, 18, 4, 4, 22]
    report_df = quality.dq_report(spark, faulty).select(
        "check_id", "failed_rows", "total_rows"
    )
    assert_rows_equal(report_df, zip(range(1, 14), failed_counts, total_counts))


def test_duplicate_keys(spark, faulty):
    assert_rows_equal(
        profiling.dq_duplicate_keys(spark, faulty),
        [
            ("orders.order_id", None, 1, 1, 1),
            ("order_reviews.review_id", "r0", 3, 2, 2),
            ("order_reviews.review_id", None, 1, 1, 1),
            ("sellers.seller_id", "s1", 2, 1, 1),
        ],
    )


def test_monthly_quality_trend(spark, faulty):
    march_failures = {1: 1, 2: 2, 3: 2, 5: 2, 6: 1, 7: 1, 8: 2}
    expected = [
        ("2018-03", check_id, count, 13, count / 13)
        for check_id, count in march_failures.items()
    ]
    expected += [("2018-04", 6, 1, 1, 1.0), (None, 4, 2, 2, 1.0)]
    assert_rows_equal(findings.dq_monthly_trend(spark, faulty), expected)


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    """Stage suppliers with revenues (500, 300, 150, 50, null) and late handovers (10, 0, 20, 1, 0)."""
    return write_staging(
        tmp_path_factory.mktemp("market"),
        orders=[
            order("fine"),
            order("bad", customer="c2", delivered="2018-03-20"),
            order("slow", "2018-02-27", delivered="2018-03-16"),
            order(
                "empty", customer="c2", approved="2018-03-02", delivered="2018-03-17"
            ),
        ],
        order_items=[
            *[item("fine", "red", "25")] * 10,
            *[item("bad", "red", "25", limit=TOO_EARLY)] * 6,
            *[item("slow", "red", "25", limit=TOO_EARLY)] * 4,
            *[item("fine", "green", "15")] * 20,
            *[item("fine", "minor", "7.50", limit=TOO_EARLY)] * 20,
            item("bad", None, "50", limit=TOO_EARLY),
            item("fine", "unpriced", None),
        ],
        order_reviews=[review("fine", "5"), review("bad", "1")],
        customers=[customer("c1"), customer("c2", "RJ")],
        sellers=[
            seller("red", "MG"),
            *map(seller, ["green", "minor", "unpriced", "idle"]),
        ],
    )


def test_abc_summary(spark, market):
    assert_rows_equal(
        scorecard.abc_summary(spark, market),
        [
            ("A", 2, 0.4, 800, 0.8),
            ("B", 1, 0.2, 150, 0.15),
            ("C", 1, 0.2, 50, 0.05),
            (None, 1, 0.2, None, None),
        ],
    )
    filtered_df = scorecard.abc_summary(
        spark, market, View().for_suppliers("green", "minor")
    )
    assert_rows_equal(
        filtered_df, [("A", 1, 0.5, 300, 2 / 3), ("B", 1, 0.5, 150, 1 / 3)]
    )


def test_segment_matrix(spark, market):
    cells = [("A", "Red", 1, 1), ("A", "Green", 1, 1), ("B", "Red", 1, 1)]
    cells += [("none", "Green", 1, 0), ("none", "none", 1, 0)]
    margins = [
        ("A", "all", 2, 2),
        ("B", "all", 1, 1),
        ("none", "all", 2, 0),
        ("all", "all", 5, 3),
    ]
    margins += [("all", "Red", 2, 2), ("all", "Green", 2, 1), ("all", "none", 1, 0)]
    assert_rows_equal(scorecard.segment_matrix(spark, market), cells + margins)


def test_red_and_critical_suppliers(spark, market):
    assert_rows_equal(
        scorecard.red_supplier_impact(spark, market),
        [("red", 2, 650, 0.65, 30, 30 / 31), ("red_a", 1, 500, 0.5, 10, 10 / 31)],
    )
    critical_df = scorecard.critical_suppliers(spark, market)
    assert_rows_equal(critical_df, [("red", "MG", 20, 500, 1, 0.5, 10, 2.0, 6 / 16)])
    assert_rows_equal(
        validation.validate_scorecard_counts(spark, market), [(2, 1, 1, 3, 2)]
    )


def test_late_order_decomposition(spark, market):
    assert_rows_equal(
        delivery.late_order_decomposition(spark, market),
        [
            (0, None, None, 3, 1, None),
            (1, "RJ", None, 2, 1, 2 / 3),
            (1, "SP", None, 1, 2, 1 / 3),
            (2, "RJ", "2018-03", 2, 1, 1.0),
            (2, "SP", "2018-02", 1, 1, 1.0),
        ],
    )


def test_supplier_complaint_cost(spark, market):
    assert_rows_equal(
        impact.supplier_complaint_cost(spark, market),
        [("red", 3, 2, 2, 1, 150), ("minor", 1, 1, 0, 0, 0), (None, 1, 1, 1, 1, 50)],
    )


def test_lane_performance(spark, market):
    assert_rows_equal(
        impact.lane_performance(spark, market),
        [
            ("MG", "SP", 14, 2, 1, 10 / 14, 10 / 14, 0.0, 14),
            ("MG", "RJ", 6, 1, 1, 0.0, 0.0, 1.0, 6),
            ("SP", "SP", 41, 1, 0, 21 / 41, 1.0, 0.0, 41),
            (None, "RJ", 1, 1, 1, 0.0, 0.0, 1.0, 1),
        ],
    )


def test_lead_time_breakdown(spark, market):
    assert_rows_equal(
        lead_time.lead_time_breakdown(spark, market),
        [
            ("2018-03", 1, 1, 0.0, 2.0, 7.0),
            ("2018-03", 0, 2, 0.5, 1.5, 15.5),
            ("2018-02", 0, 1, 2.0, 2.0, 13.0),
        ],
    )


def test_volume_kpis_count_distinct_suppliers_and_orders_at_every_grain(spark, staged):
    dates_by_order = {"a": ["2017-12-01", "2018-01-01"], "b": ["2018-02-01"]}
    dates_by_order |= {"c": [None], "d": ["2018-03-01"]}
    priced_items = [item("a", price="9"), item("b", price="9"), item("b", None, "9")]
    folder = staged(
        orders=[
            order(key, day) for key, days in dates_by_order.items() for day in days
        ],
        order_items=[*priced_items, item("c", price=None)],
    )
    assert_rows_equal(
        kpis.volume_kpis(spark, folder),
        [
            ("month", "2017-12", 1, 1, 9, 1, 1, 9.0, 0.1),
            ("month", "2018-01", 1, 1, 9, 1, 1, 9.0, 0.1),
            ("month", "2018-02", 1, 2, 18, 2, 2, 18.0, 0.1),
            ("month", "2018-03", 1, 0, None, None, 0, None, None),
            ("month", "unknown", 1, 1, None, 1, 1, None, 1.0),
            ("year", "2017", 1, 1, 9, 1, 1, 9.0, 0.1),
            ("year", "2018", 3, 3, 27, 3, 2, 13.5, 0.1),
            ("year", "unknown", 1, 1, None, 1, 1, None, 1.0),
            ("all", "all", 5, 5, 36, 5, 2, 12.0, 5 / 41),
        ],
    )
