"""Tests for catalog publishing, the quality gate, key integrity and payment reconciliation."""

from datetime import date
from decimal import Decimal

import pytest

from shipgauge import Period
from shipgauge.jobs.catalog import LAYERS, publish_catalog
from shipgauge.jobs.gate import QualityGatedFacts, gated_daily_load
from shipgauge.jobs.integrity import validate_star_model
from shipgauge.jobs.payments import reconcile_payments
from shipgauge.plans.schemas import FACTS, ITEMS, ORDERS
from shipgauge.sources.upsert_table import UpsertTable
from tests.compare import assert_matches_sql, assert_rows_equal, fetch_sql_rows
from tests.marketplace import (
    customer,
    item,
    generate_dirty_marketplace,
    order,
    review,
    seller,
)

FIRST, SECOND = date(2018, 2, 1), date(2018, 2, 2)


def test_published_layers_are_queryable_from_new_session(
    spark, odd_dir, staged, tmp_path
):
    spark.sql("CREATE DATABASE shop_core")
    spark.sql("CREATE VIEW shop_core.theirs AS SELECT 1 AS kept")
    catalog_rows = publish_catalog(
        spark, odd_dir, f"{tmp_path}/it's here", "shop"
    ).collect()
    new_session = spark.newSession()
    raw = generate_dirty_marketplace()
    stats_sql = "SELECT table_name, row_count, null_cells FROM result"
    mart_stats = {
        name: stats
        for name, *stats in fetch_sql_rows(odd_dir, "refresh_mart", stats_sql)
    }
    assert len(catalog_rows) == 21 == sum(map(len, LAYERS.values()))
    for layer, name, *stats, column_names in catalog_rows:
        view_df = new_session.sql(f"SELECT * FROM shop_{layer}.{name}")
        assert column_names == ",".join(sorted(view_df.columns))
        if layer == "stg":
            assert_rows_equal(view_df, raw[name])
            assert stats == [len(raw[name]), sum(row.count(None) for row in raw[name])]
        elif name in ("checks", "dim_date"):
            assert stats == mart_stats[name.replace("checks", "dq_checks")]
        else:
            assert_matches_sql(
                view_df, odd_dir, f"core_{name}" if layer == "core" else name
            )

    republished_df = publish_catalog(
        spark, staged(orders=[order("new")]), f"{tmp_path}/it's here", "shop"
    )
    single_row_tables = {
        row[:2] for row in republished_df.collect() if row.row_count == 1
    }
    assert single_row_tables == {
        ("stg", "orders"),
        ("core", "orders"),
        ("mart", ORDERS),
    }
    assert_rows_equal(
        new_session.sql("SELECT order_id FROM shop_mart.fact_orders"), [("new",)]
    )
    assert new_session.table("shop_mart.fact_order_items").isEmpty()
    assert_rows_equal(new_session.table("shop_core.theirs"), [(1,)])


def test_namespace_must_be_valid_identifier(spark, odd_dir):
    with pytest.raises(ValueError, match="namespace"):
        publish_catalog(spark, odd_dir, namespace="a; b")


def test_union_of_released_and_held_rows_equals_fact_table(spark, odd_dir, tmp_path):
    gated_daily_load(spark, odd_dir, str(tmp_path))
    for fact in FACTS:
        released_df, held_df = (
            spark.table(f"{status}_{fact}") for status in ("released", "held")
        )
        assert not released_df.isEmpty() and not held_df.isEmpty()
        assert_matches_sql(
            released_df.union(held_df.drop("failed_checks")), odd_dir, fact
        )


@pytest.fixture
def with_free_items(staged):
    """Return a factory that stages one order and 46 items (100 checks) for each given day."""

    def stage_data(free_item_counts: dict[date, int]) -> str:
        prices = {
            str(day): ["0"] * n + ["1"] * (46 - n)
            for day, n in free_item_counts.items()
        }
        return staged(
            orders=[order(day, day) for day in prices],
            order_items=[
                item(day, price=price)
                for day, day_prices in prices.items()
                for price in day_prices
            ],
            order_reviews=[review(day, "5") for day in prices],
            sellers=[seller("s1")],
        )

    return stage_data


def test_day_is_released_at_exact_threshold_and_reloaded_independently(
    spark, with_free_items, tmp_path
):
    gated_facts = QualityGatedFacts(spark, str(tmp_path))
    assert_rows_equal(
        gated_daily_load(spark, with_free_items({FIRST: 1, SECOND: 2}), str(tmp_path)),
        [
            (FIRST, 1, 46, 45, 100, 1, 0.99, "released"),
            (SECOND, 1, 46, 44, 100, 2, 0.98, "held"),
        ],
    )
    assert_rows_equal(
        gated_facts.held(ITEMS).groupBy("failed_checks").count(), [([], 44), ([9], 2)]
    )

    corrected_dir = with_free_items({FIRST: 40, SECOND: 0})
    status_df = gated_daily_load(spark, corrected_dir, str(tmp_path), [SECOND, None])
    assert_rows_equal(
        status_df.select("failed_rows", "status"), [(1, "released"), (0, "released")]
    )
    assert (
        gated_facts.released(ITEMS).count() == 92 and gated_facts.held(ORDERS).isEmpty()
    )

    first_day_dir = with_free_items({FIRST: 1})
    status_df = gated_daily_load(
        spark, first_day_dir, str(tmp_path), Period(FIRST, SECOND), Decimal(1)
    )
    assert_rows_equal(status_df.select("purchase_date", "status"), [(FIRST, "held")])
    assert (
        gated_facts.released(ORDERS).isEmpty() and gated_facts.held(ITEMS).count() == 46
    )


def test_interrupted_load_leaves_tables_unchanged(
    spark, with_free_items, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    gated_facts = QualityGatedFacts(spark, str(tmp_path))
    failing_dir = with_free_items({FIRST: 5})
    gated_daily_load(spark, with_free_items({FIRST: 0}), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "replace", raise_interrupted)
        gated_daily_load(spark, failing_dir, str(tmp_path))
    assert (gated_facts.released(ITEMS).count(), gated_facts.held(ITEMS).count()) == (
        46,
        0,
    )
    gated_daily_load(spark, failing_dir, str(tmp_path))
    assert (gated_facts.released(ITEMS).count(), gated_facts.held(ITEMS).count()) == (
        0,
        46,
    )
    assert len(list((tmp_path / ITEMS).iterdir())) == 2


def test_reports_primary_and_foreign_key_violations(spark, staged):
    data_dir = staged(
        orders=[
            order("a"),
            order("a", "1970-01-01"),
            order(None, customer=None),
            order("b", None),
        ],
        order_items=[item("a"), item("b", "unlisted", "5", position="x")],
        customers=[customer("c1")],
        sellers=[seller("s1")] * 2,
        products=[("p1", None, None)],
    )
    assert_rows_equal(
        validate_star_model(spark, data_dir),
        [
            ("key", "dim_date", "calendar_date", 1096, 0, 0, 0, 0, "PASS"),
            ("key", "dim_customer", "customer_id", 1, 0, 0, 0, 0, "PASS"),
            ("key", "dim_seller", "seller_id", 1, 0, 0, 0, 0, "PASS"),
            ("key", "dim_product", "product_id", 1, 0, 0, 0, 0, "PASS"),
            ("key", ORDERS, "order_id", 4, 3, 1, 1, 20, "FAIL"),
            ("key", ITEMS, "order_id,order_item_id", 3, 3, 1, 1, 25, "FAIL"),
            ("link", ORDERS, "purchase_date", 4, 2, 1, 1, 15, "FAIL"),
            ("link", ORDERS, "customer_id", 4, 1, 1, 0, 0, "FAIL"),
            ("link", ITEMS, "purchase_date", 3, 2, 1, 1, 15, "FAIL"),
            ("link", ITEMS, "customer_id", 3, 0, 0, 0, 0, "PASS"),
            ("link", ITEMS, "seller_id", 3, 1, 0, 1, 5, "FAIL"),
            ("link", ITEMS, "product_id", 3, 0, 0, 0, 0, "PASS"),
        ],
    )


def test_materialized_mart_reports_same_key_violations(spark, odd_dir, odd_mart):
    assert_matches_sql(
        validate_star_model(spark, odd_mart), odd_dir, "validate_star_model"
    )


def test_payment_reconciliation_classifies_each_discrepancy(spark, staged):
    payments = {
        "even": ["6", "6", "-1"],
        "over": ["11.005"],
        "under": ["10.99"],
        "odd": ["11", "x"],
    }
    payments |= {"free": ["11"], "only paid": ["3"], None: ["1"]}
    data_dir = staged(
        orders=[order("even"), order("even"), order("bare"), order(None)],
        order_items=[item(key) for key in ("even", "over", "under", "odd", None)]
        + [item("free", freight=None)],
        order_payments=[
            (key, value) for key, values in payments.items() for value in values
        ],
    )
    cent = Decimal("0.01")
    assert_rows_equal(
        reconcile_payments(spark, data_dir),
        [
            ("even", True, 1, 3, 11, 11, 0, "match"),
            ("over", False, 1, 1, 11, 11 + cent, cent, "overpaid"),
            ("under", False, 1, 1, 11, 11 - cent, -cent, "underpaid"),
            ("odd", False, 1, 2, 11, 11, 0, "unreadable"),
            ("free", False, 1, 1, 10, 11, 1, "unreadable"),
            ("only paid", False, 0, 1, 0, 3, 3, "no_items"),
            ("bare", True, 0, 0, 0, 0, 0, "no_payment"),
        ],
    )
