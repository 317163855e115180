"""Tests for parsing, cleaning and row-level rules, using hand-computed expected values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shipgauge.functions.parsing import (
    parse_decimal,
    parse_integer,
    parse_leading_date,
    parse_time,
)
from shipgauge.functions.ratios import percentage, ratio
from shipgauge.jobs import layers
from shipgauge.operators.frames import create_literal_df
from shipgauge.policy import Policy
from tests.compare import assert_rows_equal
from tests.marketplace import item, order, review

# The malformed inputs below are synthetic.
PARSER_CASES = {
    parse_time: {
        "2018-03-01 10:20:30": datetime(2018, 3, 1, 10, 20, 30),
        "  2018-03-01 ": datetime(2018, 3, 1),
        "2017-12-31 23:59:59.5": datetime(2018, 1, 1),
        "2017-12-31 23:59:59.4999999999": datetime(2017, 12, 31, 23, 59, 59),
        "2017-10-15 00:30:00": datetime(
            2017, 10, 15, 0, 30
        ),  # DST gap in the session time zone
        "0001-01-01": datetime(1, 1, 1),
        "1582-10-10 12:00:00": datetime(1582, 10, 10, 12),
        "9999-12-31 23:59:59.999": datetime(9999, 12, 31, 23, 59, 59),
        **dict.fromkeys(
            ["0000-01-01", "2018-02-30", "2018-03", "2018-3-1", "2018-03-01T10:00:00"]
        ),
        **dict.fromkeys(
            ["2018-03-01 24:00:00", "2018-03-01 10:00:60", "2018-03-01 10:00"]
        ),
        **dict.fromkeys(
            ["2018-03-01 10:00:00.", "2018-03-01\n", "\t2018-03-01", "now", "", None]
        ),
    },
    parse_leading_date: {
        "2018-03-01": date(2018, 3, 1),
        "2018-03-01 (est.)": date(2018, 3, 1),
        "2018-03-0199": date(2018, 3, 1),
        **dict.fromkeys(
            [" 2018-03-01", "2018-02-30", "2018-3-1  ", "0000-01-01", "2018", None]
        ),
    },
    parse_integer: {
        "001": 1,
        " +7 ": 7,
        "-2147483648": -(2**31),
        "0" * 30 + "5": 5,
        **dict.fromkeys(
            ["2147483648", "1.0", "1.5", "1\t", "1\n", "- 1", "٣", "x", "", None]
        ),
    },
    parse_decimal: {
        "59": Decimal("59.00"),
        " 59.905 ": Decimal("59.91"),
        "-0.005": Decimal("-0.01"),
        "5.": Decimal("5.00"),
        "+.5": Decimal("0.50"),
        "1.004" + "9" * 50: Decimal("1.00"),
        "09999999999.994": Decimal("9999999999.99"),
        **dict.fromkeys(
            ["9999999999.995", "59,90", "R$ 5", "1.2E+3", "1.2.3", ".", "NaN", None]
        ),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parse", PARSER_CASES, ids=lambda parse: parse.__name__)
def test_parsing(spark, configure, parse, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    input_df = create_literal_df(
        spark, [(text,) for text in PARSER_CASES[parse]], "text string"
    )
    assert dict(input_df.select("text", parse("text")).collect()) == PARSER_CASES[parse]


def test_ratio_and_percentage_round_half_up(spark):
    halves_df = spark.range(10_000).withColumn(
        "half", ratio(2 * F.col("id") + 1, F.lit(20_000))
    )
    expected = F.col("id") + 1
    is_correct = (F.round("half", 4) == expected / 10_000) & (
        percentage("half") * 100 == expected
    )
    assert halves_df.where(~is_correct).isEmpty()


def test_category_falls_back_from_translation_to_override_to_unknown(spark, staged):
    categories = ["casa", "pc_gamer", "Casa", "sem_nome", None]
    data_dir = staged(
        products=[(f"p{n}", name, "250") for n, name in enumerate(categories)],
        category_translation=[("casa", "home"), ("casa", "home"), ("sem_nome", None)],
    )
    expected = [
        ("home", 0),
        ("pc_gamer", 1),
        ("unknown", 1),
        ("unknown", 1),
        ("unknown", 0),
    ]
    assert_rows_equal(
        layers.core_products(spark, data_dir),
        [(f"p{n}", *row, 250) for n, row in enumerate(expected)],
    )


def test_review_aggregation_keeps_min_score(spark, staged):
    scores = {"a": ["5", "1", "x"], "b": ["4.5", "100"], None: [None]}
    data_dir = staged(
        order_reviews=[review(key, s) for key, values in scores.items() for s in values]
    )
    assert_rows_equal(
        layers.core_order_reviews(spark, data_dir),
        [("a", 1, 3.0, 3), ("b", 100, 4.5, 2), (None, None, None, 1)],
    )


def test_on_time_delivery_compares_dates_regardless_of_status(spark, staged):
    data_dir = staged(
        orders=[
            order("last second", delivered="2018-03-15 23:59:59", status=" Delivered "),
            order("midnight", delivered="2018-03-16 00:00:00", status="unavailable"),
            order(
                "before purchase", delivered="2018-03-01 09:59:59", status="delivered\t"
            ),
            order("under way", delivered=None, status=None),
        ]
    )
    columns = [
        "is_delivered",
        "is_canceled",
        "delivery_on_time",
        "days_late",
        "lead_time_days",
    ]
    assert_rows_equal(
        layers.fact_orders(spark, data_dir).select("order_id", *columns),
        [
            ("last second", 1, 0, 1, 0, 14),
            ("midnight", 0, 1, 0, 1, 15),
            ("before purchase", 0, 0, 1, -14, None),
            ("under way", 0, 0, None, None, None),
        ],
    )


def test_on_time_handover_uses_second_precision(spark, staged):
    data_dir = staged(
        orders=[
            order(
                "overnight",
                approved="2018-03-02 23:59:00",
                carrier="2018-03-03 00:01:00",
            ),
            order(
                "backwards",
                approved="2018-03-03 01:01:01",
                carrier="2018-03-03 00:01:01",
            ),
        ],
        order_items=[
            item(key, limit="2018-03-03 00:01:00")
            for key in ("overnight", "backwards", "orphan")
        ],
    )
    items_df = layers.fact_order_items(spark, data_dir)
    assert_rows_equal(
        items_df.select("order_id", "handover_on_time", "seller_processing_days"),
        [("overnight", 1, 1), ("backwards", 0, None)],
    )


def test_null_join_keys_do_not_match_and_duplicates_are_preserved(spark, staged):
    data_dir = staged(
        orders=[order("twice"), order("twice"), order(None)],
        order_items=[item("twice"), item("twice", price="n/a"), item(None)],
        order_reviews=[review("twice", "3"), review(None, "1")],
    )
    orders_df = layers.fact_orders(spark, data_dir, Policy(complaint_score=3))
    assert_rows_equal(
        orders_df.select("order_id", "is_complaint", "item_count", "order_value_brl"),
        [("twice", 1, 2, Decimal("10.00"))] * 2 + [(None, None, 0, Decimal("0.00"))],
    )
    assert layers.fact_order_items(spark, data_dir).count() == 4


def test_publish_replaces_existing_views(spark, staged):
    for count in (1, 3):
        layers.publish_core_layer(spark, staged(orders=[order("o", "n/a")] * count))
        staging_df = spark.sql("SELECT order_purchase_timestamp FROM stg_orders")
        assert_rows_equal(staging_df, [("n/a",)] * count)
        assert_rows_equal(
            spark.sql("SELECT purchase_ts FROM core_orders"), [(None,)] * count
        )
