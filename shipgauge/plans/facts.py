"""Build the order and order item fact tables.

Customer metrics need order grain and supplier metrics need item grain. Neither table can replace
the other: orders without items, most of them canceled, do not exist at item grain.

Reviews and items are aggregated to one row per order before joining to orders, which preserves the
grain. The full fact build aggregates them together so the wide order rows are shuffled only once.
Reports join them separately, which lets Spark prune an unused join along with its scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipgauge.functions.parsing import parse_integer
from shipgauge.functions.ratios import or_zero
from shipgauge.functions.rules import (
    HANDOVER_RULES,
    ORDER_RULES,
    is_complaint,
    rule_columns,
)
from shipgauge.operators.frames import union_by_name
from shipgauge.operators.joins import skew_safe_join
from shipgauge.plans.core import CoreTables
from shipgauge.plans.schemas import CUSTOMER_STATE, ITEMS, ORDERS, get_table_columns
from shipgauge.policy import Policy

SUMMARY_COLUMNS = {
    "order_id": "string",
    "item_count": "bigint",
    "order_value_brl": "decimal(22,2)",
    "freight_brl": "decimal(22,2)",
    "review_score_min": "int",
    "review_count": "bigint",
}


def with_order_rules(orders: DataFrame) -> DataFrame:
    """Add derived dates, status flags, the on-time flag and durations to core orders."""
    return orders.select("*", *rule_columns(ORDER_RULES))


def aggregate_items_by_order(items: DataFrame) -> DataFrame:
    """Aggregate core items into an item count, total value and total freight per order."""
    return items.groupBy("order_id").agg(
        F.count("*").alias("item_count"),
        F.sum("price_brl").alias("order_value_brl"),
        F.sum("freight_brl").alias("freight_brl"),
    )


def build_order_summaries(core: CoreTables) -> DataFrame:
    """Aggregate items and reviews by order ID in a single shuffle."""
    items = core.order_items.selectExpr(
        "order_id", "price_brl", "freight_brl", "true AS is_item"
    )
    score = parse_integer("review_score").alias("score")
    reviews = core.staging.read("order_reviews").select("order_id", score)
    return (
        union_by_name([items, reviews])
        .groupBy("order_id")
        .agg(
            F.count("is_item").alias("item_count"),
            F.sum("price_brl").alias("order_value_brl"),
            F.sum("freight_brl").alias("freight_brl"),
            F.min("score").alias("review_score_min"),
            F.count_if(F.isnull("is_item")).alias("review_count"),
        )
    )


def build_handovers(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Join each core item to every matching order row and add the carrier handover columns.

    The carrier timestamp is recorded per order, so all suppliers of an order share it.
    """
    return skew_safe_join(items, orders, "order_id", "inner").select(
        "*", *rule_columns(HANDOVER_RULES)
    )


def order_fact(
    orders: DataFrame,
    summaries: Sequence[DataFrame],
    policy: Policy,
    *extra_columns: str,
) -> DataFrame:
    """Build the order fact with one row per core order row, appending ``extra_columns``.

    Together, ``summaries`` must provide the columns returned by ``build_order_summaries``.
    """
    df = with_order_rules(orders)
    for summary in summaries:
        df = skew_safe_join(df, summary, "order_id")
    derived = {
        name: or_zero(name) for name in ("item_count", "order_value_brl", "freight_brl")
    }
    derived["is_complaint"] = is_complaint("review_score_min", policy.complaint_score)
    return df.withColumns(derived).selectExpr(
        *get_table_columns(ORDERS), *extra_columns
    )


def with_customer_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's state to each order, or null if there is no matching customer."""
    states = customers.select("customer_id", F.col("state").alias(CUSTOMER_STATE))
    return skew_safe_join(orders, states, "customer_id")


def build_item_fact(items: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Build the item fact: one row per core item with a matching order, for any status or seller.

    Order outcome columns come from the order fact, as does the customer's state if present.
    """
    state_columns = [CUSTOMER_STATE] if CUSTOMER_STATE in fact_orders.columns else []
    handovers = build_handovers(items, fact_orders.drop("freight_brl"))
    return handovers.selectExpr(*get_table_columns(ITEMS), *state_columns)
