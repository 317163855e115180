"""Core layer: typed and cleaned staging tables. Invalid values become null; their rows are kept."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipgauge.functions.parsing import (
    parse_decimal,
    parse_integer,
    parse_leading_date,
    parse_time,
)
from shipgauge.functions.ratios import money_ratio
from shipgauge.operators.joins import skew_safe_join
from shipgauge.sources.staging import Staging

CORE_TABLES = (
    "orders",
    "order_items",
    "customers",
    "sellers",
    "products",
    "order_reviews",
)
ORDER_COLUMNS = {
    "order_id": "string",
    "customer_id": "string",
    "order_status": "string",
    "purchase_ts": "timestamp_ntz",
    "approved_ts": "timestamp_ntz",
    "delivered_carrier_ts": "timestamp_ntz",
    "delivered_customer_ts": "timestamp_ntz",
    "estimated_delivery_date": "date",
}

UNKNOWN_CATEGORY = "unknown"
# English names for the two categories known to be missing from the translation table.
CATEGORY_OVERRIDES = {
    "pc_gamer": "pc_gamer",
    "portateis_cozinha_e_preparadores_de_alimentos": "portable_kitchen_and_food_preparers",
}


def clean_orders(raw: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Normalise order status and parse dates and timestamps, placing ``passthrough_cols`` first."""
    return raw.select(
        *passthrough_cols,
        "order_id",
        "customer_id",
        F.lower(F.trim("order_status")).alias("order_status"),
        parse_time("order_purchase_timestamp").alias("purchase_ts"),
        parse_time("order_approved_at").alias("approved_ts"),
        parse_time("order_delivered_carrier_date").alias("delivered_carrier_ts"),
        parse_time("order_delivered_customer_date").alias("delivered_customer_ts"),
        parse_leading_date("order_estimated_delivery_date").alias(
            "estimated_delivery_date"
        ),
    )


def clean_items(raw: DataFrame) -> DataFrame:
    """Parse each order item's line number, shipping limit, price and freight."""
    return raw.select(
        "order_id",
        parse_integer("order_item_id").alias("order_item_id"),
        "product_id",
        "seller_id",
        parse_time("shipping_limit_date").alias("shipping_limit_ts"),
        parse_decimal("price").alias("price_brl"),
        parse_decimal("freight_value").alias("freight_brl"),
    )


def _address_exprs(prefix: str) -> list[str]:
    return [
        f"{prefix}_zip_code_prefix AS zip_prefix",
        f"{prefix}_city AS city",
        f"upper({prefix}_state) AS state",
    ]


def clean_customers(raw: DataFrame) -> DataFrame:
    """Select customer IDs and addresses. The state is upper-cased; no values are trimmed."""
    return raw.selectExpr(
        "customer_id", "customer_unique_id", *_address_exprs("customer")
    )


def clean_sellers(raw: DataFrame) -> DataFrame:
    """Select seller IDs and addresses, cleaned as for customers. Duplicates are kept."""
    return raw.selectExpr("seller_id", *_address_exprs("seller"))


def clean_products(
    raw: DataFrame, translation: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Translate product categories to English, falling back to an override, then to unknown."""
    category_lookup = translation.groupBy("product_category_name").agg(
        F.min("product_category_name_english").alias("english")
    )
    original = F.col("product_category_name")
    overrides = F.create_map(*map(F.lit, chain(*CATEGORY_OVERRIDES.items())))
    category = F.coalesce(
        "english", F.try_element_at(overrides, original), F.lit(UNKNOWN_CATEGORY)
    )
    is_untranslated = original.isNotNull() & F.col("english").isNull()
    return skew_safe_join(raw, category_lookup, "product_category_name").select(
        *passthrough_cols,
        "product_id",
        category.alias("category"),
        is_untranslated.cast("int").alias("category_not_translated"),
        parse_integer("product_weight_g").alias("weight_g"),
    )


def aggregate_reviews_by_order(raw: DataFrame) -> DataFrame:
    """Aggregate reviews to one row per order, using the minimum score as a conservative rating."""
    scores = raw.select(
        "order_id",
        parse_integer("review_score").alias("whole"),
        parse_decimal("review_score", whole_digits=2).alias("exact"),
    )
    return scores.groupBy("order_id").agg(
        F.min("whole").alias("review_score_min"),
        money_ratio(F.sum("exact"), F.count("exact")).alias("review_score_avg"),
        F.count("*").alias("review_count"),
    )


@dataclass(frozen=True)
class CoreTables:
    """Core tables backed by a staging directory. Each table is loaded lazily on first access."""

    staging: Staging

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def orders(self) -> DataFrame:
        return clean_orders(self.staging.read("orders"))

    @cached_property
    def order_items(self) -> DataFrame:
        return clean_items(self.staging.read("order_items"))

    @cached_property
    def customers(self) -> DataFrame:
        return clean_customers(self.staging.read("customers"))

    @cached_property
    def sellers(self) -> DataFrame:
        return clean_sellers(self.staging.read("sellers"))

    @cached_property
    def products(self) -> DataFrame:
        read = self.staging.read
        return clean_products(read("products"), read("category_translation"))

    @cached_property
    def order_reviews(self) -> DataFrame:
        return aggregate_reviews_by_order(self.staging.read("order_reviews"))
