"""The staged rows behind the quality checks, so that they can be fixed at the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipgauge.functions.dates import date_attribute
from shipgauge.functions.ratios import ratio
from shipgauge.operators.joins import skew_safe_join
from shipgauge.plans.checks import get_failing_rows
from shipgauge.plans.core import CoreTables, clean_products
from shipgauge.sources.staging import Staging


def dq_order_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order row and failed check.

    The checks cover missing fulfillment steps, items or reviews, and inconsistent values.
    """
    core = CoreTables(Staging(spark, data_dir))
    return get_failing_rows(core, "orders", core.orders).select(
        "check_id", "order_id", "order_status"
    )


def dq_item_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per item row and failed check (invalid price or unknown seller)."""
    core = CoreTables(Staging(spark, data_dir))
    findings = get_failing_rows(core, "order_items", core.order_items)
    return findings.select(
        "check_id", "order_id", "order_item_id", "seller_id", "price_brl"
    )


def dq_product_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product and failed check (missing category or category translation)."""
    staging = Staging(spark, data_dir)
    products = clean_products(
        staging.read("products"),
        staging.read("category_translation"),
        "product_category_name",
    )
    findings = get_failing_rows(CoreTables(staging), "products", products)
    return findings.select(
        "check_id", "product_id", "product_category_name", "category"
    )


def dq_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order check's failure rate by purchase month, to show when source issues arose.

    Month and check combinations with no failures are omitted. Orders without a purchase date are
    grouped under a null month.
    """
    core = CoreTables(Staging(spark, data_dir))
    orders = core.orders.select("*", date_attribute("month_start", "purchase_ts"))
    failure_counts = (
        get_failing_rows(core, "orders", orders)
        .groupBy("month_start", "check_id")
        .agg(F.count("*").alias("failed_rows"))
    )
    monthly_totals = orders.groupBy("month_start").agg(F.count("*").alias("total_rows"))
    return skew_safe_join(
        failure_counts, monthly_totals, "month_start", nulls_match=True
    ).select(
        date_attribute("year_month", "month_start"),
        "check_id",
        "failed_rows",
        "total_rows",
        ratio("failed_rows", "total_rows").alias("failure_rate"),
    )
