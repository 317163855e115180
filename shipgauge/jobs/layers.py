"""Expose a data directory's core tables, dimensions and facts as DataFrames and SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipgauge.concurrency import map_concurrently
from shipgauge.operators.frames import unpivot_values, union_by_name
from shipgauge.plans.core import CORE_TABLES, CoreTables
from shipgauge.plans.facts import aggregate_items_by_order
from shipgauge.plans.star import open_star_schema
from shipgauge.policy import DEFAULT_POLICY, Policy
from shipgauge.sources.staging import Staging


def core_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged orders with normalized statuses and parsed timestamps."""
    return CoreTables(Staging(spark, data_dir)).orders


def core_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged items with parsed line number, shipping deadline, price and freight."""
    return CoreTables(Staging(spark, data_dir)).order_items


def core_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged customers with the state in uppercase."""
    return CoreTables(Staging(spark, data_dir)).customers


def core_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged seller rows with the state in uppercase."""
    return CoreTables(Staging(spark, data_dir)).sellers


def core_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged products with their English category and parsed weight."""
    return CoreTables(Staging(spark, data_dir)).products


def core_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum score, mean score and review count for each reviewed order."""
    return CoreTables(Staging(spark, data_dir)).order_reviews


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplier dimension: one row per known seller, with city and state."""
    return open_star_schema(spark, data_dir).published("dim_seller")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension: the buyer, city and state for each order's customer ID."""
    return open_star_schema(spark, data_dir).published("dim_customer")


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension: each product's English category and weight."""
    return open_star_schema(spark, data_dir).published("dim_product")


def order_item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate item count, value and freight by order ID, including IDs with no matching order."""
    return aggregate_items_by_order(core_order_items(spark, data_dir))


def fact_orders(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return all orders with status, on-time and complaint flags, lead time and item totals."""
    return open_star_schema(spark, data_dir, policy).published("fact_orders")


def fact_order_items(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return items that match an order, with handover status, processing time and order outcome."""
    return open_star_schema(spark, data_dir, policy).published("fact_order_items")


def publish_views(staging: Staging) -> None:
    """Create or replace temp views ``stg_<table>`` and ``core_<table>`` without copying data."""
    spark, core = staging.spark, CoreTables(staging)
    existing_tables = staging.present_tables()
    for name, df in zip(
        existing_tables,
        map_concurrently(spark, staging.read_as_loaded, existing_tables),
    ):
        df.createOrReplaceTempView(f"stg_{name}")
    for name in CORE_TABLES:
        core.table(name).createOrReplaceTempView(f"core_{name}")


def publish_core_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the staging and core views, and return row and null counts per core column."""
    publish_views(Staging(spark, data_dir))

    def profile_view(view_name: str) -> DataFrame:
        view = spark.table(view_name)
        null_count_exprs = [
            f"count(*) - count({name}) AS {name}" for name in view.columns
        ]
        columns_by_name = {name: F.col(name) for name in view.columns}
        return view.selectExpr("count(*) AS row_count", *null_count_exprs).select(
            F.lit(view_name).alias("view_name"),
            "row_count",
            unpivot_values(columns_by_name, "column_name", "null_count"),
        )

    column_metrics = union_by_name(profile_view(f"core_{name}") for name in CORE_TABLES)
    return column_metrics.select("view_name", "column_name", "row_count", "null_count")
