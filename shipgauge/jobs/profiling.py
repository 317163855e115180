"""Read-only data profiling of a staged export, before any business rules are applied."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipgauge.concurrency import map_concurrently
from shipgauge.operators.census import (
    count_duplicates,
    count_unmatched,
    find_duplicate_keys,
)
from shipgauge.operators.frames import column_named, unpivot_values, union_by_name
from shipgauge.plans.core import clean_orders
from shipgauge.sources.staging import STANDARD_TABLES, Staging

# Keys that should be unique, although the export does not enforce it.
UNENFORCED_KEYS = {
    "orders": "order_id",
    "order_reviews": "review_id",
    "sellers": "seller_id",
}

WIDTH_HEADROOM = 1.5
MIN_WIDTH = 50
MAX_WIDTH = 4000


def _unpivot_metrics(
    counts: DataFrame, subject: Column, metrics: Sequence[str]
) -> DataFrame:
    unpivoted = unpivot_values(
        {name: F.col(name) for name in metrics}, "metric", "metric_value"
    )
    return counts.select(subject.alias("subject"), unpivoted).select(
        "metric", "subject", "metric_value"
    )


def row_counts(staging: Staging, tables: Sequence[str] = STANDARD_TABLES) -> DataFrame:
    """Count the rows in each table."""
    return union_by_name(
        staging.read(table).selectExpr(
            "'row_count' AS metric", f"'{table}' AS subject", "count(*) AS metric_value"
        )
        for table in tables
    )


def statuses(staging: Staging) -> DataFrame:
    """Count orders and missing milestone timestamps for each raw status value."""
    counts = (
        staging.read("orders")
        .groupBy("order_status")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.isnull("order_approved_at")).alias("missing_approved"),
            F.count_if(F.isnull("order_delivered_carrier_date")).alias(
                "missing_carrier"
            ),
            F.count_if(F.isnull("order_delivered_customer_date")).alias(
                "missing_customer"
            ),
        )
    )
    return _unpivot_metrics(counts, F.col("order_status"), counts.columns[1:])


def implausible_times(staging: Staging) -> DataFrame:
    """Count non-null purchase timestamps that fail to parse, and out-of-order milestones."""
    counts = clean_orders(
        staging.read("orders"), "order_purchase_timestamp"
    ).selectExpr(
        "count(order_purchase_timestamp) - count(purchase_ts) AS invalid_purchase_ts",
        "count_if(delivered_customer_ts < purchase_ts) AS delivered_before_purchase",
        "count_if(delivered_carrier_ts < approved_ts) AS carrier_before_approval",
    )
    return _unpivot_metrics(counts, F.lit("orders"), counts.columns)


def duplicates(staging: Staging) -> DataFrame:
    """Count duplicates for each unenforced key: the rows beyond the first per non-null value."""
    return union_by_name(
        count_duplicates(staging.read(table), key).selectExpr(
            "'duplicates' AS metric",
            f"'{table}.{key}' AS subject",
            "surplus_rows AS metric_value",
        )
        for table, key in UNENFORCED_KEYS.items()
    )


def orphans(staging: Staging) -> DataFrame:
    """Count items whose seller or product key is null or missing from the parent table."""

    def count_orphans(parent: str) -> DataFrame:
        parent_tables = {f"items_without_{parent}": staging.read(f"{parent}s")}
        counts = count_unmatched(
            staging.read("order_items"), f"{parent}_id", parent_tables
        )
        return _unpivot_metrics(counts, F.lit("order_items"), list(parent_tables))

    return union_by_name([count_orphans("seller"), count_orphans("product")])


def profile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all staging table profiles into one report, with one row per metric and subject."""
    staging = Staging(spark, data_dir)
    profilers = (row_counts, statuses, implausible_times, duplicates, orphans)
    return union_by_name(profiler(staging) for profiler in profilers)


def profile_text_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged column's max length in code points and a suggested width with headroom."""
    staging = Staging(spark, data_dir)
    tables = staging.present_tables()
    if not tables:
        raise FileNotFoundError(f"there are no staging tables in {data_dir}")

    def compute_max_lengths(table: str) -> DataFrame:
        df = staging.read_as_loaded(table)
        maxima = df.agg(
            *(F.max(F.length(column_named(c))).alias(c) for c in df.columns)
        )
        length_exprs = {
            name: F.coalesce(column_named(name), F.lit(0)) for name in df.columns
        }
        return maxima.select(
            F.lit(table).alias("table_name"),
            unpivot_values(length_exprs, "column_name", "longest"),
        )

    width_expr = (
        f"least(greatest(ceil(longest * {WIDTH_HEADROOM}), {MIN_WIDTH}), {MAX_WIDTH})"
    )
    max_lengths = union_by_name(map_concurrently(spark, compute_max_lengths, tables))
    return max_lengths.selectExpr("*", f"int({width_expr}) AS width")


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or null order, review and seller keys.

    One distinct row per key indicates exact duplicates; more than one indicates conflicting rows.
    """
    staging = Staging(spark, data_dir)
    return union_by_name(
        find_duplicate_keys(staging.read_as_loaded(table), key).selectExpr(
            f"'{table}.{key}' AS key_column", "*"
        )
        for table, key in UNENFORCED_KEYS.items()
    )
