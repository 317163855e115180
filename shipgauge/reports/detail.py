"""Reports for the supplier detail page: supplier performance by month and category.

The tables cover all suppliers. Pass ``View().for_suppliers(id)`` to select a single supplier; the
filter is pushed down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipgauge.functions.extremes import is_highest, is_lowest
from shipgauge.functions.ratios import ratio
from shipgauge.plans.evaluate import measure
from shipgauge.plans.slicing import open_slice
from shipgauge.view import DEFAULT_VIEW, View


def supplier_detail(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return each supplier's location, volume, on-time and complaint KPIs for the page header."""
    data = open_slice(spark, data_dir, view)
    measures = [
        "order_items",
        "revenue_brl",
        "supplier_otd",
        "late_handovers",
        "avg_processing_days",
        "supplier_complaint_rate",
    ]
    return data.with_seller(measure(data, measures, ["seller_id"]), "city", "state")


def supplier_monthly_trend(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return KPIs per supplier and active month, flagging peak volume and lowest on-time rate."""
    measures = ["order_items", "late_handovers", "supplier_otd", "avg_processing_days"]
    monthly_df = measure(
        open_slice(spark, data_dir, view), measures, ["seller_id", "year_month"]
    )
    return monthly_df.select(
        "*",
        is_highest("order_items", "seller_id").alias("is_peak_volume"),
        is_lowest("supplier_otd", "seller_id").alias("is_lowest_otd"),
    )


def supplier_category_mix(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return each supplier's item count and on-time rate per product category, ranked by volume."""
    data = open_slice(spark, data_dir, view)
    supplier_window = Window.partitionBy(
        "seller_id"
    )  # One row per category in each partition
    rank = F.rank().over(supplier_window.orderBy(F.desc("order_items")))
    return measure(
        data, ["order_items", "supplier_otd"], ["seller_id", "category"]
    ).select(
        "seller_id",
        "category",
        "order_items",
        ratio("order_items", F.sum("order_items").over(supplier_window)).alias(
            "item_share"
        ),
        "supplier_otd",
        rank.cast("bigint").alias("category_rank"),
    )


def supplier_revenue_yoy(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return each supplier's monthly revenue and year-over-year growth (-1 if sales stopped)."""
    measures = ["revenue_brl", "revenue_py_brl", "revenue_yoy"]
    return measure(
        open_slice(spark, data_dir, view), measures, ["seller_id", "year_month"]
    )
