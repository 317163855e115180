"""Supplier capacity analyses that distinguish overload from random delays."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipgauge.functions.dates import date_attribute, falls_in
from shipgauge.operators.overlap import compute_peak_overlap
from shipgauge.periods import Period
from shipgauge.plans.evaluate import measure
from shipgauge.plans.slicing import open_slice
from shipgauge.view import DEFAULT_VIEW, View

SALES_PEAK = date(2017, 11, 24)
MIN_MONTHS_FOR_TREND = 3
VARIANCE_TOLERANCE = 1e-9


def supplier_peak_strain(
    spark: SparkSession,
    data_dir: str,
    view: View = DEFAULT_VIEW,
    peak_date: date = SALES_PEAK,
    window_days: int = 90,
) -> DataFrame:
    """Compare supplier metrics in equal-length windows before and after a sales peak.

    The second window starts on ``peak_date``. A supplier is strained if its volume and processing
    time rose while its on-time rate fell. Suppliers below the policy's ``min_items`` are excluded.
    """
    before = Period(peak_date - timedelta(window_days), peak_date - timedelta(1))
    after = Period(peak_date, peak_date + timedelta(window_days - 1))
    items = open_slice(
        spark, data_dir, view.during(Period(before.start, after.end))
    ).items()
    metrics = {
        "items": (F.count, "purchase_date"),
        "processing": (F.avg, "seller_processing_days"),
        "otd": (F.avg, "handover_on_time"),
    }
    suppliers = items.groupBy("seller_id").agg(
        *(
            agg_func(F.when(falls_in(period), F.col(column))).alias(
                f"{metric}_{period_name}"
            )
            for metric, (agg_func, column) in metrics.items()
            for period_name, period in (("before", before), ("after", after))
        )
    )
    is_strained = """(
        items_after > items_before
        AND processing_after > processing_before
        AND otd_after < otd_before) IS TRUE"""
    has_min_items = (
        F.col("items_before") + F.col("items_after") >= view.policy.min_items
    )
    return suppliers.where(has_min_items).withColumn("is_strained", F.expr(is_strained))


def supplier_load_correlation(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Correlate each supplier's monthly processing time with its monthly volume.

    A positive least-squares slope with a strong correlation indicates a capacity limit. Suppliers
    below the policy's ``min_items`` are excluded.
    """
    data = open_slice(spark, data_dir, view)
    monthly = measure(
        data, ["order_items", "avg_processing_days"], ["seller_id", "month_start"]
    )
    days = F.col("avg_processing_days")
    load = F.when(days.isNotNull(), F.col("order_items"))

    def can_fit_trend(value: Column) -> Column:
        return (F.count(value) >= MIN_MONTHS_FOR_TREND) & (F.min(value) < F.max(value))

    def snap_to_zero(value: Column) -> Column:
        return F.when(F.abs(value) < VARIANCE_TOLERANCE, 0.0).otherwise(value)

    covariance = F.covar_pop(load, days)
    slope = F.try_divide(covariance, F.var_pop(load))
    correlation = F.try_divide(covariance, F.sqrt(F.var_pop(load) * F.var_pop(days)))
    return (
        monthly.groupBy("seller_id")
        .agg(
            F.sum("order_items").alias("volume"),
            F.count(days).alias("months"),
            F.when(can_fit_trend(load), snap_to_zero(slope)).alias("days_per_item"),
            F.when(
                can_fit_trend(load) & can_fit_trend(days), snap_to_zero(correlation)
            ).alias("correlation"),
        )
        .where(F.col("volume") >= view.policy.min_items)
        .drop("volume")
    )


def supplier_peak_backlog(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Find the size and time of each supplier's peak backlog (approved, not yet handed over)."""
    items = open_slice(spark, data_dir, view).items()
    backlog = compute_peak_overlap(
        items, "seller_id", start="approved_ts", end="delivered_carrier_ts"
    )
    return backlog.withColumnsRenamed(
        {"intervals": "timed_items", "peak": "peak_open_items"}
    )


def supplier_quarterly_moves(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return each supplier's quarterly ABC class and OTD status, with the previous quarter's."""
    measures = ["order_items", "revenue_brl", "abc_class", "otd_status"]
    quarterly = measure(
        open_slice(spark, data_dir, view), measures, ["seller_id", "quarter_start"]
    )
    window = Window.partitionBy("seller_id").orderBy("quarter_start")
    is_consecutive = F.lag("quarter_start").over(window) == F.add_months(
        "quarter_start", -3
    )
    return quarterly.select(
        "seller_id",
        date_attribute("year_quarter", "quarter_start"),
        *measures,
        *(
            F.when(is_consecutive, F.lag(column).over(window)).alias(
                f"previous_{column}"
            )
            for column in ("abc_class", "otd_status")
        ),
    )
