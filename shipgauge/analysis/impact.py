"""Downstream impact of delays on deliveries, complaints and repeat purchases."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipgauge.functions.ratios import money, or_zero, ratio
from shipgauge.plans.evaluate import measure
from shipgauge.plans.slicing import open_slice
from shipgauge.view import DEFAULT_VIEW, View


def handover_delivery_impact(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Group items by handover and delivery outcome to separate supplier and carrier delays."""
    outcome_cols = ["handover_on_time", "delivery_on_time"]
    measures = [
        "order_items",
        "orders_with_items",
        "revenue_brl",
        "supplier_complaint_rate",
    ]
    total_items = F.sum("order_items").over(Window.partitionBy())  # at most nine rows
    return measure(open_slice(spark, data_dir, view), measures, outcome_cols).select(
        *outcome_cols,
        "order_items",
        ratio("order_items", total_items).alias("item_share"),
        F.col("orders_with_items").alias("orders"),
        "revenue_brl",
        "supplier_complaint_rate",
    )


def supplier_complaint_cost(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Build an order funnel for each late supplier: late handover, late delivery, complaint."""
    steps = [
        "orders",
        "late_handover_orders",
        "late_delivery_orders",
        "complaint_orders",
    ]
    funnel_step = F.expr("""
        CASE WHEN NOT handover_on_time <=> 0 THEN 0
             WHEN NOT delivery_on_time <=> 0 THEN 1
             WHEN NOT is_complaint <=> 1 THEN 2
             ELSE 3 END""")
    orders = (
        open_slice(spark, data_dir, view)
        .items()
        .groupBy("seller_id", "order_id")
        .agg(
            F.max(funnel_step).alias("step"),
            F.sum(F.when(funnel_step == 3, F.col("price_brl"))).alias("at_stake"),
        )
    )
    return (
        orders.groupBy("seller_id")
        .agg(
            *(
                F.count_if(F.col("step") >= step).alias(name)
                for step, name in enumerate(steps)
            ),
            money(or_zero(F.sum("at_stake"))).alias("complaint_revenue_brl"),
        )
        .where("late_handover_orders > 0")
    )


def lane_performance(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Aggregate volume, on-time rates, complaints and freight by supplier and customer state.

    Items are pre-aggregated by order and lane, so both order counts share one shuffle.
    """
    lane_cols = ["seller_state", "customer_state"]
    rates = {
        "supplier_otd": "handover_on_time",
        "delivery_otd": "delivery_on_time",
        "supplier_complaint_rate": "is_complaint",
    }
    orders = (
        open_slice(spark, data_dir, view)
        .items(*lane_cols)
        .groupBy(*lane_cols, "order_id")
        .agg(
            F.count("*").alias("items"),
            F.sum("freight_brl").alias("freight"),
            *(F.sum(flag).alias(flag) for flag in rates.values()),
            *(F.count(flag).alias(f"known_{flag}") for flag in rates.values()),
        )
    )
    return orders.groupBy(*lane_cols).agg(
        F.sum("items").alias("order_items"),
        F.count("*").alias("orders"),
        F.expr("count_if(delivery_on_time < known_delivery_on_time) AS late_orders"),
        *(
            ratio(F.sum(flag), F.sum(f"known_{flag}")).alias(name)
            for name, flag in rates.items()
        ),
        money(F.sum("freight")).alias("freight_brl"),
    )


def repeat_purchase_after_delay(
    spark: SparkSession,
    data_dir: str,
    view: View = DEFAULT_VIEW,
    within_days: int = 180,
) -> DataFrame:
    """Compute repeat purchase rates by whether the buyer's first order in the view was on time.

    Buyers are included only if at least ``within_days`` remain after that order, so all have the
    same observation window. Multiple orders on the first day count as late if any of them was late.
    """
    data = open_slice(spark, data_dir, view).dated()
    purchase_days = (
        data.orders("customer_unique_id")
        .where("customer_unique_id IS NOT NULL")
        .groupBy("customer_unique_id", "purchase_date")
        .agg(F.min("delivery_on_time").alias("first_on_time"))
    )
    window = Window.partitionBy("customer_unique_id").orderBy(
        "purchase_date"
    )  # one row per day
    days_to_next = F.datediff(F.lead("purchase_date").over(window), "purchase_date")
    cutoff_date = data.calendar.end - timedelta(within_days)
    return (
        purchase_days.withColumns(
            {"visit": F.row_number().over(window), "days_to_next": days_to_next}
        )
        .where((F.col("visit") == 1) & (F.col("purchase_date") <= cutoff_date))
        .groupBy("first_on_time")
        .agg(
            F.count("*").alias("buyers"),
            F.count_if(F.col("days_to_next") <= within_days).alias("returning_buyers"),
        )
        .withColumn("return_rate", ratio("returning_buyers", "buyers"))
    )
