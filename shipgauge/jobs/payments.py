"""Reconcile reported revenue against payments received."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipgauge.functions.parsing import parse_decimal
from shipgauge.functions.ratios import money, or_zero
from shipgauge.operators.frames import union_by_name
from shipgauge.plans.core import CoreTables
from shipgauge.sources.staging import Staging


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the billed and paid amounts for each order id in orders, items or payments.

    The billed amount is price plus freight. ``result`` is the first applicable of 'no_payment',
    'no_items', 'unreadable' (a missing or unparseable amount), 'overpaid', 'underpaid' and 'match'.
    The three tables are unioned and aggregated, so there is one shuffle and no join.
    """
    staging = Staging(spark, data_dir)
    orders = staging.read("orders").selectExpr("order_id", "true AS is_order")
    items = CoreTables(staging).order_items.withColumn("is_item", F.lit(True))
    payments = staging.read("order_payments").select(
        "order_id",
        parse_decimal("payment_value").alias("paid"),
        F.lit(True).alias("is_payment"),
    )
    order_totals = (
        union_by_name([orders, items, payments])
        .where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            (F.count("is_order") > 0).alias("is_listed"),
            F.count("is_item").alias("order_items"),
            F.count("is_payment").alias("payments"),
            money(or_zero(F.sum("price_brl")) + or_zero(F.sum("freight_brl"))).alias(
                "billed_brl"
            ),
            money(or_zero(F.sum("paid"))).alias("paid_brl"),
            (F.count("price_brl") + F.count("freight_brl") + F.count("paid")).alias(
                "amounts"
            ),
        )
    )
    difference = money(F.col("paid_brl") - F.col("billed_brl"))
    result = (
        F.when(F.col("payments") == 0, "no_payment")
        .when(F.col("order_items") == 0, "no_items")
        .when(
            F.col("amounts") < 2 * F.col("order_items") + F.col("payments"),
            "unreadable",
        )
        .when(difference > 0, "overpaid")
        .when(difference < 0, "underpaid")
        .otherwise("match")
    )
    return order_totals.withColumns(
        {"difference_brl": difference, "result": result}
    ).drop("amounts")
