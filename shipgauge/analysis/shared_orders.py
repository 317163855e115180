"""Analyses of how multi-seller orders affect supplier on-time rates.

An order has a single carrier handover timestamp, so its slowest supplier makes all the others late.
Items with a null seller id are excluded because they cannot link suppliers. Supplier filters are
applied last, so that unselected suppliers still count as partners.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipgauge.functions.ratios import or_zero, ratio
from shipgauge.operators.components import connected_components
from shipgauge.operators.joins import skew_safe_join
from shipgauge.operators.partners import count_partners
from shipgauge.plans.slicing import Slice, open_slice
from shipgauge.sources.workspace import iterate, materialize
from shipgauge.view import DEFAULT_VIEW, View


def _aggregate_consignments(data: Slice) -> DataFrame:
    """Count items, handovers with a known outcome and on-time handovers per order and seller."""
    return materialize(
        data.seen_as(data.view.without_picks())
        .items()
        .where("seller_id IS NOT NULL")
        .groupBy("order_id", "seller_id")
        .agg(
            F.count("*").alias("items"),
            F.count("handover_on_time").alias("known"),
            F.sum("handover_on_time").alias("on_time"),
        )
    )


def _get_multi_seller_orders(consignments: DataFrame) -> DataFrame:
    """Return orders with more than one consignment, with the count in ``sellers``."""
    return (
        consignments.groupBy("order_id")
        .agg(F.count("*").alias("sellers"))
        .where("sellers > 1")
    )


def shared_handover_exposure(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Compute shared and solo on-time rates and partner counts for suppliers that share orders."""
    data = open_slice(spark, data_dir, view)
    consignments = _aggregate_consignments(data)
    enriched = skew_safe_join(
        consignments, materialize(_get_multi_seller_orders(consignments)), "order_id"
    )
    is_shared = F.col("sellers").isNotNull()
    order_types = {"shared": is_shared, "solo": ~is_shared}

    def sum_for_type(column: str, order_type: str) -> Column:
        return F.sum(F.when(order_types[order_type], F.col(column)))

    suppliers = enriched.groupBy("seller_id").agg(
        *(or_zero(sum_for_type("items", t)).alias(f"{t}_items") for t in order_types),
        *(
            ratio(sum_for_type("on_time", t), sum_for_type("known", t)).alias(
                f"{t}_otd"
            )
            for t in order_types
        ),
    )
    memberships = enriched.where(is_shared).selectExpr(
        "seller_id AS member", "order_id AS group", "sellers AS size"
    )
    partner_counts = count_partners(memberships).withColumnRenamed(
        "member", "seller_id"
    )
    return skew_safe_join(data.picked(suppliers), partner_counts, "seller_id", "inner")


def shared_order_supplier_groups(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Assign each supplier to its connected component in the graph of shared orders.

    Each seller is linked to the order's lowest seller id rather than to every other seller. This
    yields the same components with only one edge per seller and order.
    """
    data = open_slice(spark, data_dir, view)
    consignments = _aggregate_consignments(data)
    hubs = (
        consignments.groupBy("order_id")
        .agg(F.min("seller_id").alias("hub"), F.count("*").alias("sellers"))
        .where("sellers > 1")
    )
    edges = skew_safe_join(consignments, hubs, "order_id", "inner")
    components = connected_components(edges, "seller_id", "hub").withColumnRenamed(
        "node", "seller_id"
    )

    totals = consignments.groupBy("seller_id").agg(
        F.sum("on_time").alias("on_time"), F.sum("known").alias("known")
    )
    suppliers = skew_safe_join(totals, components, "seller_id")
    suppliers = materialize(
        suppliers.withColumn("group_id", F.coalesce("component", "seller_id"))
    )
    groups = suppliers.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        ratio(F.sum("on_time"), F.sum("known")).alias("group_otd"),
    )
    return skew_safe_join(
        data.picked(suppliers).select("seller_id", "group_id"), groups, "group_id"
    )


def late_handover_blame(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW, iterations: int = 10
) -> DataFrame:
    """Attribute late orders to suppliers, in total (``blame``) and per order (``blame_rate``).

    Each late order has a weight of one, split among its late suppliers in proportion to their
    ``blame_rate``. Rates start equal and are re-estimated from the split ``iterations`` times,
    shifting weight to suppliers that are also late on other orders. Orders with one late supplier
    are attributed directly; only the few with multiple late suppliers enter the iteration.
    """
    if iterations < 1:
        raise ValueError("blame needs at least one iteration")
    data = open_slice(spark, data_dir, view)
    known_handovers = _aggregate_consignments(data).where("known > 0")
    late = known_handovers.where("on_time < known").select("order_id", "seller_id")
    suppliers = known_handovers.groupBy("seller_id").agg(
        F.count("*").alias("orders"), F.expr("count_if(on_time < known) AS late_orders")
    )
    suppliers = materialize(suppliers)
    contested = materialize(
        skew_safe_join(late, _get_multi_seller_orders(late), "order_id", "left_semi")
    )

    initial_rates = suppliers.withColumn("blame_rate", F.lit(1.0))
    estimates = iterate(
        initial_rates, [partial(_update_delay_attribution, contested)] * iterations
    )

    blame = F.coalesce("blame", F.col("late_orders").cast("double"))
    attributed = skew_safe_join(
        data.picked(suppliers), estimates.select("seller_id", "blame"), "seller_id"
    )
    return attributed.withColumns(
        {"blame": blame, "blame_rate": blame / F.col("orders")}
    )


def _update_delay_attribution(contested: DataFrame, estimates: DataFrame) -> DataFrame:
    """Re-estimate attribution from the previous rates for suppliers that share late orders."""
    seller_rates = skew_safe_join(contested, estimates, "seller_id", "inner")
    order_totals = seller_rates.groupBy("order_id").agg(
        F.sum("blame_rate").alias("all_rates")
    )
    sole_late_count = F.col("late_orders") - F.count("*")
    return (
        skew_safe_join(seller_rates, order_totals, "order_id", "inner")
        .groupBy("seller_id", "orders", "late_orders")
        .agg(
            (sole_late_count + F.sum(F.col("blame_rate") / F.col("all_rates"))).alias(
                "blame"
            )
        )
        .withColumn("blame_rate", F.col("blame") / F.col("orders"))
    )
