"""Reports for the delivery page: late deliveries by supplier, state and month."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipgauge.functions.extremes import is_highest
from shipgauge.functions.ratios import or_zero, ratio
from shipgauge.operators.ranking import rank_distinct_values
from shipgauge.plans.evaluate import measure, measure_with_subtotals
from shipgauge.plans.slicing import open_slice
from shipgauge.plans.tallies import compute_aggregates
from shipgauge.sources.workspace import materialize
from shipgauge.view import DEFAULT_VIEW, View


def supplier_late_shares(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return each supplier's share and cumulative share of late handovers; null if it has none."""
    measures = ["is_relevant", "late_handovers", "late_share", "cumulative_late_share"]
    return measure(open_slice(spark, data_dir, view), measures, ["seller_id"])


def late_handover_pareto(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW, top: int = 50
) -> DataFrame:
    """Return the top suppliers by late handovers, with their cumulative share of the total.

    ``seller_id`` breaks ties for the position only; tied suppliers have the same share.
    """
    data = open_slice(spark, data_dir, view)
    counts = compute_aggregates(
        data.seen_as(view.without_picks()), ["late_handovers"], ["seller_id"]
    )
    late_suppliers = counts.where("late_handovers > 0")
    # n distinct counts sum to at least n * n / 2, so the window stays small even at 1e12 late items.
    totals_by_count = late_suppliers.groupBy("late_handovers").agg(
        F.sum("late_handovers").alias("total")
    )
    running_window = Window.orderBy(F.desc("late_handovers"))
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = ratio(
        F.sum("total").over(running_window), F.sum("total").over(total_window)
    )
    shares = totals_by_count.select(
        "late_handovers", share.alias("cumulative_late_share")
    )

    sort_order = [F.desc("late_handovers"), F.asc_nulls_last("seller_id")]
    position = F.row_number().over(Window.orderBy(*sort_order)).alias("position")
    top_suppliers = data.picked(late_suppliers).orderBy(*sort_order).limit(top)
    top_with_shares = shares.join(F.broadcast(top_suppliers), "late_handovers")
    return top_with_shares.select(position, "seller_id", *shares.columns)


def late_handover_concentration(
    spark: SparkSession,
    data_dir: str,
    view: View = DEFAULT_VIEW,
    fraction: Decimal = Decimal("0.10"),
) -> DataFrame:
    """Return the share of late handovers caused by the worst ``fraction`` of active suppliers."""
    suppliers = measure(
        open_slice(spark, data_dir, view), ["late_handovers"], ["seller_id"]
    )
    ranked_counts = rank_distinct_values(
        materialize(suppliers.select("late_handovers")), "late_handovers"
    )

    # The cutoff can split a tie. Tied suppliers have the same count, so no tiebreaker is needed.
    top_n = F.ceil(F.col("group_members") * Decimal(str(fraction))).cast("bigint")
    num_preceding = F.col("running_members") - F.col("members")
    num_included = F.greatest(F.lit(0), F.least("members", top_n - num_preceding))
    return ranked_counts.agg(
        or_zero(F.sum("members")).alias("active_suppliers"),
        or_zero(F.max(top_n)).alias("top_suppliers"),
        or_zero(F.max("group_total")).alias("late_handovers"),
        or_zero(F.sum(num_included * F.col("level"))).alias("top_late_handovers"),
    ).withColumn("top_share", ratio("top_late_handovers", "late_handovers"))


def late_order_decomposition(
    spark: SparkSession,
    data_dir: str,
    view: View = DEFAULT_VIEW,
    levels: tuple[str, ...] = ("customer_state", "year_month"),
) -> DataFrame:
    """Return late orders as a tree: the total, then one level per attribute, with sibling ranks.

    Each set of siblings is ranked in a single task, so ``levels`` should have low cardinality.
    """
    grains = {str(depth): levels[:depth] for depth in range(len(levels) + 1)}
    nodes = measure_with_subtotals(
        open_slice(spark, data_dir, view), ["late_orders"], grains
    )
    depth = F.col("grain").cast("int")
    parent_keys = [
        F.when(depth > index + 1, F.col(level)) for index, level in enumerate(levels)
    ]
    sibling_window = Window.partitionBy(depth, *parent_keys)
    rank = F.rank().over(sibling_window.orderBy(F.desc("late_orders")))
    share = ratio("late_orders", F.sum("late_orders").over(sibling_window))
    return (
        nodes.where((F.col("late_orders") > 0) | (depth == 0))
        .select(
            depth.alias("depth"),
            *levels,
            "late_orders",
            rank.cast("bigint").alias("sibling_rank"),
            F.when(depth > 0, share).alias("parent_share"),
        )
        .withColumnRenamed("customer_state", "state")
    )


def monthly_lead_time(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return the mean lead time and mean late-order delay per month, flagging the slowest month."""
    data = open_slice(spark, data_dir, view)
    monthly_df = measure(
        data, ["avg_lead_time_days", "avg_days_late"], ["year_month"], every_date=True
    )
    return monthly_df.withColumn("is_slowest", is_highest("avg_lead_time_days"))


def delivery_summary(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return delivery KPIs overall, by customer state, by month, and by state and month."""
    measures = [
        "orders",
        "late_orders",
        "customer_otd",
        "avg_lead_time_days",
        "avg_days_late",
    ]
    grains = {
        "all": [],
        "state": ["customer_state"],
        "month": ["year_month"],
        "state_month": ["customer_state", "year_month"],
    }
    summary = measure_with_subtotals(
        open_slice(spark, data_dir, view), measures, grains
    )
    return summary.withColumnRenamed("customer_state", "state")


def complaint_lift(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return the complaint rates of late and on-time orders, and their ratio (lift)."""
    rates = ["complaint_rate_late", "complaint_rate_on_time"]
    data = open_slice(spark, data_dir, view)
    rates_df = measure(data, ["reviewed_late", "reviewed_on_time", *rates])
    return rates_df.withColumn("lift", ratio(*rates))
