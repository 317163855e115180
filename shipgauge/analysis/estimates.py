"""Metrics for very large datasets, computed from fixed-size sketches and histograms."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipgauge.functions.dates import date_attribute
from shipgauge.operators.quantiles import compute_quantiles
from shipgauge.operators.ranking import with_rank_stats
from shipgauge.plans.measures import build_measure_columns
from shipgauge.plans.slicing import Slice, open_slice
from shipgauge.plans.tallies import compute_aggregates
from shipgauge.sources import files
from shipgauge.sources.workspace import materialize, new_scratch_path
from shipgauge.view import DEFAULT_VIEW, View

# 2^14 registers: 16 kB per sketch and a standard error of 0.8 %.
SKETCH_PRECISION = 14
_SKETCH_COLUMNS = {
    "suppliers": "seller_id",
    "orders": "order_id",
    "buyers": "customer_unique_id",
}


def monthly_sketches(data: Slice) -> DataFrame:
    """Build item counts and supplier, order and buyer HyperLogLog sketches per purchase month."""

    def build_sketch(column: str) -> Column:
        # Hash first, because the sketch would skip empty strings as if they were null.
        hashed = F.when(F.isnotnull(column), F.xxhash64(column))
        return F.hll_sketch_agg(hashed, SKETCH_PRECISION)

    return (
        data.items("customer_unique_id")
        .groupBy(date_attribute("month_start"))
        .agg(
            F.count("*").alias("order_items"),
            *(
                build_sketch(column).alias(name)
                for name, column in _SKETCH_COLUMNS.items()
            ),
        )
    )


def combine_sketches(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Merge monthly sketches to estimate distinct counts per group without rescanning the facts."""
    return sketches.groupBy(*group_cols).agg(
        F.sum("order_items").alias("order_items"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in _SKETCH_COLUMNS
        ),
    )


def approx_active_counts(
    spark: SparkSession,
    data_dir: str,
    view: View = DEFAULT_VIEW,
    target: str | None = None,
) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct counts by month, year and total."""
    target = target or new_scratch_path(spark, "sketches")
    sketches = monthly_sketches(open_slice(spark, data_dir, view))
    stored = files.store(sketches, f"{target}/monthly_sketches")
    periods = stored.select(
        "*", date_attribute("year_month", "month_start")
    ).selectExpr(
        "*",
        "explode(array_distinct(array(year_month, left(year_month, 4), 'all'))) AS period",
    )
    return combine_sketches(periods, "period")


def approx_lead_time_quantiles(
    spark: SparkSession,
    data_dir: str,
    view: View = DEFAULT_VIEW,
    percentiles: tuple[int, ...] = (50, 90, 99),
) -> DataFrame:
    """Compute lead time percentiles per customer state and month.

    Percentiles expose long tails that the mean hides. Lead times are whole days, so a histogram is
    smaller than a quantile sketch and has no rank error.
    """
    orders = open_slice(spark, data_dir, view).orders("customer_state")
    quantiles = {f"p{percentile}_days": percentile / 100 for percentile in percentiles}
    lead_times = orders.select(
        "customer_state", date_attribute("month_start"), "lead_time_days"
    )
    return compute_quantiles(
        lead_times, "lead_time_days", ["customer_state", "month_start"], quantiles
    ).select(
        F.col("customer_state").alias("state"),
        date_attribute("year_month", "month_start"),
        F.col("observations").alias("orders"),
        *quantiles,
    )


def approx_late_hot_spots(
    spark: SparkSession,
    data_dir: str,
    view: View = DEFAULT_VIEW,
    min_share: Decimal = Decimal("0.002"),
) -> DataFrame:
    """Find the customer zip prefixes that account for at least ``min_share`` of late orders.

    A frequent-items pass with ``2 / min_share`` counters finds candidates with no false negatives.
    A second pass counts only those, so memory is bounded and the reported counts are exact.
    """
    min_share = Decimal(str(min_share))
    orders = open_slice(spark, data_dir, view).orders("customer_zip_prefix")
    late_orders = materialize(
        orders.where(
            "delivery_on_time = 0 AND customer_zip_prefix IS NOT NULL"
        ).selectExpr("customer_zip_prefix AS zip_prefix")
    )
    candidates = late_orders.freqItems(
        ["zip_prefix"], support=float(min_share) / 2
    ).select(F.explode("zip_prefix_freqItems").alias("zip_prefix"))
    return (
        late_orders.join(F.broadcast(candidates), "zip_prefix", "left_semi")
        .groupBy("zip_prefix")
        .agg(F.count("*").alias("late_orders"))
        .withColumn("total_late", late_orders.agg(F.count("*")).scalar())
        .where(F.col("late_orders") >= F.col("total_late") * min_share)
    )


def approx_abc_classes(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Assign ABC classes by cumulative revenue share among suppliers with positive revenue.

    Shares are computed from a fixed-size histogram and refined within each bucket, which gives
    exact results without a global sort.
    """
    data = open_slice(spark, data_dir, view)
    revenues = compute_aggregates(
        data.seen_as(view.without_picks()), ["revenue"], ["seller_id"]
    )
    ranked = with_rank_stats(materialize(revenues.where("revenue > 0")), "revenue")
    measures = build_measure_columns(
        ["revenue_brl", "cumulative_share", "abc_class"], view.policy
    )
    return data.picked(ranked).select("seller_id", *measures)
