"""Confidence intervals and rate/mix decomposition for on-time rates."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipgauge.functions.dates import falls_in
from shipgauge.functions.grades import otd_status
from shipgauge.functions.ratios import ratio
from shipgauge.plans.schemas import ORDERS
from shipgauge.plans.slicing import open_slice
from shipgauge.view import DEFAULT_VIEW, View


def supplier_otd_confidence(
    spark: SparkSession,
    data_dir: str,
    view: View = DEFAULT_VIEW,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute a Wilson confidence interval for each supplier's on-time rate.

    Items in an order ship together, so the sampling unit is the order. Orders are weighted by item
    count, and ``effective_orders`` is Kish's effective sample size. ``is_settled`` is true if both
    bounds of the interval have the same OTD status.
    """
    suppliers = (
        open_slice(spark, data_dir, view)
        .items()
        .where("handover_on_time IS NOT NULL")
        .groupBy("seller_id", "order_id")
        .agg(F.count("*").alias("items"), F.sum("handover_on_time").alias("on_time"))
        .groupBy("seller_id")
        .agg(
            F.expr("pow(sum(items), 2) / sum(pow(items, 2)) AS effective_orders"),
            ratio(F.sum("on_time"), F.sum("items")).alias("supplier_otd"),
        )
    )
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    n_eff = F.col("effective_orders")
    rate = F.col("supplier_otd")
    centre = (n_eff * rate + z**2 / 2) / (n_eff + z**2)
    margin = z * F.sqrt(n_eff * rate * (1 - rate) + z**2 / 4) / (n_eff + z**2)
    lower = F.greatest(centre - margin, F.lit(0.0))
    upper = F.least(centre + margin, F.lit(1.0))
    return suppliers.select(
        "*",
        lower.alias("otd_low"),
        upper.alias("otd_high"),
        otd_status(rate, view.policy).alias("otd_status"),
        (otd_status(lower, view.policy) == otd_status(upper, view.policy)).alias(
            "is_settled"
        ),
    )


def otd_change_attribution(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Decompose the year-over-year change in on-time rate by customer state.

    The selected days of the last selected year are compared with the same days of the prior year.
    ``rate_effect`` reflects the change in the state's on-time rate, and ``mix_effect`` the change
    in its share of deliveries. Summed over all states, they equal the total change. A state present
    in only one period has only a mix effect.
    """
    data = open_slice(spark, data_dir, view).dated()
    latest_year = data.view.in_year(data.calendar.end.year).period
    periods = {"before": latest_year.shifted(-12), "after": latest_year}
    data = data.seen_as(view.during(latest_year))
    orders = data.fact(ORDERS, ["customer_state"], also_during=[periods["before"]])
    is_latest_year = falls_in(latest_year)
    aligned_date = F.add_months(
        "purchase_date", F.when(is_latest_year, 0).otherwise(12)
    )
    period_label = F.when(is_latest_year, "after").otherwise("before")
    outcomes = {
        name: F.when(F.col("side") == name, F.col("delivery_on_time"))
        for name in periods
    }
    state_metrics = (
        data.on_selected_days(
            orders.withColumns({"side": period_label, "purchase_date": aligned_date})
        )
        .where("delivery_on_time IS NOT NULL")
        .groupBy(F.col("customer_state").alias("state"))
        .agg(
            *(
                F.count(outcome).alias(f"orders_{name}")
                for name, outcome in outcomes.items()
            ),
            *(
                F.avg(outcome).alias(f"otd_{name}")
                for name, outcome in outcomes.items()
            ),
        )
    )
    global_window = Window.partitionBy()  # only one row per state
    share_before, share_after = (
        ratio(f"orders_{name}", F.sum(f"orders_{name}").over(global_window))
        for name in periods
    )
    rate_before = F.coalesce("otd_before", "otd_after")
    rate_after = F.coalesce("otd_after", "otd_before")
    return state_metrics.select(
        "*",
        ((rate_after - rate_before) * (share_before + share_after) / 2).alias(
            "rate_effect"
        ),
        ((share_after - share_before) * (rate_before + rate_after) / 2).alias(
            "mix_effect"
        ),
    )
