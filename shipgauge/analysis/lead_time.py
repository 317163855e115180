"""Lead time breakdown by stage and calibration of promised delivery dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipgauge.functions.dates import date_attribute
from shipgauge.operators.quantiles import compute_quantiles
from shipgauge.plans.slicing import open_slice
from shipgauge.view import DEFAULT_VIEW, View

# Maps each fulfilment stage to its start and end columns.
LEAD_TIME_STAGES = {
    "approval_days": ("purchase_date", "approved_ts"),
    "supplier_days": ("approved_ts", "delivered_carrier_ts"),
    "carrier_days": ("delivered_carrier_ts", "delivered_date"),
}


def lead_time_breakdown(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Compute mean approval, supplier and carrier days per month for late and on-time orders.

    Only orders whose four dates are non-null and in chronological order are included, so each
    month's stage durations sum to its mean lead time.
    """
    stages = {
        stage: F.datediff(end, start)
        for stage, (start, end) in LEAD_TIME_STAGES.items()
    }
    is_chronological = " AND ".join(f"{stage} >= 0" for stage in stages)
    return (
        open_slice(spark, data_dir, view)
        .orders()
        .withColumns(stages)
        .where(f"delivery_on_time IS NOT NULL AND {is_chronological}")
        .groupBy(date_attribute("month_start"), "delivery_on_time")
        .agg(
            F.count("*").alias("orders"),
            *(F.avg(stage).alias(stage) for stage in stages),
        )
        .select(
            date_attribute("year_month", "month_start"),
            "delivery_on_time",
            "orders",
            *stages,
        )
    )


def promise_calibration(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Compute the minimum days to add to promised dates to meet the on-time target, by state.

    States are customer states. A negative value means delivery could be promised that much sooner.
    """
    orders = open_slice(spark, data_dir, view).orders("customer_state")
    quantiles = {
        "median_days_late": 0.5,
        "days_to_add": view.policy.target_of("customer_otd"),
    }
    offsets = compute_quantiles(orders, "days_late", ["customer_state"], quantiles)
    return offsets.withColumnsRenamed(
        {"customer_state": "state", "observations": "known_orders"}
    )
