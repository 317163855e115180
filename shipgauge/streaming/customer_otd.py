"""Streaming monthly orders, cancellations and customer on-time rate from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shipgauge.functions.dates import date_attribute
from shipgauge.plans.facts import with_order_rules
from shipgauge.plans.order_versions import compute_change_set, open_versioned_orders
from shipgauge.plans.running_tallies import RunningAggregates
from shipgauge.sources.staging import Staging
from shipgauge.sources.workspace import new_scratch_path
from shipgauge.streaming.runner import (
    ROWS_PER_BATCH,
    replay_as_stream,
    start_foreach_batch,
)

MEASURES = (
    "orders",
    "canceled_orders",
    "late_orders",
    "customer_otd",
    "avg_lead_time_days",
)
# Columns stored per order so that its contribution to a month can be retracted later.
_CONTRIBUTION_COLUMNS = {
    "purchase_date": "date",
    "is_canceled": "int",
    "delivery_on_time": "int",
    "lead_time_days": "int",
}


def _open_monthly_aggregates(spark: SparkSession, target: str) -> RunningAggregates:
    return RunningAggregates(
        spark, f"{target}/months", {"year_month": "string"}, MEASURES
    )


def start_customer_otd(
    updates: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Start the monthly aggregation, counting only the latest version of each order.

    Streaming aggregations do not support retractions, so each batch looks up its orders' previous
    contributions, retracts them and adds the new versions. Both tables are read as they were
    before the batch, which makes batch retries idempotent.
    """
    spark = updates.sparkSession
    monthly_aggregates = _open_monthly_aggregates(spark, target)
    orders_table = open_versioned_orders(
        spark, f"{target}/counted_orders", _CONTRIBUTION_COLUMNS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        change_set = compute_change_set(batch_df, orders_table, batch_id)
        orders_table.upsert(with_order_rules(change_set.accepted), batch_id)
        monthly_aggregates.apply(
            change_set.corrections().select("*", date_attribute("year_month")), batch_id
        )

    return start_foreach_batch(updates, process_batch, target, every)


def read_customer_otd(spark: SparkSession, target: str) -> DataFrame:
    """Read the measures for each purchase month with orders. Undated orders have a null month."""
    return _open_monthly_aggregates(spark, target).read()


def stream_customer_otd(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_rows: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Backfill the monthly table from the stored change feed and return it."""
    target = target or new_scratch_path(spark, "customer-otd")
    updates = replay_as_stream(
        Staging(spark, data_dir).order_updates, f"{target}/landing", batch_rows
    )
    start_customer_otd(updates, target).awaitTermination()
    return read_customer_otd(spark, target)
