"""Streaming volume, revenue and on-time delivery status per supplier, from order items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shipgauge.functions.dates import falls_in
from shipgauge.plans.core import clean_items, clean_orders
from shipgauge.plans.facts import build_handovers, with_order_rules
from shipgauge.plans.running_tallies import RunningAggregates
from shipgauge.policy import DEFAULT_POLICY, Policy
from shipgauge.sources.staging import Staging
from shipgauge.sources.upsert_table import UpsertTable
from shipgauge.sources.workspace import new_scratch_path
from shipgauge.streaming.runner import (
    ROWS_PER_BATCH,
    replay_as_stream,
    start_foreach_batch,
)

MEASURES = (
    "order_items",
    "late_handovers",
    "revenue_brl",
    "supplier_otd",
    "otd_status",
    "is_relevant",
)
_ORDER_COLUMNS = {
    "order_id": "string",
    "approved_ts": "timestamp_ntz",
    "delivered_carrier_ts": "timestamp_ntz",
}


def _suppliers(spark: SparkSession, target: str) -> RunningAggregates:
    return RunningAggregates(
        spark, f"{target}/suppliers", {"seller_id": "string"}, MEASURES
    )


def start_supplier_otd(
    raw_items: DataFrame,
    raw_orders: DataFrame,
    target: str,
    every: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Join streaming items to the static orders in the analysis period and aggregate by supplier.

    Orders are parsed once and bucketed by key, so each batch reads only the buckets it needs.
    The join runs inside each batch and the totals are kept in the stored table, because a stateful
    query would disable adaptive query execution and its skew handling.
    """
    spark = raw_items.sparkSession
    supplier_aggregates = _suppliers(spark, target)
    orders_table = UpsertTable(
        spark, f"{target}/orders_of_period", _ORDER_COLUMNS, keys=("order_id",)
    )
    orders_in_period = with_order_rules(clean_orders(raw_orders)).where(
        falls_in(policy.analysis_period)
    )
    orders_table.replace(orders_in_period, orders_table.last_batch() + 1)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handovers = build_handovers(
            clean_items(batch_df), orders_table.read(matching=batch_df)
        )
        supplier_aggregates.apply(handovers.withColumn("weight", F.lit(1)), batch_id)

    return start_foreach_batch(raw_items, process_batch, target, every)


def read_supplier_otd(
    spark: SparkSession, target: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Read one row per supplier, classified using the policy thresholds."""
    return _suppliers(spark, target).read(policy)


def stream_supplier_otd(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    batch_rows: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Backfill the supplier table from the staged items and orders and return it."""
    target = target or new_scratch_path(spark, "supplier-otd")
    staging = Staging(spark, data_dir)
    items = replay_as_stream(
        staging.table("order_items"), f"{target}/landing", batch_rows
    )
    start_supplier_otd(
        items, staging.read("orders"), target, policy=policy
    ).awaitTermination()
    return read_supplier_otd(spark, target, policy)
