"""The current state of every order, maintained from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shipgauge.operators.versions import get_latest_records
from shipgauge.plans.core import ORDER_COLUMNS, clean_orders
from shipgauge.plans.order_versions import open_versioned_orders
from shipgauge.sources.staging import UPDATE_VERSION_COLUMNS, Staging
from shipgauge.sources.upsert_table import UpsertTable
from shipgauge.sources.workspace import new_scratch_path
from shipgauge.streaming.runner import (
    ROWS_PER_BATCH,
    replay_as_stream,
    start_foreach_batch,
)


def _table(spark: SparkSession, target: str) -> UpsertTable:
    return open_versioned_orders(spark, f"{target}/orders", ORDER_COLUMNS)


def start_order_state(
    updates: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Track the latest version of each order in the state store and upsert each batch's orders.

    The cost of a batch depends on the batch alone, not on the size of the table.
    """
    latest_orders = get_latest_records(
        clean_orders(updates, *UPDATE_VERSION_COLUMNS),
        ["order_id"],
        UPDATE_VERSION_COLUMNS,
    )
    return start_foreach_batch(
        latest_orders, _table(updates.sparkSession, target).upsert, target, every
    )


def read_order_state(spark: SparkSession, target: str) -> DataFrame:
    """Read the latest cleaned version of each order. No values carry over from older versions."""
    return _table(spark, target).read()


def stream_order_state(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_rows: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Backfill the order state table from the stored change feed and return it."""
    target = target or new_scratch_path(spark, "order-state")
    updates = replay_as_stream(
        Staging(spark, data_dir).order_updates, f"{target}/landing", batch_rows
    )
    start_order_state(updates, target).awaitTermination()
    return read_order_state(spark, target)
