"""Streaming table of open orders past their estimated delivery date.

These orders are not yet reflected in the on-time rate. The current date is based on event time
(the latest update in the change feed), never on the wall clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shipgauge.operators.versions import get_latest_records
from shipgauge.plans.core import clean_orders
from shipgauge.plans.facts import with_order_rules
from shipgauge.plans.order_versions import open_versioned_orders
from shipgauge.sources.staging import UPDATE_VERSION_COLUMNS, Staging
from shipgauge.sources.upsert_table import UpsertTable
from shipgauge.sources.workspace import new_scratch_path
from shipgauge.streaming.runner import (
    ROWS_PER_BATCH,
    replay_as_stream,
    start_foreach_batch,
)

_PROGRESS_COLUMNS = {
    "order_status": "string",
    "estimated_delivery_date": "date",
    "waiting_on": "string",
}
_IS_OPEN = "delivered_customer_ts IS NULL AND is_delivered = 0 AND is_canceled = 0"


def _open_overdue_table(spark: SparkSession, target: str) -> UpsertTable:
    columns = {
        "order_id": "string",
        "order_status": "string",
        "estimated_delivery_date": "date",
        "days_overdue": "int",
        "waiting_on": "string",
    }
    return UpsertTable(spark, f"{target}/overdue", columns, keys=("order_id",))


def _get_latest_progress(updates: DataFrame) -> DataFrame:
    """Return the latest update per order, plus the latest overall as a null-ID sentinel row."""
    progress_df = with_order_rules(
        clean_orders(updates, *UPDATE_VERSION_COLUMNS)
    ).selectExpr(
        "explode(array(order_id, NULL)) AS order_id",
        *UPDATE_VERSION_COLUMNS,
        "order_status",
        "estimated_delivery_date",
        "if(delivered_carrier_ts IS NULL, 'supplier', 'carrier') AS waiting_on",
        f"{_IS_OPEN} AS is_open",
    )
    return get_latest_records(progress_df, ["order_id"], UPDATE_VERSION_COLUMNS)


def _filter_overdue(open_orders: DataFrame) -> DataFrame:
    as_of_date = open_orders.agg(F.max("changed_at").cast("date")).scalar()
    delays_df = open_orders.withColumn(
        "days_overdue", F.datediff(as_of_date, "estimated_delivery_date")
    )
    return delays_df.where("order_id IS NOT NULL AND days_overdue > 0")


def start_overdue_orders(
    updates: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Track open orders and recompute the overdue table from them after each batch.

    An order can become overdue without receiving an update, so the overdue table cannot be
    maintained with upserts. Closed orders are deleted from the open orders table to keep the
    recomputation cheap. The null-ID sentinel row is retained to track the latest event time.
    """
    spark = updates.sparkSession
    open_orders_table = open_versioned_orders(
        spark, f"{target}/open_orders", _PROGRESS_COLUMNS
    )
    overdue_table = _open_overdue_table(spark, target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        open_orders_table.upsert(
            batch_df, batch_id, remove_when="order_id IS NOT NULL AND NOT is_open"
        )
        overdue_table.replace(_filter_overdue(open_orders_table.read()), batch_id)

    return start_foreach_batch(
        _get_latest_progress(updates), process_batch, target, every
    )


def read_overdue_orders(spark: SparkSession, target: str) -> DataFrame:
    """Read the overdue orders with their current delay and pending party (supplier or carrier)."""
    return _open_overdue_table(spark, target).read()


def stream_overdue_orders(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_rows: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Replay the stored change feed and return the orders overdue as of its latest update."""
    target = target or new_scratch_path(spark, "overdue-orders")
    updates = replay_as_stream(
        Staging(spark, data_dir).order_updates, f"{target}/landing", batch_rows
    )
    start_overdue_orders(updates, target).awaitTermination()
    return read_overdue_orders(spark, target)
