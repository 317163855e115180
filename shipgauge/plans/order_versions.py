"""Reconcile the change feed with exported or stored orders.

Each message is a full snapshot of an order. The latest version is determined by ``changed_at``,
with ties broken by ``update_id``, regardless of arrival order or duplicate delivery.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipgauge.operators.joins import skew_safe_join
from shipgauge.operators.versions import get_latest_records, get_newer_records
from shipgauge.plans.core import clean_orders
from shipgauge.plans.facts import with_order_rules
from shipgauge.sources.staging import UPDATE_VERSION_COLUMNS, Staging
from shipgauge.sources.upsert_table import UpsertTable
from shipgauge.sources.workspace import materialize


class UpdatedStaging(Staging):
    """A staging source that applies the latest change feed updates to its orders on read."""

    def read(self, name: str) -> DataFrame:
        exported = super().read(name)
        if name != "orders":
            return exported
        latest = get_latest_records(
            self.order_updates.read(), ["order_id"], UPDATE_VERSION_COLUMNS
        )
        unchanged = skew_safe_join(
            exported, latest.select("order_id"), "order_id", "left_anti"
        )
        return unchanged.unionByName(latest.drop(*UPDATE_VERSION_COLUMNS))


def open_versioned_orders(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> UpsertTable:
    """Open an orders table with version columns, which are null for rows from the export."""
    base_columns = {
        "order_id": "string",
        "update_id": "bigint",
        "changed_at": "timestamp_ntz",
    }
    return UpsertTable(spark, path, {**base_columns, **columns}, keys=("order_id",))


class OrderChangeSet(NamedTuple):
    """The changes that a batch of updates makes to the stored orders.

    Attributes:
        accepted: The cleaned updates to apply, at most one per order.
        replaced: The stored rows that those updates supersede.
    """

    accepted: DataFrame
    replaced: DataFrame

    def corrections(self) -> DataFrame:
        """Return accepted rows with ``weight`` 1 and replaced rows with -1 (retractions)."""
        added = with_order_rules(self.accepted).select(*self.replaced.columns, F.lit(1))
        return self.replaced.withColumn("weight", F.lit(-1)).union(added)


def compute_change_set(
    updates: DataFrame, orders: UpsertTable, batch_id: int
) -> OrderChangeSet:
    """Compare updates with the orders stored before the batch, reading the table only once."""
    stored = materialize(orders.read(before=batch_id, matching=updates))
    newer = get_newer_records(updates, stored, ["order_id"], UPDATE_VERSION_COLUMNS)
    accepted = materialize(clean_orders(newer, *UPDATE_VERSION_COLUMNS))
    return OrderChangeSet(
        accepted,
        skew_safe_join(stored, accepted.select("order_id"), "order_id", "left_semi"),
    )
