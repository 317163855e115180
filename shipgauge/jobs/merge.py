"""Incrementally update stored tables from the change feed, without a full refresh.

Only new feed files are read, and only changed rows are written. All state needed to apply a change
is keyed by order id, and only the buckets of changed orders are read. Replaying messages, applying
them out of order or resuming after an interruption produces the same tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipgauge.concurrency import run_concurrently
from shipgauge.functions.dates import date_attribute
from shipgauge.operators.joins import skew_safe_join
from shipgauge.plans.core import CoreTables
from shipgauge.plans.facts import (
    SUMMARY_COLUMNS,
    build_handovers,
    order_fact,
    build_order_summaries,
    with_order_rules,
)
from shipgauge.plans.order_versions import compute_change_set, open_versioned_orders
from shipgauge.plans.running_tallies import RunningAggregates
from shipgauge.plans.schemas import (
    ORDERS,
    STAR_TABLES,
    SUPPORTING_COLUMNS,
    get_table_columns,
)
from shipgauge.policy import DEFAULT_POLICY, Policy
from shipgauge.sources.feed_files import FeedFileLedger
from shipgauge.sources.staging import UPDATE_VERSION_COLUMNS, Staging
from shipgauge.sources.upsert_table import UpsertTable
from shipgauge.sources.workspace import new_scratch_path, temporary_steps


def _get_baseline_orders(core: CoreTables) -> DataFrame:
    return core.orders.withColumns(dict.fromkeys(UPDATE_VERSION_COLUMNS, F.lit(None)))


class MergedOrderFact:
    """Order fact table for a staging folder, stored in ``folder`` and updated incrementally."""

    def __init__(
        self, staging: Staging, folder: str, policy: Policy = DEFAULT_POLICY
    ) -> None:
        spark = staging.spark
        self.feed = FeedFileLedger(staging.order_updates, f"{folder}/applied_files")
        self._core = CoreTables(staging)
        self._policy = policy
        self._table = open_versioned_orders(
            spark, f"{folder}/fact", STAR_TABLES[ORDERS]
        )
        self._summaries = UpsertTable(
            spark, f"{folder}/summaries", SUMMARY_COLUMNS, ("order_id",)
        )

    def exists(self) -> bool:
        return self._table.last_batch() >= 0

    def rebuild(self) -> None:
        """Rebuild the fact table from the export, with no updates applied."""
        self.feed.forget()
        self._summaries.replace(
            build_order_summaries(self._core), self._summaries.last_batch() + 1
        )
        fact = self._fact(_get_baseline_orders(self._core), self._summaries.read())
        self._table.replace(fact, self._table.last_batch() + 1)

    @temporary_steps()
    def apply(self, updates: DataFrame) -> None:
        """Upsert orders: insert new ones and replace all rows of those with a newer version."""
        batch_id = self._table.last_batch() + 1
        accepted = compute_change_set(updates, self._table, batch_id).accepted
        self._table.upsert(
            self._fact(accepted, self._summaries.read(matching=accepted)), batch_id
        )

    def read(self) -> DataFrame:
        """Return the fact table with each row's applied ``update_id``, or null if never updated."""
        fact = self._table.read().select(*get_table_columns(ORDERS), "update_id")
        return fact.drop(*SUPPORTING_COLUMNS)

    def _fact(self, orders: DataFrame, summaries: DataFrame) -> DataFrame:
        return order_fact(orders, [summaries], self._policy, *UPDATE_VERSION_COLUMNS)


class MergedSupplierMonths:
    """Item counts per supplier and purchase month, stored in ``folder`` and updated incrementally.

    An update retracts the order's items from their previous groups and adds them to their new
    ones. A second table tracks the order rows behind the counts. It is written first and read as
    of the counts' last batch, so an interruption between the two writes is safe.
    """

    KEYS = {"seller_id": "string", "year_month": "string"}
    MEASURES = ("order_items", "known_handovers", "late_handovers", "revenue_brl")
    ORDER_COLUMNS = {
        "purchase_date": "date",
        "approved_ts": "timestamp_ntz",
        "delivered_carrier_ts": "timestamp_ntz",
    }
    ITEM_COLUMNS = {
        "order_id": "string",
        "seller_id": "string",
        "shipping_limit_ts": "timestamp_ntz",
        "price_brl": "decimal(12,2)",
    }

    def __init__(self, staging: Staging, folder: str) -> None:
        spark = staging.spark
        self.feed = FeedFileLedger(staging.order_updates, f"{folder}/applied_files")
        self._core = CoreTables(staging)
        self._items = UpsertTable(
            spark, f"{folder}/items", self.ITEM_COLUMNS, ("order_id",)
        )
        self._counts = RunningAggregates(
            spark, f"{folder}/counts", self.KEYS, self.MEASURES
        )
        self._orders = open_versioned_orders(
            spark, f"{folder}/counted_orders", self.ORDER_COLUMNS
        )

    def exists(self) -> bool:
        return self.next_batch() > 0

    def next_batch(self) -> int:
        return self._counts.table.last_batch() + 1

    def rebuild(self) -> None:
        """Rebuild the counts from the export, with no updates applied."""
        batch_id = self.next_batch()
        self.feed.forget()
        write_tasks = [
            partial(
                self._orders.replace,
                with_order_rules(_get_baseline_orders(self._core)),
                batch_id,
            ),
            partial(self._items.replace, self._core.order_items, batch_id),
        ]
        run_concurrently(self._core.staging.spark, write_tasks)
        orders = self._orders.read().withColumn("weight", F.lit(1))
        self._counts.replace(self._dated(self._items.read(), orders), batch_id)

    @temporary_steps()
    def apply(self, updates: DataFrame) -> None:
        """Upsert the groups affected by the updates, and delete those with no items left."""
        batch_id = self.next_batch()
        change_set = compute_change_set(updates, self._orders, batch_id)
        self._orders.upsert(with_order_rules(change_set.accepted), batch_id)
        items = self._items.read(before=batch_id, matching=change_set.accepted)
        self._counts.apply(self._dated(items, change_set.corrections()), batch_id)

    def read(self) -> DataFrame:
        return self._counts.read()

    def restatements(self, since: int) -> DataFrame:
        """Return the counts; ``is_restated`` flags rows added or changed from batch ``since`` on."""
        measures = F.struct(*self.MEASURES)
        previous = self._counts.read(before=since).select(
            *self.KEYS, measures.alias("earlier")
        )
        joined = skew_safe_join(
            self.read(), previous, list(self.KEYS), nulls_match=True
        )
        is_restated = ~measures.eqNullSafe(F.col("earlier"))
        return joined.withColumn("is_restated", is_restated).drop("earlier")

    @staticmethod
    def _dated(items: DataFrame, orders: DataFrame) -> DataFrame:
        return build_handovers(items, orders).select("*", date_attribute("year_month"))


def merge_order_updates(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Upsert the change feed into the order fact table, creating it on the first run."""
    staging = Staging(spark, data_dir)
    fact = MergedOrderFact(
        staging, target or new_scratch_path(spark, "order-fact"), policy
    )
    if not fact.exists():
        fact.rebuild()
    fact.feed.apply_new(fact.apply)
    return fact.read()


def merge_supplier_months(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the change feed into the monthly supplier counts and flag rows this run restated."""
    staging = Staging(spark, data_dir)
    months = MergedSupplierMonths(
        staging, target or new_scratch_path(spark, "supplier-months")
    )
    if not months.exists():
        months.rebuild()
    batch_id = months.next_batch()
    months.feed.apply_new(months.apply)
    return months.restatements(since=batch_id)
