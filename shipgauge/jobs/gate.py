"""Load fact tables by purchase date, releasing only dates that pass the data quality gate."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from decimal import Decimal
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipgauge.concurrency import map_concurrently
from shipgauge.functions.dates import falls_in
from shipgauge.functions.ratios import MONEY_TYPE, ratio
from shipgauge.operators.frames import to_ddl, create_literal_df, union_by_name
from shipgauge.operators.joins import skew_safe_join
from shipgauge.periods import ALL_DATES, Period
from shipgauge.plans.checks import get_table_checks, failed_checks
from shipgauge.plans.core import CoreTables
from shipgauge.plans.facts import build_item_fact, order_fact, build_order_summaries
from shipgauge.plans.schemas import (
    FACTS,
    ITEMS,
    ORDERS,
    STAR_TABLES,
    SUPPORTING_COLUMNS,
    get_table_columns,
)
from shipgauge.policy import DEFAULT_POLICY, Policy
from shipgauge.sources import files
from shipgauge.sources.staging import Staging
from shipgauge.sources.upsert_table import UpsertTable
from shipgauge.sources.workspace import materialize, new_scratch_path, temporary_steps

# A range or collection of purchase dates. A None element selects orders with a null purchase date.
Days = Period | Collection[date | None]

_LEDGER_SCHEMA = {
    "purchase_date": "date",
    "orders": "bigint",
    "order_items": "bigint",
    "revenue_brl": MONEY_TYPE,
    "checked_rows": "bigint",
    "failed_rows": "bigint",
    "dq_score": "double",
    "status": "string",
    "load": "int",
}


def _is_purchased_on(days: Days) -> Column:
    if isinstance(days, Period):
        return F.coalesce(falls_in(days), F.lit(False))
    is_selected = F.col("purchase_date").isin([day for day in days if day])
    return F.when(F.isnull("purchase_date"), None in days).otherwise(is_selected)


def _validate_facts(
    core: CoreTables, days: Days, policy: Policy
) -> dict[str, DataFrame]:
    """Build both fact tables for the given dates, with a ``failed_checks`` column."""
    timestamp_cols = "purchase_ts", "delivered_customer_ts"
    orders = order_fact(
        core.orders,
        [build_order_summaries(core)],
        policy,
        *timestamp_cols,
        "review_count",
    )
    match_conditions = {
        "order_items": F.col("item_count") > 0,
        "order_reviews": F.col("review_count") > 0,
    }
    failed_check_ids = failed_checks("orders", match_conditions).alias("failed_checks")
    orders = materialize(
        orders.where(_is_purchased_on(days)).select(
            *get_table_columns(ORDERS), failed_check_ids
        )
    )

    sellers = core.sellers.selectExpr("seller_id", "true AS is_listed").distinct()
    items = skew_safe_join(
        build_item_fact(core.order_items, orders), sellers, "seller_id"
    )
    failed_check_ids = failed_checks(
        "order_items", {"sellers": F.col("is_listed")}
    ).alias("failed_checks")
    return {
        ORDERS: orders,
        ITEMS: materialize(items.select(*get_table_columns(ITEMS), failed_check_ids)),
    }


def _evaluate_daily_quality(
    facts: dict[str, DataFrame], min_score: Decimal
) -> DataFrame:
    """Compute daily metrics and ``status``, comparing the unrounded score with ``min_score``."""
    fact_rows = union_by_name(
        facts[name].withColumn("is_order", F.lit(name == ORDERS)) for name in FACTS
    )
    daily_metrics = fact_rows.groupBy("purchase_date").agg(
        F.count_if("is_order").alias("orders"),
        F.count_if(~F.col("is_order")).alias("order_items"),
        F.sum("price_brl").alias("revenue_brl"),
        F.sum(F.size("failed_checks")).alias("failed_rows"),
    )
    check_count = sum(
        F.col(table) * len(get_table_checks(table))
        for table in ("orders", "order_items")
    )
    passed_count = check_count - F.col("failed_rows")
    status = F.when(passed_count >= check_count * min_score, "released").otherwise(
        "held"
    )
    return daily_metrics.withColumns(
        {
            "checked_rows": check_count,
            "dq_score": ratio(passed_count, check_count),
            "status": status,
        }
    )


class QualityGatedFacts:
    """Order and item fact tables stored in ``folder``, partitioned by released or held status.

    Each load writes its own partition, then commits its dates to a ledger. Readers only see rows
    from the load that the ledger records for each date, so all dates in a load switch atomically
    and an interrupted load has no visible effect. Unreferenced load partitions are reused.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._ledger = UpsertTable(
            spark, f"{folder}/days", _LEDGER_SCHEMA, ("purchase_date",)
        )

    @temporary_steps()
    def load(
        self, staging: Staging, days: Days, min_score: Decimal, policy: Policy
    ) -> None:
        """Overwrite the given dates from staging, removing any that have no orders."""
        facts = _validate_facts(CoreTables(staging), days, policy)
        active_load_ids = self._loads()
        load_id = next(
            candidate for candidate in count() if candidate not in active_load_ids
        )
        daily_quality = materialize(
            _evaluate_daily_quality(facts, min_score).withColumn("load", F.lit(load_id))
        )
        statuses = F.broadcast(
            daily_quality.select("purchase_date", "status")
        )  # One row per day

        def write_fact(name: str) -> None:
            df = skew_safe_join(
                facts[name], statuses, "purchase_date", "inner", nulls_match=True
            )
            writer = df.sortWithinPartitions("status", "purchase_date").write
            files.replace(
                writer.partitionBy("status"), f"{self._folder}/{name}/load={load_id}"
            )

        map_concurrently(self._spark, write_fact, FACTS)
        unchanged_days = self._ledger.read().where(~_is_purchased_on(days))
        self._ledger.replace(
            unchanged_days.unionByName(daily_quality), self._ledger.last_batch() + 1
        )

    def days(self) -> DataFrame:
        """Return the metrics, quality score and status of every loaded date."""
        return self._ledger.read().drop("load")

    def released(self, fact: str) -> DataFrame:
        """Return the fact rows released for reporting."""
        return self._rows(fact, "released").drop("failed_checks")

    def held(self, fact: str) -> DataFrame:
        """Return the quarantined fact rows, with their failed check IDs in ``failed_checks``."""
        return self._rows(fact, "held")

    def _loads(self) -> list[int]:
        return self._ledger.read().agg(F.collect_set("load")).first()[0]

    def _rows(self, fact: str, status: str) -> DataFrame:
        schema = f"{to_ddl(STAR_TABLES[fact])}, failed_checks array<int>, load int, status string"
        reader = self._spark.read.schema(schema).option(
            "basePath", f"{self._folder}/{fact}"
        )
        paths = [f"{self._folder}/{fact}/load={load_id}" for load_id in self._loads()]
        df = (
            reader.parquet(*paths)
            if paths
            else create_literal_df(self._spark, [], schema)
        )
        join_keys = ["purchase_date", "load"]
        active_loads = F.broadcast(
            self._ledger.read().select(join_keys)
        )  # One row per day
        active_rows = skew_safe_join(
            df.where(F.col("status") == status),
            active_loads,
            join_keys,
            "semi",
            nulls_match=True,
        )
        return active_rows.drop("load", "status", *SUPPORTING_COLUMNS)


def gated_daily_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    days: Days = ALL_DATES,
    min_score: Decimal | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Load facts for ``days``, quarantine low-quality dates, and summarize all loaded dates.

    A date is released, including its failing rows, if the check pass rate across its orders and
    items is at least ``min_score`` (default: the policy target). Registers the temporary views
    ``released_<fact>`` and ``held_<fact>``; use ``QualityGatedFacts`` to read from other sessions.
    """
    gated_facts = QualityGatedFacts(
        spark, target or new_scratch_path(spark, "gated-facts")
    )
    threshold = policy.target_of("dq_score") if min_score is None else min_score
    gated_facts.load(Staging(spark, data_dir), days, Decimal(str(threshold)), policy)
    for fact in FACTS:
        gated_facts.released(fact).createOrReplaceTempView(f"released_{fact}")
        gated_facts.held(fact).createOrReplaceTempView(f"held_{fact}")
    return gated_facts.days()
