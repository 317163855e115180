"""Streaming table with one case per order that was delivered late and received a complaint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shipgauge.functions.parsing import parse_integer
from shipgauge.functions.rules import is_complaint
from shipgauge.operators.frames import union_by_name
from shipgauge.plans.core import clean_orders
from shipgauge.plans.facts import with_order_rules
from shipgauge.policy import DEFAULT_POLICY, Policy
from shipgauge.sources.staging import Staging
from shipgauge.sources.upsert_table import UpsertTable
from shipgauge.sources.workspace import new_scratch_path
from shipgauge.streaming.runner import (
    ROWS_PER_BATCH,
    replay_as_stream,
    start_foreach_batch,
)


def _open_cases_table(spark: SparkSession, target: str) -> UpsertTable:
    columns = {"order_id": "string", "days_late": "int", "review_score_min": "int"}
    return UpsertTable(spark, f"{target}/cases", columns, keys=("order_id",))


def start_late_complaints(
    raw_orders: DataFrame,
    raw_reviews: DataFrame,
    target: str,
    every: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Start matching the order and review streams, regardless of arrival order or lateness.

    A stream-stream join would keep every row in state and emit every matching pair for an order.
    A union followed by an aggregation keeps only two values per order, and only for orders that
    are late or have a complaint.
    """
    late_orders = with_order_rules(clean_orders(raw_orders)).where(
        "delivery_on_time = 0"
    )
    scores = raw_reviews.select(
        "order_id", parse_integer("review_score").alias("score")
    )
    complaints = scores.where(is_complaint("score", policy.complaint_score) == 1)
    cases = (
        union_by_name([late_orders.select("order_id", "days_late"), complaints])
        .where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.max("days_late").alias("days_late"),
            F.min("score").alias("review_score_min"),
        )
        .where("days_late IS NOT NULL AND review_score_min IS NOT NULL")
    )
    return start_foreach_batch(
        cases, _open_cases_table(raw_orders.sparkSession, target).upsert, target, every
    )


def read_late_complaints(spark: SparkSession, target: str) -> DataFrame:
    """Read the cases, each with the order's maximum delay and minimum review score."""
    return _open_cases_table(spark, target).read()


def stream_late_complaints(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    batch_rows: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Backfill the cases table from the staged orders and reviews and return it."""
    target = target or new_scratch_path(spark, "late-complaints")
    staging = Staging(spark, data_dir)
    orders = replay_as_stream(
        staging.table("orders"), f"{target}/landing/orders", batch_rows
    )
    reviews = replay_as_stream(
        staging.table("order_reviews"), f"{target}/landing/reviews", batch_rows
    )
    start_late_complaints(orders, reviews, target, policy=policy).awaitTermination()
    return read_late_complaints(spark, target)
