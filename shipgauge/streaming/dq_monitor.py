"""Row-level data quality checks on the order change feed, aggregated by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shipgauge.operators.joins import skew_safe_join
from shipgauge.plans.checks import CHECKS
from shipgauge.plans.core import clean_orders
from shipgauge.plans.running_tallies import RunningAggregates
from shipgauge.sources.staging import UPDATE_VERSION_COLUMNS, Staging
from shipgauge.sources.upsert_table import UpsertTable
from shipgauge.sources.workspace import materialize, new_scratch_path
from shipgauge.streaming.runner import (
    ROWS_PER_BATCH,
    replay_as_stream,
    start_foreach_batch,
)

MONITORED_CHECKS = tuple(
    check for check in CHECKS if check.table == "orders" and check.fails_when
)
_COLUMN_ALIASES = {
    "dq_failed_rows": "failed_rows",
    "dq_checked_rows": "total_rows",
    "dq_failure_rate": "failure_rate",
}


def _days(spark: SparkSession, target: str) -> RunningAggregates:
    keys = {"change_date": "date", "check_id": "int"}
    return RunningAggregates(spark, f"{target}/days", keys, list(_COLUMN_ALIASES))


def _flag_failed_checks(updates: DataFrame) -> DataFrame:
    """Return the ID, change date and a 0/1 failure flag per check for each distinct update."""
    flag_exprs = [
        f"if({check.fails_when}, 1, 0) AS {check.counter}" for check in MONITORED_CHECKS
    ]
    cleaned_df = clean_orders(updates, *UPDATE_VERSION_COLUMNS)
    return cleaned_df.selectExpr(
        "update_id", "date(changed_at) AS change_date", *flag_exprs
    ).distinct()


def start_dq_monitor(
    updates: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Start the monitor, counting each order version once. Failed checks never stop the stream.

    Updates are deduplicated against a table of previously seen IDs. Unlike Spark's streaming
    deduplication, this combines duplicates within a batch before the shuffle.
    """
    spark = updates.sparkSession
    daily_aggregates = _days(spark, target)
    seen_ids_table = UpsertTable(
        spark, f"{target}/seen", {"update_id": "bigint"}, keys=("update_id",)
    )
    stack_args = ", ".join(
        f"{check.check_id}, {check.counter}" for check in MONITORED_CHECKS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        duplicate_ids = seen_ids_table.read(before=batch_id, matching=batch_df)
        new_updates = materialize(
            skew_safe_join(
                _flag_failed_checks(batch_df), duplicate_ids, "update_id", "left_anti"
            )
        )
        seen_ids_table.upsert(new_updates, batch_id)
        check_results = new_updates.selectExpr(
            "change_date",
            f"stack({len(MONITORED_CHECKS)}, {stack_args}) AS (check_id, failed_rows)",
            "1 AS total_rows",
            "1 AS weight",
        )
        daily_aggregates.apply(check_results, batch_id)

    return start_foreach_batch(updates, process_batch, target, every)


def read_dq_monitor(spark: SparkSession, target: str) -> DataFrame:
    """Read the failed rows, total rows and failure rate per check for each day with updates."""
    return _days(spark, target).read().withColumnsRenamed(_COLUMN_ALIASES)


def stream_dq_monitor(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_rows: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Replay the stored change feed through the checks and return the daily counts."""
    target = target or new_scratch_path(spark, "dq-monitor")
    updates = replay_as_stream(
        Staging(spark, data_dir).order_updates, f"{target}/landing", batch_rows
    )
    start_dq_monitor(updates, target).awaitTermination()
    return read_dq_monitor(spark, target)
