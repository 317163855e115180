"""Compute the maximum number of concurrent intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BLOCK_DAYS = 28


def _merge_sweep_events(events: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Merge each group's ordered sweep-line events into one summary event.

    For each event, ``intervals`` is the number of intervals opened and ``change`` is the net change
    in the open count. ``peak`` is the maximum open count relative to the start of the event, first
    reached at ``peak_at``.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    concurrency = F.sum("change").over(window) - F.col("change") + F.col("peak")
    return (
        events.withColumn("level", concurrency)
        .groupBy(*keys)
        .agg(
            F.sum("intervals").alias("intervals"),
            F.sum("change").alias("change"),
            F.max("level").alias("peak"),
            F.min_by("peak_at", F.struct(-F.col("level"), "peak_at")).alias("peak_at"),
        )
    )


def compute_peak_overlap(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Return each key's count of ``intervals``, ``peak`` concurrency and earliest ``peak_at``.

    Intervals are half-open, ``[start, end)``. Those that are empty or have a null bound are ignored.

    The sweep-line algorithm runs in two stages: within each four-week block, then across blocks.
    Even for a hot key, a task sorts at most one row per second of a block.
    """
    events = f"inline(array(({start} AS peak_at, 1 AS change), ({end} AS peak_at, -1 AS change)))"
    events_by_time = (
        df.where(F.col(end) > F.col(start))
        .selectExpr(key, events)
        .groupBy(key, "peak_at")
        .agg(
            F.count_if(F.col("change") > 0).alias("intervals"),
            F.sum("change").alias("change"),
        )
        .selectExpr(
            "*",
            "change AS peak",
            f"unix_date(date(peak_at)) div {_BLOCK_DAYS} AS block",
        )
    )
    blocks = _merge_sweep_events(events_by_time, [key, "block"], order="peak_at")
    return _merge_sweep_events(blocks, [key], order="block").drop("change")
