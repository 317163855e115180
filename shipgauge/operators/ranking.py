"""Exact ranks and running totals by descending value, without a single-partition sort.

Rows are first aggregated to one row per distinct value (``level``), which removes skew from ties.
The values are then split into logarithmic buckets (``band``). Each bucket computes its running
totals independently, starting from an offset that sums all higher buckets. Only the bucket totals
go through a single task, and their number depends on the value range, not the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipgauge.functions.ratios import or_zero
from shipgauge.operators.frames import union_by_name
from shipgauge.operators.joins import skew_safe_join

# Each bucket is 0.1% wide, so amounts below 1e20 span fewer than 100,000 buckets. A bucket near
# amount v holds up to v / 10 distinct cent values, each adding v to the total. Its cardinality is
# therefore bounded by the square root of the total: about three million for a total of 1e14.
BANDS_PER_LOG_UNIT = 1000


def magnitude_band(value_col: str) -> Column:
    """Return a logarithmic bucket index that is non-decreasing in the value."""
    return F.expr(
        f"floor(sign({value_col}) * log1p(abs({value_col})) * {BANDS_PER_LOG_UNIT})"
    )


def rank_distinct_values(
    df: DataFrame, value_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return one ranked row per group and distinct value (``level``), treating null as 0.

    Columns besides ``within`` and ``level``:
        rank: The dense rank of the value, 1 for the highest.
        members: The number of rows with this value.
        running_members: The number of rows with this value or higher.
        running_total: The sum of the values in those rows.
        group_members, group_total: The row count and sum for the whole group.

    ``df`` is read more than once, so it should be materialized.
    """
    value_totals = (
        df.groupBy(*within, or_zero(value_col).alias("level"))
        .agg(
            F.expr("count(*) AS members"),
            F.expr(f"coalesce(sum({value_col}), 0) AS total"),
        )
        .withColumns({"levels": F.lit(1), "band": magnitude_band("level")})
    )
    sum_cols = ("levels", "members", "total")
    partition_by = f"PARTITION BY {', '.join(within)}" if within else ""
    offset_window = f"{partition_by} ORDER BY band DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    bucket_offsets = (
        value_totals.groupBy(*within, "band")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in sum_cols))
        .selectExpr(
            *within,
            "band",
            f"sum(members) OVER ({partition_by}) AS group_members",
            f"sum(total) OVER ({partition_by}) AS group_total",
            *(f"sum({name}) OVER ({offset_window}) AS {name}" for name in sum_cols),
        )
    )
    # Offset rows have a null level, so they sort first within their bucket.
    bucket_keys = ", ".join([*within, "band"])
    window = f"(PARTITION BY {bucket_keys} ORDER BY level DESC NULLS FIRST ROWS UNBOUNDED PRECEDING)"
    value_type = df.schema[value_col].dataType.simpleString()
    return (
        union_by_name([value_totals, bucket_offsets])
        .selectExpr(
            *within,
            "level",
            f"sum(levels) OVER {window} AS rank",
            "members",
            f"sum(members) OVER {window} AS running_members",
            f"cast(sum(total) OVER {window} AS {value_type}) AS running_total",
            f"first(group_members) OVER {window} AS group_members",
            f"cast(first(group_total) OVER {window} AS {value_type}) AS group_total",
        )
        .where("level IS NOT NULL")
    )


def with_rank_stats(
    df: DataFrame, value_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's rank and running total within its group, plus the group total.

    Added columns:
        <value_col>_rank: The dense rank, 1 for the highest; null values are treated as 0.
        <value_col>_running: The sum of all values greater than or equal to this one, so ties
            share it; null if the value is null.
        <value_col>_total: The sum for the group.
    """
    rank_stats = rank_distinct_values(df, value_col, within).selectExpr(
        *within,
        "level AS _level",
        f"rank AS {value_col}_rank",
        f"running_total AS {value_col}_running",
        f"group_total AS {value_col}_total",
    )
    keyed = df.withColumn("_level", or_zero(value_col))
    running_total = F.when(F.col(value_col).isNotNull(), F.col(f"{value_col}_running"))
    return (
        skew_safe_join(keyed, rank_stats, [*within, "_level"], nulls_match=True)
        .withColumn(f"{value_col}_running", running_total)
        .drop("_level")
    )
