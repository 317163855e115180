"""Count nulls, unmatched keys and duplicate keys.

These use aggregation instead of joins, so partial aggregation reduces a hot key to one row per
task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipgauge.functions.ratios import or_zero
from shipgauge.operators.frames import column_named, union_by_name


def null_cells(df: DataFrame) -> Column:
    """Return an aggregate expression that counts nulls across all columns."""
    non_null_counts = [F.count(column_named(name)) for name in df.columns]
    return F.count("*") * len(non_null_counts) - sum(non_null_counts)


def count_unmatched(
    df: DataFrame, key: str, references: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the rows whose key is missing from each reference table.

    Returns one row with ``total_rows`` and one count column per entry in ``references``. Null keys
    count as unmatched. All reference tables share one shuffle.
    """
    ref_keys = [
        ref_df.select(key, F.lit(True).alias(name))
        for name, ref_df in references.items()
    ]
    key_counts = (
        union_by_name([df.select(key, F.lit(True).alias("own")), *ref_keys])
        .groupBy(key)
        .agg(*(F.count(name).alias(name) for name in ("own", *references)))
    )
    unmatched = {
        name: F.when(F.col(key).isNull() | (F.col(name) == 0), F.col("own"))
        for name in references
    }
    return key_counts.agg(
        or_zero(F.sum("own")).alias("total_rows"),
        *(or_zero(F.sum(count)).alias(name) for name, count in unmatched.items()),
    )


def count_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return one row: ``total_rows`` and ``surplus_rows`` (rows minus distinct non-null keys)."""
    return df.agg(
        F.count("*").alias("total_rows"),
        (F.count("*") - F.count_distinct(key)).alias("surplus_rows"),
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate or null key with its total, distinct and surplus row counts."""
    row_counts = df.groupBy(*map(column_named, df.columns)).agg(
        F.count("*").alias("_copies")
    )
    return (
        row_counts.groupBy(F.col(key).alias("key_value"))
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .withColumn("surplus_rows", F.expr("row_count - int(key_value IS NOT NULL)"))
        .where("surplus_rows > 0")
    )
