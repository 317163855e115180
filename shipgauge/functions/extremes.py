"""Flag the maximum and minimum values of a series.

These are window functions. Use them on aggregated data, where a series has one row per month.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def _equals_window_extreme(
    value_col: str, agg_expr: Column, partition_cols: tuple[str, ...]
) -> Column:
    return F.coalesce(
        F.col(value_col) == agg_expr.over(Window.partitionBy(*partition_cols)),
        F.lit(False),
    )


def is_highest(value_col: str, *partition_cols: str) -> Column:
    """Flag rows with the maximum value in their window partition, including ties. Never null."""
    return _equals_window_extreme(value_col, F.max(value_col), partition_cols)


def is_lowest(value_col: str, *partition_cols: str) -> Column:
    """Flag rows with the minimum value in their window partition, including ties. Never null."""
    return _equals_window_extreme(value_col, F.min(value_col), partition_cols)
