"""Exact quantiles from histograms, for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipgauge.operators.joins import skew_safe_join


def compute_quantiles(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each group's count of non-null ``observations`` and one column per named quantile.

    A quantile is the smallest value whose cumulative fraction reaches the given probability.
    ``value_col`` should have low cardinality, such as a number of days. Partial aggregation then
    reduces the rows to a histogram before the shuffle, so group size does not matter.
    """
    histogram = df.where(F.isnotnull(value_col)).groupBy(*keys, value_col).count()
    group_window = Window.partitionBy(*keys)
    observations = F.sum("count").over(group_window)
    cumulative_fraction = (
        F.sum("count").over(group_window.orderBy(value_col)) / observations
    )
    quantile_exprs = [
        F.min(F.when(F.col("covered") >= probability, F.col(value_col))).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        histogram.withColumns(
            {"observations": observations, "covered": cumulative_fraction}
        )
        .groupBy(*keys, "observations")
        .agg(*quantile_exprs)
    )


def compute_medians(
    df: DataFrame, value_col: str, keys: Sequence[str], bin_width: float
) -> DataFrame:
    """Compute the exact ``median`` of a continuous column per group.

    For an even count, the two middle values are averaged. Null values and null keys are excluded.

    A histogram with bins of ``bin_width`` locates the one or two bins containing the middle values.
    Only the distinct values in those bins are sorted, so a group is never shuffled to a single
    task. ``df`` is read twice, so it should be materialized.
    """
    binned = df.dropna(subset=[*keys, value_col]).withColumn(
        "cell", F.floor(F.col(value_col) / bin_width)
    )
    group_window = Window.partitionBy(*keys)
    total = F.sum("count").over(group_window)
    count = F.col("count")
    histogram = binned.groupBy(*keys, "cell").count()
    positions = {
        "before": F.sum("count").over(group_window.orderBy("cell")) - count,
        "lower": F.floor((total - 1) / 2),
        "upper": F.floor(total / 2),
    }
    spans_median = (F.col("before") <= F.col("upper")) & (
        F.col("before") + count > F.col("lower")
    )
    median_bins = histogram.withColumns(positions).where(spans_median).drop("count")

    candidates = skew_safe_join(binned, median_bins, [*keys, "cell"], "inner")
    bin_window = Window.partitionBy(*keys, "cell").orderBy(value_col)
    return (
        candidates.groupBy(*median_bins.columns, value_col)
        .count()
        .withColumn("before", F.col("before") + F.sum("count").over(bin_window) - count)
        .where(spans_median)
        .groupBy(*keys)
        .agg(((F.min(value_col) + F.max(value_col)) / 2).alias("median"))
    )
