"""Deduplicate and filter versioned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipgauge.operators.joins import skew_safe_join


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the record with the highest version for each key. Supports streaming DataFrames.

    Unlike a ranking window, the aggregation drops old versions and duplicates before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*version_cols)).alias("newest")
    return df.groupBy(*keys).agg(latest).select(*keys, "newest.*")


def get_newer_records(
    updates: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return the latest update for each key, unless the existing record is at least as new.

    Existing records without a version are treated as older than any update. Those with a version
    must have unique keys.
    """
    applied = existing.where(F.isnotnull(version_cols[0])).select(
        *keys, F.struct(*version_cols).alias("_applied")
    )
    is_newer = F.isnull("_applied") | (F.struct(*version_cols) > F.col("_applied"))
    return (
        skew_safe_join(get_latest_records(updates, keys, version_cols), applied, keys)
        .where(is_newer)
        .drop("_applied")
    )
