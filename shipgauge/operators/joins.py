"""Equi-joins that let Spark split skewed keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``left``, which may have skewed keys, to ``right`` on columns of the same name.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and no downstream operator relies on the join's partitioning. A plain join breaks the
    first condition when ``right`` was aggregated by the join key, and the second when the result
    is grouped or joined by that key again; the hot key then silently ends up in one task. Adding a
    seeded hash of the key to the join condition forces a separate partitioning, so both hold.

    Spark can still broadcast a small side and eliminate an unused left join to an aggregate. With
    no join keys, ``right`` must be a single row of totals, which is appended to every row.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not keys:
        totals = right.select(F.struct("*")).scalar()
        return left.withColumn("_totals", totals).select(*left.columns, "_totals.*")

    for key in keys:
        if left.schema[key].dataType != right.schema[key].dataType:
            raise TypeError(
                f"the join key {key!r} must have the same type on both sides"
            )

    aliases = {key: f"_their_{key}" for key in keys}
    # Equivalent plans get the same seed, which allows shuffle reuse. A string seed is not inlined
    # into the generated code, so that code stays reusable too.
    seed = f"'{right.semanticHash()}'"
    equality_op = "<=>" if nulls_match else "="
    conditions = [
        f"xxhash64({', '.join(keys)}, {seed}) = xxhash64({', '.join(aliases.values())}, {seed})",
        *(
            f"{left_key} {equality_op} {right_key}"
            for left_key, right_key in aliases.items()
        ),
    ]
    joined = left.join(
        right.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*aliases.values())
