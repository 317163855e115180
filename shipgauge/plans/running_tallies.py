"""Stored aggregates, maintained incrementally by adding and retracting fact rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipgauge.functions.ratios import MONEY_TYPE
from shipgauge.operators.joins import skew_safe_join
from shipgauge.plans.measures import (
    ROW_COUNTS,
    AGGREGATES,
    build_measure_columns,
    get_measure_inputs,
)
from shipgauge.plans.tallies import build_agg_exprs
from shipgauge.policy import DEFAULT_POLICY, Policy
from shipgauge.sources.upsert_table import UpsertTable
from shipgauge.sources.workspace import materialize

# Maps each monetary sum to its non-null count, which distinguishes a null sum from a zero sum.
_AMOUNT_TO_COUNT = {"revenue": "priced_items", "freight": "items_with_freight"}


class RunningAggregates:
    """Stored per-group aggregates for additive measures of a single fact table.

    Input rows must have the grouping key columns and a ``weight``: 1 to add the row, or -1 to
    retract a previously added row. Only changed groups are written.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Mapping[str, str],
        measures: Sequence[str],
    ) -> None:
        inputs = get_measure_inputs(measures)
        self._keys = list(keys)
        self._measures = measures
        self._row_count = ROW_COUNTS[AGGREGATES[inputs[0]].table]
        counts = [_AMOUNT_TO_COUNT[name] for name in inputs if name in _AMOUNT_TO_COUNT]
        self._tallies = list(dict.fromkeys([self._row_count, *inputs, *counts]))
        columns = {
            name: MONEY_TYPE if name in _AMOUNT_TO_COUNT else "bigint"
            for name in self._tallies
        }
        self.table = UpsertTable(spark, folder, {**keys, **columns}, tuple(keys))

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the stored state with the aggregates of the given fact rows."""
        self.table.replace(self._tally(df), batch_id)

    def apply(self, df: DataFrame, batch_id: int) -> None:
        """Merge fact rows into the pre-batch state and delete groups that become empty."""
        nonzero_filter = " OR ".join(f"{name} != 0" for name in self._tallies)
        deltas = materialize(self._tally(df).where(nonzero_filter))
        stored = self.table.read(before=batch_id, matching=deltas).selectExpr(
            *self._keys, *(f"{name} AS stored_{name}" for name in self._tallies)
        )
        merged = skew_safe_join(
            deltas, stored, self._keys, nulls_match=True
        ).selectExpr(
            *self._keys,
            *(f"{n} + coalesce(stored_{n}, 0) AS {n}" for n in self._tallies),
        )
        self.table.upsert(merged, batch_id, remove_when=f"{self._row_count} = 0")

    def read(
        self, policy: Policy = DEFAULT_POLICY, before: int | None = None
    ) -> DataFrame:
        """Return the measures per group, from the latest state or the state before a batch."""
        amounts = {
            amount: F.when(F.col(count) > 0, F.col(amount))
            for amount, count in _AMOUNT_TO_COUNT.items()
            if amount in self._tallies
        }
        aggregates = self.table.read(before).withColumns(amounts)
        return aggregates.select(
            *self._keys, *build_measure_columns(self._measures, policy)
        )

    def _tally(self, df: DataFrame) -> DataFrame:
        weighted_exprs = [
            f"weight * coalesce({AGGREGATES[n].term}, 0) AS {n}" for n in self._tallies
        ]
        grouped = df.selectExpr(*self._keys, *weighted_exprs).groupBy(*self._keys)
        return grouped.agg(*build_agg_exprs(self._tallies))
