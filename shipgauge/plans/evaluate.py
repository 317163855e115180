"""Compute named measures over a star schema slice by attribute, with subtotals, or by period."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipgauge.operators.frames import create_literal_df, union_by_name
from shipgauge.operators.joins import skew_safe_join
from shipgauge.operators.ranking import with_rank_stats
from shipgauge.periods import Period
from shipgauge.plans.measures import (
    TOTAL_LATE_HANDOVERS,
    ROLLING,
    ROW_COUNTS,
    RANK_STATS,
    AGGREGATES,
    build_measure_columns,
    get_measure_inputs,
)
from shipgauge.plans.schemas import ITEMS
from shipgauge.plans.slicing import (
    ATTRIBUTES,
    RELATED_DIMENSIONS,
    Slice,
    get_dimension_attributes,
)
from shipgauge.plans.tallies import (
    build_agg_exprs,
    group_labels,
    compute_aggregates,
    build_term_rows,
)
from shipgauge.sources.workspace import materialize


def measure(
    data: Slice,
    measures: Sequence[str],
    by: Sequence[str] = (),
    *,
    within: Sequence[str] = (),
    every_date: bool = False,
) -> DataFrame:
    """Compute the measures grouped by the ``by`` attributes, or as a grand total if there are none.

    An attribute groups only the tables it is related to. For example, orders by category repeats
    the same count for every category, just as a product filter would leave it unchanged.

    Ranks, cumulative shares and ABC classes are null unless ``by`` includes ``seller_id``.
    Rankings are partitioned by the non-supplier attributes, such as year or category. Supplier
    attributes, such as state, partition the ranking only if they are listed in ``within``.

    ``every_date`` also returns rows for dates with no activity, and requires grouping by date
    attributes only.
    """
    if not measures:
        raise ValueError("ask for at least one measure")
    _validate_attributes(by)
    if every_date and get_dimension_attributes(by, "date") != list(by):
        raise ValueError("every_date needs a grouping by date attributes only")
    if not set(within) <= set(by):
        raise ValueError(
            "suppliers can be ranked only within attributes that they are grouped by"
        )

    inputs = get_measure_inputs(measures)
    aggregates = list(
        dict.fromkeys(RANK_STATS.get(n, n) for n in inputs if n != TOTAL_LATE_HANDOVERS)
    )
    rank_stats = [name for name in inputs if name in RANK_STATS]
    if rank_stats and "seller_id" in by:
        # Rank suppliers against the full population before filtering by seller ID or segment.
        population = materialize(
            _aggregate_across_tables(
                data.seen_as(data.view.without_picks()), aggregates, by
            )
        )
        partition_by = [
            name
            for name in by
            if ATTRIBUTES[name].dimension != "seller" or name in within
        ]
        result = data.picked(
            _with_supplier_rank_stats(population, rank_stats, partition_by)
        )
        all_suppliers = None if data.view.conditions_on("seller") else population
    else:
        null_rank_exprs = [f"bigint(NULL) AS {name}" for name in rank_stats]
        result = _aggregate_across_tables(data, aggregates, by, every_date).selectExpr(
            "*", *null_rank_exprs
        )
        all_suppliers = None
    if TOTAL_LATE_HANDOVERS in inputs:
        result = _with_total_late_handovers(data, result, by, all_suppliers)
    return result.select(*by, *build_measure_columns(measures, data.view.policy))


def measure_with_subtotals(
    data: Slice, measures: Sequence[str], grains: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute the measures at several named grains by rolling up from the finest grain.

    The ``grain`` column identifies each row's grain; attributes outside that grain are null. A
    grain with no attributes is the grand total, which is returned even if the slice is empty.
    Ranks and rolling rates are not supported.
    """
    by = list(
        dict.fromkeys(name for attributes in grains.values() for name in attributes)
    )
    aggregates = _get_rollup_aggregates(measures, by)
    distinct = [name for name in aggregates if AGGREGATES[name].distinct]
    additive = [name for name in aggregates if name not in distinct] or [
        ROW_COUNTS[ITEMS]
    ]
    finest_grain = (
        build_term_rows(data, additive, by).groupBy(*by).agg(*build_agg_exprs(additive))
    )
    partial_aggs = [
        finest_grain.select(F.array(F.struct(*by)).alias("cells"), *additive)
    ]
    partial_aggs += [_count_distinct_by_cell_set(data, name, by) for name in distinct]

    def build_group_keys(cell: Column) -> Column:
        return F.array(
            *(
                _group_key_at_grain(grain, attrs, cell, by)
                for grain, attrs in grains.items()
            )
        )

    group_keys = F.array_distinct(F.flatten(F.transform("cells", build_group_keys)))
    total_rows = [(grain,) for grain, attrs in grains.items() if not attrs]
    exploded = union_by_name(partial_aggs).select(F.inline(group_keys), *aggregates)
    return (
        union_by_name(
            [exploded, create_literal_df(data.star.spark, total_rows, "grain string")]
        )
        .groupBy("grain", *by)
        .agg(*(F.sum(name).alias(name) for name in aggregates))
        .select(
            "grain",
            *group_labels(by),
            *build_measure_columns(measures, data.view.policy),
        )
    )


def measure_periods(
    data: Slice, measures: Sequence[str], periods: Mapping[tuple, Period], labels: str
) -> DataFrame:
    """Compute one row of measures per period. Periods override the date filter and may overlap.

    The keys of ``periods`` become label columns with the schema ``labels``. The facts are scanned
    once and aggregated by day, so distinct counts, ranks and rolling rates are not supported.
    """
    aggregates = _get_rollup_aggregates(measures, ["calendar_date"])
    if any(AGGREGATES[name].distinct for name in aggregates):
        raise ValueError("distinct counts cannot be added up from days")
    span = Period.spanning(periods.values())
    daily = compute_aggregates(
        data.seen_as(data.view.during(span)), aggregates, ["calendar_date"]
    )

    rows = [(*label, period.start, period.days) for label, period in periods.items()]
    ranges = create_literal_df(
        data.star.spark, rows, f"{labels}, first_day date, days int"
    )
    label_columns = ranges.columns[:-2]
    dates_expr = (
        "explode_outer(if(days > 0, sequence(first_day, first_day + (days - 1)), NULL))"
    )
    return (
        ranges.selectExpr(*label_columns, f"{dates_expr} AS calendar_date")
        .join(
            F.broadcast(daily), "calendar_date", "left"
        )  # Safe to broadcast: one row per day
        .groupBy(*label_columns)
        .agg(*build_agg_exprs(aggregates))
        .select(*label_columns, *build_measure_columns(measures, data.view.policy))
    )


def _validate_attributes(by: Sequence[str]) -> None:
    if unknown := [name for name in by if name not in ATTRIBUTES]:
        raise ValueError(
            f"unknown attributes {unknown}; choose from {', '.join(ATTRIBUTES)}"
        )
    if not any(
        _get_related_attributes(by, table) == tuple(by) for table in RELATED_DIMENSIONS
    ):
        raise ValueError(
            "the quality checks cannot be grouped together with other dimensions"
        )


def _get_related_attributes(by: Sequence[str], table: str) -> tuple[str, ...]:
    return tuple(get_dimension_attributes(by, *RELATED_DIMENSIONS[table]))


def _get_rollup_aggregates(measures: Sequence[str], by: Sequence[str]) -> list[str]:
    """Return the measure inputs, validating that each is an aggregate that rolls up over ``by``."""
    _validate_attributes(by)

    def can_roll_up(name: str) -> bool:
        agg = AGGREGATES.get(name)
        return (
            agg is not None
            and agg.window != ROLLING
            and _get_related_attributes(by, agg.table) == tuple(by)
        )

    for name in measures:
        if not all(map(can_roll_up, get_measure_inputs([name]))):
            raise ValueError(f"{name} cannot be rolled up over {', '.join(by)}")
    return get_measure_inputs(measures)


def _count_distinct_by_cell_set(data: Slice, name: str, by: Sequence[str]) -> DataFrame:
    """Count distinct values by the exact set of cells (finest-grain groups) they occur in.

    These counts are additive if each is added once to every group containing any of its ``cells``.
    """
    grouped = build_term_rows(data, [name], by).where(F.isnotnull(name)).groupBy(name)
    cells_by_value = grouped.agg(
        F.sort_array(F.collect_set(F.struct(*by))).alias("cells")
    )
    return cells_by_value.groupBy("cells").agg(F.count("*").alias(name))


def _group_key_at_grain(
    grain: str, grain_attrs: Sequence[str], cell: Column, by: Sequence[str]
) -> Column:
    """Build a cell's grouping key at the given grain, with nulls for attributes outside it."""
    attributes = (
        F.when(F.lit(name in grain_attrs), cell[name]).alias(name) for name in by
    )
    return F.struct(F.lit(grain).alias("grain"), *attributes)


def _aggregate_across_tables(
    data: Slice, aggregates: Sequence[str], by: Sequence[str], every_date: bool = False
) -> DataFrame:
    """Aggregate each table by its related attributes, then join coarser grains onto the finest."""
    aggs_by_grain = defaultdict(list)
    for name in aggregates:
        aggs_by_grain[_get_related_attributes(by, AGGREGATES[name].table)].append(name)
    row_count = next(
        n
        for table, n in ROW_COUNTS.items()
        if _get_related_attributes(by, table) == tuple(by)
    )
    result = compute_aggregates(
        data, aggs_by_grain.pop(tuple(by), [row_count]), by, every_date=every_date
    )
    for grain, grain_aggs in aggs_by_grain.items():
        result = skew_safe_join(
            result, compute_aggregates(data, grain_aggs, grain), grain, nulls_match=True
        )
    return result


def _with_supplier_rank_stats(
    df: DataFrame, rank_stats: Sequence[str], partition_by: Sequence[str]
) -> DataFrame:
    """Rank suppliers by each aggregate that ``rank_stats`` needs. ``df`` must be materialized."""
    first_column, *other_columns = dict.fromkeys(
        RANK_STATS[name] for name in rank_stats
    )
    ranked = with_rank_stats(df, first_column, partition_by)
    for column in other_columns:
        ranked = with_rank_stats(materialize(ranked), column, partition_by)
    return ranked


def _with_total_late_handovers(
    data: Slice, df: DataFrame, by: Sequence[str], all_suppliers: DataFrame | None
) -> DataFrame:
    """Add total late handovers across all suppliers, reusing their aggregates if provided."""
    grain = [name for name in by if ATTRIBUTES[name].dimension != "seller"]
    if all_suppliers is None:
        all_suppliers = compute_aggregates(
            data.seen_as(data.view.for_all_suppliers()), ["late_handovers"], grain
        )
    totals = all_suppliers.groupBy(*grain).agg(
        F.sum("late_handovers").alias(TOTAL_LATE_HANDOVERS)
    )
    return skew_safe_join(df, totals, grain, nulls_match=True)
