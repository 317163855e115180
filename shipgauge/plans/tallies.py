"""Compute aggregates across multiple tables without joining them.

Each table is projected to one narrow row per fact row: the grouping attributes and its aggregate
inputs (terms). The rows are unioned and aggregated once. Each aggregate uses only rows from its own
table, so order measures never depend on the number of items per order, and partial aggregation
reduces skewed groups before the single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipgauge.functions.dates import DATE_ATTRIBUTES, date_attribute, falls_in
from shipgauge.operators.frames import union_by_name
from shipgauge.periods import ALL_DATES, Period, add_months
from shipgauge.plans.measures import PRIOR_YEAR, ROLLING, AGGREGATES
from shipgauge.plans.schemas import ITEMS, ORDERS, QUALITY
from shipgauge.plans.slicing import RELATED_DIMENSIONS, Slice, get_dimension_attributes
from shipgauge.view import View

ROLLING_MONTHS = 3

# Formatting a date costs more than aggregating its row, so these attributes are grouped by their
# period start date and formatted after aggregation.
_GROUP_KEY_COLUMNS = {
    "year_month": "month_start",
    "month_label": "month_start",
    "year_quarter": "quarter_start",
}


def _group_keys(attributes: Sequence[str], view: View) -> list[Column]:
    """Return grouping keys for rows that have ``purchase_date`` and any needed dimension columns."""

    def build_key(name: str) -> Column:
        if name == "is_analysis_period":
            return falls_in(view.policy.analysis_period).alias(name)
        if name in DATE_ATTRIBUTES:
            return date_attribute(_GROUP_KEY_COLUMNS.get(name, name)).alias(name)
        return F.col(name)

    return [build_key(name) for name in attributes]


def group_labels(attributes: Sequence[str]) -> list[Column]:
    """Return display columns for the grouping keys produced by ``build_term_rows``."""
    return [
        date_attribute(n, day=n) if n in _GROUP_KEY_COLUMNS else F.col(n)
        for n in attributes
    ]


def build_agg_exprs(agg_names: Sequence[str]) -> list[Column]:
    """Build expressions that aggregate term rows or roll up finer-grained aggregates."""
    return [
        F.expr(
            f"count(DISTINCT {n}) AS {n}"
            if AGGREGATES[n].distinct
            else f"sum({n}) AS {n}"
        )
        for n in agg_names
    ]


def build_term_rows(
    data: Slice, agg_names: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Union the rows to aggregate. The ``by`` attributes must be valid for every source table."""
    aggs_by_table = {
        table: [n for n in agg_names if AGGREGATES[n].table == table]
        for table in RELATED_DIMENSIONS
    }
    return union_by_name(
        _select_table_terms(data, table, names, by)
        for table, names in aggs_by_table.items()
        if names
    )


def compute_aggregates(
    data: Slice,
    agg_names: Sequence[str],
    by: Sequence[str] = (),
    *,
    every_date: bool = False,
) -> DataFrame:
    """Return one row of aggregates per group. A sum with no input values is null."""
    terms_df = build_term_rows(data, agg_names, by)
    if every_date:
        terms_df = union_by_name(
            [terms_df, data.days().select(*_group_keys(by, data.view))]
        )
    return (
        terms_df.groupBy(*by)
        .agg(*build_agg_exprs(agg_names))
        .select(*group_labels(by), *agg_names)
    )


def _select_table_terms(
    data: Slice, table: str, agg_names: Sequence[str], by: Sequence[str]
) -> DataFrame:
    terms = {name: AGGREGATES[name].term for name in agg_names}
    windows = {AGGREGATES[name].window for name in agg_names}
    if table == QUALITY:
        df = data.star.table(QUALITY)
    elif PRIOR_YEAR in windows:
        df = _items_with_prior_year(data, by)
    elif ROLLING in windows:
        df = _orders_with_rolling_window(data, by)
    else:
        df = data.fact(table, by)
    if any(windows):
        # Windowed aggregates use only the date-shifted copies; all others use only the originals.
        terms = {
            n: f"if(is_copy = {bool(AGGREGATES[n].window)}, {t}, NULL)"
            for n, t in terms.items()
        }
    columns = [F.expr(f"{term} AS {name}") for name, term in terms.items()]
    return df.select(*_group_keys(by, data.view), *columns)


def _with_date_shifted_copies(
    df: DataFrame, shifted_dates_sql: str, data: Slice
) -> DataFrame:
    """Add a copy of each row for every date in ``shifted_dates_sql``, then apply the date filters.

    The copies can be filtered and grouped like any other row, so lookbacks need no second scan.
    """
    dates = F.expr(f"concat(array(purchase_date), {shifted_dates_sql})")
    is_copy = F.col("copy_no") > 0
    return data.on_selected_days(
        df.select("*", F.posexplode(dates).alias("copy_no", "counts_on"))
        .withColumns({"purchase_date": F.col("counts_on"), "is_copy": is_copy})
        .where(
            F.when(is_copy, falls_in(data.calendar)).otherwise(
                falls_in(data.view.period)
            )
        )
    )


def _items_with_prior_year(data: Slice, by: Sequence[str]) -> DataFrame:
    period = data.view.period
    items = data.fact(
        ITEMS, by, [period if period == ALL_DATES else period.shifted(-12)]
    )
    return _with_date_shifted_copies(
        items, "array(add_months(purchase_date, 12))", data
    )


def _orders_with_rolling_window(data: Slice, by: Sequence[str]) -> DataFrame:
    """Return orders, plus a copy of each order for every rolling window that contains it.

    Each copy is dated to its window's end, which is the last selected day of a date group.
    """
    days, period = data.days(), data.view.period
    if period == ALL_DATES:
        # One outlier date can extend the calendar by centuries; skip years with only empty windows.
        years = {
            month.year + offset for month in data.purchase_months for offset in (0, 1)
        }
        days = days.where(F.year("purchase_date").isin(sorted(years)))
        lookback_period = period
    else:
        lookback_period = Period(
            add_months(period.start, -ROLLING_MONTHS), period.start
        )
    window_start_sql = f"""
        if(window_end = last_day(window_end),
           add_months(window_end + 1, -{ROLLING_MONTHS}),
           add_months(window_end, -{ROLLING_MONTHS}) + 1)"""
    windows = (
        days.groupBy(*_group_keys(get_dimension_attributes(by, "date"), data.view))
        .agg(F.max("purchase_date").alias("window_end"))
        .selectExpr(
            "window_end",
            f"explode(sequence({window_start_sql}, window_end)) AS purchase_date",
        )
        .groupBy("purchase_date")
        .agg(F.collect_list("window_end").alias("window_ends"))
    )
    orders = data.fact(ORDERS, by, also_during=[lookback_period])
    # Safe to broadcast: one row per calendar day, and each day falls in at most 92 windows.
    orders_with_windows = orders.join(F.broadcast(windows), "purchase_date", "left")
    return _with_date_shifted_copies(
        orders_with_windows, "coalesce(window_ends, array())", data
    )
