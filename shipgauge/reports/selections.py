"""Headline measures under the most commonly used filters: slicers and regional roles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipgauge.functions.dates import falls_in
from shipgauge.functions.ratios import money
from shipgauge.operators.frames import union_by_name
from shipgauge.operators.joins import skew_safe_join
from shipgauge.periods import ALL_DATES, Period
from shipgauge.plans.evaluate import measure, measure_periods
from shipgauge.plans.schemas import ITEMS, ORDERS
from shipgauge.plans.slicing import RELATED_DIMENSIONS, open_slice
from shipgauge.reports.overview import HEADLINE_CARDS, executive_summary
from shipgauge.reports.scorecard import supplier_scorecard
from shipgauge.view import DEFAULT_VIEW, DIMENSIONS, View

DEFAULT_ROLE_STATE = "SP"
DIMENSION_FILTERS = {
    "customer": "state = 'SP'",
    "seller": "state = 'SP'",
    "product": "weight_g >= 1000",
}
DATE_RANGES = (
    Period.of("2017-10-10", "2018-01-20"),
    Period.of("2017-11-24", "2017-11-30"),
    Period.of("2018-08-15", "2018-10-10"),
)


def slice_by_dimension(
    spark: SparkSession,
    data_dir: str,
    view: View = DEFAULT_VIEW,
    filters: Mapping[str, Column | str] = DIMENSION_FILTERS,
) -> DataFrame:
    """Aggregate both fact tables with no filter, with each filter alone, and with all filters.

    ``filters`` maps each dimension to a filter condition. The 'date' filter is the view's date
    range, combined with the 'date' condition if given. Each fact row is flagged with the filters
    it passes, so all slices are computed in a single scan.
    """
    if unknown := sorted(set(filters) - {"date", *DIMENSIONS}):
        raise ValueError(
            f"unknown dimensions {unknown}; choose 'date' or from {DIMENSIONS}"
        )
    data = open_slice(spark, data_dir, view.during(ALL_DATES))
    non_date_filters = {
        dim: condition for dim, condition in filters.items() if dim != "date"
    }
    date_filter = filters.get("date", "true")
    passes_date = falls_in(view.period) & (
        F.expr(date_filter) if isinstance(date_filter, str) else date_filter
    )

    def with_filter_flags(fact: str) -> DataFrame:
        df = data.with_date_attributes(data.fact(fact)).withColumn(
            "passes_date", passes_date
        )
        for dimension, condition in non_date_filters.items():
            join_key = f"{dimension}_id"
            flag = F.lit(True).alias(f"passes_{dimension}")
            if dimension in RELATED_DIMENSIONS[fact]:
                members = data.members(dimension).where(condition)
                df = skew_safe_join(df, members.select(join_key, flag), join_key)
            else:
                df = df.select("*", flag)
        return df.withColumn("is_order", F.lit(fact == ORDERS))

    def aggregate_slice(name: str, dimensions: Sequence[str]) -> Column:
        in_slice = reduce(
            and_, (F.col(f"passes_{dim}") for dim in dimensions), F.lit(True)
        )
        return F.struct(
            F.lit(name).alias("slice_name"),
            F.count_if(in_slice & F.col("is_order")).alias("orders"),
            F.count_if(in_slice & ~F.col("is_order")).alias("order_items"),
            money(F.sum(F.when(in_slice, F.col("price_brl")))).alias("revenue_brl"),
        )

    filter_names = ["date", *non_date_filters]
    slices = {
        "none": [],
        **{name: [name] for name in filter_names},
        "all": filter_names,
    }
    results = F.array(
        *(aggregate_slice(name, dimensions) for name, dimensions in slices.items())
    )
    flagged_facts = union_by_name([with_filter_flags(ORDERS), with_filter_flags(ITEMS)])
    return flagged_facts.agg(results.alias("slices")).select(F.inline("slices"))


def slice_year_quarter(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return the headline measures per quarter and per year ('all') within the selected dates."""
    data = open_slice(spark, data_dir, view)
    calendar = data.calendar
    periods = {
        (year, f"Q{quarter}" if quarter else "all"): calendar.intersect(
            Period.of_year(year, quarter)
        )
        for year in range(calendar.start.year, calendar.end.year + 1)
        for quarter in (1, 2, 3, 4, None)
    }
    return measure_periods(
        data,
        list(dict.fromkeys(["orders", *HEADLINE_CARDS])),
        {label: period for label, period in periods.items() if period.days},
        labels="year int, quarter string",
    )


def slice_date_range(
    spark: SparkSession,
    data_dir: str,
    view: View = DEFAULT_VIEW,
    ranges: Sequence[Period] = DATE_RANGES,
) -> DataFrame:
    """Return orders, revenue and a year-over-year revenue comparison for custom date ranges."""
    return measure_periods(
        open_slice(spark, data_dir, view),
        ["orders", "revenue_brl", "revenue_py_brl", "revenue_yoy"],
        {(period.start, period.end): period for period in ranges},
        labels="start_date date, end_date date",
    )


def slice_segment(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return monthly measures for the view's supplier segment, defaulting to red class A.

    The order count covers all suppliers, because supplier filters do not propagate to orders.
    """
    if not (view.abc_segments or view.otd_segments):
        view = view.in_segment("A", "Red")
    measures = [
        "orders",
        "order_items",
        "active_suppliers",
        "late_handovers",
        "revenue_brl",
        "supplier_otd",
        "supplier_complaint_rate",
    ]
    return measure(
        open_slice(spark, data_dir, view), measures, ["year_month"], every_date=True
    )


def _with_role(view: View, state: str | None) -> View:
    """Apply the regional role for ``state``, falling back to the view's role, then the default."""
    return view.for_role(state or view.role_state or DEFAULT_ROLE_STATE)


def region_role_overview(
    spark: SparkSession,
    data_dir: str,
    view: View = DEFAULT_VIEW,
    state: str | None = None,
) -> DataFrame:
    """Return the executive summary for one state's customers, including prior-year figures."""
    return executive_summary(spark, data_dir, _with_role(view, state))


def region_role_scorecard(
    spark: SparkSession,
    data_dir: str,
    view: View = DEFAULT_VIEW,
    state: str | None = None,
) -> DataFrame:
    """Return the scorecard with ranks and classes based only on one state's customer purchases."""
    return supplier_scorecard(spark, data_dir, _with_role(view, state))
