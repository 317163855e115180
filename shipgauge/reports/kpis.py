"""KPI tables for ad-hoc analysis by date, location, category or custom attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shipgauge.functions.ratios import ratio
from shipgauge.periods import ALL_DATES
from shipgauge.plans.evaluate import measure, measure_with_subtotals
from shipgauge.plans.measures import catalogue
from shipgauge.plans.schemas import get_table_columns
from shipgauge.plans.slicing import open_slice
from shipgauge.view import DEFAULT_VIEW, UNFILTERED_VIEW, View

_ADDRESS_ALIASES = {"customer_state": "state", "customer_city": "city"}


def measures_on_request(
    spark: SparkSession,
    data_dir: str,
    view: View = DEFAULT_VIEW,
    measures: Sequence[str] = tuple(catalogue()),
    by: Sequence[str] = ("seller_id", "year"),
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute measures by the given attributes. Defaults to all measures per supplier and year."""
    return measure(open_slice(spark, data_dir, view), measures, by, within=within)


def calendar_activity(
    spark: SparkSession, data_dir: str, view: View = UNFILTERED_VIEW
) -> DataFrame:
    """Return the date dimension with daily orders and revenue, including days with no orders."""
    period = view.policy.calendar if view.period == ALL_DATES else view.period
    data = open_slice(spark, data_dir, view.during(period))
    return measure(
        data, ["orders", "revenue_brl"], get_table_columns("dim_date"), every_date=True
    )


def volume_kpis(
    spark: SparkSession, data_dir: str, view: View = UNFILTERED_VIEW
) -> DataFrame:
    """The volume measures per month, per year and in total, with exact distinct counts in each."""
    measures = [
        "orders",
        "order_items",
        "revenue_brl",
        "freight_brl",
        "active_suppliers",
        "avg_order_value",
        "freight_share",
    ]
    grains = {"month": ["year_month"], "year": ["year"], "all": []}
    period_sql = (
        "if(grain = 'all', 'all', coalesce(year_month, lpad(year, 4, '0'), 'unknown'))"
    )
    volumes = measure_with_subtotals(
        open_slice(spark, data_dir, view), measures, grains
    )
    return volumes.selectExpr("grain", f"{period_sql} AS period", *measures)


def kpis_by_state_month(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return order and item KPIs per customer state and month, each computed at its own grain."""
    order_measures = ["orders", "customer_otd", "complaint_rate", "cancellation_rate"]
    item_measures = ["order_items", "active_suppliers", "revenue_brl", "supplier_otd"]
    data = open_slice(spark, data_dir, view)
    state_month_df = measure(
        data, [*order_measures, *item_measures], ["customer_state", "year_month"]
    )
    return state_month_df.withColumnsRenamed(_ADDRESS_ALIASES)


def customer_kpis_by_city(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return all customer KPIs per customer state and city."""
    measures = [
        "orders",
        "late_orders",
        "cancellation_rate",
        "customer_otd",
        "avg_lead_time_days",
        "avg_days_late",
        "complaint_rate",
        "complaint_rate_late",
        "complaint_rate_on_time",
    ]
    city_df = measure(
        open_slice(spark, data_dir, view), measures, list(_ADDRESS_ALIASES)
    )
    return city_df.withColumnsRenamed(_ADDRESS_ALIASES)


def supplier_kpis_by_category(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return all supplier KPIs per product category. Unmatched products have a null category."""
    measures = [
        "order_items",
        "active_suppliers",
        "revenue_brl",
        "supplier_otd",
        "late_handovers",
        "avg_processing_days",
        "supplier_complaint_rate",
    ]
    return measure(open_slice(spark, data_dir, view), measures, ["category"])


def cancellation_grain_gap(
    spark: SparkSession, data_dir: str, view: View = UNFILTERED_VIEW
) -> DataFrame:
    """Compare the monthly cancellation rate at order grain and at item grain.

    The difference shows why the schema needs two fact tables.
    """
    counts = ["orders", "canceled_orders", "orders_without_items"]
    data = open_slice(spark, data_dir, view)
    return measure(
        data, [*counts, "order_items", "canceled_items"], ["year_month"]
    ).select(
        "year_month",
        *counts,
        ratio("canceled_orders", "orders").alias("order_grain_rate"),
        ratio("canceled_items", "order_items").alias("item_grain_rate"),
    )
