"""Measure snapshots for regression checks, rounded to the precision used for sign-off."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipgauge.periods import Period
from shipgauge.plans.evaluate import measure, measure_periods
from shipgauge.plans.slicing import open_slice
from shipgauge.reports.scorecard import IS_RED
from shipgauge.view import ABC_SEGMENTS, DEFAULT_VIEW, UNFILTERED_VIEW, View

GROWTH_PERIOD = Period.of("2018-01-01", "2018-08-31")
RATE_PLACES = 4
DAY_PLACES = 2


def _round_columns(columns: Sequence[str], scale: int) -> list[Column]:
    return [F.round(name, scale).alias(name) for name in columns]


def validate_measures_all(
    spark: SparkSession, data_dir: str, view: View = UNFILTERED_VIEW
) -> DataFrame:
    """Return a single row of fifteen headline measures, computed over all data by default."""
    totals = ["orders", "order_items", "revenue_brl", "late_orders", "late_handovers"]
    rates = [
        "cancellation_rate",
        "customer_otd",
        "supplier_otd",
        "complaint_rate",
        "complaint_rate_late",
        "complaint_rate_on_time",
    ]
    durations = ["avg_lead_time_days", "avg_days_late", "avg_processing_days"]
    snapshot = measure(
        open_slice(spark, data_dir, view), [*totals, *rates, *durations, "dq_score"]
    )
    return snapshot.select(
        *totals,
        *_round_columns(rates, RATE_PLACES),
        *_round_columns(durations, DAY_PLACES),
        *_round_columns(["dq_score"], RATE_PLACES),
    )


def validate_measures_period(
    spark: SparkSession,
    data_dir: str,
    view: View = DEFAULT_VIEW,
    growth_period: Period = GROWTH_PERIOD,
) -> DataFrame:
    """Return one row with the view's headline measures and revenue YoY for ``growth_period``."""
    totals = ["orders", "revenue_brl"]
    rates = ["customer_otd", "supplier_otd", "complaint_rate"]
    data = open_slice(spark, data_dir, view)
    period_measures = measure_periods(
        data,
        [*totals, *rates, "revenue_yoy"],
        {(False,): data.calendar, (True,): growth_period},
        labels="for_growth boolean",
    )
    snapshot = period_measures.agg(
        *(F.min_by(name, "for_growth").alias(name) for name in (*totals, *rates)),
        F.max_by("revenue_yoy", "for_growth").alias("revenue_yoy"),
    )
    return snapshot.select(
        *totals, *_round_columns([*rates, "revenue_yoy"], RATE_PLACES)
    )


def validate_scorecard_counts(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return one row of supplier counts: per ABC class, relevant, and relevant with red status."""
    data = open_slice(spark, data_dir, view)
    return measure(
        data, ["abc_class", "is_relevant", "otd_status"], ["seller_id"]
    ).selectExpr(
        *(
            f"count_if(abc_class = '{name}') AS {name.lower()}_suppliers"
            for name in ABC_SEGMENTS
        ),
        "count_if(is_relevant = 1) AS relevant_suppliers",
        f"count_if(is_relevant = 1 AND {IS_RED}) AS red_relevant_suppliers",
    )
