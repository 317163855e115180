"""Reports for the overview page: headline KPIs, trends and target status."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipgauge.functions.dates import date_attribute
from shipgauge.functions.extremes import is_lowest
from shipgauge.functions.ratios import or_zero, ratio
from shipgauge.operators.frames import create_literal_df, union_by_name
from shipgauge.periods import Period
from shipgauge.plans.evaluate import measure, measure_periods
from shipgauge.plans.slicing import open_slice
from shipgauge.plans.tallies import build_agg_exprs, compute_aggregates
from shipgauge.view import DEFAULT_VIEW, View

HEADLINE_CARDS = (
    "revenue_brl",
    "orders",
    "customer_otd",
    "supplier_otd",
    "complaint_rate",
    "revenue_py_brl",
    "revenue_yoy",
)

COMPARED_PERIODS = {
    "2017": Period.of_year(2017),
    "2018 Jan-Aug": Period.of("2018-01-01", "2018-08-31"),
    "2017 Jan-Aug": Period.of("2017-01-01", "2017-08-31"),
}


def executive_summary(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return the headline KPIs in one row: volume, on-time rates, complaints and growth."""
    return measure(open_slice(spark, data_dir, view), HEADLINE_CARDS)


def monthly_otd_trend(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Compare both monthly on-time rates with the customer target, flagging the worst month."""
    data = open_slice(spark, data_dir, view)
    target = view.policy.target_of("customer_otd")
    monthly_df = measure(
        data, ["customer_otd", "supplier_otd"], ["year_month"], every_date=True
    )
    return monthly_df.select(
        "*",
        (F.col("customer_otd") >= target).alias("customer_meets_target"),
        (F.col("supplier_otd") >= target).alias("supplier_meets_target"),
        is_lowest("customer_otd").alias("is_worst"),
    )


def monthly_revenue_trend(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return orders, revenue, prior-year revenue and year-over-year growth for every month."""
    measures = ["orders", "revenue_brl", "revenue_py_brl", "revenue_yoy"]
    return measure(
        open_slice(spark, data_dir, view), measures, ["year_month"], every_date=True
    )


def worst_states(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return the on-time rate per customer state, ranking states with enough orders worst first.

    The ranking window is small, with only one row per state.
    """
    data = open_slice(spark, data_dir, view)
    is_ranked = (F.col("orders") >= view.policy.min_state_orders) & F.isnotnull(
        "customer_otd"
    )
    rank = F.rank().over(Window.partitionBy(is_ranked).orderBy("customer_otd"))
    return measure(data, ["orders", "customer_otd"], ["customer_state"]).select(
        F.col("customer_state").alias("state"),
        "orders",
        "customer_otd",
        F.when(is_ranked, rank).cast("bigint").alias("worst_rank"),
    )


def customer_otd_rolling(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return the rolling three-month customer on-time rate, overall and per customer state.

    The rate pools all orders in the window. Every state with an order in the selection gets a row
    for every selected month.
    """
    data = open_slice(spark, data_dir, view)
    agg_names = ["orders", "rolling_known", "rolling_on_time"]
    explode_grains_sql = """inline(array(
        struct('all' AS grain, string(NULL) AS state),
        struct('state' AS grain, customer_state AS state)))"""
    monthly_df = (
        compute_aggregates(data, agg_names, ["customer_state", "year_month"])
        .selectExpr("*", explode_grains_sql)
        .groupBy("grain", "state", "year_month")
        .agg(*build_agg_exprs(agg_names))
    )

    # Each time series has at most one entry per month, so it fits in one row for gap filling.
    map_entry_sql = (
        "if(year_month IS NULL, NULL, (year_month, (rolling_known, rolling_on_time)))"
    )
    series = (
        union_by_name(
            [monthly_df, create_literal_df(spark, [("all",)], "grain string")]
        )
        .groupBy("grain", "state")
        .agg(
            F.sum("orders").alias("orders"),
            F.map_from_entries(F.collect_list(F.expr(map_entry_sql))).alias(
                "per_month"
            ),
        )
        .where("grain = 'all' OR orders > 0")
    )
    month_rows = data.days().select(date_attribute("year_month")).distinct().collect()
    months = F.lit([month for (month,) in month_rows]).cast("array<string>")
    counts = F.try_element_at("per_month", "year_month")
    known = or_zero(counts["rolling_known"])
    on_time = or_zero(counts["rolling_on_time"])
    return series.withColumn("year_month", F.explode(months)).select(
        "grain",
        "state",
        "year_month",
        known.alias("known_orders"),
        on_time.alias("on_time_orders"),
        ratio(on_time, known).alias("rolling_otd"),
    )


def period_comparison(
    spark: SparkSession,
    data_dir: str,
    view: View = DEFAULT_VIEW,
    periods: Mapping[str, Period] = COMPARED_PERIODS,
) -> DataFrame:
    """Return volume and on-time rates per named period.

    Periods may overlap; a purchase counts in every period that contains it.
    """
    return measure_periods(
        open_slice(spark, data_dir, view),
        ["orders", "revenue_brl", "customer_otd", "supplier_otd"],
        {(name,): period for name, period in periods.items()},
        labels="period string",
    )


def kpi_target_status(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return one row per policy target, with the actual value and whether the target is met."""
    targets = view.policy.targets
    kpi_df = measure(
        open_slice(spark, data_dir, view), [target.kpi for target in targets]
    )
    target_structs = [
        F.struct(
            F.lit(kpi).alias("kpi"),
            F.col(kpi).cast("double").alias("kpi_value"),
            F.lit(direction).alias("direction"),
            F.lit(float(target)).alias("target"),
        )
        for kpi, direction, target in targets
    ]
    return kpi_df.select(F.inline(F.array(*target_structs))).selectExpr(
        "*", "if(direction = '>=', kpi_value >= target, kpi_value <= target) AS met"
    )
