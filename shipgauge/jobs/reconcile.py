"""Check completeness by reconciling the layers against signed-off totals and each other."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipgauge.functions.ratios import money, or_zero, percentage
from shipgauge.jobs.profiling import row_counts
from shipgauge.operators.frames import unpivot_values, create_literal_df, union_by_name
from shipgauge.periods import ALL_DATES
from shipgauge.plans.core import CoreTables
from shipgauge.plans.evaluate import measure
from shipgauge.plans.slicing import Slice
from shipgauge.plans.star import StarSchema, open_star_schema
from shipgauge.sources.staging import Staging
from shipgauge.view import View

Expectations = Mapping[str, Decimal | int | str]

TOTAL_TYPE = "decimal(18,2)"
COUNTED_TABLES = (
    "orders",
    "order_items",
    "customers",
    "sellers",
    "products",
    "order_reviews",
)

# The control totals signed off for the first full export. Any other export needs its own.
SIGNED_OFF_TOTALS: Expectations = {
    "stg.orders rows": 99441,
    "stg.order_items rows": 112650,
    "stg.customers rows": 99441,
    "stg.sellers rows": 3095,
    "stg.products rows": 32951,
    "stg.order_reviews rows": 99224,
    "mart.fact_orders rows": 99441,
    "mart.fact_order_items rows": 112650,
    "revenue BRL (all)": Decimal("13591643.70"),
    "canceled orders": 1234,
    "late orders": 6535,
    "late handovers": 10423,
    "customer OTD % (all)": Decimal("93.23"),
    "supplier OTD % (all)": Decimal("90.65"),
    "DQ failed rows (sum)": 4542,
}

# Control totals computed from measures over all dates; the two rates are expressed as percentages.
_MEASURED_TOTALS = {
    "mart.fact_orders rows": ("orders", F.col),
    "mart.fact_order_items rows": ("order_items", F.col),
    "revenue BRL (all)": ("revenue_brl", F.col),
    "canceled orders": ("canceled_orders", F.col),
    "late orders": ("late_orders", F.col),
    "late handovers": ("late_handovers", F.col),
    "customer OTD % (all)": ("customer_otd", percentage),
    "supplier OTD % (all)": ("supplier_otd", percentage),
    "DQ failed rows (sum)": ("dq_failed_rows", F.col),
}


def control_totals(staging: Staging, star: StarSchema) -> DataFrame:
    """Compute the fifteen control totals as rows of ``test_name`` and ``actual_value``."""
    staging_counts = row_counts(staging, COUNTED_TABLES).select(
        F.format_string("stg.%s rows", "subject").alias("test_name"),
        F.col("metric_value").cast(TOTAL_TYPE).alias("actual_value"),
    )
    all_dates_slice = Slice(star, View(star.policy, dates=ALL_DATES))
    measures = measure(all_dates_slice, [name for name, _ in _MEASURED_TOTALS.values()])
    values = {
        test: to_column(name).cast(TOTAL_TYPE)
        for test, (name, to_column) in _MEASURED_TOTALS.items()
    }
    return union_by_name(
        [
            staging_counts,
            measures.select(unpivot_values(values, "test_name", "actual_value")),
        ]
    )


def compare_totals(actual: DataFrame, expectations: Expectations) -> DataFrame:
    """Mark each expectation PASS or FAIL, listing failures first. A missing actual value fails."""
    schema = f"test_name string, expected_value {TOTAL_TYPE}"
    return (
        create_literal_df(actual.sparkSession, expectations.items(), schema)
        .join(actual, "test_name", "left")
        .selectExpr("*", "if(actual_value = expected_value, 'PASS', 'FAIL') AS result")
        .orderBy("result", "test_name")
    )


def reconcile_control_totals(
    spark: SparkSession,
    data_dir: str,
    expectations: Expectations = SIGNED_OFF_TOTALS,
    mart_dir: str | None = None,
) -> DataFrame:
    """Check the totals of a staging folder, and its stored mart if given, against expectations."""
    star = open_star_schema(spark, mart_dir or data_dir)
    return compare_totals(control_totals(Staging(spark, data_dir), star), expectations)


# Each test compares two of the sums computed by ``reconcile_layers``.
_LAYER_TESTS = {
    "orders kept": ("staged_orders", "orders"),
    "items kept": ("staged_items", "items"),
    "revenue kept": ("staged_revenue", "revenue"),
    "facts agree on items": ("items_of_orders", "items"),
    "facts agree on revenue": ("revenue_of_orders", "revenue"),
    "facts agree on freight": ("freight_of_orders", "freight"),
}


def reconcile_layers(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Reconcile row counts and amounts across staging and both fact tables.

    No expected totals are needed. Orphaned items and duplicate orders show up as a difference in
    'items kept' and 'revenue kept'.
    """
    core = CoreTables(Staging(spark, data_dir))
    star = open_star_schema(spark, mart_dir or data_dir)
    combined = union_by_name(
        [
            core.orders.selectExpr("1 AS staged_orders"),
            core.order_items.selectExpr(
                "1 AS staged_items", "price_brl AS staged_revenue"
            ),
            star.fact("fact_orders").selectExpr(
                "1 AS orders",
                "item_count AS items_of_orders",
                "order_value_brl AS revenue_of_orders",
                "freight_brl AS freight_of_orders",
            ),
            star.fact("fact_order_items").selectExpr(
                "1 AS items", "price_brl AS revenue", "freight_brl AS freight"
            ),
        ]
    )
    sums = combined.agg(
        *(money(or_zero(F.sum(name))).alias(name) for name in combined.columns)
    )
    test_exprs = [
        f"struct('{name}' AS test_name, {left} AS left_value, {right} AS right_value)"
        for name, (left, right) in _LAYER_TESTS.items()
    ]
    return sums.selectExpr(f"inline(array({', '.join(test_exprs)}))").select(
        "*",
        money(F.col("right_value") - F.col("left_value")).alias("difference"),
        F.expr("if(left_value = right_value, 'PASS', 'FAIL') AS result"),
    )
