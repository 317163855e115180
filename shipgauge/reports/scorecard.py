"""Reports for the scorecard page, which identifies the suppliers that need attention first.

Every seller id in the selected items counts as a supplier, including null and ids missing from the
seller dimension, so that supplier figures add up to the totals. Ranks and classes are computed
before the minimum volume threshold is applied.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipgauge.functions.grades import abc_class
from shipgauge.functions.ratios import money, money_ratio, or_zero, ratio
from shipgauge.operators.frames import create_literal_df, union_by_name
from shipgauge.operators.joins import skew_safe_join
from shipgauge.operators.ranking import rank_distinct_values, with_rank_stats
from shipgauge.plans.dimensions import with_seller_segments
from shipgauge.plans.evaluate import measure
from shipgauge.plans.measures import build_measure_columns
from shipgauge.plans.slicing import Slice, open_slice
from shipgauge.plans.tallies import compute_aggregates
from shipgauge.sources.workspace import materialize
from shipgauge.view import DEFAULT_VIEW, View

RANKING_MEASURES = ("revenue_brl", "revenue_rank", "cumulative_share", "abc_class")
SCORECARD_MEASURES = (
    "order_items",
    "revenue_brl",
    "revenue_rank",
    "abc_class",
    "supplier_otd",
    "avg_processing_days",
    "supplier_complaint_rate",
    "otd_status",
)
ACTION_LIST_MEASURES = (
    "order_items",
    "revenue_brl",
    "revenue_rank",
    "supplier_otd",
    "late_handovers",
    "avg_processing_days",
    "supplier_complaint_rate",
)
RISK_MEASURES = ("revenue_brl", "supplier_otd", "supplier_complaint_rate")
IS_RED = "otd_status = 3"
IS_CRITICAL = f"{IS_RED} AND abc_class = 'A'"


def _suppliers(data: Slice, measures: Sequence[str]) -> DataFrame:
    return measure(data, list(dict.fromkeys([*measures, "is_relevant"])), ["seller_id"])


def _select_relevant_suppliers(
    suppliers: DataFrame, measures: Sequence[str]
) -> DataFrame:
    return suppliers.where("is_relevant = 1").select("seller_id", *measures)


def relevant_suppliers(data: Slice, measures: Sequence[str]) -> DataFrame:
    """Return the measures for each supplier that meets the minimum item count in the slice."""
    return _select_relevant_suppliers(_suppliers(data, measures), measures)


def _build_scorecard(data: Slice, suppliers: DataFrame) -> DataFrame:
    return data.with_seller(
        _select_relevant_suppliers(suppliers, SCORECARD_MEASURES), "state"
    )


def supplier_scorecard(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return volume, revenue, delivery and complaint measures for each relevant supplier."""
    data = open_slice(spark, data_dir, view)
    return _build_scorecard(data, _suppliers(data, SCORECARD_MEASURES))


def _select_critical_suppliers(data: Slice, suppliers: DataFrame) -> DataFrame:
    return data.with_seller(
        _select_relevant_suppliers(suppliers.where(IS_CRITICAL), ACTION_LIST_MEASURES),
        "state",
    )


def critical_suppliers(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return the relevant class A suppliers with a red OTD status, purchasing's top priority."""
    data = open_slice(spark, data_dir, view)
    return _select_critical_suppliers(
        data, _suppliers(data, [*ACTION_LIST_MEASURES, "abc_class", "otd_status"])
    )


def _build_risk_matrix(data: Slice, suppliers: DataFrame) -> DataFrame:
    is_late = F.col("supplier_otd") < data.view.policy.amber_otd
    has_complaints = (
        F.col("supplier_complaint_rate") > data.view.policy.risky_complaint_rate
    )
    quadrant = (
        F.when(is_late & has_complaints, "critical")
        .when(is_late & ~has_complaints, "late")
        .when(~is_late & has_complaints, "complaints")
        .when(~is_late & ~has_complaints, "ok")
    )
    return _select_relevant_suppliers(suppliers, RISK_MEASURES).withColumn(
        "quadrant", quadrant
    )


def supplier_risk_matrix(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Assign each relevant supplier a risk quadrant: late, complaints, critical (both) or ok."""
    data = open_slice(spark, data_dir, view)
    return _build_risk_matrix(data, _suppliers(data, RISK_MEASURES))


def supplier_abc_ranking(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return each supplier's revenue rank, cumulative share and ABC class. Ties share all three."""
    return measure(open_slice(spark, data_dir, view), RANKING_MEASURES, ["seller_id"])


def supplier_abc_within_state(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return each supplier's rank and ABC class within its state, plus its global class."""
    data = open_slice(spark, data_dir, view)
    revenues = compute_aggregates(
        data.seen_as(view.without_picks()), ["revenue"], ["seller_id"]
    )
    suppliers = materialize(data.with_seller(revenues, "state"))
    state_ranks = with_rank_stats(suppliers, "revenue", within=["state"]).select(
        "seller_id", "state", *build_measure_columns(RANKING_MEASURES, view.policy)
    )
    global_classes = with_rank_stats(suppliers, "revenue").select(
        "seller_id",
        abc_class("revenue_running", "revenue_total", view.policy).alias(
            "global_abc_class"
        ),
    )
    return data.picked(
        skew_safe_join(state_ranks, global_classes, "seller_id", nulls_match=True)
    )


def _to_revenue_levels(suppliers: DataFrame) -> DataFrame:
    return suppliers.selectExpr(
        "abc_class", "1L AS suppliers", "revenue_brl AS revenue"
    )


def _classify_revenue_levels(data: Slice) -> DataFrame:
    """Return rows with an ``abc_class``, a count of ``suppliers`` and their total ``revenue``."""
    if data.view.has_picks:
        return _to_revenue_levels(
            measure(data, ["revenue_brl", "abc_class"], ["seller_id"])
        )
    # All suppliers are included, so the ranked revenue values need not be joined back to them.
    revenues = materialize(
        compute_aggregates(data, ["revenue"], ["seller_id"]).select("revenue")
    )
    levels = rank_distinct_values(
        revenues.where("revenue IS NOT NULL"), "revenue"
    ).select(
        abc_class("running_total", "group_total", data.view.policy).alias("abc_class"),
        F.col("members").alias("suppliers"),
        money(F.col("members") * F.col("level")).alias("revenue"),
    )
    return union_by_name(
        [levels, revenues.where("revenue IS NULL").selectExpr("1L AS suppliers")]
    )


def abc_summary(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Summarize revenue concentration: supplier count, revenue and their shares per ABC class."""
    return _aggregate_by_class(
        _classify_revenue_levels(open_slice(spark, data_dir, view))
    )


def _aggregate_by_class(levels: DataFrame) -> DataFrame:
    class_totals = levels.groupBy("abc_class").agg(
        F.sum("suppliers").alias("suppliers"),
        money(F.sum("revenue")).alias("revenue_brl"),
    )
    global_window = Window.partitionBy()  # Safe without partitioning: at most four rows
    return class_totals.select(
        "abc_class",
        "suppliers",
        ratio("suppliers", F.sum("suppliers").over(global_window)).alias(
            "supplier_share"
        ),
        "revenue_brl",
        money_ratio("revenue_brl", F.sum("revenue_brl").over(global_window)).alias(
            "revenue_share"
        ),
    )


def build_page_reports(data: Slice) -> dict[Callable[..., DataFrame], DataFrame]:
    """Build the page's four reports from a single scan of the items and a single ranking."""
    suppliers = materialize(
        _suppliers(data, [*SCORECARD_MEASURES, *ACTION_LIST_MEASURES, *RISK_MEASURES])
    )
    return {
        supplier_scorecard: _build_scorecard(data, suppliers),
        abc_summary: _aggregate_by_class(_to_revenue_levels(suppliers)),
        supplier_risk_matrix: _build_risk_matrix(data, suppliers),
        critical_suppliers: _select_critical_suppliers(data, suppliers),
    }


def segment_matrix(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Count the suppliers in the seller dimension by their ABC and OTD segments in the view.

    Null segments are labelled 'none'; subtotals and the grand total are labelled 'all'.
    """
    data = open_slice(spark, data_dir, view)
    population = data.seen_as(view.without_picks())
    segmented = data.picked(
        with_seller_segments(
            population.members("seller"), population.items(), view.policy
        )
    )
    segment_counts = (
        segmented.fillna("none")
        .groupBy("abc_segment", "otd_segment")
        .agg(
            F.count("*").alias("suppliers"),
            F.sum("is_relevant").alias("relevant_suppliers"),
        )
    )
    for column in ("abc_segment", "otd_segment"):
        segment_counts = segment_counts.withColumn(
            column, F.explode(F.array(column, F.lit("all")))
        )
    total_row = create_literal_df(
        spark, [("all", "all")], "abc_segment string, otd_segment string"
    )
    return (
        union_by_name([segment_counts, total_row])
        .groupBy("abc_segment", "otd_segment")
        .agg(
            *(
                or_zero(F.sum(name)).alias(name)
                for name in ("suppliers", "relevant_suppliers")
            )
        )
    )


def red_supplier_impact(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return revenue and late handovers for relevant red suppliers and their class A subset."""
    measures = [
        "revenue_brl",
        "late_handovers",
        "is_relevant",
        "otd_status",
        "abc_class",
    ]
    suppliers = measure(open_slice(spark, data_dir, view), measures, ["seller_id"])

    def aggregate_cohort(name: str, condition: str) -> Column:
        in_cohort = F.expr(f"is_relevant = 1 AND {condition}")
        revenue = or_zero(F.sum(F.when(in_cohort, F.col("revenue_brl"))))
        late_handovers = or_zero(F.sum(F.when(in_cohort, F.col("late_handovers"))))
        return F.struct(
            F.lit(name).alias("cohort"),
            F.count_if(in_cohort).alias("suppliers"),
            money(revenue).alias("revenue_brl"),
            money_ratio(revenue, F.sum("revenue_brl")).alias("revenue_share"),
            late_handovers.alias("late_handovers"),
            ratio(late_handovers, F.sum("late_handovers")).alias("late_handover_share"),
        )

    cohorts = F.array(
        aggregate_cohort("red", IS_RED), aggregate_cohort("red_a", IS_CRITICAL)
    )
    return suppliers.agg(cohorts.alias("cohorts")).select(F.inline("cohorts"))
