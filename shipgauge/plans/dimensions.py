"""Dimensions that need more than a projection of core columns: dates and segmented sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipgauge.functions.dates import DATE_ATTRIBUTES, date_attribute, falls_in
from shipgauge.functions.grades import abc_class, is_relevant, otd_status
from shipgauge.operators.joins import skew_safe_join
from shipgauge.operators.ranking import with_rank_stats
from shipgauge.periods import Period
from shipgauge.plans.schemas import get_table_columns
from shipgauge.policy import Policy
from shipgauge.sources.workspace import materialize
from shipgauge.view import OTD_SEGMENTS


def build_date_spine(spark: SparkSession, period: Period) -> DataFrame:
    """Return one ``purchase_date`` row per day in the period."""
    offsets = spark.range(0, period.days, numPartitions=1)
    return offsets.selectExpr(
        f"date_add(DATE '{period.start}', int(id)) AS purchase_date"
    )


def build_date_dimension(spark: SparkSession, policy: Policy) -> DataFrame:
    """Build the date dimension, with one row per day in the policy's calendar."""
    return build_date_spine(spark, policy.calendar).select(
        *(
            date_attribute(name)
            for name in get_table_columns("dim_date")
            if name in DATE_ATTRIBUTES
        ),
        falls_in(policy.analysis_period).alias("is_analysis_period"),
    )


def with_seller_segments(
    sellers: DataFrame, items: DataFrame, policy: Policy
) -> DataFrame:
    """Add ``abc_segment``, ``otd_segment`` and ``is_relevant``, computed from the given fact rows.

    Sellers without items get null segments. Sellers missing from ``sellers`` are omitted from the
    output, but their revenue still counts when classifying the others.
    """
    seller_metrics = items.groupBy("seller_id").agg(
        F.count("*").alias("items"),
        F.sum("price_brl").alias("revenue"),
        F.avg("handover_on_time").alias("on_time_rate"),
    )
    ranked_sellers = with_rank_stats(materialize(seller_metrics), "revenue")
    otd_segment = F.elt(otd_status("on_time_rate", policy), *map(F.lit, OTD_SEGMENTS))
    return skew_safe_join(sellers, ranked_sellers, "seller_id").select(
        *sellers.columns,
        abc_class("revenue_running", "revenue_total", policy).alias("abc_segment"),
        otd_segment.alias("otd_segment"),
        is_relevant("items", policy).alias("is_relevant"),
    )
