"""Estimate the effect of late delivery on complaint odds, controlling for other factors."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipgauge.functions.ratios import or_zero, ratio
from shipgauge.operators.frames import create_literal_df
from shipgauge.plans.slicing import open_slice
from shipgauge.sources.workspace import materialize
from shipgauge.view import DEFAULT_VIEW, View

FEATURE_COLUMNS = ("is_late", "lead_time_days", "item_count")


def _fit_logistic_regression(counts_df: DataFrame) -> list[float]:
    """Return the maximum-likelihood intercept and coefficients, fitted by Newton's method."""
    train_df = VectorAssembler(
        inputCols=list(FEATURE_COLUMNS), outputCol="features"
    ).transform(counts_df.withColumn("label", ratio("complaints", "orders")))
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="orders", maxIter=100, tol=1e-10
    )
    model = regression.fit(train_df)
    return [model.intercept, *model.coefficients]


def complaint_driver_model(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Fit an unpenalised logistic regression of complaints on lateness, lead time and order size.

    The features are small integers, so orders are pre-aggregated by feature combination. The
    weighted fit equals a fit on individual orders, but its cost does not grow with order count.
    Coefficients are null unless there are orders both with and without a complaint.
    """
    counts_df = materialize(
        open_slice(spark, data_dir, view)
        .orders()
        .withColumn("is_late", 1 - F.col("delivery_on_time"))
        .dropna(subset=["is_complaint", *FEATURE_COLUMNS])
        .groupBy(*FEATURE_COLUMNS)
        .agg(F.count("*").alias("orders"), F.sum("is_complaint").alias("complaints"))
    )
    num_orders, num_complaints = counts_df.agg(
        or_zero(F.sum("orders")), or_zero(F.sum("complaints"))
    ).first()
    terms = ("intercept", *FEATURE_COLUMNS)
    coefficients = (
        _fit_logistic_regression(counts_df)
        if 0 < num_complaints < num_orders
        else [None] * len(terms)
    )
    terms_df = create_literal_df(
        spark, zip(terms, coefficients), "term string, coefficient double"
    )
    return terms_df.select(
        "*",
        F.exp("coefficient").alias("odds_ratio"),
        F.lit(num_orders).cast("bigint").alias("training_rows"),
    )
