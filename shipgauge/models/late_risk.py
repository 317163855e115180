"""Predict the probability that a new order misses its promised delivery date.

Uses logistic regression on features known at purchase time: promised lead time, customer state,
whether the shipment crosses states, order size, and historical supplier processing time.
"""

from __future__ import annotations

import json
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipgauge.operators.frames import create_literal_df, union_by_name
from shipgauge.operators.joins import skew_safe_join
from shipgauge.periods import Period
from shipgauge.plans.slicing import Slice, open_slice
from shipgauge.sources import files
from shipgauge.sources.workspace import materialize, new_scratch_path
from shipgauge.view import DEFAULT_VIEW, View

log = logging.getLogger(__name__)

# Smooth each supplier's mean with this many pseudo-observations at the typical processing time.
PRIOR_ORDERS = 5
TYPICAL_PROCESSING_DAYS = 3.0
TYPICAL_PROMISE_DAYS = 24

# Numeric features are scaled to similar ranges, with nulls imputed as 0. Categorical features are
# hashed, which avoids collecting a vocabulary and handles unseen values.
FEATURES = {
    "promise": f"ln(greatest(promised_days, 1) / {TYPICAL_PROMISE_DAYS})",
    "slowest_supplier": f"ln(expected_processing_days / {TYPICAL_PROCESSING_DAYS})",
    "crosses_states": "int(least_state != customer_state OR greatest_state != customer_state)",
    "size": "ln(items) / 4",
    "weight": "log1p(greatest(weight_g, 0) / 1000) / 4",
}
HASHED_FEATURES = 4096
RIDGE_PENALTY = 1.0

_PURCHASE_TIME_COLUMNS = ("purchase_date", "estimated_delivery_date", "customer_state")


def _aggregate_consignments(data: Slice) -> DataFrame:
    """Aggregate items to one row per order and seller."""
    return (
        data.items("seller_state", "weight_g")
        .groupBy("order_id", "seller_id", "seller_state")
        .agg(
            F.count("*").alias("items"),
            F.sum("weight_g").alias("weight_g"),
            F.avg("seller_processing_days").alias("own_days"),
        )
    )


def _aggregate_supplier_history(consignments_df: DataFrame) -> DataFrame:
    """Return the count and sum of non-null order processing times for each supplier."""
    return consignments_df.groupBy("seller_id").agg(
        F.count("own_days").alias("past_orders"), F.sum("own_days").alias("past_days")
    )


def _build_features(
    orders_df: DataFrame, consignments_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Build features, excluding each order's ``own_days`` from supplier history (leave-one-out)."""
    expected_days = f"""
        (coalesce(past_days - coalesce(own_days, 0), 0) + {PRIOR_ORDERS * TYPICAL_PROCESSING_DAYS})
        / (coalesce(past_orders - int(own_days IS NOT NULL), 0) + {PRIOR_ORDERS})"""
    order_stats_df = (
        skew_safe_join(consignments_df, history_df, "seller_id")
        .groupBy("order_id")
        .agg(
            F.max(F.expr(expected_days)).alias("expected_processing_days"),
            F.min("seller_state").alias("least_state"),
            F.max("seller_state").alias("greatest_state"),
            F.sum("items").alias("items"),
            F.sum("weight_g").alias("weight_g"),
        )
    )
    promised_days = F.datediff("estimated_delivery_date", "purchase_date")
    return (
        skew_safe_join(orders_df, order_stats_df, "order_id")
        .withColumn(
            "promised_days", F.coalesce(promised_days, F.lit(TYPICAL_PROMISE_DAYS))
        )
        .selectExpr(
            "order_id",
            "is_late",
            "customer_state",
            *(
                f"coalesce(double({expr}), 0) AS {name}"
                for name, expr in FEATURES.items()
            ),
        )
    )


def train(data: Slice, model_dir: str, period: Period) -> None:
    """Fit the model on orders purchased and delivered in ``period`` and save it to ``model_dir``.

    Order ids that also have a purchase after the period are excluded to prevent label leakage
    when those orders are scored later.
    """
    spark = data.star.spark
    train_data = data.seen_as(data.view.during(period))
    future_orders_df = data.seen_as(
        data.view.during(period.everything_after())
    ).orders()
    delivered_df = train_data.orders("customer_state").where(
        F.isnotnull("delivery_on_time") & (F.col("delivered_date") <= period.end)
    )
    future_ids_df = future_orders_df.select("order_id").distinct()
    orders_df = materialize(
        skew_safe_join(delivered_df, future_ids_df, "order_id", "left_anti").selectExpr(
            "order_id", *_PURCHASE_TIME_COLUMNS, "1 - delivery_on_time AS is_late"
        )
    )
    order_ids_df = orders_df.select("order_id").distinct()
    consignments_df = materialize(
        skew_safe_join(
            _aggregate_consignments(train_data), order_ids_df, "order_id", "left_semi"
        )
    )
    history_df = files.store(
        _aggregate_supplier_history(consignments_df), f"{model_dir}/supplier_records"
    )

    # Add one neutral example per class so the fit is defined even if the history lacks a class.
    neutral_df = create_literal_df(spark, [(0,), (1,)], "is_late int")
    train_df = union_by_name(
        [_build_features(orders_df, consignments_df, history_df), neutral_df]
    )
    train_df = materialize(train_df.drop("order_id").fillna(0.0, list(FEATURES)))
    hasher = FeatureHasher(
        inputCols=["customer_state", *FEATURES],
        outputCol="features",
        numFeatures=HASHED_FEATURES,
    )
    regression = LogisticRegression(
        labelCol="is_late",
        regParam=RIDGE_PENALTY / train_df.count(),
        standardization=False,
        tol=1e-4,
    )
    model = Pipeline(stages=[hasher, regression]).fit(train_df)
    model.write().overwrite().save(f"{model_dir}/regression")


def score(data: Slice, model_dir: str, period: Period) -> DataFrame:
    """Predict ``late_probability`` for each order purchased in ``period`` using the saved model.

    ``is_late`` is the actual label, where known, and is included for evaluation only.
    """
    spark = data.star.spark
    scoring_data = data.seen_as(data.view.during(period))
    orders_df = (
        scoring_data.orders("customer_state")
        .where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.max(F.struct(*_PURCHASE_TIME_COLUMNS)).alias("purchase"),
            F.expr("max(1 - delivery_on_time) AS is_late"),
        )
        .select("order_id", "purchase.*", "is_late")
    )
    consignments_df = _aggregate_consignments(scoring_data).withColumn(
        "own_days", F.lit(None).cast("double")
    )
    features_df = _build_features(
        orders_df, consignments_df, spark.read.parquet(f"{model_dir}/supplier_records")
    )
    scores_df = PipelineModel.load(f"{model_dir}/regression").transform(features_df)
    probability = vector_to_array(F.col("probability"))[1]
    return scores_df.select(
        "order_id", "is_late", probability.alias("late_probability")
    )


def area_under_roc(scores_df: DataFrame) -> float | None:
    """Return the ROC AUC over labelled rows, or None if either class is missing."""
    labelled_df = scores_df.where("is_late IS NOT NULL")
    if labelled_df.select("is_late").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="late_probability", labelCol="is_late", numBins=0
    )
    return evaluator.evaluate(labelled_df)


def late_delivery_risk_model(
    spark: SparkSession,
    data_dir: str,
    view: View = DEFAULT_VIEW,
    target: str | None = None,
    scored_months: int = 4,
) -> DataFrame:
    """Score orders in the last selected months using a model trained on the preceding months.

    Writes the ``model``, the ``scores`` and an ``evaluation.json`` with the ROC AUC to ``target``.
    The AUC is also logged.
    """
    target = target or new_scratch_path(spark, "late-risk")
    data = open_slice(spark, data_dir, view)
    train_period, scoring_period = data.calendar.split_last(scored_months)
    train(data, f"{target}/model", train_period)
    scores_df = files.store(
        score(data, f"{target}/model", scoring_period), f"{target}/scores"
    )
    auc = area_under_roc(scores_df)
    log.info("area under the ROC curve on the scored orders: %s", auc)
    files.write_text_file(
        spark, f"{target}/evaluation.json", json.dumps({"area_under_roc": auc})
    )
    return scores_df
