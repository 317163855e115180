"""Forecast monthly supplier volume for capacity planning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipgauge.functions.ratios import or_zero
from shipgauge.periods import add_months
from shipgauge.plans.evaluate import measure
from shipgauge.plans.slicing import open_slice
from shipgauge.sources.workspace import materialize
from shipgauge.view import DEFAULT_VIEW, View

# Decay factors: the fraction of its weight that an observation retains per month of lag.
CANDIDATE_DECAYS = (0.3, 0.5, 0.6, 0.7, 0.8, 0.9)


def _items_at_lag(lag: int) -> Column:
    """Sum a supplier's items for one month. Lag 0 is the last month of history, -1 the next."""
    return or_zero(F.expr(f"sum(if(age = {lag}, order_items, NULL))"))


def _level(decay: float, as_of_lag: int = 0) -> Column:
    """Return the smoothed volume at ``as_of_lag``. Empty months after the first sale count as 0."""
    in_range = f"age >= {as_of_lag}"
    weighted_sum = F.expr(
        f"sum(if({in_range}, order_items * pow({decay}D, age - {as_of_lag}), NULL))"
    )
    num_months = F.expr(f"max(if({in_range}, age - {as_of_lag} + 1, NULL))")
    return or_zero(weighted_sum * (1 - decay) / (1 - F.pow(decay, num_months)))


def _select_best_decay(history_df: DataFrame, horizon: int, min_items: int) -> float:
    """Return the decay with the lowest absolute error, holding out the last ``horizon`` months."""
    holdout = F.array(*(_items_at_lag(lag) for lag in range(horizon)))
    backtest_df = (
        history_df.groupBy("seller_id")
        .agg(
            F.sum("order_items").alias("volume"),
            holdout.alias("held_back"),
            F.array(*(_level(decay, horizon) for decay in CANDIDATE_DECAYS)).alias(
                "levels"
            ),
        )
        .where(F.col("volume") >= min_items)
        .select("levels", F.explode("held_back").alias("actual"))
    )
    error_exprs = [
        f"sum(abs(actual - levels[{i}]))" for i in range(len(CANDIDATE_DECAYS))
    ]
    errors = [error or 0.0 for error in backtest_df.selectExpr(*error_exprs).first()]
    return min(zip(errors, CANDIDATE_DECAYS))[1]


def supplier_volume_forecast(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW, horizon: int = 3
) -> DataFrame:
    """Forecast each relevant supplier's item volume for the last ``horizon`` selected months.

    Earlier months are the training history. To forecast ahead, select dates ending in the future.

    Monthly volumes are small and noisy, so the model is simple exponential smoothing with no
    trend. All suppliers share one decay factor, chosen by backtesting on the history. Actuals and
    a naive baseline (the last month's volume) are included for evaluation only.
    """
    data = open_slice(spark, data_dir, view).dated()
    history_period, _ = data.calendar.split_last(horizon)
    last_month = history_period.end.replace(day=1)
    volumes_df = materialize(
        measure(data, ["order_items"], ["seller_id", "month_start"])
        .where("seller_id IS NOT NULL")
        .withColumn(
            "age", F.months_between(F.lit(last_month), "month_start").cast("int")
        )
    )
    decay = _select_best_decay(
        volumes_df.where("age >= 0"), horizon, view.policy.min_items
    )

    monthly_forecasts = [
        F.struct(
            F.lit(f"{add_months(last_month, step):%Y-%m}").alias("year_month"),
            _level(decay).alias("forecast_items"),
            _items_at_lag(-step).alias("actual_items"),
            _items_at_lag(0).alias("last_month_items"),
        )
        for step in range(1, horizon + 1)
    ]
    return (
        volumes_df.groupBy("seller_id")
        .agg(
            F.expr("sum(if(age >= 0, order_items, 0)) AS volume"),
            F.array(*monthly_forecasts).alias("months_ahead"),
        )
        .where(F.col("volume") >= view.policy.min_items)
        .select("seller_id", F.inline("months_ahead"))
    )
