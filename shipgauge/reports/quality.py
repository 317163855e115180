"""Reports for the data quality page. View filters do not apply to these reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipgauge.functions.ratios import percentage, ratio
from shipgauge.plans.evaluate import measure_with_subtotals
from shipgauge.plans.slicing import open_slice
from shipgauge.plans.star import open_star_schema
from shipgauge.view import DEFAULT_VIEW, View


def dq_report(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return failed and total row counts per check, and register the ``dq_checks`` temp view."""
    checks = open_star_schema(spark, data_dir, view.policy).publish("dq_checks")
    failed_pct = percentage(ratio("failed_rows", "total_rows")).cast("decimal(6,2)")
    return checks.withColumn("failed_pct", failed_pct)


def dq_by_dimension(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Return the score per data quality dimension, plus an overall row with dimension 'all'."""
    aliases = {
        "dq_checks": "checks",
        "dq_checks_failed": "checks_failed",
        "dq_failed_rows": "failed_rows",
        "dq_checked_rows": "checked_rows",
        "dq_failure_rate": "failure_rate",
        "dq_score": "dq_score",
    }
    grains = {"all": [], "dimension": ["dimension"]}
    scores = measure_with_subtotals(
        open_slice(spark, data_dir, view), list(aliases), grains
    )
    return scores.selectExpr(
        "coalesce(dimension, grain) AS dimension",
        *(f"{measure} AS {alias}" for measure, alias in aliases.items()),
    )
