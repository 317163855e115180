"""Validate the primary key and foreign key constraints of the star schema."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipgauge.concurrency import map_concurrently
from shipgauge.functions.ratios import money, or_zero
from shipgauge.operators.frames import union_by_name
from shipgauge.plans.schemas import FACTS, ITEMS, ORDERS, REVENUE_COLUMNS
from shipgauge.plans.star import StarSchema, StoredStar, open_star_schema
from shipgauge.policy import DEFAULT_POLICY, Policy
from shipgauge.sources.workspace import materialize

KEYS = {
    "dim_date": ("calendar_date",),
    "dim_customer": ("customer_id",),
    "dim_seller": ("seller_id",),
    "dim_product": ("product_id",),
    ORDERS: ("order_id",),
    ITEMS: ("order_id", "order_item_id"),
}
_SHARED_FOREIGN_KEYS = {"purchase_date": "dim_date", "customer_id": "dim_customer"}
FOREIGN_KEYS = {
    ORDERS: _SHARED_FOREIGN_KEYS,
    ITEMS: {
        **_SHARED_FOREIGN_KEYS,
        "seller_id": "dim_seller",
        "product_id": "dim_product",
    },
}


def _select_integrity_columns(star: StarSchema, table: str) -> DataFrame:
    """Select a table's primary key, foreign keys and ``revenue``.

    Fact tables that are not already stored are materialized to avoid recomputation.
    """
    if table not in FACTS:
        return star.table(table).select(*KEYS[table], F.lit(0).alias("revenue"))
    revenue = F.col(REVENUE_COLUMNS[table]).alias("revenue")
    df = star.fact(table).select(*KEYS[table], *FOREIGN_KEYS[table], revenue)
    return df if isinstance(star, StoredStar) else materialize(df)


def _evaluate_rule(
    rule: str, table: str, df: DataFrame, key_cols: Sequence[str], is_violation: Column
) -> DataFrame:
    """Return a one-row summary of a rule's violations.

    Only rows with a non-null ``own`` are counted. ``is_violation`` is an aggregate expression
    evaluated over all rows with the same key.
    """
    key_metrics = df.groupBy(*key_cols).agg(
        F.count("own").alias("rows"),
        F.sum("revenue").alias("revenue"),
        is_violation.alias("is_wrong"),
    )
    has_null = F.expr(" OR ".join(f"{name} IS NULL" for name in key_cols))
    is_invalid = has_null | F.col("is_wrong")
    return key_metrics.agg(
        F.lit(rule).alias("rule"),
        F.lit(table).alias("table_name"),
        F.lit(",".join(key_cols)).alias("column_name"),
        or_zero(F.sum("rows")).alias("total_rows"),
        or_zero(F.sum(F.when(is_invalid, F.col("rows")))).alias("failed_rows"),
        or_zero(F.sum(F.when(has_null, F.col("rows")))).alias("null_rows"),
        F.count_if(is_invalid & ~has_null).alias("failed_values"),
        money(or_zero(F.sum(F.when(is_invalid, F.col("revenue"))))).alias(
            "failed_revenue_brl"
        ),
    )


def validate_star_model(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report failed row counts and affected revenue for the six primary and six foreign keys.

    A primary key must be non-null and unique; all rows sharing a duplicate key fail. A foreign key
    must be non-null and exist in its dimension. Both checks use aggregation, so they tolerate skew.
    """
    star = open_star_schema(spark, data_dir, policy)
    tables = dict(
        zip(
            KEYS,
            map_concurrently(spark, partial(_select_integrity_columns, star), KEYS),
        )
    )
    results = []
    for table, primary_key in KEYS.items():
        df = tables[table].withColumn("own", F.lit(True))
        results.append(_evaluate_rule("key", table, df, primary_key, F.count("*") > 1))
        for foreign_key, dimension in FOREIGN_KEYS.get(table, {}).items():
            dimension_keys = (
                tables[dimension]
                .select(*KEYS[dimension], F.lit(True))
                .toDF(foreign_key, "listed")
            )
            is_orphan = F.count("listed") == 0
            results.append(
                _evaluate_rule(
                    "link",
                    table,
                    union_by_name([df, dimension_keys]),
                    [foreign_key],
                    is_orphan,
                )
            )
    return union_by_name(results).withColumn(
        "result", F.expr("if(failed_rows = 0, 'PASS', 'FAIL')")
    )
