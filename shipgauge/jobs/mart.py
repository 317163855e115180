"""Materialize the star schema, so reports scan typed columns instead of parsing and joining."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipgauge.concurrency import run_concurrently
from shipgauge.functions.ratios import money
from shipgauge.operators.census import null_cells
from shipgauge.operators.frames import union_by_name
from shipgauge.plans.core import CoreTables
from shipgauge.plans.facts import build_item_fact, with_customer_state
from shipgauge.plans.order_versions import UpdatedStaging
from shipgauge.plans.schemas import ITEMS, ORDERS, QUALITY, REVENUE_COLUMNS, STAR_TABLES
from shipgauge.plans.star import (
    DerivedStarSchema,
    StarSchema,
    StoredStar,
    next_generation,
    open_star_schema,
)
from shipgauge.policy import DEFAULT_POLICY, Policy
from shipgauge.sources import files
from shipgauge.sources.staging import Staging
from shipgauge.sources.workspace import new_scratch_path, temporary_steps


@temporary_steps()
def write_mart(
    staging: Staging,
    target: str,
    policy: Policy = DEFAULT_POLICY,
    trust_keys: bool = True,
) -> StoredStar:
    """Atomically replace all seven mart tables in ``target``.

    The tables are written as a new generation. Readers see the previous one until all writes
    complete, and stay on it if the refresh fails. If ``trust_keys`` is False, customers and
    products are deduplicated to prevent join fan-out, at the cost of three extra shuffles.
    """
    source = DerivedStarSchema(staging, policy)
    core = CoreTables(staging)

    def write_table(mart: StoredStar, name: str) -> None:
        should_deduplicate = not trust_keys and name in ("dim_customer", "dim_product")
        mart.replace(
            name,
            source.table(name).distinct() if should_deduplicate else source.table(name),
        )

    def write_facts_and_sellers(mart: StoredStar) -> None:
        """Write orders, items, then sellers, reusing each stored output to avoid repeated joins."""
        customer_states = core.customers
        if not trust_keys:
            customer_states = customer_states.groupBy("customer_id").agg(
                F.min("state").alias("state")
            )
        mart.replace(ORDERS, with_customer_state(source.table(ORDERS), customer_states))
        mart.replace(
            ITEMS, build_item_fact(core.order_items, mart.fact(ORDERS, with_state=True))
        )
        mart.replace("dim_seller", mart.with_segments(source.table("dim_seller")))

    with next_generation(staging.spark, target, policy) as mart:
        independent_tables = (QUALITY, "dim_customer", "dim_product", "dim_date")
        jobs = [
            partial(write_facts_and_sellers, mart),
            *(partial(write_table, mart, name) for name in independent_tables),
        ]
        run_concurrently(staging.spark, jobs)
    return mart


def store_mart(
    staging: Staging,
    target: str,
    policy: Policy = DEFAULT_POLICY,
    trust_keys: bool = True,
) -> StoredStar:
    """Run ``write_mart`` and register the new tables as temporary views."""
    mart = write_mart(staging, target, policy, trust_keys)
    for name in STAR_TABLES:
        mart.publish(name)
    mart.labelled_sellers().createOrReplaceTempView("mart_supplier_segments")
    return mart


def describe_tables(star: StarSchema) -> DataFrame:
    """Return row and null counts per published table, plus revenue and date range for facts."""

    def profile_table(name: str) -> DataFrame:
        df = star.published(name)
        metrics = [F.count("*").alias("row_count"), null_cells(df).alias("null_cells")]
        if name in REVENUE_COLUMNS:
            metrics += [
                money(F.sum(REVENUE_COLUMNS[name])).alias("revenue_brl"),
                F.min("purchase_date").alias("first_date"),
                F.max("purchase_date").alias("last_date"),
            ]
        return df.agg(F.lit(name).alias("table_name"), *metrics)

    return union_by_name(profile_table(name) for name in STAR_TABLES)


def refresh_mart(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    with_updates: bool = False,
    trust_keys: bool = True,
) -> DataFrame:
    """Run a full refresh of the mart from a staging directory and return metrics for each table.

    ``with_updates`` replaces exported orders with their latest versions from the change feed.
    Set ``trust_keys`` to False if customer or product IDs may contain duplicates.
    """
    staging = (
        UpdatedStaging(spark, data_dir) if with_updates else Staging(spark, data_dir)
    )
    target = target or new_scratch_path(spark, "mart")
    return describe_tables(store_mart(staging, target, policy, trust_keys))


def supplier_segments(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write and return the supplier dimension with its ABC segment and on-time status.

    Both labels are computed over the full analysis period and are null for suppliers without sales.
    """
    target = target or new_scratch_path(spark, "segments")
    with temporary_steps():
        sellers = open_star_schema(spark, data_dir, policy).labelled_sellers()
        return files.store(sellers, f"{target}/supplier_segments")
