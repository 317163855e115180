"""The star schema, either derived from staging on the fly or read from a stored mart."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipgauge.functions.dates import falls_in
from shipgauge.operators.frames import to_ddl
from shipgauge.periods import ALL_DATES, Period
from shipgauge.plans import schemas
from shipgauge.plans.checks import run_checks
from shipgauge.plans.core import CoreTables
from shipgauge.plans.dimensions import build_date_dimension, with_seller_segments
from shipgauge.plans.facts import (
    build_item_fact,
    aggregate_items_by_order,
    order_fact,
    build_order_summaries,
    with_customer_state,
)
from shipgauge.plans.schemas import FACTS, ITEMS, ORDERS, QUALITY, get_table_columns
from shipgauge.policy import DEFAULT_POLICY, Policy
from shipgauge.sources import files
from shipgauge.sources.staging import Staging

# A mart has two copies that are refreshed alternately (blue-green). Each copy's metadata file is
# empty until its refresh completes, and then holds the generation number and build settings.
_MART_COPIES = ("copy-a", "copy-b")
_METADATA_FILE = "_MART.json"

# Policy settings that stored columns depend on.
_FACT_SETTINGS = ("complaint_score",)
_SEGMENT_SETTINGS = (
    "analysis_period",
    "class_a_share",
    "class_b_share",
    "green_otd",
    "amber_otd",
)
_DATE_SETTINGS = ("analysis_period", "calendar")


class StarSchema(ABC):
    """Two facts, four dimensions and the results of the quality checks."""

    def __init__(self, spark: SparkSession, policy: Policy = DEFAULT_POLICY) -> None:
        self.spark = spark
        self.policy = policy

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return one of ``STAR_TABLES``. The supplier dimension excludes its segment columns."""

    @abstractmethod
    def fact(
        self,
        name: str,
        periods: Sequence[Period] = (ALL_DATES,),
        *,
        with_state: bool = False,
    ) -> DataFrame:
        """Return fact rows purchased in any of the periods, optionally with ``customer_state``."""

    @abstractmethod
    def labelled_sellers(self) -> DataFrame:
        """Return the supplier dimension with its two segment columns."""

    def with_segments(self, sellers: DataFrame) -> DataFrame:
        """Add segment columns to sellers, based on the item facts in the analysis period."""
        items = self.fact(ITEMS, [self.policy.analysis_period])
        return with_seller_segments(sellers, items, self.policy).select(
            *get_table_columns("dim_seller")
        )

    def published(self, name: str) -> DataFrame:
        """Return the analyst-facing version of a table, without its supporting columns."""
        return self.table(name).drop(*schemas.SUPPORTING_COLUMNS)

    def publish(self, name: str) -> DataFrame:
        """Register a table as the temp view ``mart_<name>`` (or ``dq_checks``) and return it."""
        df = self.published(name)
        df.createOrReplaceTempView(name if name == QUALITY else f"mart_{name}")
        return df


class DerivedStarSchema(StarSchema):
    """A star schema of views over staging. Always current, but every query re-parses and rejoins."""

    def __init__(self, staging: Staging, policy: Policy = DEFAULT_POLICY) -> None:
        super().__init__(staging.spark, policy)
        self._core = CoreTables(staging)

    def table(self, name: str) -> DataFrame:
        core = self._core
        match name:
            case "dim_customer":
                return core.customers.select(*get_table_columns(name))
            case "dim_seller":
                # The export has duplicate seller rows; deduplicate to avoid fan-out in fact joins.
                return core.sellers.select("seller_id", "city", "state").distinct()
            case "dim_product":
                return core.products.select(*get_table_columns(name))
            case "dim_date":
                return build_date_dimension(self.spark, self.policy)
            case schemas.QUALITY:
                return run_checks(core)
            case schemas.ORDERS:
                return order_fact(
                    core.orders, [build_order_summaries(core)], self.policy
                )
            case schemas.ITEMS:
                return self.fact(name)
        raise KeyError(name)

    def fact(
        self,
        name: str,
        periods: Sequence[Period] = (ALL_DATES,),
        *,
        with_state: bool = False,
    ) -> DataFrame:
        orders = self._orders.where(reduce(or_, map(falls_in, periods)))
        if with_state:
            orders = with_customer_state(orders, self._core.customers)
        return (
            orders
            if name == ORDERS
            else build_item_fact(self._core.order_items, orders)
        )

    def labelled_sellers(self) -> DataFrame:
        return self._labelled_sellers

    @cached_property
    def _labelled_sellers(self) -> DataFrame:
        return self.with_segments(self.table("dim_seller"))

    @cached_property
    def _orders(self) -> DataFrame:
        core = self._core
        summaries = [core.order_reviews, aggregate_items_by_order(core.order_items)]
        return order_fact(core.orders, summaries, self.policy)


def _get_build_settings(policy: Policy) -> dict[str, float | str]:
    """Return the policy settings that a mart depends on, serialized for its metadata file."""
    settings = {
        name: getattr(policy, name)
        for name in (*_FACT_SETTINGS, *_SEGMENT_SETTINGS, *_DATE_SETTINGS)
    }
    return {
        name: (
            f"{value.start} to {value.end}"
            if isinstance(value, Period)
            else float(value)
        )
        for name, value in settings.items()
    }


class StoredStar(StarSchema):
    """One copy of a mart: Parquet tables, with the facts partitioned by purchase year.

    Raises ``ValueError`` when a required column was built with settings that differ from the policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        copy: str,
        build_settings: Mapping,
        policy: Policy,
    ) -> None:
        super().__init__(spark, policy)
        self.folder = folder
        self.copy = copy
        self._built_with = build_settings
        self._require_same(_FACT_SETTINGS)

    def path(self, name: str) -> str:
        return f"{self.folder}/{self.copy}/{name}"

    def table(self, name: str) -> DataFrame:
        if name == "dim_date":
            self._require_same(_DATE_SETTINGS)
        return self._read(name).drop(
            *schemas.SEGMENT_COLUMNS, *schemas.EXTRA_FACT_COLUMNS
        )

    def fact(
        self,
        name: str,
        periods: Sequence[Period] = (ALL_DATES,),
        *,
        with_state: bool = False,
    ) -> DataFrame:
        df = self._read(name)
        if ALL_DATES not in periods:
            span = Period.spanning(periods)
            partition_filter = F.col("purchase_year").between(
                span.start.year, span.end.year
            )
            df = df.where(partition_filter & reduce(or_, map(falls_in, periods)))
        return (
            df.drop("purchase_year")
            if with_state
            else df.drop(*schemas.EXTRA_FACT_COLUMNS)
        )

    def labelled_sellers(self) -> DataFrame:
        self._require_same(_SEGMENT_SETTINGS)
        return self._read("dim_seller")

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table. Facts are sorted by date within files for Parquet page skipping."""
        writer = df.write
        if name in FACTS:
            writer = (
                df.withColumn("purchase_year", F.year("purchase_date"))
                .sortWithinPartitions("purchase_year", "purchase_date")
                .write.partitionBy("purchase_year")
            )
        files.replace(writer, self.path(name))

    def _read(self, name: str) -> DataFrame:
        columns = schemas.STAR_TABLES[name] | (
            schemas.EXTRA_FACT_COLUMNS if name in FACTS else {}
        )
        return self.spark.read.schema(to_ddl(columns)).parquet(self.path(name))

    def _require_same(self, names: Sequence[str]) -> None:
        requested = _get_build_settings(self.policy)
        stored = self._built_with
        mismatches = [
            f"{name} {stored[name]}"
            for name in names
            if requested[name] != stored[name]
        ]
        if mismatches:
            raise ValueError(
                f"the mart in {self.folder} was built with {', '.join(mismatches)}; "
                "refresh it under this policy, or read the staging folder"
            )


def _read_mart_metadata(spark: SparkSession, folder: str) -> dict[str, dict]:
    """Return each existing copy's metadata, newest first. Incomplete copies map to ``{}``."""
    contents = {
        copy: files.read_text_file(spark, f"{folder}/{copy}/{_METADATA_FILE}")
        for copy in _MART_COPIES
    }
    metadata_by_copy = {
        copy: json.loads(text or "{}")
        for copy, text in contents.items()
        if text is not None
    }
    return dict(
        sorted(metadata_by_copy.items(), key=lambda item: -item[1].get("generation", 0))
    )


@contextmanager
def next_generation(
    spark: SparkSession, folder: str, policy: Policy
) -> Iterator[StoredStar]:
    """Yield the inactive mart copy for writing. Readers switch to it only if the block succeeds."""
    active_copy, metadata = next(
        iter(_read_mart_metadata(spark, folder).items()), (None, {})
    )
    inactive_copy = next(copy for copy in _MART_COPIES if copy != active_copy)
    path = f"{folder}/{inactive_copy}/{_METADATA_FILE}"
    settings = _get_build_settings(policy)
    files.write_text_file(spark, path, "")
    yield StoredStar(spark, folder, inactive_copy, settings, policy)
    generation = metadata.get("generation", 0) + 1
    files.write_text_file(
        spark, path, json.dumps({"generation": generation, "settings": settings})
    )


def open_star_schema(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> StarSchema:
    """Open the star schema from a folder containing either a stored mart or staging tables."""
    metadata_by_copy = _read_mart_metadata(spark, data_dir)
    if not metadata_by_copy:
        return DerivedStarSchema(Staging(spark, data_dir), policy)
    copy, metadata = next(iter(metadata_by_copy.items()))
    if not metadata:
        raise RuntimeError(
            f"the first refresh of the mart in {data_dir} has not finished"
        )
    return StoredStar(spark, data_dir, copy, metadata["settings"], policy)
