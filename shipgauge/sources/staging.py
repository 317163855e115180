"""The staging layer: exported tables stored as raw strings and immutable after loading."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipgauge.sources import files

# Expected columns for each exported table. An export may contain additional columns.
STAGING_COLUMNS = {
    "orders": (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "order_items": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "customers": (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "products": ("product_id", "product_category_name", "product_weight_g"),
    "order_reviews": (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    "order_payments": ("order_id", "payment_value"),
    "category_translation": ("product_category_name", "product_category_name_english"),
    "geolocation": (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
    ),
}

ALL_TABLES = tuple(STAGING_COLUMNS)
# Geolocation is large and no report uses it, so it is loaded only on request.
STANDARD_TABLES = tuple(name for name in ALL_TABLES if name != "geolocation")


def build_string_schema(table: str) -> str:
    return ", ".join(f"{column} string" for column in STAGING_COLUMNS[table])


# Each change feed record is a full snapshot of an order.
UPDATES_SCHEMA = (
    f"update_id bigint, changed_at timestamp_ntz, {build_string_schema('orders')}"
)
UPDATE_VERSION_COLUMNS = ("changed_at", "update_id")


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet file or directory with an explicit schema, which avoids a schema inference job."""

    spark: SparkSession
    path: str
    schema: str

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)


@dataclass(frozen=True)
class Staging:
    """A directory with one ``raw_<name>.parquet`` table per exported table."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> ParquetTable:
        return ParquetTable(
            self.spark, f"{self.folder}/raw_{name}.parquet", build_string_schema(name)
        )

    @property
    def order_updates(self) -> ParquetTable:
        """The change feed, whose records supersede the exported orders."""
        return ParquetTable(
            self.spark, f"{self.folder}/order_updates.parquet", UPDATES_SCHEMA
        )

    def present_tables(self) -> list[str]:
        return [
            name
            for name in ALL_TABLES
            if files.exists(self.spark, self.table(name).path)
        ]

    def read(self, name: str) -> DataFrame:
        """Read the expected columns of a table.

        If the table is missing, the error is deferred until a query actually scans it. The fact
        tables are defined over three staging tables, but most reports use fewer.
        """
        table = self.table(name)
        if files.exists(self.spark, table.path):
            return table.read()
        raise_on_scan = F.isnull(
            F.raise_error(f"the staging table {table.path} does not exist")
        )
        columns = [f"string(id) AS {column}" for column in STAGING_COLUMNS[name]]
        return (
            self.spark.range(0, 1, numPartitions=1)
            .where(raise_on_scan)
            .selectExpr(*columns)
        )

    def read_as_loaded(self, name: str) -> DataFrame:
        """Read a table with all of its exported columns."""
        return self.spark.read.parquet(self.table(name).path)
