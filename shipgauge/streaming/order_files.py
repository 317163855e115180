"""Streaming ingestion of order CSV files into a typed, append-only table."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shipgauge.operators.frames import to_ddl
from shipgauge.plans.core import ORDER_COLUMNS, clean_orders
from shipgauge.sources.csv_export import ARCHIVE_TABLE, locate_tables
from shipgauge.sources.csv_text import read_csv_stream, read_header
from shipgauge.sources.files import count_input_files, many_small_files
from shipgauge.sources.staging import STAGING_COLUMNS
from shipgauge.sources.workspace import new_scratch_path
from shipgauge.streaming.runner import (
    MIN_BATCHES,
    create_stream_reader,
    pin_source,
    start,
)

FILES_PER_BATCH = 2000


def start_order_files(
    spark: SparkSession,
    landing_dir: str,
    target: str,
    every: str | None = None,
    batch_size: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Ingest each file in the landing folder exactly once, ``batch_size`` files at a time.

    The checkpoint tracks input files and the sink's metadata log tracks committed output files,
    so output from an interrupted batch is never read.
    """
    columns = STAGING_COLUMNS["orders"]
    header = read_header(spark, landing_dir)
    if header and tuple(header[: len(columns)]) != columns:
        raise ValueError(
            f"the files in {landing_dir} must start with the columns {columns}"
        )
    raw_orders = read_csv_stream(
        create_stream_reader(spark, batch_size), landing_dir, columns
    )
    writer = clean_orders(raw_orders, "file_name").writeStream.format("parquet")
    return start(writer.option("path", f"{target}/orders"), target, every)


def read_order_files(spark: SparkSession, target: str) -> DataFrame:
    """Read the cleaned orders, one row per ingested record, with the source file name."""
    schema = to_ddl({"file_name": "string", **ORDER_COLUMNS})
    return spark.read.schema(schema).parquet(f"{target}/orders")


def stream_order_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batch_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest an export's order files, up to ``batch_files`` per batch, and return the table."""
    target = target or new_scratch_path(spark, "order-files")
    pin_source(spark, f"{source}/{ARCHIVE_TABLE}", f"{target}/landing", may_grow=False)
    paths = locate_tables(
        spark, source, ["orders"], keep_names=True, unpack_to=f"{target}/landing"
    )
    if len(paths["orders"]) != 1:
        raise FileNotFoundError(f"the orders of {source} must all be in one folder")
    (landing_dir,) = paths["orders"]
    with many_small_files(spark):
        num_files = count_input_files(
            spark.read.text(landing_dir, recursiveFileLookup=True)
        )
        batch_size = min(batch_files, ceil(num_files / MIN_BATCHES)) or batch_files
        start_order_files(
            spark, landing_dir, target, batch_size=batch_size
        ).awaitTermination()
    return read_order_files(spark, target)
