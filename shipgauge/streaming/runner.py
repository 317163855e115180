"""Shared streaming helpers for replaying stored tables and starting resumable queries."""

from __future__ import annotations

import json
from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from shipgauge.sources import files
from shipgauge.sources.staging import ParquetTable
from shipgauge.sources.workspace import temporary_steps

ROWS_PER_BATCH = 500_000_000
# Split even a small backlog into several batches, so that it runs and resumes like a large one.
MIN_BATCHES = 3

_FILE_PATH = "_metadata.file_path"


def create_stream_reader(spark: SparkSession, batch_size: int) -> DataStreamReader:
    """Create a stream reader for files of any age. By default Spark skips those over a week old."""
    return spark.readStream.options(maxFilesPerTrigger=batch_size, maxFileAge="36500d")


def pin_source(
    spark: SparkSession, source: str, landing_dir: str, *, may_grow: bool
) -> None:
    """Refuse to resume from a source that was rewritten.

    A stream knows its input by file name. It would count a rewritten folder twice and would not
    notice a replaced file at all. A source that may grow is judged by one of its first files.
    """
    marker_path = f"{landing_dir}.source"
    if marker_text := files.read_text_file(spark, marker_path):
        pinned_version, pinned_path = marker_text.split(" ", 1)
        if files.get_path_version(spark, pinned_path) != pinned_version:
            raise RuntimeError(
                f"{source} was rewritten since this stream began; use a new target"
            )
    elif first_file := next(files.iter_data_files(spark, source), None):
        pinned_path = first_file if may_grow else source
        files.write_text_file(
            spark,
            marker_path,
            f"{files.get_path_version(spark, pinned_path)} {pinned_path}",
        )


def _split_backlog(
    table: ParquetTable, landing_dir: str, rows_per_batch: int
) -> list[str]:
    """Copy oversized files to ``landing_dir`` in batch-sized chunks and return the source paths.

    Files are selected on the first run only; files that arrive later are not split.
    """
    spark = table.spark
    manifest_path = f"{landing_dir}.cut"
    df = table.read()
    if manifest := files.read_text_file(spark, manifest_path):
        return json.loads(manifest)
    needs_split = F.col("count") > (
        rows_per_batch if files.is_folder(spark, table.path) else 0
    )
    oversized_paths = [
        path for path, _ in df.groupBy(_FILE_PATH).count().where(needs_split).collect()
    ]
    writer = df.where(F.col(_FILE_PATH).isin(oversized_paths)).write
    files.replace(writer.option("maxRecordsPerFile", rows_per_batch), landing_dir)
    files.write_text_file(spark, manifest_path, json.dumps(oversized_paths))
    return oversized_paths


def replay_as_stream(
    table: ParquetTable, landing_dir: str, batch_rows: int = ROWS_PER_BATCH
) -> DataFrame:
    """Replay a stored table as a file stream, in batches of up to roughly ``batch_rows`` rows.

    A folder is streamed in place, so later runs pick up newly added files. Batches consist of
    whole files, so oversized files and single-file tables are first split into ``landing_dir``.
    """
    spark = table.spark
    pin_source(spark, table.path, landing_dir, may_grow=True)
    total_rows = max(table.read().count(), 1)
    rows_per_batch = min(batch_rows, ceil(total_rows / MIN_BATCHES))
    oversized_paths = _split_backlog(table, landing_dir, rows_per_batch)

    def read_stream(folder: str) -> DataFrame:
        num_files = files.count_input_files(
            ParquetTable(spark, folder, table.schema).read()
        )
        batch_size = max(num_files * rows_per_batch // total_rows, 1)
        return (
            create_stream_reader(spark, batch_size).schema(table.schema).parquet(folder)
        )

    if not files.is_folder(spark, table.path):
        return read_stream(landing_dir)
    return read_stream(landing_dir).union(
        read_stream(table.path).where(~F.col(_FILE_PATH).isin(oversized_paths))
    )


def start(writer: DataStreamWriter, target: str, every: str | None) -> StreamingQuery:
    """Start or resume a query from the checkpoint in ``target``.

    ``every`` is the trigger interval, such as '1 minute'. If it is None, the query processes all
    available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start(checkpointLocation=f"{target}/checkpoint")


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    target: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch of new or updated rows.

    Batches may be retried, so ``process_batch`` must be idempotent. Intermediate tables are
    deleted after each batch so that the stream can run indefinitely.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        temporary_steps()(process_batch)
    )
    return start(writer, target, every)
