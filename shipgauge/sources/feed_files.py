"""Track which files of a feed a job has processed, for incremental ingestion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from shipgauge.operators.frames import to_ddl, create_literal_df
from shipgauge.sources import files
from shipgauge.sources.staging import ParquetTable
from shipgauge.sources.upsert_table import UpsertTable

_FILE_COLUMNS = {"path": "string", "length": "bigint", "modified": "bigint"}


class FeedFileLedger:
    """A ledger in ``folder`` of the files of a feed. A file that was rewritten counts as new."""

    def __init__(self, feed: ParquetTable, folder: str) -> None:
        self._feed = feed
        self._ledger = UpsertTable(feed.spark, folder, _FILE_COLUMNS, keys=("path",))

    def forget(self) -> None:
        """Reset the ledger so that all files are reprocessed."""
        if (last_batch_id := self._ledger.last_batch()) >= 0:
            self._ledger.replace(self._entries([]), last_batch_id + 1)

    def apply_new(self, process_batch: Callable[[DataFrame], None]) -> None:
        """Process the rows of any new files at least once; an interruption may cause a replay."""
        spark = self._feed.spark
        listing = spark.read.load(
            self._feed.path, "binaryFile", recursiveFileLookup=True
        )
        all_files = listing.selectExpr(
            "path", "length", "unix_millis(modificationTime) AS modified"
        )
        new_files = all_files.join(
            self._ledger.read(), list(_FILE_COLUMNS), "left_anti"
        ).collect()
        if new_files:
            paths = [files.literal(file.path) for file in new_files]
            process_batch(spark.read.schema(self._feed.schema).parquet(*paths))
            self._ledger.upsert(self._entries(new_files), self._ledger.last_batch() + 1)

    def _entries(self, rows: list[tuple]) -> DataFrame:
        return create_literal_df(self._feed.spark, rows, to_ddl(_FILE_COLUMNS))
