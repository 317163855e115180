"""Upserts on plain Parquet, stored as a snapshot plus one change set folder per batch."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipgauge.operators.frames import to_ddl, create_literal_df
from shipgauge.operators.joins import skew_safe_join
from shipgauge.operators.versions import get_latest_records
from shipgauge.sources import files

NUM_BUCKETS = 4096

_CHANGES, _SNAPSHOT = "changes", "snapshot"
_SNAPSHOT_FOLDERS = 3
_BATCH_MARKER = "_batch-"
_CHANGE_METADATA_COLUMNS = {"_batch": "bigint", "_gone": "boolean"}
_PARQUET_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}


class _Commit(NamedTuple):
    """A committed folder. Within a batch, a snapshot sorts after the change set it includes."""

    batch: int
    kind: str
    name: str


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table in which each batch replaces all existing rows with matching keys.

    A batch writes only its own rows, regardless of table size, and becomes visible once its
    folder is committed. Writes are idempotent: rewriting a batch ID replaces that batch, so an
    interrupted job can safely be rerun. Key comparison is null-safe.

    Rows are sorted by a hash bucket of their keys, so a lookup of a few keys skips the row groups
    and pages of all other buckets. After ``max_change_sets`` batches, the change sets are
    compacted into a new snapshot. Folders are reused in rotation, which bounds their number while
    retaining every table version since the second most recent snapshot.
    """

    spark: SparkSession
    folder: str
    columns: Mapping[str, str]
    keys: tuple[str, ...]
    max_change_sets: int = 10

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if the table has never been written."""
        return max((commit.batch for commit in self._parts()), default=-1)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or the version preceding the batch ID given in ``before``.

        With ``matching``, return only rows whose keys occur in that DataFrame. Only their buckets
        are scanned, and no shuffle of those is needed if Spark can broadcast the keys.
        """
        snapshot, change_sets = self._live_folders(before)
        snapshot_df = self._scan(snapshot, self.columns)
        changes_df = self._scan(
            change_sets, {**self.columns, **_CHANGE_METADATA_COLUMNS}
        )
        if matching is not None and (snapshot or change_sets):
            snapshot_df, changes_df = self._narrowed(matching, snapshot_df, changes_df)
        snapshot_df = snapshot_df.drop("_bucket")
        changes_df = changes_df.drop("_bucket")
        if not change_sets:
            return snapshot_df
        latest_df = (
            get_latest_records(changes_df, self.keys, ["_batch"])
            if len(change_sets) > 1
            else changes_df
        )
        upserted_df = latest_df.where("NOT _gone").select(*self.columns)
        if not snapshot:
            return upserted_df
        changed_keys = changes_df.select(*self.keys)
        unchanged_df = skew_safe_join(
            snapshot_df, changed_keys, self.keys, "left_anti", nulls_match=True
        )
        return unchanged_df.unionByName(upserted_df)

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the table with a new snapshot. Duplicate keys are allowed."""
        self._write(
            self._bucketed(df).hint("rebalance", "_bucket"), batch_id, _SNAPSHOT
        )

    def upsert(self, df: DataFrame, batch_id: int, remove_when: str = "false") -> None:
        """Upsert a batch with one row per key. Rows matching ``remove_when`` delete their key."""
        if len(self._live_folders(batch_id)[1]) >= self.max_change_sets:
            self.replace(self.read(before=batch_id), batch_id - 1)
        metadata_exprs = [
            f"bigint({batch_id}) AS _batch",
            f"({remove_when}) IS TRUE AS _gone",
        ]
        self._write(self._bucketed(df, *metadata_exprs), batch_id, _CHANGES)

    def _bucket(self) -> Column:
        key_columns = (F.col(key).cast(self.columns[key]) for key in self.keys)
        return F.pmod(F.xxhash64(*key_columns), NUM_BUCKETS).cast("int")

    def _bucketed(self, df: DataFrame, *metadata_exprs: str) -> DataFrame:
        cast_exprs = [
            f"cast({name} AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        ]
        return df.selectExpr(*cast_exprs, *metadata_exprs).withColumn(
            "_bucket", self._bucket()
        )

    def _narrowed(self, matching: DataFrame, *scans: DataFrame) -> list[DataFrame]:
        buckets = matching.agg(F.collect_set(self._bucket())).first()[0]
        bucket_filter = f"_bucket IN ({', '.join(map(str, sorted(buckets))) or 'NULL'})"
        lookup_keys = matching.select(*self.keys).distinct()
        pruned_scans = (scan.where(bucket_filter) for scan in scans)
        return [
            skew_safe_join(df, lookup_keys, self.keys, "left_semi", nulls_match=True)
            for df in pruned_scans
        ]

    def _write(self, df: DataFrame, batch_id: int, kind: str) -> None:
        """Write to the batch's existing folder, falling back to an unused one, then the oldest."""
        num_folders = (
            _SNAPSHOT_FOLDERS if kind == _SNAPSHOT else 2 * self.max_change_sets
        )
        batch_by_folder = {f"{index:02d}-{kind}": -1 for index in range(num_folders)}
        batch_by_folder |= {
            commit.name: commit.batch for commit in self._parts() if commit.kind == kind
        }
        path = f"{self.folder}/{min(batch_by_folder, key=lambda name: (batch_by_folder[name] != batch_id, batch_by_folder[name]))}"
        files.replace(
            df.sortWithinPartitions("_bucket").write.options(**_PARQUET_PAGE_OPTIONS),
            path,
        )
        files.write_text_file(self.spark, f"{path}/{_BATCH_MARKER}{batch_id}", "")

    def _scan(self, folder_names: list[str], columns: Mapping[str, str]) -> DataFrame:
        schema = to_ddl({**columns, "_bucket": "int"})
        if not folder_names:
            return create_literal_df(self.spark, [], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{name}" for name in folder_names)
        )

    def _parts(self) -> list[_Commit]:
        """List the committed folders, newest first."""
        marker_paths = files.glob_paths(self.spark, self.folder, f"*/{_BATCH_MARKER}*")
        commits = [
            _Commit(int(marker.removeprefix(_BATCH_MARKER)), name.split("-")[1], name)
            for *_, name, marker in (path.split("/") for path in marker_paths)
        ]
        return sorted(commits, reverse=True)

    def _live_folders(self, before: int | None) -> tuple[list[str], list[str]]:
        """Return the latest snapshot before a batch, if any, and the change sets between them."""
        change_sets, num_later_snapshots = [], 0
        for commit in self._parts():
            if before is not None and commit.batch >= before:
                num_later_snapshots += commit.kind == _SNAPSHOT
                if num_later_snapshots > 1:
                    raise LookupError(
                        f"{self.folder} no longer goes back to batch {before}"
                    )
            elif commit.kind == _SNAPSHOT:
                return [commit.name], change_sets
            else:
                change_sets.append(commit.name)
        return [], change_sets
