"""Load a CSV export into the staging layer."""

from __future__ import annotations

import logging
import time
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shipgauge.concurrency import map_concurrently
from shipgauge.operators.census import null_cells
from shipgauge.operators.frames import create_literal_df, union_by_name
from shipgauge.sources import files
from shipgauge.sources.csv_export import Manifest, locate_listed, locate_tables
from shipgauge.sources.csv_text import read_csv
from shipgauge.sources.staging import (
    ALL_TABLES,
    STANDARD_TABLES,
    Staging,
    build_string_schema,
)
from shipgauge.sources.workspace import (
    materialize,
    materialize_rows,
    new_scratch_path,
    temporary_steps,
)

log = logging.getLogger(__name__)


class TableLoadResult(NamedTuple):
    """Load status and metrics for one table. Metrics are None if the table is missing."""

    table_name: str
    status: str
    row_count: int | None = None
    null_cells: int | None = None
    column_names: str | None = None


def _read_tables(
    spark: SparkSession,
    paths: Mapping[str, Sequence[str]],
    single_line: Collection[str],
    with_file_name: bool = False,
) -> dict[str, DataFrame | None]:
    """Read each table's CSV files, validating the headers and quoting of all files first."""

    def read_table(table: str) -> DataFrame | None:
        multi_line = table not in single_line
        return read_csv(
            spark, paths[table], with_file_name=with_file_name, multi_line=multi_line
        )

    return dict(zip(paths, map_concurrently(spark, read_table, paths)))


def _write_staging_table(
    staging: Staging, table: str, df: DataFrame | None
) -> TableLoadResult:
    """Overwrite a staging table, collecting row and null counts during the write."""
    if df is None:
        log.warning("%s: no files, skipped", table)
        return TableLoadResult(table, "missing")
    start_time = time.monotonic()
    observation = Observation()
    metrics = F.count("*").alias("rows"), null_cells(df).alias("nulls")
    files.replace(df.observe(observation, *metrics).write, staging.table(table).path)
    row_count = observation.get["rows"]
    null_count = observation.get["nulls"]
    log.info("%s: %d rows in %.1f s", table, row_count, time.monotonic() - start_time)
    return TableLoadResult(table, "loaded", row_count, null_count, ",".join(df.columns))


@temporary_steps()
def stage_export(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    with_geolocation: bool = False,
    single_line: Collection[str] = (),
    required: Sequence[str] = (),
    manifest: Manifest | None = None,
) -> list[TableLoadResult]:
    """Overwrite the staging tables in ``target`` with the export in ``source``.

    Fails before reading if the target is not writable, and before overwriting any table if file
    headers do not match. Tables without files are reported and skipped, but a missing ``required``
    table aborts the entire load. Files are located using ``manifest`` if given, otherwise by file
    name. Tables in ``single_line`` must have no line breaks in their values, and load without a
    shuffle.
    """
    files.write_text_file(spark, f"{target}/_SOURCE", source)
    tables = ALL_TABLES if with_geolocation else STANDARD_TABLES
    if manifest is None:
        paths = locate_tables(spark, source, tables)
    else:
        paths = locate_listed(spark, source, manifest, tables)
    with files.many_small_files(spark):
        source_dfs = _read_tables(spark, paths, single_line)
        if missing_tables := [table for table in required if source_dfs[table] is None]:
            raise FileNotFoundError(
                f"the export in {source} lacks {', '.join(missing_tables)}"
            )
        staging = Staging(spark, target)
        return map_concurrently(
            spark,
            lambda table: _write_staging_table(staging, table, source_dfs[table]),
            tables,
        )


def load_report(spark: SparkSession, load_results: list[TableLoadResult]) -> DataFrame:
    """Convert the results of ``stage_export`` to a DataFrame."""
    metrics_schema = "row_count bigint, null_cells bigint, column_names string"
    return create_literal_df(
        spark, load_results, f"table_name string, status string, {metrics_schema}"
    )


def load_staging(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    with_geolocation: bool = False,
    single_line: Collection[str] = (),
    manifest: Manifest | None = None,
) -> DataFrame:
    """Stage an export and report loaded and missing tables. See ``stage_export``."""
    load_results = stage_export(
        spark,
        source,
        target or new_scratch_path(spark, "staging"),
        with_geolocation=with_geolocation,
        single_line=single_line,
        manifest=manifest,
    )
    return load_report(spark, load_results)


def load_whole_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage an export, including geolocation, and report loaded and missing tables."""
    return load_staging(spark, source, target, with_geolocation=True)


def load_by_manifest(
    spark: SparkSession,
    source: str,
    manifest: Manifest | None = None,
    target: str | None = None,
    with_geolocation: bool = False,
    single_line: Collection[str] = (),
) -> DataFrame:
    """Stage a flat directory of arbitrarily named files and report each file's load status.

    The report covers every file in the directory or the manifest. The status is 'unlisted' if the
    file is not in the manifest, 'not_requested' for geolocation files when geolocation is disabled,
    'missing' if the file is not in the directory, and otherwise 'loaded', with row and null counts.
    Only tables with at least one loaded file are overwritten.
    """
    manifest, staging = manifest or {}, Staging(
        spark, target or new_scratch_path(spark, "staging")
    )
    files.write_text_file(spark, f"{staging.folder}/_SOURCE", source)
    tables = ALL_TABLES if with_geolocation else STANDARD_TABLES
    existing_files = set(files.list_child_names(spark, source))
    paths = locate_listed(spark, source, manifest, tables)

    def load_table(table: str) -> DataFrame:
        df = source_dfs[table].drop("file_name")
        _write_staging_table(staging, table, df)
        metrics = F.count("*").alias("row_count"), null_cells(df).alias("null_cells")
        return materialize(source_dfs[table].groupBy("file_name").agg(*metrics))

    def build_status_row(file_name: str) -> tuple:
        table = manifest.get(file_name)
        if table in tables and file_name in existing_files:
            return file_name, table, "loaded", 0, 0
        status = (
            "unlisted"
            if table is None
            else "missing" if table in tables else "not_requested"
        )
        log.warning("%s: %s, skipped", file_name, status)
        return file_name, table, status, None, None

    with files.many_small_files(spark):
        source_dfs = _read_tables(spark, paths, single_line, with_file_name=True)
        file_metrics = map_concurrently(
            spark, load_table, [name for name in tables if source_dfs[name] is not None]
        )
    schema = "file_name string, table_name string, status string, row_count long, null_cells long"
    file_statuses = materialize_rows(
        spark,
        [*map(build_status_row, sorted(existing_files | manifest.keys()))],
        schema,
    )
    grouped_by_file = union_by_name([file_statuses, *file_metrics]).groupBy("file_name")
    return grouped_by_file.agg(
        *(F.max(name).alias(name) for name in file_statuses.columns[1:])
    )


def scan_review_csv(spark: SparkSession, source: str) -> DataFrame:
    """Read an export's raw review records, each with its source file name.

    Reviews contain free text, so they are the first place a malformed export becomes apparent.
    """
    table = "order_reviews"
    paths = locate_tables(spark, source, [table], keep_names=True)[table]
    reviews = read_csv(spark, paths, with_file_name=True)
    if reviews is None:
        return create_literal_df(
            spark, [], f"file_name string, {build_string_schema(table)}"
        )
    return reviews
