"""Locate the CSV files of each exported table by naming convention, manifest or archive."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipgauge.sources import files
from shipgauge.sources.staging import ALL_TABLES
from shipgauge.sources.workspace import new_scratch_path

ARCHIVE_TABLE = "csv_files.parquet"
ARCHIVE_SCHEMA = "file_name string, folder string, csv_text string"

# Maps each exact file name to its table name.
Manifest = Mapping[str, str]

log = logging.getLogger(__name__)


def unpack_archive(
    archive: DataFrame, tables: Sequence[str], output_dir: str, keep_names: bool
) -> dict[str, str]:
    """Extract the given tables' files to ``output_dir``, unless an extraction already completed.

    Executors write the files to ``folder=<table>/``. Spark generates the output file names, so an
    original name can only be preserved as a ``file_name=<name>/`` partition, which is slower to
    write and list. Returns each table's directory, which is empty if the table has no files.
    """
    spark = archive.sparkSession
    if not files.is_complete(spark, output_dir):
        partition_cols = ["folder", "file_name"] if keep_names else ["folder"]
        selected_files = archive.where(F.col("folder").isin(*tables))
        # Creating a file is slower than reading its row, so spread the writes across all cores.
        parallelism = spark.sparkContext.defaultParallelism
        if files.count_input_files(archive) < parallelism:
            selected_files = selected_files.repartition(parallelism, "file_name")
        writer = selected_files.select(*partition_cols, "csv_text").write.partitionBy(
            *partition_cols
        )
        files.replace(writer.option("maxRecordsPerFile", 1), output_dir, "text")
    paths = {table: f"{output_dir}/folder={table}" for table in tables}
    for path in paths.values():
        files.make_folder(spark, path)
    return paths


def locate_tables(
    spark: SparkSession,
    source: str,
    tables: Sequence[str],
    *,
    keep_names: bool = False,
    unpack_to: str | None = None,
) -> dict[str, list[str]]:
    """Return the CSV input paths for each table, or an empty list for a table with no files.

    The source directory contains a ``<table>.csv`` file or a ``<table>/`` directory per table. An
    export can also be a ``csv_files.parquet`` archive with one whole file per row. An archive is
    extracted first, into the shared workspace by default.

    Raises if the directory contains none of these, so a wrong path is not mistaken for an empty
    export. CSV files starting with ``_`` or ``.`` count as incomplete and are skipped with a warning.
    """
    names = files.list_child_names(spark, source)
    if ARCHIVE_TABLE in names:
        archive = spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{source}/{ARCHIVE_TABLE}")
        output_dir = unpack_to or new_scratch_path(spark, "export")
        table_dirs = unpack_archive(archive, tables, output_dir, keep_names)
        return {table: [path] for table, path in table_dirs.items()}
    matches = {
        table: sorted({table, f"{table}.csv"}.intersection(names))
        for table in ALL_TABLES
    }
    if not any(matches.values()):
        raise FileNotFoundError(f"there is no export in {source}")
    for table in set(tables).intersection(names):
        for path in files.glob_paths(spark, f"{source}/{table}", "[_.]*.csv"):
            log.warning("%s: the hidden file %s is skipped", table, path)
    return {table: [f"{source}/{name}" for name in matches[table]] for table in tables}


def locate_listed(
    spark: SparkSession, source: str, manifest: Manifest, tables: Sequence[str]
) -> dict[str, list[str]]:
    """Return, for each table, the paths of its manifest files that exist in ``source``."""
    if unknown := sorted(set(manifest.values()) - set(ALL_TABLES)):
        raise ValueError(
            f"unknown tables {unknown} in the manifest; choose from {ALL_TABLES}"
        )
    if not files.is_folder(spark, source):
        raise FileNotFoundError(f"there is no folder {source}")

    def ensure_readable(name: str) -> str:
        """Return a readable path. Hidden files are copied, as Spark skips them even when named."""
        if not files.is_hidden(name):
            return f"{source}/{name}"
        copy_path = f"{new_scratch_path(spark, 'export')}/file_name={quote(name, safe='')}/copy.csv"
        files.copy(spark, f"{source}/{name}", copy_path)
        return copy_path

    names = sorted(manifest.keys() & files.list_child_names(spark, source))
    return {
        table: [ensure_readable(n) for n in names if manifest[n] == table]
        for table in tables
    }
