"""Shared storage for intermediate tables, so that they survive executor loss.

Intermediate tables, also called *steps*, are the only data the library ever deletes. Each can be
deleted only by the process that named and wrote it.
"""

from __future__ import annotations

import json
import logging
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shipgauge.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_ROWS_PER_FILE = 10_000

_log = logging.getLogger(__name__)
_scoped_tables: ContextVar[list[_IntermediateTable]] = ContextVar("temporary_steps")


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="shipgauge-")


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may go without one."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _local_temp_folder()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, for jobs without an explicit target."""
    return f"{shared_folder(spark).rstrip('/')}/{purpose}-{uuid4().hex}"


class _IntermediateTable:
    """A randomly named table, deleted when the enclosing ``temporary_steps`` (if any) exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, "step")
        _scoped_tables.get([]).append(self)

    def store(self, frame: DataFrame) -> DataFrame:
        return files.store(frame, self._folder)

    def store_rows(self, rows: Sequence[Sequence], schema: str) -> DataFrame:
        column_names = StructType.fromDDL(schema).fieldNames()
        files.make_folder(self._spark, self._folder)
        for offset in range(0, len(rows), _ROWS_PER_FILE):
            chunk = rows[offset : offset + _ROWS_PER_FILE]
            lines = (
                json.dumps(dict(zip(column_names, row, strict=True))) for row in chunk
            )
            files.write_text_file(
                self._spark, f"{self._folder}/part-{offset}.json", "\n".join(lines)
            )
        return self._spark.read.json(self._folder, schema, mode="FAILFAST")

    def remove(self) -> None:
        """Delete the table. A failed delete only wastes space, so it is logged, not raised."""
        try:
            file_system, hadoop_path = files.resolve_hadoop_path(
                self._spark, self._folder
            )
            file_system.delete(hadoop_path, True)
        except Py4JJavaError as error:
            _log.warning(
                "%s is left behind: %s", self._folder, error.java_exception.getMessage()
            )


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared folder and read it back, computing it only once.

    This truncates the lineage like a checkpoint. It also gives the optimizer the actual size, so
    the result is broadcast only when it really is small, and enables column pruning downstream.
    """
    return _IntermediateTable(frame.sparkSession).store(frame)


def materialize_rows(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Materialize rows of strings and numbers when there are too many to inline in a query plan."""
    return _IntermediateTable(spark).store_rows(rows, schema)


@contextmanager
def temporary_steps() -> Iterator[None]:
    """Delete the intermediate tables created in this scope on exit, including on failure.

    Works as a context manager or decorator. DataFrames that depend on those tables become
    unreadable afterwards, so write or collect results inside the scope.
    """
    tables: list[_IntermediateTable] = []
    token = _scoped_tables.set(tables)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for table in tables:
            table.remove()


def iterate(
    frame: DataFrame,
    passes: Iterable[Callable[[DataFrame], DataFrame]],
    until: Callable[[DataFrame], bool] = lambda _: False,
) -> DataFrame:
    """Apply the passes in order, materializing each result and stopping once ``until`` is true.

    After each result is written, the previous result and the pass's intermediate tables are
    deleted. At most two results are stored at a time, regardless of the number of passes.
    """
    previous_table = None
    for transform in passes:
        table = _IntermediateTable(frame.sparkSession)
        with temporary_steps():
            frame = table.store(transform(frame))
        if previous_table:
            previous_table.remove()
        if until(frame):
            break
        previous_table = table
    return frame
