"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches."""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shipgauge.operators.frames import column_named
from shipgauge.sources import files
from shipgauge.sources.workspace import new_scratch_path

# Intermediate arrays are tens of times larger than their input, so tasks process small slices.
SLICE_BYTES = 1 << 20

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so current and future executors can import it without an install."""
    if spark.sparkContext in _contexts_with_package:
        return
    package = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = files.write_bytes(
        spark, f"{new_scratch_path(spark, 'library')}.zip", buffer.getvalue()
    )
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


def _slice_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices of at most ``max_bytes``. An oversized row gets its own slice."""
    if batch.num_rows > 1 and batch.nbytes > max_bytes:
        midpoint = batch.num_rows // 2
        yield from _slice_batch(batch.slice(0, midpoint), max_bytes)
        yield from _slice_batch(batch.slice(midpoint), max_bytes)
    elif batch.num_rows:
        yield batch


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's sliced batches. It must yield lists of output columns."""
    ship_package(df.sparkSession)
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            chunk for batch in batches for chunk in _slice_batch(batch, slice_bytes)
        )
        for columns in func(slices):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, output_schema)


def map_column(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[str],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns plus the columns that ``func`` computes from ``input_col``.

    A computed column replaces a ``keep`` column with the same name.
    """
    computed_schema = StructType.fromDDL(schema)
    keep_cols = [
        column_named(name) for name in keep if name.lower() not in computed_schema.names
    ]
    output_schema = StructType([*df.select(*keep_cols).schema, *computed_schema])
    input_df = df.select(input_col, *keep_cols).toDF(
        *(f"input_{n}" for n in range(len(keep_cols) + 1))
    )

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            values, *passthrough_cols = batch.columns
            yield [*passthrough_cols, *func(values)]

    return map_partitions(input_df, process_partition, output_schema, slice_bytes)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream the rows of each partition through ``func`` in order, for sequential logic."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        buffer, buffer_bytes = [], 0
        for result in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(result)
            buffer_bytes += sum(map(sys.getsizeof, result))
            if buffer_bytes >= SLICE_BYTES:
                yield list(zip(*buffer))
                buffer, buffer_bytes = [], 0
        if buffer:
            yield list(zip(*buffer))

    return map_partitions(df, process_partition, schema)
