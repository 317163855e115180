"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system.

There is no delete operation: data is only ever overwritten, and only by Spark's own writers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_SUCCESS_MARKER = "_SUCCESS"
_LISTING_TASKS_PER_CORE = 2


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or directory with this name."""
    return name.startswith(("_", "."))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, which is independent of the working directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def get_path_version(spark: SparkSession, path: str) -> str | None:
    """Return a file's size and modification time, a directory's size, or None if it is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    status = fs.getFileStatus(hadoop_path)
    if status.isDirectory():
        return str(fs.getContentSummary(hadoop_path).getLength())
    return f"{status.getLen()}@{status.getModificationTime()}"


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all paths as one string, since each call into the JVM is a Py4J round trip.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return [path.rpartition("/")[2] for path in joined.split("\0") if path]


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the paths under a directory that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, f"{literal(directory)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without fetching their names from the JVM."""
    return len(df._jdf.inputFiles())


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark so that the task count scales with bytes read, not file count.

    By default Spark lists each path in a separate task and assumes a file open cost of 4 MB. These
    settings affect performance only, and any already set on the session are left unchanged.
    """
    listing_tasks = spark.sparkContext.defaultParallelism * _LISTING_TASKS_PER_CORE
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(listing_tasks),
        "spark.sql.files.openCostInBytes": "64k",
    }
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to a target path that must not already exist."""
    copy_args = (
        False,
        False,
        spark._jsc.hadoopConfiguration(),
    )  # deleteSource, overwrite, conf
    path_args = *resolve_hadoop_path(spark, source), *resolve_hadoop_path(spark, target)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(*path_args, *copy_args)


def iter_data_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the files at or under a path that are visible to Spark's readers."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    root = fs.makeQualified(hadoop_path).toString()
    listing = fs.listFiles(hadoop_path, True)
    while listing.hasNext():
        file_path = listing.next().getPath().toString()
        if not any(map(is_hidden, file_path.removeprefix(root).split("/"))):
            yield file_path


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write or overwrite a small file, creating parent directories, and return its qualified URI.

    Raises ``OSError`` on failure.
    """
    try:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()
    except Py4JJavaError as error:
        raise OSError(
            f"cannot write {path}: {error.java_exception.getMessage()}"
        ) from error
    return qualify_path(spark, path)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Overwrite a small text file, creating parent directories. Raises ``OSError`` on failure."""
    write_bytes(spark, path, text.encode())


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def replace(
    writer: DataFrameWriter, directory: str, file_format: str = "parquet"
) -> None:
    """Overwrite an entire table, regardless of the session's partition overwrite mode."""
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    writer.options(**options).save(directory, file_format, mode="overwrite")


def store(df: DataFrame, directory: str) -> DataFrame:
    """Overwrite a Parquet table with ``df`` and return a DataFrame that reads it back."""
    replace(df.write, directory)
    return df.sparkSession.read.schema(df.schema).parquet(directory)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has the success marker of a completed ``replace``."""
    return exists(spark, f"{directory}/{_SUCCESS_MARKER}")
