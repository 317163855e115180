"""Register the layers as permanent views, so analysts can query them after the job has ended."""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipgauge.concurrency import map_concurrently
from shipgauge.jobs.mart import write_mart
from shipgauge.operators.census import null_cells
from shipgauge.operators.frames import create_literal_df, quoted
from shipgauge.plans.core import CORE_TABLES, CoreTables
from shipgauge.plans.schemas import QUALITY, STAR_TABLES
from shipgauge.policy import DEFAULT_POLICY, Policy
from shipgauge.sources import files
from shipgauge.sources.staging import STANDARD_TABLES, Staging
from shipgauge.sources.workspace import new_scratch_path

LAYERS = {
    "stg": STANDARD_TABLES,
    "core": CORE_TABLES,
    "mart": tuple(name for name in STAR_TABLES if name != QUALITY),
    "dq": ("checks",),
}


def _create_view(name: str, df: DataFrame, path: str) -> None:
    """Create or replace a permanent view over a Parquet path, using the columns of ``df``.

    Unlike a table, a view is replaced in one step, and replacing or dropping it leaves data intact.
    """
    spark = df.sparkSession
    if any(files.iter_data_files(spark, path)):
        source = f"parquet.{quoted(files.qualify_path(spark, path))}"
        query = f"SELECT {', '.join(map(quoted, df.columns))} FROM {source}"
    else:
        typed_nulls = (
            f"cast(NULL AS {data_type}) AS {quoted(column)}"
            for column, data_type in df.dtypes
        )
        query = f"SELECT {', '.join(typed_nulls)} WHERE false"
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def _describe_view(
    analyst: SparkSession, namespace: str, entry: tuple[str, str]
) -> tuple:
    layer, name = entry
    view = analyst.table(f"{namespace}_{layer}.{name}")
    metrics = view.agg(F.count("*"), null_cells(view)).first()
    return layer, name, *metrics, ",".join(sorted(view.columns))


def publish_catalog(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    namespace: str = "shipgauge",
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Register all layers as ``<namespace>_<layer>.<name>`` and profile them from a new session.

    Staging data is referenced in place. The core tables and the mart are written to ``target``,
    alongside the generation that the existing views reference. The views are visible to other
    applications only if the session's catalog is a shared metastore.
    """
    if not re.fullmatch(r"\w+", namespace, re.ASCII):
        raise ValueError("a namespace consists of letters, digits and underscores")
    target = target or new_scratch_path(spark, "catalog")
    staging = Staging(spark, data_dir)
    mart = write_mart(staging, target, policy)

    def prepare_view_source(entry: tuple[str, str]) -> tuple[DataFrame, str]:
        layer, name = entry
        if layer == "stg":
            return staging.read_as_loaded(name), staging.table(name).path
        if layer == "core":
            path = mart.path(f"core_{name}")
            return files.store(CoreTables(staging).table(name), path), path
        table = QUALITY if layer == "dq" else name
        return mart.published(table), mart.path(table)

    entries = [(layer, name) for layer, names in LAYERS.items() for name in names]
    tables = dict(zip(entries, map_concurrently(spark, prepare_view_source, entries)))
    for layer in LAYERS:
        location = files.qualify_path(spark, f"{target}/databases/{layer}")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {namespace}_{layer} LOCATION {location!r}"
        )
    views = {
        f"{namespace}_{layer}.{name}": table for (layer, name), table in tables.items()
    }
    map_concurrently(spark, lambda name: _create_view(name, *views[name]), views)

    view_metrics = map_concurrently(
        spark, partial(_describe_view, spark.newSession(), namespace), entries
    )
    metrics_schema = "row_count bigint, null_cells bigint, column_names string"
    return create_literal_df(
        spark, view_metrics, f"layer string, object_name string, {metrics_schema}"
    )
