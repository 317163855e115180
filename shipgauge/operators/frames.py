"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots or spaces from a CSV header."""
    return F.col(quoted(name))


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of literal rows that can be read without Python workers."""
    field_names = StructType.fromDDL(schema).fieldNames()
    rows_json = json.dumps(
        [dict(zip(field_names, row, strict=True)) for row in rows], default=str
    )
    parsed = F.from_json(
        F.lit(rows_json), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed))


def unpivot_values(
    values: Mapping[str, Column], label_col: str, value_col: str
) -> Column:
    """Return a generator expression for ``select`` that unpivots values into label/value rows."""
    structs = [
        F.struct(F.lit(k).alias(label_col), v.alias(value_col))
        for k, v in values.items()
    ]
    return F.inline(F.array(*structs))
