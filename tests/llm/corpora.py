"""Small test corpora. All text is synthetic, including the malformed and offensive examples."""

from __future__ import annotations

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
).append(pa.field("n_chars", pa.int64()))
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "row text_key key position words lines n_lines score ids node spans start fingerprint a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\t\x0b\x0c\r  ",
    "one",
    "two words",
    "12 345 !!!",
    "ends with blanks  ",
    "É ǅ İ ß ẞ Σ K",
    "no\xa0break\u2003em\u2028line\x85next\x1cfile",
    "nul\x00inside, 😀👍🏽 e\u0301 \ufeff \uffff",
    "it's we'LL 'tis ''s <|endoftext|>",
    "你好，世界。こんにちは",
]

_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def random_words(
    rng: random.Random, n_words: int, alphabet: str = ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)]


def random_text(
    rng: random.Random, n_words: int, alphabet: str = ascii_lowercase
) -> str:
    return " ".join(random_words(rng, n_words, alphabet))


def make_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from rows, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(
    spark: SparkSession, rows: list[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame with an extra column for each name in CLASHING_NAMES."""
    table = make_arrow_table(rows, schema)
    for name in CLASHING_NAMES:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table).coalesce(3)


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|CartesianProduct|NestedLoopJoin", plan)
