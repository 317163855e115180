"""Column expressions shared by the text operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipgauge.operators.frames import column_named
from shipgauge.operators.joins import skew_safe_join

# IDs may be null or duplicated, so results are joined back on both the ID and the text hash.
ROW_KEY = ("doc_id", "text_key")


def sanitize_text(column_name: str = "text") -> Column:
    """Coerce a text column to valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(column_name), F.lit(""))


def text_key() -> Column:
    """Hash the text to distinguish rows that share an ID."""
    return F.xxhash64("text").alias("text_key")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def hash_128(value: Column | str) -> tuple[Column, Column]:
    """Return both halves of a 128-bit hash; 64 bits would collide across billions of values."""
    return F.xxhash64(value), F.xxhash64(F.lit("second half"), value)


def join_on_row_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Pack each document into a ``row`` struct and join it to ``results`` on ``ROW_KEY``."""
    row_struct = F.struct(*map(column_named, docs.columns)).alias("row")
    keyed_docs = docs.select("doc_id", text_key(), row_struct)
    return skew_safe_join(keyed_docs, results, ROW_KEY, how, nulls_match=True)
