"""Cross-document line deduplication using only built-in functions.

Line hashes are shuffled instead of the text. They are range-partitioned and sorted by document and
position, so the first occurrence of each hash is processed first. The output is one run-length
encoded keep bitmap per document, which can be stored instead of a second copy of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipgauge.llm.columns import (
    ROW_KEY,
    ascii_lower,
    text_key,
    sanitize_text,
    hash_128,
    join_on_row_key,
)
from shipgauge.sources.workspace import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the hash and position of each line whose trimmed length is at least ``min_chars``."""
    split_docs = docs.select(
        "doc_id", text_key(), _split_lines(sanitize_text()).alias("lines")
    )
    lines = split_docs.withColumn("n_lines", F.size("lines")).select(
        *ROW_KEY, "n_lines", F.posexplode_outer("lines").alias("position", "line")
    )
    trimmed_lines = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
    eligible_lines = trimmed_lines.where(F.length("line") >= min_chars)
    keyed_lines = eligible_lines.withColumn("key", ascii_lower(F.col("line")))
    high, low = hash_128("key")
    return keyed_lines.select(
        high.alias("high"), low.alias("low"), *ROW_KEY, "n_lines", "position"
    )


def _flag_duplicate_lines(lines: DataFrame, salt: Column) -> DataFrame:
    """Set ``dropped`` on lines that are not from the first document in their (hash, salt) group."""
    partition_cols = ("high", "low", "salt")
    order_cols = (F.col("doc_id").asc_nulls_last(), "position")
    partitioned = lines.withColumn("salt", salt).repartitionByRange(*partition_cols)
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_duplicate = ~F.first("doc_id").over(window).eqNullSafe(F.col("doc_id"))
    sorted_lines = partitioned.sortWithinPartitions(*partition_cols, *order_cols)
    return sorted_lines.withColumn("dropped", F.col("dropped") | is_duplicate)


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the lines whose hash also occurs in an earlier document.

    A line may appear in a third of all documents, so the first pass salts each hash by document to
    avoid skew. The second pass compares the remaining lines, one document per salt, unsalted.
    """
    n_salts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first_pass = _flag_duplicate_lines(
        lines.withColumn("dropped", F.lit(False)), F.pmod(F.hash(*ROW_KEY), n_salts)
    )
    return _flag_duplicate_lines(
        first_pass, F.when(F.col("dropped"), F.col("salt"))
    ).where("dropped")


def build_keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``n_dropped`` and ``keep_runs`` for texts with duplicates.

    ``keep_runs`` is the run-length encoded bitmap. Runs alternate, starting and ending with kept
    lines: ``[0, 2, 5]`` drops the first two of seven lines. Texts with no bitmap keep every line.

    Texts are split on line feeds; null or empty text is a single empty line. The deduplication key
    is the line with ASCII whitespace trimmed and A-Z lowercased. A key of at least ``min_chars``
    code points is kept only in the lowest ``doc_id`` containing it, where all occurrences are kept.
    Rows with the same ID count as one document, so duplicate rows get the same result. Rows with a
    null ID count as one document that sorts last.
    """
    duplicates = _find_duplicate_lines(materialize(_hash_lines(docs, min_chars)))
    dropped_positions = duplicates.groupBy(*ROW_KEY, "n_lines").agg(
        F.sort_array(F.collect_set("position")).alias("at")
    )
    shifted = F.transform("at", lambda position: position + 1)
    boundaries = F.concat(
        F.array_except("at", shifted), F.array_except(shifted, "at"), F.array("n_lines")
    )
    with_ends = dropped_positions.withColumn("ends", F.sort_array(boundaries))
    starts = F.slice(F.array_prepend("ends", 0), 1, F.size("ends"))
    run_lengths = F.zip_with("ends", starts, lambda end, start: end - start)
    return with_ends.select(
        *ROW_KEY, F.size("at").alias("n_dropped"), run_lengths.alias("keep_runs")
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return the ``row`` struct, ``n_lines``, ``n_dropped`` and ``kept`` text for each row.

    Text with no dropped lines is passed through unchanged, including nulls.
    """
    lines = _split_lines(sanitize_text("row.text"))
    keep_mask = F.flatten(
        F.transform("keep_runs", lambda n, i: F.array_repeat(i % 2 == 0, n))
    )
    deduped_text = F.array_join(
        F.zip_with(lines, keep_mask, lambda line, keep: F.when(keep, line)), "\n"
    )
    return join_on_row_key(docs, bitmaps).select(
        "row",
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("keep_runs").isNull(), F.col("row.text"))
        .otherwise(deduped_text)
        .alias("kept"),
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Remove the duplicate lines identified by ``build_keep_bitmaps`` from ``text``.

    All rows and columns are preserved. If every line is dropped, the text becomes an empty string.
    """
    applied = apply_bitmaps(docs, build_keep_bitmaps(docs, min_chars))
    deduped = applied.withColumn("row", F.col("row").withField("text", F.col("kept")))
    return deduped.select("row.*")
