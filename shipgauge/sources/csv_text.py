"""Read CSV files in parallel as string columns, preserving every value exactly.

Files are comma-separated UTF-8 with a header. They may differ in byte-order mark, line endings,
quoting and header case or padding, but all files of a table must have the same columns in the same
order. Only empty fields are null: ``NA``, leading zeros and surrounding whitespace are preserved.

Spark's CSV source can neither split a file with multi-line values, nor distinguish a quoted
carriage return from a line ending. Files are therefore read as text lines, which are splittable,
and record boundaries are derived from quote parity: a multi-line record runs from one "odd line"
(a line with an odd number of quotes) to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shipgauge.operators.joins import skew_safe_join
from shipgauge.sources.files import literal, many_small_files
from shipgauge.sources.workspace import materialize

_FIELD_PATTERN = r'((?:"[^"]*+")++|[^,]*+),'
_RECORD_PATTERN = r'(?:[^"\n]++|"[^"]*+"?)++'
_FILE_NAME_PARTITION_PREFIX = "file_name="


def _extract_file_name() -> Column:
    """Extract the file name from ``path``, using the partition directory for unpacked files."""

    def percent_decode(text: Column, times: int) -> Column:
        for _ in range(times):
            text = F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
        return text

    # Avoid a regex here: it would run for every record and cost more than all the parsing.
    parent_dir = F.substring_index(F.substring_index("path", "/", -2), "/", 1)
    is_unpacked = parent_dir.startswith(_FILE_NAME_PARTITION_PREFIX) & (
        parent_dir != _FILE_NAME_PARTITION_PREFIX
    )
    # The directory name was encoded twice: as a partition value, and then as part of a URI.
    original_name = percent_decode(
        F.substr(parent_dir, F.lit(len(_FILE_NAME_PARTITION_PREFIX) + 1)), 2
    )
    base_name = percent_decode(F.substring_index("path", "/", -1), 1)
    return F.when(is_unpacked, original_name).otherwise(base_name)


def _is_non_empty(line: Column) -> Column:
    return ~line.isin("", "\r")


def _parse_fields(record: Column) -> Column:
    """Split a record into values. A trailing carriage return is never quoted, so it is dropped."""

    def unquote(field: Column) -> Column:
        inner = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), inner).otherwise(field)

    text = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    raw_fields = F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(_FIELD_PATTERN))
    return F.when(text.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(text, ",")
    )


def _parse_header(header: Column) -> Column:
    return F.transform(
        _parse_fields(header), lambda name: F.lower(F.btrim(name, F.lit(" \t")))
    )


def _parse_records(
    records: DataFrame, columns: Sequence[str], with_file_name: bool
) -> DataFrame:
    """Parse each ``record`` into named columns. Fail the job if one has over ``width`` fields."""
    parsed = records.withColumn("fields", _parse_fields(F.col("record")))
    error_message = F.concat(
        F.lit("a record has more fields than the header of "), "path"
    )
    width_check = F.when(
        F.size("fields") > F.col("width"), F.raise_error(error_message)
    )
    validated = parsed.select(
        "path", width_check.otherwise(F.col("fields")).alias("fields")
    )
    values = [
        F.nullif(F.get("fields", i), F.lit("")).alias(name)
        for i, name in enumerate(columns)
    ]
    return validated.select(
        *([_extract_file_name().alias("file_name")] if with_file_name else []), *values
    )


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each ``line`` with its ``path``, input ``split`` offset and ordering id (``place``)."""
    scan = spark.read.text(
        [*map(literal, paths)], lineSep="\n", recursiveFileLookup=True
    )
    return scan.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "value AS line",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS odd""",
    )


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Count the odd lines in and before each input split, and parse the header if it has one."""
    non_empty_position = F.when(_is_non_empty(F.col("line")), F.col("place"))
    split_stats = lines.groupBy("path", "split").agg(
        F.sum("odd").alias("odd_within"),
        F.bool_or(F.col("line").like("%\r_%")).alias("has_inner_return"),
        F.min_by("line", non_empty_position).alias("first_line"),
        F.min(non_empty_position).alias("first_place"),
    )
    file_window = Window.partitionBy("path").orderBy("split")  # Only one row per split
    header = F.when(
        F.count("first_line").over(file_window) == 1, _parse_header(F.col("first_line"))
    )
    odd_before = F.sum("odd_within").over(file_window) - F.col("odd_within")
    return split_stats.withColumns({"odd_before": odd_before, "header": header}).drop(
        "first_line"
    )


def _get_common_header(splits: DataFrame, multi_line: bool) -> list[str] | None:
    """Return the shared header. Raise if headers differ or a file is malformed for this mode."""
    odd_lines = F.sum("odd_within")
    is_malformed = (
        odd_lines % 2 == 1
        if multi_line
        else (odd_lines > 0) | F.bool_or("has_inner_return")
    )
    per_file = splits.groupBy("path").agg(
        F.max("header").alias("header"), is_malformed.alias("broken")
    )
    header_variants = per_file.groupBy("header", "broken").agg(
        F.min("path").alias("path")
    )
    first, *others = header_variants.orderBy(F.desc("broken"), "path").take(2) or [None]
    if first and first.broken:
        reason = "an unclosed quote" if multi_line else "a line break inside a value"
        raise ValueError(f"{first.path} has {reason}")
    for other in others:
        raise ValueError(
            f"{first.path} has the header {first.header}, {other.path} {other.header}"
        )
    return first and first.header


def _assemble_multi_line_records(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Assemble records by quote parity, shuffling only splits that overlap a multi-line record."""
    split_stats = splits.selectExpr(
        "path",
        "split",
        "odd_before",
        "odd_within",
        "nvl2(header, first_place, -1) AS header_place",
    )
    body = skew_safe_join(lines, split_stats, ["path", "split"], "inner").where(
        "place != header_place"
    )
    is_single_line_split = (F.col("odd_within") == 0) & (F.col("odd_before") % 2 == 0)
    split_window = Window.partitionBy("path", "split").orderBy("place")
    odd_before = F.col("odd_before") + F.sum("odd").over(split_window) - F.col("odd")
    with_parity = body.where(~is_single_line_split).withColumn("odd_before", odd_before)

    is_complete = (F.col("odd") == 0) & (F.col("odd_before") % 2 == 0)
    complete_lines = (
        body.where(is_single_line_split)
        .union(with_parity.where(is_complete))
        .where(_is_non_empty(F.col("line")))
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "place", "line")))
    fragments_by_record = with_parity.where(~is_complete).groupBy(
        "path", F.expr("odd_before div 2")
    )
    assembled = fragments_by_record.agg(
        F.array_join(sorted_lines["line"], "\n").alias("record")
    )
    return assembled.select("path", "record").union(
        complete_lines.select("path", "line")
    )


def _read_single_line_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read whole lines, using the CSV source only to skip headers: no line contains ``sep``."""
    reader = spark.read.options(
        header=True, sep="\r\r", quote="", recursiveFileLookup=True
    )
    scan = reader.csv([*map(literal, paths)], "record string")
    return scan.selectExpr("_metadata.file_path AS path", "record")


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    *,
    with_file_name: bool = False,
    multi_line: bool = True,
) -> DataFrame | None:
    """Read CSV files or directories, using the trimmed, lowercased header as column names.

    Returns None if no file has a header. A first pass validates the header and quoting of every
    file. For tables without multi-line values, ``multi_line=False`` avoids materializing the
    lines; a file that does contain such a value is then rejected.
    """
    paths = [paths] if isinstance(paths, str) else paths
    if not paths:
        return None
    with many_small_files(spark):
        # Split boundaries depend on the available executors, so they can differ between scans.
        lines = (
            materialize(_read_lines(spark, paths))
            if multi_line
            else _read_lines(spark, paths)
        )
        splits = materialize(_summarize_splits(lines))
        header = _get_common_header(splits, multi_line)
        if header is None:
            return None
        if multi_line:
            records = _assemble_multi_line_records(lines, splits)
        else:
            records = _read_single_line_records(spark, paths)
    return _parse_records(
        records.withColumn("width", F.lit(len(header))), header, with_file_name
    )


def read_header(spark: SparkSession, paths: str | Sequence[str]) -> list[str] | None:
    """Return the normalized column names of an arbitrary file, or None if no file has a header."""
    paths = [paths] if isinstance(paths, str) else paths
    if not paths:
        return None
    leading_lines = _read_lines(spark, paths).where(
        (F.col("split") == 0) & _is_non_empty(F.col("line"))
    )
    header_row = leading_lines.select(_parse_header(F.col("line"))).first()
    return header_row and header_row[0]


def read_csv_stream(
    reader: DataStreamReader, input_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Stream the records of CSV files arriving in a directory, each with its ``file_name``.

    A stream needs its schema before any file arrives, so the query fails if a file's header does
    not start with ``columns``. Each file is read whole and must fit in the memory of one task.
    """
    scan = reader.text(input_dir, wholetext=True, recursiveFileLookup=True)
    text = F.regexp_replace("value", "\\A\ufeff", "")
    records = F.filter(
        F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0), _is_non_empty
    )
    files = scan.select(
        F.col("_metadata.file_path").alias("path"), records.alias("records")
    )
    header = _parse_header(F.get("records", 0))
    error_message = F.concat(
        "path", F.lit(f" must start with the columns {', '.join(columns)}")
    )
    header_mismatch = F.slice(header, 1, len(columns)) != F.lit(list(columns))
    validated = files.withColumn(
        "width",
        F.when(header_mismatch, F.raise_error(error_message)).otherwise(F.size(header)),
    )
    exploded = validated.select(
        "path", "width", F.posexplode_outer("records").alias("n", "record")
    )
    return _parse_records(exploded.where("n > 0"), columns, with_file_name=True)
