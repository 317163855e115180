"""Strict parsers for exported string columns. Invalid values become null.

Spark's built-in casts are too lenient: they accept ``2018-03`` as a timestamp and ``1.2E+3`` as a
decimal. Each parser therefore validates the format with a regex first and leaves range checks to
``try_cast``. Leading and trailing spaces are ignored, but other whitespace is not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_FRACTION_PATTERN = r"\.\d+"
_MAX_TIMESTAMP = (
    "9999-12-31 23:59:59"  # Common sentinel for "never"; cannot be rounded up
)
_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"


def _build_full_match_sql(sql_expr: str, pattern: str) -> str:
    return rf"{sql_expr} RLIKE r'\A *{pattern} *\z'"


def _guarded_cast(sql_expr: str, pattern: str, data_type: str) -> Column:
    return F.expr(
        f"CASE WHEN {_build_full_match_sql(sql_expr, pattern)} THEN try_cast({sql_expr} AS {data_type}) END"
    )


def parse_time(column: str) -> Column:
    """Parse ``yyyy-MM-dd[ HH:mm:ss[.fraction]]`` as ``timestamp_ntz``, to the nearest second.

    Fractional seconds are rare and rounding doubles the cost, so they use a separate branch.
    """
    is_at_least_half = f"substring_index({column}, '.', -1) >= '5'"
    should_round_up = (
        f"{is_at_least_half} AND NOT contains({column}, '{_MAX_TIMESTAMP}')"
    )
    return F.expr(f"""
        CASE WHEN {_build_full_match_sql(column, f"{_DATE_PATTERN}(?: {_TIME_PATTERN})?")}
             THEN try_cast({column} AS timestamp_ntz)
             WHEN {_build_full_match_sql(column, f"{_DATE_PATTERN} {_TIME_PATTERN}{_FRACTION_PATTERN}")}
             THEN try_cast(substring_index({column}, '.', 1) AS timestamp_ntz)
                  + INTERVAL 1 SECOND * int({should_round_up})
        END""")


def parse_leading_date(column: str) -> Column:
    """Parse a ``yyyy-MM-dd`` prefix as a date, ignoring the rest of the string."""
    return _guarded_cast(f"substring({column}, 1, 10)", _DATE_PATTERN, "date")


def parse_integer(column: str) -> Column:
    """Parse a signed 32-bit integer: ``001`` becomes 1, while ``1.0`` becomes null."""
    return _guarded_cast(column, _INTEGER_PATTERN, "int")


def parse_decimal(column: str, whole_digits: int = 10) -> Column:
    """Parse a plain decimal to two decimal places, rounding half away from zero."""
    return _guarded_cast(column, _DECIMAL_PATTERN, f"decimal({whole_digits + 2}, 2)")


def parse_degrees(column: str, max_degrees: int) -> Column:
    """Parse decimal degrees as a double; null if the absolute value exceeds ``max_degrees``."""
    unrounded = _guarded_cast(column, _DECIMAL_PATTERN, "decimal(38,35)")
    is_in_range = F.abs(unrounded) <= F.lit(max_degrees).cast("decimal(38,35)")
    return F.when(is_in_range, F.col(column).try_cast("double"))
