"""Totals and ratios with consistent null handling.

Every ratio is a single floating-point division of two integers. Equivalent fractions therefore give
identical results, 19 / 20 equals the threshold 0.95, and exact halves are preserved until rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(22,2)"


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def money(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TYPE``, so repeated sums do not widen the output type."""
    return as_column(amount).cast(MONEY_TYPE)


def ratio(part: Column | str, whole: Column | str) -> Column:
    """Divide two counts, returning null if either is null or the denominator is 0."""
    return F.try_divide(part, whole)


def percentage(fraction: Column | str) -> Column:
    """Convert a fraction to a decimal percentage, rounded half up to two places."""
    return as_column(fraction).cast("decimal(12,4)") * 100


def money_ratio(part: Column | str, whole: Column | str) -> Column:
    """Divide two amounts in cents as doubles. Decimal division would keep only six places."""
    return ratio(
        *((as_column(amount) * 100).cast("double") for amount in (part, whole))
    )


def growth(current: Column | str, earlier: Column | str) -> Column:
    """Return the growth rate: null for a null or zero baseline, -1 if ``current`` is null or 0."""
    return money_ratio(or_zero(current) - as_column(earlier), earlier)
