"""Supplier classifications based on policy thresholds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shipgauge.functions.ratios import as_column, or_zero
from shipgauge.policy import Policy


def is_relevant(item_count: Column | str, policy: Policy) -> Column:
    """Return 1 if a supplier meets the minimum item count for meaningful rates, else 0."""
    return (or_zero(item_count) >= policy.min_items).cast("int")


def otd_status(on_time_rate: Column | str, policy: Policy) -> Column:
    """Return the on-time status: 1 green, 2 amber, 3 red, or null if no handover is known."""
    rate = as_column(on_time_rate)
    return (
        F.when(rate >= policy.green_otd, 1)
        .when(rate >= policy.amber_otd, 2)
        .when(rate.isNotNull(), 3)
    )


def abc_class(cumulative: Column | str, total: Column | str, policy: Policy) -> Column:
    """Return the ABC class for the share ``cumulative / total``, or null if it is undefined.

    The comparison is exact. The cumulative share includes the supplier itself, so a supplier
    that crosses a threshold is assigned to the lower class.
    """
    cumulative = as_column(cumulative)
    total = as_column(total)
    adjusted_cumulative = F.when(total > 0, cumulative).when(total < 0, -cumulative)
    return (
        F.when(adjusted_cumulative <= F.abs(total) * policy.class_a_share, "A")
        .when(adjusted_cumulative <= F.abs(total) * policy.class_b_share, "B")
        .when(adjusted_cumulative.isNotNull(), "C")
    )
