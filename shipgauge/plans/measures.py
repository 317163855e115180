"""Measure definitions shared by reports, merges and streams.

Rates are not additive, so measures are computed in two steps. *Aggregates* are sums over fact rows
that can be precomputed, stored, rolled up and corrected. A measure is a formula over those
aggregates, applied last.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from shipgauge.functions.grades import abc_class, is_relevant, otd_status
from shipgauge.functions.ratios import growth, money, money_ratio, or_zero, ratio
from shipgauge.functions.rules import IS_CANCELED
from shipgauge.plans.schemas import ITEMS, ORDERS, QUALITY
from shipgauge.policy import DEFAULT_POLICY, Policy

PRIOR_YEAR = "prior year"
ROLLING = "rolling"


class Aggregate(NamedTuple):
    """The sum of a SQL expression, ``term``, over the rows of a table.

    Attributes:
        distinct: Count distinct values instead of summing. Distinct counts are not additive.
        window: Aggregate over a different date range than the selected one. Items support
            ``PRIOR_YEAR``; orders support ``ROLLING``, the three months to the last selected day.
    """

    table: str
    term: str
    distinct: bool = False
    window: str | None = None


def _not_null_flag(column: str, among: str = "true") -> str:
    return f"int({column} IS NOT NULL AND {among})"


_LATE = "delivery_on_time = 0"
_ON_TIME = "delivery_on_time = 1"

AGGREGATES = {
    "orders": Aggregate(ORDERS, "1"),
    "canceled_orders": Aggregate(ORDERS, "is_canceled"),
    "orders_without_items": Aggregate(ORDERS, "int(item_count = 0)"),
    "known_deliveries": Aggregate(ORDERS, _not_null_flag("delivery_on_time")),
    "on_time_orders": Aggregate(ORDERS, "delivery_on_time"),
    "late_orders": Aggregate(ORDERS, "1 - delivery_on_time"),
    "lead_days": Aggregate(ORDERS, "lead_time_days"),
    "known_lead_times": Aggregate(ORDERS, _not_null_flag("lead_time_days")),
    "delay_days": Aggregate(ORDERS, f"if({_LATE}, days_late, NULL)"),
    "complaints": Aggregate(ORDERS, "is_complaint"),
    "reviewed_orders": Aggregate(ORDERS, _not_null_flag("is_complaint")),
    "complaints_late": Aggregate(ORDERS, f"if({_LATE}, is_complaint, NULL)"),
    "reviewed_late": Aggregate(ORDERS, _not_null_flag("is_complaint", among=_LATE)),
    "complaints_on_time": Aggregate(ORDERS, f"if({_ON_TIME}, is_complaint, NULL)"),
    "reviewed_on_time": Aggregate(
        ORDERS, _not_null_flag("is_complaint", among=_ON_TIME)
    ),
    "rolling_known": Aggregate(
        ORDERS, _not_null_flag("delivery_on_time"), window=ROLLING
    ),
    "rolling_on_time": Aggregate(ORDERS, "delivery_on_time", window=ROLLING),
    "order_items": Aggregate(ITEMS, "1"),
    "canceled_items": Aggregate(ITEMS, IS_CANCELED),
    "revenue": Aggregate(ITEMS, "price_brl"),
    "priced_items": Aggregate(ITEMS, _not_null_flag("price_brl")),
    "prior_revenue": Aggregate(ITEMS, "price_brl", window=PRIOR_YEAR),
    "freight": Aggregate(ITEMS, "freight_brl"),
    "items_with_freight": Aggregate(ITEMS, _not_null_flag("freight_brl")),
    # Wrap in a struct so that a null seller_id counts as one more distinct supplier.
    "active_suppliers": Aggregate(ITEMS, "struct(seller_id)", distinct=True),
    "orders_with_items": Aggregate(ITEMS, "order_id", distinct=True),
    "known_handovers": Aggregate(ITEMS, _not_null_flag("handover_on_time")),
    "on_time_handovers": Aggregate(ITEMS, "handover_on_time"),
    "late_handovers": Aggregate(ITEMS, "1 - handover_on_time"),
    "processing_days": Aggregate(ITEMS, "seller_processing_days"),
    "known_processing_times": Aggregate(
        ITEMS, _not_null_flag("seller_processing_days")
    ),
    "complaint_items": Aggregate(ITEMS, "is_complaint"),
    "reviewed_items": Aggregate(ITEMS, _not_null_flag("is_complaint")),
    "dq_checks": Aggregate(QUALITY, "1"),
    "dq_checks_failed": Aggregate(QUALITY, "int(failed_rows > 0)"),
    "dq_failed_rows": Aggregate(QUALITY, "failed_rows"),
    "dq_checked_rows": Aggregate(QUALITY, "total_rows"),
}
ROW_COUNTS = {ORDERS: "orders", ITEMS: "order_items", QUALITY: "dq_checks"}

# Maps each supplier rank statistic to the aggregate it is computed from.
RANK_STATS = {
    "revenue_rank": "revenue",
    "revenue_running": "revenue",
    "revenue_total": "revenue",
    "late_handovers_running": "late_handovers",
    "late_handovers_total": "late_handovers",
}
# Input column holding the late handovers of all suppliers, regardless of supplier filters.
TOTAL_LATE_HANDOVERS = "all_late_handovers"


class Measure(NamedTuple):
    """A measure definition. ``formula`` is called with the column names in ``inputs``."""

    meaning: str
    formula: Callable[..., Column]
    inputs: tuple[str, ...]


def _measure(description: str, formula: Callable[..., Column], *inputs: str) -> Measure:
    return Measure(description, formula, inputs)


def _freight_share(freight: str, revenue: str) -> Column:
    return money_ratio(freight, or_zero(revenue) + F.col(freight))


def _share_if_late(late: str, part: str, whole: str) -> Column:
    return F.when(F.col(late) > 0, ratio(part, whole))


def _dq_score(failed: str, checked: str) -> Column:
    return F.coalesce(ratio(F.col(checked) - F.col(failed), checked), F.lit(1.0))


@cache
def catalogue(policy: Policy = DEFAULT_POLICY) -> dict[str, Measure]:
    """Return all measures keyed by name, using the thresholds in ``policy``."""
    return {
        # Volume
        "orders": _measure("Orders, with or without items", or_zero, "orders"),
        "order_items": _measure("Items of known orders", or_zero, "order_items"),
        "revenue_brl": _measure(
            "Item prices without freight, any status", money, "revenue"
        ),
        "freight_brl": _measure("Freight charged on items", money, "freight"),
        "active_suppliers": _measure(
            "Suppliers with an item", or_zero, "active_suppliers"
        ),
        "avg_order_value": _measure(
            "Revenue per order that has items",
            money_ratio,
            "revenue",
            "orders_with_items",
        ),
        "freight_share": _measure(
            "Freight over revenue plus freight", _freight_share, "freight", "revenue"
        ),
        # Customer experience
        "cancellation_rate": _measure(
            "Share of orders canceled or unavailable",
            ratio,
            "canceled_orders",
            "orders",
        ),
        "customer_otd": _measure(
            "Share of deliveries by the promised day",
            ratio,
            "on_time_orders",
            "known_deliveries",
        ),
        "late_orders": _measure(
            "Orders delivered after the promised day", or_zero, "late_orders"
        ),
        "avg_lead_time_days": _measure(
            "Mean days from purchase to delivery",
            ratio,
            "lead_days",
            "known_lead_times",
        ),
        "avg_days_late": _measure(
            "Mean delay of late orders", ratio, "delay_days", "late_orders"
        ),
        "complaint_rate": _measure(
            "Share of reviewed orders with a complaint",
            ratio,
            "complaints",
            "reviewed_orders",
        ),
        "complaint_rate_late": _measure(
            "Complaint rate of late orders", ratio, "complaints_late", "reviewed_late"
        ),
        "complaint_rate_on_time": _measure(
            "Complaint rate of punctual orders",
            ratio,
            "complaints_on_time",
            "reviewed_on_time",
        ),
        # Supplier performance
        "supplier_otd": _measure(
            "Share of handovers within the limit",
            ratio,
            "on_time_handovers",
            "known_handovers",
        ),
        "late_handovers": _measure(
            "Items handed over after the limit", or_zero, "late_handovers"
        ),
        "avg_processing_days": _measure(
            "Mean days from approval to handover",
            ratio,
            "processing_days",
            "known_processing_times",
        ),
        "supplier_complaint_rate": _measure(
            "Share of reviewed items with a complaint",
            ratio,
            "complaint_items",
            "reviewed_items",
        ),
        "is_relevant": _measure(
            "1 with enough items to be judged, else 0",
            lambda items: is_relevant(items, policy),
            "order_items",
        ),
        # Year-over-year and rolling measures
        "revenue_py_brl": _measure("Revenue one year earlier", money, "prior_revenue"),
        "revenue_yoy": _measure(
            "Growth over one year", growth, "revenue", "prior_revenue"
        ),
        "rolling_otd": _measure(
            "Customer on-time rate over three months",
            ratio,
            "rolling_on_time",
            "rolling_known",
        ),
        # Supplier ranking and classification
        "revenue_rank": _measure(
            "Dense rank by revenue, highest first", F.col, "revenue_rank"
        ),
        "cumulative_share": _measure(
            "Revenue share of the suppliers earning at least as much",
            money_ratio,
            "revenue_running",
            "revenue_total",
        ),
        "abc_class": _measure(
            "A, B or C by cumulative revenue share",
            lambda running, total: abc_class(running, total, policy),
            "revenue_running",
            "revenue_total",
        ),
        "late_share": _measure(
            "Share of the late handovers of all suppliers",
            _share_if_late,
            "late_handovers",
            "late_handovers",
            TOTAL_LATE_HANDOVERS,
        ),
        "cumulative_late_share": _measure(
            "Late-handover share of the suppliers with at least as many",
            _share_if_late,
            "late_handovers",
            "late_handovers_running",
            "late_handovers_total",
        ),
        "otd_status": _measure(
            "Traffic light of the supplier on-time rate: 1 green, 2 amber, 3 red",
            lambda on_time, known: otd_status(ratio(on_time, known), policy),
            "on_time_handovers",
            "known_handovers",
        ),
        # Data quality
        "dq_failed_rows": _measure(
            "Failed rows, summed over checks", or_zero, "dq_failed_rows"
        ),
        "dq_checked_rows": _measure(
            "Checked rows, summed over checks", or_zero, "dq_checked_rows"
        ),
        "dq_failure_rate": _measure(
            "Failed over checked rows", ratio, "dq_failed_rows", "dq_checked_rows"
        ),
        "dq_score": _measure(
            "1 minus the failure rate", _dq_score, "dq_failed_rows", "dq_checked_rows"
        ),
        "dq_checks_failed": _measure(
            "Checks with a failed row", or_zero, "dq_checks_failed"
        ),
    }


def _definition(name: str, policy: Policy) -> Measure:
    if name in catalogue(policy):
        return catalogue(policy)[name]
    if name in AGGREGATES:
        return _measure("A bare tally, 0 with nothing to add", or_zero, name)
    raise ValueError(
        f"unknown measure {name!r}; choose from {', '.join(catalogue(policy))}"
    )


def get_measure_inputs(measures: Sequence[str]) -> list[str]:
    """Return the deduplicated names of the aggregates and rank statistics the measures require."""
    inputs = (name for m in measures for name in _definition(m, DEFAULT_POLICY).inputs)
    return list(dict.fromkeys(inputs))


def build_measure_columns(measures: Sequence[str], policy: Policy) -> list[Column]:
    """Build an aliased column per measure, to select from a DataFrame containing their inputs."""
    definitions = {name: _definition(name, policy) for name in measures}
    return [
        measure.formula(*measure.inputs).alias(name)
        for name, measure in definitions.items()
    ]
