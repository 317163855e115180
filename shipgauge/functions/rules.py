"""Row-level business rules, defined as SQL expressions over core layer columns.

On-time and complaint flags are 1, 0 or null (unknown). Nulls never count as late; they are excluded
from both the numerator and the denominator of a rate. Durations are differences in calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IS_CANCELED = "if(order_status IN ('canceled', 'unavailable'), 1, 0)"

# Order-level rules. The customer is promised a date, so delivery is compared at day granularity.
ORDER_RULES = {
    "purchase_date": "date(purchase_ts)",
    "delivered_date": "date(delivered_customer_ts)",
    "is_delivered": "if(order_status = 'delivered', 1, 0)",
    "is_canceled": IS_CANCELED,
    "delivery_on_time": "int(date(delivered_customer_ts) <= estimated_delivery_date)",
    "days_late": "datediff(date(delivered_customer_ts), estimated_delivery_date)",
    "lead_time_days": """
        CASE WHEN delivered_customer_ts >= purchase_ts
             THEN datediff(date(delivered_customer_ts), date(purchase_ts)) END""",
}

# Rules for items joined to orders. The supplier's deadline is a timestamp, compared to the second.
HANDOVER_RULES = {
    "handover_on_time": "int(delivered_carrier_ts <= shipping_limit_ts)",
    "seller_processing_days": """
        CASE WHEN delivered_carrier_ts >= approved_ts
             THEN datediff(date(delivered_carrier_ts), date(approved_ts)) END""",
}


def rule_columns(rules: dict[str, str]) -> list[Column]:
    """Return one aliased column per rule."""
    return [F.expr(f"{rule} AS {name}") for name, rule in rules.items()]


def is_complaint(worst_score_col: str, threshold: int) -> Column:
    """Return 1 if the worst review score is at most ``threshold``, else 0; null without a score."""
    return (F.col(worst_score_col) <= threshold).cast("int")
