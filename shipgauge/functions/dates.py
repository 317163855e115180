"""Date attributes and predicates, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shipgauge.periods import ALL_DATES, Period

# SQL templates for the date dimension attributes. {day} is the name of any date column.
DATE_ATTRIBUTES = {
    "calendar_date": "{day}",
    "year": "year({day})",
    "quarter": "concat('Q', quarter({day}))",
    "month_no": "month({day})",
    "month_label": "concat(monthname({day}), ' ', lpad(year({day}), 4, '0'))",
    "year_month": "concat(lpad(year({day}), 4, '0'), '-', lpad(month({day}), 2, '0'))",
    "iso_week": "weekofyear({day})",
    "year_quarter": "concat(lpad(year({day}), 4, '0'), '-Q', quarter({day}))",
    "month_start": "trunc({day}, 'month')",
    "quarter_start": "trunc({day}, 'quarter')",
}


def date_attribute(name: str, day: str = "purchase_date") -> Column:
    """Derive a date attribute from column ``day`` and alias it as ``name``."""
    return F.expr(f"{DATE_ATTRIBUTES[name].format(day=day)} AS {name}")


def falls_in(period: Period, day: str = "purchase_date") -> Column:
    """Return a predicate that checks whether column ``day`` is within ``period``, inclusive."""
    if period == ALL_DATES:
        return F.lit(True)
    return F.expr(f"{day} >= DATE '{period.start}' AND {day} <= DATE '{period.end}'")
