"""Supplier and delivery performance analytics on Spark.

Loads marketplace CSV exports into a star schema, runs data quality checks, and builds measures and
report tables that show which suppliers deliver late and how that affects complaints.
"""

from shipgauge.periods import ALL_DATES, Period
from shipgauge.plans.evaluate import measure
from shipgauge.plans.slicing import open_slice
from shipgauge.policy import Policy, Target
from shipgauge.session import create_session
from shipgauge.view import View

__all__ = [
    "ALL_DATES",
    "Period",
    "Policy",
    "Target",
    "View",
    "create_session",
    "measure",
    "open_slice",
]
