"""Report filter context: date range, role, dimension filters and supplier selection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column

from shipgauge.periods import ALL_DATES, Period
from shipgauge.policy import DEFAULT_POLICY, Policy

DIMENSIONS = ("customer", "seller", "product")
ABC_SEGMENTS = ("A", "B", "C")
OTD_SEGMENTS = ("Green", "Amber", "Red")
NO_SEGMENT = "none"


def _validate_labels(
    selected: str | Sequence[str] | None, allowed: Sequence[str]
) -> tuple[str, ...]:
    labels = (selected,) if isinstance(selected, str) else tuple(selected or ())
    if not {*allowed, NO_SEGMENT}.issuperset(labels):
        raise ValueError(f"the segments are {', '.join(allowed)} and {NO_SEGMENT}")
    return labels


@dataclass(frozen=True, eq=False)
class View:
    """An immutable filter context accepted by every report. Builder methods return a new copy::

        View().for_role("SP").in_year(2018, quarter=1).where("product", "weight_g >= 1000")
        View().where("date", "quarter IN ('Q1', 'Q2')").in_segment(abc=["A", "B"])

    Date and customer filters apply to both fact tables. Seller and product filters apply only to
    the item fact table, since an order can have several sellers and products. Data quality checks
    are never filtered.

    A filter on the seller dimension restricts the population used to rank suppliers. Selecting
    suppliers by ID or segment does not: they keep their rank and class within that population.
    """

    policy: Policy = DEFAULT_POLICY
    dates: Period | None = None
    role_state: str | None = None
    filters: tuple[tuple[str, Column | str], ...] = ()
    seller_ids: tuple[str, ...] | None = None
    abc_segments: tuple[str, ...] = ()
    otd_segments: tuple[str, ...] = ()

    @property
    def period(self) -> Period:
        """The selected purchase date range, defaulting to the analysis period."""
        return self.dates or self.policy.analysis_period

    def during(self, period: Period) -> View:
        """Replace the date range. The new range is not clipped to the analysis period."""
        return replace(self, dates=period)

    def in_year(self, year: int, quarter: int | None = None) -> View:
        """Restrict the date range to a year or one of its quarters."""
        return self.during(self.period.intersect(Period.of_year(year, quarter)))

    def where(self, dimension: str, condition: Column | str) -> View:
        """Filter facts by a condition on a dimension, excluding keys missing from that dimension.

        A 'date' condition applies to the purchase date's attributes, within the selected range.
        """
        if dimension not in ("date", *DIMENSIONS):
            raise ValueError(
                f"unknown dimension {dimension!r}; choose 'date' or from {DIMENSIONS}"
            )
        return replace(self, filters=(*self.filters, (dimension, condition)))

    def for_role(self, state: str) -> View:
        """Restrict the view to customers in one state. This is a filter, not access control."""
        return replace(self, role_state=state)

    def for_suppliers(self, *seller_ids: str) -> View:
        """Select suppliers by ID."""
        return replace(self, seller_ids=seller_ids)

    def in_segment(
        self,
        abc: str | Sequence[str] | None = None,
        otd: str | Sequence[str] | None = None,
    ) -> View:
        """Select suppliers by their segment labels, computed over the whole analysis period.

        Each argument accepts one or more labels; 'none' matches suppliers without such a label.
        """
        abc = _validate_labels(abc, ABC_SEGMENTS)
        otd = _validate_labels(otd, OTD_SEGMENTS)
        return replace(self, abc_segments=abc, otd_segments=otd)

    @property
    def has_picks(self) -> bool:
        return self.seller_ids is not None or bool(
            self.abc_segments or self.otd_segments
        )

    def conditions_on(self, dimension: str) -> list[Column | str]:
        return [condition for name, condition in self.filters if name == dimension]

    def without_picks(self) -> View:
        """Clear the supplier ID and segment selections to get the ranking population."""
        return replace(self, seller_ids=None, abc_segments=(), otd_segments=())

    def for_all_suppliers(self) -> View:
        """Clear all supplier selections and seller dimension filters."""
        non_seller_filters = tuple(
            entry for entry in self.filters if entry[0] != "seller"
        )
        return replace(self.without_picks(), filters=non_seller_filters)


DEFAULT_VIEW = View()
UNFILTERED_VIEW = View(dates=ALL_DATES)
