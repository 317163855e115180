"""Inclusive date ranges, used for all date filters."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta


def month_end(year: int, month: int) -> date:
    """Return the last day of a calendar month."""
    return date(year, month, monthrange(year, month)[1])


def add_months(day: date, months: int) -> date:
    """Add months to a date, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    last_day = month_end(year, month + 1)
    return last_day.replace(day=min(day.day, last_day.day))


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``; empty if ``end`` is before ``start``."""

    start: date
    end: date

    @classmethod
    def of(cls, start: str, end: str) -> Period:
        """Create a period from two ``yyyy-MM-dd`` strings."""
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    @classmethod
    def of_year(cls, year: int, quarter: int | None = None) -> Period:
        """Create a period for a calendar year or one of its quarters (1 to 4)."""
        first_month, last_month = (
            (1, 12) if quarter is None else (3 * quarter - 2, 3 * quarter)
        )
        return cls(date(year, first_month, 1), month_end(year, last_month))

    @classmethod
    def spanning(cls, periods: Collection[Period]) -> Period:
        """Return the shortest period covering all ``periods``; empty if there are none."""
        if not periods:
            return cls.of("2000-01-02", "2000-01-01")
        return cls(
            min(period.start for period in periods),
            max(period.end for period in periods),
        )

    @property
    def days(self) -> int:
        return max(0, (self.end - self.start).days + 1)

    def months(self) -> list[date]:
        """Return the first day of each month that overlaps the period."""
        first_month = self.start.replace(day=1)
        n_months = (
            (self.end.year - first_month.year) * 12
            + self.end.month
            - first_month.month
            + 1
        )
        return [
            add_months(first_month, offset)
            for offset in range(n_months if self.days else 0)
        ]

    def intersect(self, other: Period) -> Period:
        return Period(max(self.start, other.start), min(self.end, other.end))

    def split_last(self, months: int) -> tuple[Period, Period]:
        """Split the period in two at the start of its last ``months`` calendar months."""
        cutoff = add_months(self.end.replace(day=1), 1 - months)
        if cutoff <= self.start:
            raise ValueError(
                f"select more than {months} months, to have some to learn from"
            )
        return Period(self.start, cutoff - timedelta(days=1)), Period(cutoff, self.end)

    def everything_after(self) -> Period:
        return Period(self.end + timedelta(days=1), date.max)

    def shifted(self, months: int) -> Period:
        """Shift the period by ``months``. An end date at month end stays at month end."""
        end = add_months(self.end, months)
        if self.end == month_end(self.end.year, self.end.month):
            end = month_end(end.year, end.month)
        return Period(add_months(self.start, months), end)


# Sentinel for "no date filter": unlike any other period, it also keeps rows with a null date.
ALL_DATES = Period(date.min, date.max)
