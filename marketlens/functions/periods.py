"""Reporting periods. Bounds are date literals, so filters can be pushed down to the scan."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit

from marketlens.functions.columns import ColumnOrName, as_column

ONE_DAY = timedelta(days=1)
MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}


def add_months(day: date, months: int) -> date:
    """Add calendar months to a date, clamping to the last day of a shorter month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def start_of(unit: str, day: date) -> date:
    """Truncate ``day`` to the start of its day, week (Monday), month, quarter or year."""
    if unit == "day":
        return day
    if unit == "week":
        return day - timedelta(days=day.weekday())
    if unit not in MONTHS_PER_UNIT:
        raise ValueError(f"unknown calendar unit {unit!r}")
    return date(day.year, day.month - (day.month - 1) % MONTHS_PER_UNIT[unit], 1)


def month_column(day: str) -> str:
    """Return the name of the monthly partition column derived from the date column ``day``."""
    return f"{day}_month"


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive); open-ended if no ``end``."""

    start: date
    end: date | None = None

    @classmethod
    def lookback(cls, run_date: date, months: int = 0, days: int = 0) -> Period:
        """Return a lookback period from the run date; open-ended, so it includes future dates."""
        return cls(add_months(run_date, -months) - timedelta(days=days))

    @classmethod
    def days_from(cls, start: date, days: int) -> Period:
        """Return a period of ``days`` full days beginning on ``start``."""
        return cls(start, start + timedelta(days=days))

    @classmethod
    def days_before(cls, run_date: date, days: int) -> Period:
        """Return a period of ``days`` full days ending on the day before the run date."""
        return cls(run_date - timedelta(days=days), run_date)

    @classmethod
    def month_of(cls, day: date) -> Period:
        """Return the calendar month containing ``day``."""
        month_start = start_of("month", day)
        return cls(month_start, add_months(month_start, 1))

    @classmethod
    def last_completed(cls, unit: str, run_date: date) -> Period:
        """Return the last day, week, month, quarter or year that ended before the run date."""
        end = start_of(unit, run_date)
        return cls(start_of(unit, end - ONE_DAY), end)

    @classmethod
    def to_date(cls, unit: str, run_date: date) -> Period:
        """Return the current unit to date, excluding the run date, whose data is incomplete."""
        return cls(start_of(unit, run_date), run_date)

    @property
    def days(self) -> int:
        """The number of calendar days."""
        if self.end is None:
            raise ValueError("an open-ended period has no length")
        return (self.end - self.start).days

    def months_earlier(self, months: int) -> Period:
        """Return the period shifted back by ``months``, for like-for-like comparison."""
        return Period(
            add_months(self.start, -months), self.end and add_months(self.end, -months)
        )

    def contains(self, column: ColumnOrName) -> Column:
        """Check whether a date or timestamp falls within the period; null for null input."""
        value = as_column(column)
        on_or_after_start = value >= lit(self.start)
        return (
            on_or_after_start
            if self.end is None
            else on_or_after_start & (value < lit(self.end))
        )
