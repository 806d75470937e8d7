"""Calendar month and day ranges, with zero-based indices so that plans can use integer arithmetic."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from tallylake.functions.sql import Sql


def shift_month(month: date, offset: int) -> date:
    """Return the first day of the month ``offset`` months after ``month``. The offset may be negative."""
    year, month_index = divmod(month.year * 12 + month.month - 1 + offset, 12)
    return date(year, month_index + 1, 1)


def midnight(day: date) -> Sql:
    return f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'"


def month_of(timestamp: Sql) -> Sql:
    """Truncate a TIMESTAMP_NTZ to the first day of its month."""
    return f"trunc(cast({timestamp} AS date), 'month')"


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of months from ``first`` to ``last``, each represented by its first day."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first.day != 1 or self.last.day != 1 or self.first > self.last:
            raise ValueError(
                f"expected the first days of two months in order, got {self.first} and {self.last}"
            )

    @classmethod
    def single(cls, year: int, month: int) -> MonthRange:
        return cls(date(year, month, 1), date(year, month, 1))

    def __len__(self) -> int:
        return (
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1
        )

    def __iter__(self) -> Iterator[date]:
        return (shift_month(self.first, index) for index in range(len(self)))

    @property
    def end(self) -> date:
        """The exclusive upper bound: the first day after the range."""
        return shift_month(self.last, 1)

    def with_previous_month(self) -> MonthRange:
        return MonthRange(shift_month(self.first, -1), self.last)

    def index_of(self, timestamp: Sql) -> Sql:
        return f"((year({timestamp}) - {self.first.year}) * 12 + month({timestamp}) - {self.first.month})"

    def start_of(self, index: Sql) -> Sql:
        return f"add_months(DATE '{self.first}', {index})"


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of days from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"expected two days in order, got {self.first} and {self.last}"
            )

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    @property
    def end(self) -> date:
        """The exclusive upper bound: the first day after the range."""
        return self.last + timedelta(days=1)

    def index_of(self, timestamp: Sql) -> Sql:
        return f"datediff({timestamp}, DATE '{self.first}')"

    def start_of(self, index: Sql) -> Sql:
        return f"date_add(DATE '{self.first}', {index})"
