"""Week helpers. A week runs from Monday to Sunday and is identified by its Monday."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start_date(day: date) -> date:
    """Return the Monday on or before `day`."""
    return day - timedelta(days=day.weekday())


def week_start_col(date_col: Column | str) -> Column:
    """Truncate a date column to the Monday of its week."""
    return F.trunc(date_col, "week")


def add_weeks(date_col: Column | str, num_weeks: Column | int) -> Column:
    """Shift a date column by a whole number of weeks."""
    return F.date_add(date_col, num_weeks * 7)


def weeks_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole weeks from Monday `start` to Monday `end`."""
    return (F.datediff(end, start) / 7).cast("int")


@dataclass(frozen=True)
class Weeks:
    """An inclusive range of whole weeks, identified by the Mondays `first` and `last`."""

    first: date
    last: date

    def __post_init__(self) -> None:
        for day in (self.first, self.last):
            if day.weekday() != 0:
                raise ValueError(
                    f"a week is named by its Monday, but {day} is a {day:%A}"
                )
        if self.last < self.first:
            raise ValueError(f"the weeks from {self.first} to {self.last} are reversed")

    @classmethod
    def only(cls, week: date) -> Weeks:
        """Return a range containing a single week."""
        return cls(week, week)

    @classmethod
    def before(cls, week: date, num_weeks: int) -> Weeks:
        """Return the `num_weeks` weeks immediately before Monday `week`."""
        return cls.only(week).extended(before=num_weeks, after=-1)

    @classmethod
    def covering(cls, start: date, end: date) -> Weeks:
        """Return the smallest range covering `start` to `end`, which need not be Mondays."""
        return cls(week_start_date(start), week_start_date(end))

    @classmethod
    def runs(cls, mondays: Iterable[date]) -> list[Weeks]:
        """Merge the given weeks into the fewest contiguous ranges."""
        by_ordinal = {monday.toordinal(): monday for monday in mondays}
        starts = sorted(
            monday
            for ordinal, monday in by_ordinal.items()
            if ordinal - 7 not in by_ordinal
        )
        ends = sorted(
            monday
            for ordinal, monday in by_ordinal.items()
            if ordinal + 7 not in by_ordinal
        )
        return list(map(cls, starts, ends))

    @property
    def last_day(self) -> date:
        return self.last + timedelta(days=6)

    @property
    def next_monday(self) -> date:
        return self.last + timedelta(weeks=1)

    def extended(self, before: int = 0, after: int = 0) -> Weeks:
        """Return this range extended by the given number of weeks at each end."""
        return Weeks(
            self.first - timedelta(weeks=before), self.last + timedelta(weeks=after)
        )

    def hold(self, date_col: str) -> Column:
        """Return a filter for dates in these weeks, as a plain range for predicate pushdown."""
        return F.col(date_col).between(self.first, self.last_day)

    def __len__(self) -> int:
        return (self.last - self.first).days // 7 + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(weeks=n) for n in range(len(self)))
