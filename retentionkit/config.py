"""Build parameters shared by every model.

The as-of date and the calendar are explicit arguments everywhere; nothing
reads the clock.  The defaults below are the frozen build of the data set:
reports are computed as of 2024-07-24 over a calendar that runs from
2015-01-01 through 2029-12-31 (5,479 days).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Frozen as-of date of the published build.
DEFAULT_AS_OF = dt.date(2024, 7, 24)
# First and last day of the reporting calendar, both inclusive.
CALENDAR_START = dt.date(2015, 1, 1)
CALENDAR_END = dt.date(2029, 12, 31)


@dataclass(frozen=True)
class ReportWindow:
    """The as-of date plus the calendar bounds that every model respects."""

    as_of: dt.date = DEFAULT_AS_OF
    calendar_start: dt.date = CALENDAR_START
    calendar_end: dt.date = CALENDAR_END

    def __post_init__(self) -> None:
        if self.calendar_start.day != 1:
            raise ValueError("calendar_start must be the first day of a month")
        nxt = self.calendar_end + dt.timedelta(days=1)
        if nxt.day != 1:
            raise ValueError("calendar_end must be the last day of a month")
        if self.calendar_end < self.calendar_start:
            raise ValueError("calendar_end precedes calendar_start")

    @property
    def as_of_month(self) -> dt.date:
        return self.as_of.replace(day=1)

    @property
    def last_reported_month(self) -> dt.date:
        """Last month that gets mart rows: the as-of month, bounded by the calendar."""
        return min(self.as_of_month, self.calendar_end.replace(day=1))

    @property
    def last_reported_day(self) -> dt.date:
        """Last day that can count as active in the mart (month-grain as-of cut)."""
        nxt = (self.as_of_month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        return min(nxt - dt.timedelta(days=1), self.calendar_end)


DEFAULT_WINDOW = ReportWindow()
