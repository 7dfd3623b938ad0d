"""Date column helpers (JVM-side built-ins only)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(col: Column | str) -> Column:
    """First day of the month, as a DATE (``date_trunc`` would give a timestamp)."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def quarter_start(col: Column | str) -> Column:
    return F.trunc(F.col(col) if isinstance(col, str) else col, "quarter")


_GRAINS = {"month": "month", "quarter": "quarter", "year": "year"}


def period_start(col: Column | str, grain: str) -> Column:
    """First day of the month, quarter or year containing ``col``."""
    try:
        unit = _GRAINS[grain.lower()]
    except KeyError as exc:
        raise ValueError(f"grain must be one of {sorted(_GRAINS)}, got {grain!r}") from exc
    return F.trunc(F.col(col) if isinstance(col, str) else col, unit)


def days_in_month(month: Column) -> Column:
    """Number of days of the calendar month containing ``month``."""
    return F.dayofmonth(F.last_day(month)).cast("long")


def month_number(day: Column) -> Column:
    """Calendar months since the year 0, so that differences count months."""
    return F.year(day) * 12 + F.month(day)


def whole_months_between(later_month: Column, earlier_month: Column) -> Column:
    """Whole calendar months between two month starts."""
    return F.months_between(later_month, earlier_month).cast("long")


def iso_weekday(day: Column) -> Column:
    """ISO weekday, Monday = 1 ... Sunday = 7."""
    return (F.weekday(day) + 1).cast("long")


def week_start(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.date_sub(day, F.weekday(day))


def month_sequence(first_month: Column, last_month: Column) -> Column:
    """Array of month starts from ``first_month`` through ``last_month``.

    Callers must guarantee ``first_month <= last_month``: Spark's ``sequence``
    counts down otherwise, and fails with a month step.
    """
    return F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))
