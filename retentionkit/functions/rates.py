"""Rate arithmetic and display formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as DOUBLE; a NULL or zero denominator gives NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """Share in percent, dividing first and then scaling by 100."""
    return ratio(numerator, denominator) * F.lit(100.0)


def round_half_even_1(value: Column) -> Column:
    """One decimal, ties to even on the scaled value (as pandas' ``round``)."""
    return F.rint(value * 10.0) / 10.0


def format_count(value: Column) -> Column:
    """Integer with comma thousands separators, e.g. ``12,345``."""
    return F.format_number(value, 0)


def format_percent(value: Column) -> Column:
    """``12.3%``, or an em dash when the value is missing."""
    return F.coalesce(F.concat(F.format_number(value, 1), F.lit("%")), F.lit("—"))
