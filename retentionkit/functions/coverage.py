"""Day-coverage bitmasks.

A calendar month has at most 31 days, so the set of days of one month that a
customer (or a subscription) covers fits in the low 31 bits of a BIGINT: bit
``i`` stands for day ``i + 1`` of the month.  Unions of periods then become a
bitwise OR, which Spark evaluates as a declarative aggregate (``bit_or``) with
map-side partial aggregation.  That is what keeps the day-level semantics
exact without expanding periods to one row per day, and keeps a customer that
holds a large share of all periods from landing in one task: each map task
emits at most one row per key and month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Months in one number, where each is a bit.
WORD = 60


def _one() -> Column:
    return F.lit(1).cast("long")


def _shl(value: Column, bits: Column | int) -> Column:
    return F.call_function("shiftleft", value, bits if isinstance(bits, Column) else F.lit(bits))


def _shr(value: Column, bits: Column | int) -> Column:
    return F.call_function("shiftright", value, bits if isinstance(bits, Column) else F.lit(bits))


def bit_range(first: Column, last: Column, size: int = WORD) -> Column:
    """Mask of the bits ``first`` .. ``last``, as far as they lie within 0 .. ``size - 1``."""
    lo, hi = F.greatest(first, F.lit(0)), F.least(last, F.lit(size - 1))
    return F.when(lo <= hi, _shl(_shl(_one(), hi - lo + 1) - 1, lo)).otherwise(F.lit(0).cast("long"))


def span_mask(first_day: Column, last_day: Column) -> Column:
    """Mask of the days ``first_day`` .. ``last_day`` (same month, first <= last)."""
    width = F.datediff(last_day, first_day) + 1
    return _shl(_shl(_one(), width) - 1, F.dayofmonth(first_day) - 1)


def mask_days(mask: Column) -> Column:
    """Number of covered days in a mask (NULL counts as none)."""
    return F.bit_count(F.coalesce(mask, F.lit(0).cast("long"))).cast("long")


def mask_has_day(mask: Column, day_index: int | Column) -> Column:
    """1 when day ``day_index + 1`` is covered, else 0 (as BIGINT)."""
    return _shr(mask, day_index).bitwiseAND(_one())


def set_bit_positions(mask: Column) -> Column:
    """Ascending array of the 0-based positions of the set bits (0 .. 30)."""
    return F.filter(
        F.sequence(F.lit(0), F.lit(30)),
        lambda i: _shr(mask, i).bitwiseAND(_one()) == 1,
    )


def lowest_day(mask: Column) -> Column:
    """1-based day of the lowest set bit (NULL for an empty mask)."""
    return F.when(mask > 0, F.array_min(set_bit_positions(mask)) + 1)


def highest_day(mask: Column) -> Column:
    """1-based day of the highest set bit (NULL for an empty mask)."""
    return F.when(mask > 0, F.array_max(set_bit_positions(mask)) + 1)


def window_mask(month: Column, first_day: Column, last_day: Column) -> Column:
    """Mask of the days of ``month`` that lie within [first_day, last_day]."""
    lo = F.greatest(month, first_day)
    hi = F.least(F.last_day(month), last_day)
    return F.when(lo <= hi, span_mask(lo, hi)).otherwise(F.lit(0).cast("long"))
