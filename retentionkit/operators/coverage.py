"""Which days each customer (or subscription) covers, month by month.

Periods are closed intervals.  A customer may hold many overlapping
subscriptions, and a day counts once however many periods cover it.  Instead
of expanding every period to one row per day, each period is cut at month
boundaries and turned into a 31-bit day mask; masks of the same key and month
are OR-ed together with the ``bit_or`` aggregate.  The aggregate is partial
(map-side), so the shuffle carries at most one row per key and month from each
map task, whatever share of the rows a single customer holds.
"""

from __future__ import annotations

import datetime as dt
from calendar import monthrange
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentionkit.functions.coverage import bit_range, mask_days, span_mask
from retentionkit.functions.dates import month_number, month_sequence, month_start

START = "subscription_period_start_date"
END = "subscription_period_end_date"
#: Bits of a number that holds the days of two months, 31 for each.
TWO_MONTHS = 62


def _clip(start: Column, end: Column, lo: dt.date | None, hi: dt.date | None) -> tuple[Column, Column]:
    s = F.greatest(start, F.lit(lo)) if lo is not None else start
    e = F.least(end, F.lit(hi)) if hi is not None else end
    return s, e


def month_pieces(
    periods: DataFrame,
    keys: Sequence[str],
    lo: dt.date | None = None,
    hi: dt.date | None = None,
    start: str = START,
    end: str = END,
    extra: Sequence[str] = (),
) -> DataFrame:
    """One row per valid period and month it touches, with that month's day mask.

    Periods with a NULL end, a NULL start or an end before the start cover no
    day and give no rows.  ``lo``/``hi`` clip the covered days (inclusive).
    A period yields one row per month it spans, so the jobs clip to a bounded
    range (the calendar, a report window, the as-of date or a fixed horizon);
    questions about unbounded ranges use boundary events instead
    (:mod:`retentionkit.operators.days`).
    """
    s, e = _clip(F.col(start), F.col(end), lo, hi)
    valid = F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) >= F.col(start))
    clipped = periods.where(valid).select(*keys, *extra, s.alias("_s"), e.alias("_e")).where(F.col("_s") <= F.col("_e"))
    exploded = clipped.select(
        *keys,
        *extra,
        "_s",
        "_e",
        F.explode(month_sequence(month_start("_s"), month_start("_e"))).alias("month_start_date"),
    )
    piece_start = F.greatest(F.col("_s"), F.col("month_start_date"))
    piece_end = F.least(F.col("_e"), F.last_day("month_start_date"))
    return exploded.select(*keys, *extra, "month_start_date", span_mask(piece_start, piece_end).alias("day_mask"))


def month_day_masks(
    periods: DataFrame,
    keys: Sequence[str] = ("customer_id",),
    lo: dt.date | None = None,
    hi: dt.date | None = None,
    start: str = START,
    end: str = END,
) -> DataFrame:
    """Union of covered days per key and month: ``(*keys, month_start_date, day_mask)``.

    Only months with at least one covered day appear.  NULL keys form one group.
    """
    pieces = month_pieces(periods, keys, lo, hi, start, end)
    return pieces.groupBy(*keys, "month_start_date").agg(F.bit_or("day_mask").alias("day_mask"))


def active_days_by_month(
    periods: DataFrame, lo: dt.date | None = None, hi: dt.date | None = None
) -> DataFrame:
    """Distinct covered days per customer and calendar month (overlaps count once)."""
    masks = month_day_masks(periods, ["customer_id"], lo, hi)
    return masks.select("customer_id", "month_start_date", mask_days(F.col("day_mask")).alias("active_days"))


def customer_month_summary(
    periods: DataFrame,
    lo: dt.date | None,
    hi: dt.date | None,
    start: str = START,
    end: str = END,
) -> DataFrame:
    """Per customer and month: ``customer_id, month_start_date, first_active_date, day_mask``.

    Every period contributes its start; a period covering days inside
    [lo, hi] contributes a mask to each month it touches, any other period a
    row with a NULL month.  The aggregation is partial (map-side), so a
    customer holding many periods is reduced before the shuffle.  Summaries
    merge associatively (minimum of starts, OR of masks), which is what the
    incremental store relies on.
    """
    s, e = _clip(F.col(start), F.col(end), lo, hi)
    covers = F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) >= F.col(start)) & (s <= e)
    months = F.when(covers, month_sequence(month_start(s), month_start(e))).otherwise(
        F.array(F.lit(None).cast("date"))
    )
    exploded = periods.select(
        "customer_id",
        F.col(start).alias("_start"),
        s.alias("_s"),
        e.alias("_e"),
        F.explode(months).alias("month_start_date"),
    )
    m = F.col("month_start_date")
    mask = F.when(
        m.isNotNull(), span_mask(F.greatest(F.col("_s"), m), F.least(F.col("_e"), F.last_day(m)))
    )
    return exploded.groupBy("customer_id", "month_start_date").agg(
        F.min("_start").alias("first_active_date"), F.bit_or(mask).alias("day_mask")
    )


def fold_customer_months(summary: DataFrame, last_month: dt.date | None = None) -> DataFrame:
    """One row per customer: earliest start and a ``month -> day mask`` map (months up to ``last_month``).

    The map is bounded by the number of months in the summarised range, not
    by how many periods the customer holds.
    """
    m = F.col("month_start_date")
    keep = m.isNotNull() if last_month is None else m.isNotNull() & (m <= F.lit(last_month))
    entry = F.when(keep, F.struct(m.alias("month_start_date"), F.col("day_mask").alias("day_mask")))
    return summary.groupBy("customer_id").agg(
        F.min("first_active_date").alias("first_active_date"),
        F.map_from_entries(F.collect_list(entry)).alias("day_masks"),
    )


def customer_month_masks(
    periods: DataFrame,
    lo: dt.date | None,
    hi: dt.date | None,
    start: str = START,
    end: str = END,
) -> DataFrame:
    """Per customer: earliest period start and a ``month -> day mask`` map.

    ``first_active_date`` is the earliest start over *all* periods, including
    those that cover no day (NULL or inverted end) or lie outside the clip.
    Two aggregations: first per (customer, month) with partial aggregation,
    which absorbs a hot customer map-side, then per customer over at most one
    row per month.
    """
    return fold_customer_months(customer_month_summary(periods, lo, hi, start, end))


def customer_days(periods: DataFrame, lo: dt.date, hi: dt.date, start: str = START, end: str = END) -> DataFrame:
    """One row per customer: ``customer_id, first_active_date`` and the covered ``days`` from ``lo`` to ``hi``.

    ``days`` has a number for every two months from ``lo``'s on; :func:`month_mask`
    reads a month from it.  ``first_active_date`` is the earliest start over *all*
    periods, including those that cover no day.  A single aggregation by customer,
    so the table is shuffled once, with a row per customer from each map task.
    """

    def position(day: Column) -> Column:
        return (month_number(day) - month_number(F.lit(lo))) * 31 + F.dayofmonth(day) - 1

    s, e = _clip(F.col(start), F.col(end), lo, hi)
    covers = F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) >= F.col(start)) & (s <= e)
    spans = periods.select(
        "customer_id", F.col(start).alias("_start"), F.when(covers, position(s)).alias("_s"), F.when(covers, position(e)).alias("_e")
    )
    numbers = F.sequence((F.col("_s") / TWO_MONTHS).cast("int"), (F.col("_e") / TWO_MONTHS).cast("int"))
    pieces = spans.select("*", F.explode_outer(numbers).alias("_i"))
    offset = F.col("_i") * TWO_MONTHS
    found = bit_range(F.col("_s") - offset, F.col("_e") - offset, TWO_MONTHS)
    # uniting numbers that are never NULL takes a third of the time
    none = F.lit(0).cast("long")
    pieces = pieces.select("customer_id", "_start", F.coalesce("_i", F.lit(-1)).alias("_i"), F.coalesce(found, none).alias("_days"))
    return _united(pieces, "_start", lambda i: F.when(F.col("_i") == i, F.col("_days")).otherwise(none), lo, hi)


def merge_customer_days(found: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """One row per customer from several results of :func:`customer_days` with the same bounds."""
    return _united(found, "first_active_date", lambda i: F.get("days", F.lit(i)), lo, hi)


def _year_months(lo: dt.date, hi: dt.date) -> list[tuple[int, int]]:
    """Year and month of an even number of months from ``lo``'s on, ``hi``'s included."""
    first, n = lo.year * 12 + lo.month - 1, max(0, (hi.year - lo.year) * 12 + hi.month - lo.month) // 2 + 1
    return [(m // 12, m % 12 + 1) for m in range(first, first + 2 * n)]


def _united(rows: DataFrame, first: str, number: Callable[[int], Column], lo: dt.date, hi: dt.date) -> DataFrame:
    lengths = [monthrange(year, month)[1] for year, month in _year_months(lo, hi)]
    # a period that goes on after a short month has set the bits of its missing days, too
    real = [(1 << one) - 1 | ((1 << other) - 1) << 31 for one, other in zip(lengths[::2], lengths[1::2], strict=True)]
    united = rows.groupBy("customer_id").agg(
        F.min(first).alias("first_active_date"), *(F.bit_or(number(i)).alias(f"_{i}") for i in range(len(real)))
    )
    days = F.array(*(F.coalesce(f"_{i}", F.lit(0).cast("long")).bitwiseAND(mask) for i, mask in enumerate(real)))
    return united.select("customer_id", "first_active_date", days.alias("days"))


def month_mask(days: Column, i: Column) -> Column:
    """The day mask of the month that is ``i`` months after the first of ``days``."""
    two = F.get(days, F.shiftright(i, 1))
    return F.call_function("shiftright", two, i.bitwiseAND(1) * 31).bitwiseAND((1 << 31) - 1)
