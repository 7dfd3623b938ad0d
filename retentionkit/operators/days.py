"""Day-level views of coverage: period days, customer days, daily actives, spells.

Where the answer is a count per day or per customer, the work goes through
month day masks (:mod:`retentionkit.operators.coverage`) or through +1/-1
boundary events aggregated per key and day, never through one row per period
and day.  Only the jobs whose *output* is day-level generate day rows, and
they do so after the last shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentionkit.config import CALENDAR_END, CALENDAR_START, DEFAULT_AS_OF
from retentionkit.functions.coverage import (
    highest_day,
    lowest_day,
    mask_days,
    mask_has_day,
    window_mask,
)
from retentionkit.functions.dates import month_start, week_start
from retentionkit.functions.rates import percent, ratio
from retentionkit.operators.calendar import date_spine
from retentionkit.operators.coverage import END, START, customer_month_masks, month_day_masks


def _valid(periods: DataFrame) -> DataFrame:
    s, e = F.col(START), F.col(END)
    return periods.where(s.isNotNull() & e.isNotNull() & (e >= s))


def period_days(periods: DataFrame, lo: dt.date = CALENDAR_START, hi: dt.date = CALENDAR_END) -> DataFrame:
    """One row per period and calendar day it covers (the day-level expansion itself)."""
    s = F.greatest(F.col(START), F.lit(lo))
    e = F.least(F.col(END), F.lit(hi))
    return (
        _valid(periods)
        .where(s <= e)
        .select(
            "customer_id",
            "subscription_id",
            START,
            F.explode(F.sequence(s, e)).alias("date_day"),
        )
        .withColumn("month_start_date", month_start("date_day"))
    )


def boundary_events(periods: DataFrame, keys: list[str], lo: dt.date | None, hi: dt.date | None) -> DataFrame:
    """Net change in the number of covering periods, per key and day.

    Each valid period adds +1 on its (clipped) first day and -1 on the day
    after its (clipped) last day.  Aggregated per key and day with partial
    aggregation; days whose events cancel (back-to-back renewals) are
    dropped, and the result per key is bounded by the number of distinct days.
    """
    s = F.greatest(F.col(START), F.lit(lo)) if lo is not None else F.col(START)
    e = F.least(F.col(END), F.lit(hi)) if hi is not None else F.col(END)
    clipped = _valid(periods).select(*keys, s.alias("_s"), e.alias("_e")).where(F.col("_s") <= F.col("_e"))
    events = clipped.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.col("_s").alias("day"), F.lit(1).alias("delta")),
                F.struct(F.date_add("_e", 1).alias("day"), F.lit(-1).alias("delta")),
            )
        ).alias("ev"),
    ).select(*keys, "ev.day", "ev.delta")
    net = events.groupBy(*keys, "day").agg(F.sum("delta").cast("long").alias("delta"))
    # a renewal that starts the day after the previous period ends cancels out
    return net.where(F.col("delta") != 0)


def coverage_levels(
    periods: DataFrame, keys: list[str], lo: dt.date | None = None, hi: dt.date | None = None
) -> DataFrame:
    """Coverage level at every boundary day of each key.

    Columns ``*keys, day, level, prev_level, next_day``: from ``day`` up to
    the day before ``next_day`` exactly ``level`` periods of the key cover
    each day; ``prev_level`` is the level on the day before.  Works for any
    period length and any dates: each period contributes two events.  The
    window partitions by key and holds one row per distinct boundary day.
    """
    events = boundary_events(periods, keys, lo, hi)
    by_key = Window.partitionBy(*keys).orderBy("day")
    level = F.sum("delta").over(by_key.rowsBetween(Window.unboundedPreceding, 0))
    return events.select(
        *keys,
        "day",
        level.alias("level"),
        (level - F.col("delta")).alias("prev_level"),
        F.lead("day").over(by_key).alias("next_day"),
    )


def customer_day_segments(
    periods: DataFrame, lo: dt.date = CALENDAR_START, hi: dt.date = CALENDAR_END
) -> DataFrame:
    """Runs of days with constant coverage, cut at month ends.

    Columns ``customer_id, month_start_date, seg_start, seg_end,
    covering_periods``; only runs with coverage are returned.
    """
    runs = coverage_levels(periods, ["customer_id"], lo, hi).where(F.col("level") > 0).select(
        "customer_id",
        F.col("day").alias("_from"),
        F.date_sub("next_day", 1).alias("_to"),
        F.col("level").alias("covering_periods"),
    )
    months = runs.select(
        "*", F.explode(F.sequence(month_start("_from"), month_start("_to"), F.expr("INTERVAL 1 MONTH"))).alias("month_start_date")
    )
    return months.select(
        "customer_id",
        "month_start_date",
        F.greatest(F.col("_from"), F.col("month_start_date")).alias("seg_start"),
        F.least(F.col("_to"), F.last_day("month_start_date")).alias("seg_end"),
        "covering_periods",
    )


def expand_segments(segments: DataFrame) -> DataFrame:
    """One row per day of each segment: ``customer_id, date_day, month_start_date, covering_periods``."""
    return segments.select(
        "customer_id",
        F.explode(F.sequence(F.col("seg_start"), F.col("seg_end"))).alias("date_day"),
        "month_start_date",
        "covering_periods",
    )


def customer_day_activity(
    periods: DataFrame, lo: dt.date = CALENDAR_START, hi: dt.date = CALENDAR_END
) -> DataFrame:
    """One row per customer and covered day, with the number of periods covering it."""
    return expand_segments(customer_day_segments(periods, lo, hi))


def daily_active_counts(masks: DataFrame) -> DataFrame:
    """Distinct keys covering each day, from per-(key, month) masks: ``date_day, active_customers``.

    One aggregation per month sums bit ``i`` over all keys, which is the
    number of distinct keys that cover day ``i + 1``; every key holds one mask
    per month, so no distinct aggregation is needed.
    """
    sums = masks.groupBy("month_start_date").agg(
        F.array(*[F.sum(mask_has_day(F.col("day_mask"), i)) for i in range(31)]).alias("_per_day")
    )
    return (
        sums.select("month_start_date", F.posexplode("_per_day").alias("_i", "active_customers"))
        .where(F.col("active_customers") > 0)
        .select(F.date_add("month_start_date", F.col("_i")).alias("date_day"), F.col("active_customers").cast("long"))
    )


def daily_covering_periods(spark: SparkSession, periods: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Number of periods covering each day in [lo, hi]: ``date_day, covering_periods``.

    Boundary events are summed per day (one row per day at most) and then
    accumulated along the calendar spine, whose length is fixed by [lo, hi].
    """
    per_day = boundary_events(periods, [], lo, hi)
    spine = date_spine(spark, lo, hi)
    running = Window.orderBy("date_day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        spine.join(F.broadcast(per_day), spine["date_day"] == per_day["day"], "left")
        .select("date_day", F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(running).cast("long").alias("covering_periods"))
        .where(F.col("covering_periods") > 0)
    )


def daily_active_customers(
    spark: SparkSession,
    activity_periods: DataFrame,
    fact_periods: DataFrame,
    lo: dt.date = CALENDAR_START,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Customers with a covering period (NULL id counts as one) and covering periods, per day."""
    masks = month_day_masks(activity_periods, ["customer_id"], lo, as_of)
    actives = daily_active_counts(masks)
    covering = daily_covering_periods(spark, fact_periods, lo, as_of)
    return actives.join(covering, on="date_day", how="inner").select("date_day", "active_customers", "covering_periods")


def active_spells(periods: DataFrame) -> DataFrame:
    """Maximal runs of consecutive covered days per customer (touching periods join).

    A spell starts where the coverage level rises from zero and ends the day
    before it falls back to zero; both are read off the customer's boundary
    events, whatever the length or dates of the periods.
    """
    levels = coverage_levels(periods, ["customer_id"])
    rises = (F.col("prev_level") == 0) & (F.col("level") > 0)
    falls = (F.col("prev_level") > 0) & (F.col("level") == 0)
    marks = levels.where(rises | falls).select("customer_id", "day", rises.alias("_rise"))
    by_customer = Window.partitionBy("customer_id").orderBy("day")
    spells = marks.select(
        "customer_id",
        "_rise",
        F.col("day").alias("spell_start"),
        F.date_sub(F.lead("day").over(by_customer), 1).alias("spell_end"),
    ).where(F.col("_rise"))
    return spells.select(
        "customer_id",
        F.row_number().over(by_customer.orderBy("spell_start")).cast("long").alias("spell_number"),
        "spell_start",
        "spell_end",
        (F.datediff("spell_end", "spell_start") + 1).cast("long").alias("spell_days"),
    )


def customer_activity_between(periods: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Active days, first and last active day and subscriptions used per customer within a window."""
    masks = month_day_masks(periods, ["customer_id", "subscription_id"], first_day, last_day)
    per_month = masks.groupBy("customer_id", "month_start_date").agg(F.bit_or("day_mask").alias("day_mask"))
    days = per_month.groupBy("customer_id").agg(
        F.sum(mask_days(F.col("day_mask"))).cast("long").alias("active_days"),
        F.min("month_start_date").alias("_first_month"),
        F.min_by("day_mask", "month_start_date").alias("_first_mask"),
        F.max("month_start_date").alias("_last_month"),
        F.max_by("day_mask", "month_start_date").alias("_last_mask"),
    )
    subs = masks.groupBy("customer_id").agg(F.count_distinct("subscription_id").cast("long").alias("subscriptions"))
    joined = days.join(subs, days["customer_id"].eqNullSafe(subs["customer_id"]), "left")
    return joined.select(
        days["customer_id"],
        "active_days",
        F.date_add("_first_month", lowest_day(F.col("_first_mask")) - 1).alias("first_active_day"),
        F.date_add("_last_month", highest_day(F.col("_last_mask")) - 1).alias("last_active_day"),
        F.coalesce(F.col("subscriptions"), F.lit(0).cast("long")).alias("subscriptions"),
    )


def overlap_profile(periods: DataFrame) -> DataFrame:
    """Customers by their greatest number of concurrently held subscriptions on any day.

    First the coverage of each subscription (its own periods may overlap)
    is reduced to the days where it turns on (+1) or off (-1); summed per
    customer and day and accumulated in day order, those give the number of
    distinct subscriptions held on each day.  Both windows hold one row per
    distinct boundary day of a subscription or customer, for any period
    length.  Customers whose periods all lack a subscription id hold 0.
    """
    usable = periods.where(F.col("customer_id").isNotNull())
    per_sub = coverage_levels(usable.where(F.col("subscription_id").isNotNull()), ["customer_id", "subscription_id"])
    held = F.when(F.col("level") > 0, 1).otherwise(0) - F.when(F.col("prev_level") > 0, 1).otherwise(0)
    switches = per_sub.select("customer_id", "day", held.alias("delta")).where(F.col("delta") != 0)
    per_day = switches.groupBy("customer_id", "day").agg(F.sum("delta").alias("delta"))
    by_customer = Window.partitionBy("customer_id").orderBy("day")
    held_subs = per_day.select(
        "customer_id", F.sum("delta").over(by_customer.rowsBetween(Window.unboundedPreceding, 0)).alias("n")
    )
    with_valid = _valid(usable).select("customer_id", F.lit(0).cast("long").alias("n"))
    per_customer = held_subs.unionByName(with_valid).groupBy("customer_id").agg(
        F.max("n").cast("long").alias("max_concurrent")
    )
    profile = per_customer.groupBy("max_concurrent").agg(F.count(F.lit(1)).cast("long").alias("customers"))
    # one row per distinct maximum, so the unpartitioned total is tiny
    total = F.sum("customers").over(Window.partitionBy())
    return profile.select("max_concurrent", "customers", ratio(F.col("customers"), total).alias("share"))


def weekly_cohort_retention(periods: DataFrame, as_of: dt.date = DEFAULT_AS_OF, weeks: int = 26) -> DataFrame:
    """Weekly cohort curves from each customer's first start: share active in weeks 0..``weeks``.

    The week of a customer is active when any of its days is covered.  Each
    customer's month masks are probed for the one or two months a week
    touches, so no period is joined back to its customer's cohort.
    """
    # A period starts on or after its customer's cohort week, so only its first
    # (weeks + 1) * 7 days can fall into weeks 0..weeks; clipping there bounds
    # every period's month pieces whatever its length.
    horizon = (weeks + 1) * 7
    # least() skips NULLs, so a NULL end must stay NULL explicitly
    clipped = periods.withColumn(
        END, F.when(F.col(END).isNotNull(), F.least(F.col(END), F.date_add(F.col(START), horizon)))
    )
    per_customer = customer_month_masks(clipped, lo=None, hi=as_of + dt.timedelta(days=6))
    cohort_week = week_start(F.col("first_active_date"))
    last_week = F.least(F.lit(weeks), F.floor(F.datediff(F.lit(as_of), cohort_week) / 7).cast("int"))
    eligible = per_customer.where(F.col("first_active_date").isNotNull() & (cohort_week <= F.lit(as_of))).select(
        "customer_id",
        "day_masks",
        cohort_week.alias("cohort_week"),
        F.explode(F.sequence(F.lit(0), last_week)).alias("weeks_since_acquisition"),
    )
    ws = F.date_add("cohort_week", F.col("weeks_since_acquisition") * 7)
    we = F.date_add(ws, 6)
    m1, m2 = month_start(ws), month_start(we)

    def hits(month):
        stored = F.coalesce(F.try_element_at(F.col("day_masks"), month), F.lit(0).cast("long"))
        return stored.bitwiseAND(window_mask(month, ws, we)) != 0

    active = hits(m1) | ((m2 != m1) & hits(m2))
    counts = eligible.groupBy("cohort_week", "weeks_since_acquisition").agg(
        F.count_if(active).cast("long").alias("active_customers"),
        F.count(F.lit(1)).cast("long").alias("eligible_customers"),
    )
    return counts.select(
        "cohort_week",
        F.col("weeks_since_acquisition").cast("long"),
        "active_customers",
        "eligible_customers",
        percent(F.col("active_customers"), F.col("eligible_customers")).alias("retention_pct"),
    )


def overlap_share_by_month(
    periods: DataFrame, lo: dt.date = CALENDAR_START, hi: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Per month: active customers, those holding two or more subscriptions on one same day, and the share.

    A customer holds two subscriptions on one day exactly if the days that its
    subscriptions cover in the month add up to more than the days in their union.
    So two numbers per customer-month are enough.
    """
    usable = periods.where(F.col("customer_id").isNotNull())
    masks = month_day_masks(usable, ["customer_id", "subscription_id"], lo, hi)
    counted = F.when(F.col("subscription_id").isNotNull(), F.col("day_mask")).otherwise(F.lit(0).cast("long"))
    per_month = masks.groupBy("customer_id", "month_start_date").agg(
        F.sum(mask_days(counted)).alias("held_days"), F.bit_or(counted).alias("union")
    )
    overlaps = F.col("held_days") > mask_days(F.col("union"))
    counts = per_month.groupBy("month_start_date").agg(
        F.count(F.lit(1)).cast("long").alias("active_customers"),
        F.count_if(overlaps).cast("long").alias("overlapping_customers"),
    )
    return counts.withColumn("share", ratio(F.col("overlapping_customers"), F.col("active_customers")))
