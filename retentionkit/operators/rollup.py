"""Cohort curves by day and by week over any length of time, without expanding days.

A customer's covered days are runs of days.  A run adds one active customer to
its cohort on the first of its days and takes one away behind the last, so two
rows per run are enough: summed by cohort and step and added up in order, they
give the number of active customers at every step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentionkit.config import DEFAULT_AS_OF
from retentionkit.functions.dates import month_start, week_start
from retentionkit.functions.rates import percent
from retentionkit.operators.days import active_spells
from retentionkit.operators.periods import customer_bounds


def _changes(grain: str, first: Column, last: Column, count: str) -> Column:
    """Two changes of `count`: one more from step `first`, one fewer behind step `last`; none if that is earlier."""

    def change(step: Column, by: int) -> Column:
        values = {"active": by if count == "active" else 0, "eligible": by if count == "eligible" else 0}
        return F.struct(
            F.lit(grain).alias("grain"), step.cast("long").alias("step"), *(F.lit(v).cast("long").alias(c) for c, v in values.items())
        )

    return F.when(first <= last, F.array(change(first, 1), change(last + 1, -1)))


def _both_grains(df: DataFrame, by_day: Column, by_week: Column) -> DataFrame:
    changes = F.flatten(F.filter(F.array(by_day, by_week), lambda own: own.isNotNull()))
    return df.select(month_start("first").alias("cohort_month"), F.inline(changes))


def daily_activity_rollup(periods: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Active and eligible customers by steps since the first active date, pooled by cohort month.

    Step n of grain `day` is the day n days after a customer's earliest period
    start; of grain `week`, the week (Monday to Sunday) n weeks after the week
    of that start.  A customer is eligible at every step that begins by `as_of`
    and active if any day of the step is covered.  Customers without a start
    are left out; the NULL id is one customer.
    """
    first = customer_bounds(periods).select("customer_id", F.col("first_start_date").alias("first")).where("first IS NOT NULL")
    monday = week_start(F.col("first"))

    def week_of(day: str | Column) -> Column:
        return F.floor(F.datediff(day, monday) / 7)

    last_day, last_week = F.datediff(F.lit(as_of), "first"), week_of(F.lit(as_of))
    eligible = _both_grains(
        first, _changes("day", F.lit(0), last_day, "eligible"), _changes("week", F.lit(0), last_week, "eligible")
    )

    spells = active_spells(periods).withColumnRenamed("customer_id", "id")
    joined = spells.join(first, spells["id"].eqNullSafe(first["customer_id"]))
    # two runs may touch the same week, which then belongs to the earlier one
    before = F.lag(week_of("spell_end")).over(Window.partitionBy("customer_id").orderBy("spell_start"))
    runs = joined.withColumn("week", F.coalesce(F.greatest(week_of("spell_start"), before + 1), week_of("spell_start")))
    active = _both_grains(
        runs,
        _changes("day", F.datediff("spell_start", "first"), F.least(F.datediff("spell_end", "first"), last_day), "active"),
        _changes("week", F.col("week"), F.least(week_of("spell_end"), last_week), "active"),
    )

    key = ["grain", "cohort_month"]
    changes = eligible.unionAll(active).groupBy(*key, "step").agg(
        F.sum("active").alias("active"), F.sum("eligible").alias("eligible")
    )
    # one row per step of a cohort at most, whatever the number of customers
    in_order = Window.partitionBy(*key).orderBy("step")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = changes.select(
        *key,
        "step",
        F.lead("step").over(in_order).alias("next_step"),
        F.sum("active").over(so_far).alias("active_customers"),
        F.sum("eligible").over(so_far).alias("eligible_customers"),
    ).where("eligible_customers > 0")
    # counts stay as they are until the next change
    return levels.select(
        *key,
        F.explode(F.sequence(F.col("step"), F.col("next_step") - 1)).alias("steps_since_acquisition"),
        "active_customers",
        "eligible_customers",
        percent(F.col("active_customers"), F.col("eligible_customers")).alias("retention_pct"),
    )
