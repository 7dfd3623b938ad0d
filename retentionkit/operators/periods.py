"""The subscription period fact and period-level helpers.

Activity rows that share customer, subscription and start date are snapshots
or corrections of one renewal period: they collapse to a single period with
the latest non-NULL end.  Rows with different starts stay separate periods
even when they overlap, and inverted or open-ended periods are kept; it is the
consumers that decide they cover no days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIOD_KEYS = ["customer_id", "subscription_id", "subscription_period_start_date"]


def subscription_periods(stg_activity: DataFrame) -> DataFrame:
    """One numbered row per (customer, subscription, period start).

    The collapse is a hash aggregate with map-side partial aggregation, so
    exact repeats and snapshot rows are merged before the shuffle.  The two
    window columns partition by (customer, subscription); after the collapse
    a subscription holds at most one period per distinct start day, so those
    partitions are bounded by the date range, not by the data volume.
    """
    collapsed = stg_activity.groupBy(
        "customer_id", "subscription_id", F.col("from_date").alias("subscription_period_start_date")
    ).agg(F.max("to_date").alias("subscription_period_end_date"))
    by_subscription = Window.partitionBy("customer_id", "subscription_id")
    return collapsed.select(
        "customer_id",
        "subscription_id",
        "subscription_period_start_date",
        "subscription_period_end_date",
        F.min("subscription_period_start_date").over(by_subscription).alias("subscription_start_date"),
        F.row_number()
        .over(by_subscription.orderBy(F.col("subscription_period_start_date").asc_nulls_first()))
        .cast("long")
        .alias("subscription_period"),
    )


def activity_as_periods(stg_activity: DataFrame) -> DataFrame:
    """Activity rows renamed to period columns, without the same-start collapse.

    For anything that only depends on the *union* of covered days or on the
    earliest start / latest end of a customer, the collapse is redundant: the
    union of [s, e1] and [s, e2] is [s, max(e1, e2)], NULL and inverted ends
    cover nothing either way, and the set of starts is unchanged.  Skipping it
    saves a full shuffle of the largest table.
    """
    return stg_activity.select(
        "customer_id",
        "subscription_id",
        F.col("from_date").alias("subscription_period_start_date"),
        F.col("to_date").alias("subscription_period_end_date"),
    )


def customer_bounds(periods: DataFrame) -> DataFrame:
    """Earliest period start and latest period end per customer (NULLs ignored).

    NULL customer ids form one group.  A hash aggregate with partial
    aggregation, so a customer with a large share of the periods is reduced
    map-side before the shuffle.
    """
    return periods.groupBy("customer_id").agg(
        F.min("subscription_period_start_date").alias("first_start_date"),
        F.max("subscription_period_end_date").alias("last_end_date"),
    )
