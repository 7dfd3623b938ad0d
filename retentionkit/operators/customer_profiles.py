"""One profile per customer: subscriptions, cover and history at a glance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentionkit.operators.coverage import END, START
from retentionkit.operators.days import active_spells

COUNTS = ["subscriptions", "active_subscriptions", "active_months", "churns", "reactivations"]


def customer_profiles(dim_customer: DataFrame, periods: DataFrame, mart: DataFrame, as_of: dt.date) -> DataFrame:
    """Every dimension row with what the periods and the mart say about its customer.

    `subscriptions` counts all of the customer's subscriptions and
    `active_subscriptions` those covered on `as_of`; `covered_until` is the end of
    the unbroken cover that holds that day.  `active_months`, `churns` and
    `reactivations` count months, and `last_active_month` is the latest active one.
    Customers without activity, and rows without an id, have counts of 0 and no dates.

    All joins and groups are by `customer_id`: inputs arranged by it aren't shuffled.
    """
    day = F.lit(as_of)
    held = periods.groupBy("customer_id", "subscription_id").agg(F.max((F.col(START) <= day) & (F.col(END) >= day)).alias("now"))
    subscriptions = held.groupBy("customer_id").agg(
        F.count("subscription_id").alias("subscriptions"),
        F.count_if(F.col("now") & F.col("subscription_id").isNotNull()).alias("active_subscriptions"),
    )
    cover = active_spells(periods).where(day.between(F.col("spell_start"), F.col("spell_end")))
    # repeated dimension rows repeat months, which count once
    months = mart.groupBy("customer_id", "month_start_date").agg(
        *(F.max(flag).alias(flag) for flag in ("is_active", "is_churn", "is_reactivation"))
    )
    history = months.groupBy("customer_id").agg(
        F.count_if("is_active").alias("active_months"),
        F.count_if("is_churn").alias("churns"),
        F.count_if("is_reactivation").alias("reactivations"),
        F.max(F.when(F.col("is_active"), F.col("month_start_date"))).alias("last_active_month"),
    )
    joined = (
        dim_customer.join(subscriptions, "customer_id", "left")
        .join(cover.select("customer_id", F.col("spell_end").alias("covered_until")), "customer_id", "left")
        .join(history, "customer_id", "left")
    )
    count = {c: F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS}
    return joined.select(
        "customer_id",
        "customer_country",
        "taxonomy_business_category_group",
        "customer_join_date",
        "customer_status",
        count["subscriptions"],
        count["active_subscriptions"],
        "covered_until",
        count["active_months"],
        count["churns"],
        count["reactivations"],
        "last_active_month",
    )
