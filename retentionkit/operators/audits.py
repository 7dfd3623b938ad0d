"""Audits of the raw inputs and the dimension: orphans, snapshots, status gaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentionkit.config import DEFAULT_AS_OF
from retentionkit.functions.dates import month_start
from retentionkit.functions.flags import STATUS_ACTIVE


def orphan_activity_customers(stg_activity: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Activity customer ids missing from ``customers``, with their activity volume.

    Activity is aggregated per customer first (partial aggregation absorbs a
    heavy customer), so the anti join sees one row per customer.
    """
    per_customer = (
        stg_activity.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("activity_rows"),
            F.count_distinct("subscription_id").alias("subscriptions"),
            F.min("from_date").alias("first_from_date"),
            F.max("to_date").alias("last_to_date"),
        )
    )
    known = stg_customers.select("customer_id").where(F.col("customer_id").isNotNull())
    return per_customer.join(known, on="customer_id", how="left_anti").select(
        "customer_id",
        F.col("activity_rows").cast("long"),
        F.col("subscriptions").cast("long"),
        "first_from_date",
        "last_to_date",
    )


def orphan_acquisition_orders(stg_acq_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Acquisition rows whose (non-NULL) customer is missing from ``customers``; repeats kept."""
    known = stg_customers.select("customer_id").where(F.col("customer_id").isNotNull())
    return stg_acq_orders.where(F.col("customer_id").isNotNull()).join(known, on="customer_id", how="left_anti")


def same_start_repeats(stg_activity: DataFrame) -> DataFrame:
    """How many activity rows merge into each period, by start month.

    Three aggregations, each keyed finer than the next, so repeated rows are
    merged map-side before any shuffle: distinct rows, then periods, then
    start months.
    """
    distinct_rows = stg_activity.groupBy("customer_id", "subscription_id", "from_date", "to_date").agg(
        F.count(F.lit(1)).alias("copies")
    )
    periods = distinct_rows.groupBy("customer_id", "subscription_id", "from_date").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count("to_date").alias("distinct_ends"),
    )
    return periods.groupBy(month_start("from_date").alias("start_month")).agg(
        F.sum("rows").cast("long").alias("activity_rows"),
        F.count(F.lit(1)).cast("long").alias("periods"),
        F.count_if(F.col("rows") >= 2).cast("long").alias("repeated_periods"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("long").alias("exact_repeats"),
        F.count_if(F.col("distinct_ends") >= 2).cast("long").alias("differing_end_periods"),
    )


def status_gap_audit(dim_customer: DataFrame, periods: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customers marked Active although no period covers the as-of date.

    Such a customer is between periods on that day, or holds only future
    periods; the status rule looks at the latest end only.
    """
    start, end = F.col("subscription_period_start_date"), F.col("subscription_period_end_date")
    day = F.lit(as_of)
    covers = start.isNotNull() & end.isNotNull() & (start <= day) & (day <= end)
    per_customer = periods.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max(covers).alias("_covered"),
        F.max(end).alias("latest_end"),
        F.min(F.when(start > day, start)).alias("next_start"),
    )
    active = (
        dim_customer.where((F.col("customer_status") == STATUS_ACTIVE) & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("customer_join_date").alias("customer_join_date"))
    )
    return (
        active.join(per_customer, on="customer_id", how="inner")
        .where(~F.coalesce(F.col("_covered"), F.lit(False)))
        .select("customer_id", "customer_join_date", "latest_end", "next_start")
    )


def customer_status_counts(dim_customer: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Dimension rows and distinct non-NULL customers per status (and optional columns)."""
    return dim_customer.groupBy(*by, "customer_status").agg(
        F.count(F.lit(1)).cast("long").alias("dim_rows"),
        F.count_distinct("customer_id").cast("long").alias("customers"),
    )


def snapshot_tail_reconciliation(stg_activity: DataFrame, tail_days: int = 21) -> DataFrame:
    """Periods of the snapshot-like tail, and others whose activity rows disagree on the end date.

    Rows sharing customer, subscription and start are one period; the fact
    keeps the latest non-NULL end.  Near the end of the data such groups are
    snapshots of a period still running (the end grows with each export);
    elsewhere they are corrections.  One row for each period that starts within
    ``tail_days`` of the latest start in the data or has two or more distinct
    ends: the raw row count, the earliest and the kept end, the kept length,
    and whether it is a ``snapshot``, a ``correction`` or an ``ordinary`` period
    of the tail, with one end at most.
    """
    groups = stg_activity.groupBy("customer_id", "subscription_id", "from_date").agg(
        F.count(F.lit(1)).cast("long").alias("activity_rows"),
        F.count_distinct("to_date").cast("long").alias("distinct_ends"),
        F.min("to_date").alias("earliest_end"),
        F.max("to_date").alias("kept_end"),
    )
    latest_start = stg_activity.select(F.max("from_date")).scalar()
    in_tail, several = F.col("_in_tail"), F.col("distinct_ends") >= 2
    marked = groups.withColumn("_in_tail", F.coalesce(F.col("from_date") > F.date_sub(latest_start, tail_days), F.lit(False)))
    return marked.where(several | in_tail).select(
        "customer_id",
        "subscription_id",
        F.col("from_date").alias("subscription_period_start_date"),
        "activity_rows",
        "distinct_ends",
        "earliest_end",
        "kept_end",
        (F.datediff("kept_end", "from_date") + 1).cast("long").alias("kept_length_days"),
        in_tail.alias("in_snapshot_tail"),
        F.when(~several, F.lit("ordinary"))
        .when(in_tail, F.lit("snapshot"))
        .otherwise(F.lit("correction"))
        .alias("resolution"),
    )
