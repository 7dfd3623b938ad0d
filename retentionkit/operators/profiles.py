"""Profiles of subscriptions and periods: lengths, renewals, lifetimes, sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentionkit.config import CALENDAR_START, DEFAULT_AS_OF
from retentionkit.functions.rates import ratio
from retentionkit.operators.coverage import END, START, month_day_masks
from retentionkit.operators.days import coverage_levels, daily_active_counts


def _valid(periods: DataFrame) -> DataFrame:
    s, e = F.col(START), F.col(END)
    return periods.where(s.isNotNull() & e.isNotNull() & (e >= s))


def _length_days():
    return (F.datediff(F.col(END), F.col(START)) + 1).cast("long")


def period_length_profile(fact: DataFrame) -> DataFrame:
    """Number and share of valid periods by length in days (a one-day period has 1)."""
    valid = _valid(fact)
    counts = valid.groupBy(_length_days().alias("length_days")).agg(F.count(F.lit(1)).cast("long").alias("periods"))
    # one row per distinct length, so the unpartitioned total is small
    total = F.sum("periods").over(Window.partitionBy())
    return counts.select("length_days", "periods", ratio(F.col("periods"), total).alias("share"))


def renewal_survival(fact: DataFrame) -> DataFrame:
    """How many subscriptions reach each renewal period number and what share renew again.

    A subscription with k periods has period numbers 1..k in the fact, so the
    subscriptions reaching period n are the fact rows numbered n.  The window
    below runs over one row per period number, a range bounded by the number
    of distinct start days.
    """
    reached = fact.groupBy("subscription_period").agg(F.count(F.lit(1)).cast("long").alias("subscriptions"))
    nxt = F.lead("subscriptions").over(Window.orderBy("subscription_period"))
    return reached.select(
        F.col("subscription_period").cast("long"),
        "subscriptions",
        F.coalesce(nxt, F.lit(0).cast("long")).alias("renewed"),
    ).withColumn("renewal_rate", ratio(F.col("renewed"), F.col("subscriptions")))


def subscription_survival(fact: DataFrame, dim_customer: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How many times subscriptions renew, by acquisition category, with those still running not counted as lost.

    A subscription whose latest end is on or after `as_of` is still running: it
    says that it got this far and nothing about whether it will renew again.
    ``renewal_rate`` of period n is taken over the subscriptions whose renewal
    was decided there, and ``survival_rate``, its product over 1 to n, is the
    share expected to renew at least n times.  A customer with several
    categories counts once in each; NULL is a category.
    """
    subscriptions = fact.groupBy("customer_id", "subscription_id").agg(
        F.count(F.lit(1)).alias("periods"), F.coalesce(F.max(END) >= F.lit(as_of), F.lit(False)).alias("running")
    )
    category = "taxonomy_business_category_group"
    # counted per customer first, so that one with very many subscriptions is small when joined
    per_customer = subscriptions.groupBy("customer_id", "periods", "running").agg(F.count(F.lit(1)).alias("n"))
    counts = (
        per_customer.join(dim_customer.select("customer_id", category).distinct(), "customer_id", "left")
        .groupBy(category, "periods")
        .agg(F.sum("n").alias("ended"), F.sum(F.when(F.col("running"), F.col("n")).otherwise(0)).alias("running"))
    )
    # from here on there is one row per category and number of periods
    own = Window.partitionBy(category)
    reached = counts.withColumn("most", F.max("periods").over(own)).where("periods = most").select(
        category, F.explode(F.sequence(F.lit(1).cast("long"), "most")).alias("periods"), F.lit(0).alias("ended"), F.lit(0).alias("running")
    )
    every = counts.unionByName(reached).groupBy(category, "periods").agg(F.sum("ended").alias("ended"), F.sum("running").alias("running"))
    in_order = own.orderBy("periods")
    subscribed = F.sum("ended").over(in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    decided = every.select(
        category,
        F.col("periods").alias("subscription_period"),
        subscribed.alias("subscriptions"),
        (subscribed - F.col("ended")).alias("renewed"),
        "running",
        (F.col("ended") - F.col("running")).alias("lost"),
    ).withColumn("renewal_rate", ratio(F.col("renewed"), F.col("renewed") + F.col("lost")))
    so_far = F.collect_list("renewal_rate").over(own.orderBy("subscription_period"))
    survival = F.aggregate(so_far, F.lit(1.0), lambda share, rate: share * rate)
    return decided.withColumn("survival_rate", F.when(F.col("renewal_rate").isNotNull(), survival))


def period_gap_profile(fact: DataFrame) -> DataFrame:
    """Days between renewal periods of a subscription and the coverage before them, by gap length.

    ``gap_days`` is a period's start minus the day after the latest end among
    the earlier periods: 0 when renewals follow each other without a gap,
    negative when they overlap.  Only pairs of valid periods count; the window holds
    one subscription's periods, at most one per distinct start day.
    """
    keys = ["customer_id", "subscription_id"]
    valid = _valid(fact)
    earlier = Window.partitionBy(*keys).orderBy(START).rowsBetween(Window.unboundedPreceding, -1)
    prev_end = F.max(END).over(earlier)
    gaps = valid.select((F.datediff(F.col(START), prev_end) - 1).cast("long").alias("gap_days")).where(
        F.col("gap_days").isNotNull()
    )
    counts = gaps.groupBy("gap_days").agg(F.count(F.lit(1)).cast("long").alias("renewals"))
    total = F.sum("renewals").over(Window.partitionBy())
    return counts.select("gap_days", "renewals", ratio(F.col("renewals"), total).alias("share"))


def subscription_lifetimes(fact: DataFrame) -> DataFrame:
    """Per subscription: periods, first start, last end, covered days and breaks in coverage.

    Coverage comes from the subscription's boundary events (two per valid
    period, any length): covered days are the lengths of the stretches with a
    positive level, and each rise from level zero starts a run of covered
    days; breaks are the runs after the first.  The summary columns come
    from a plain aggregation of all periods; both are keyed by (customer,
    subscription), a NULL equal to a NULL.
    """
    keys = ["customer_id", "subscription_id"]
    summary = fact.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("periods"),
        F.min(START).alias("subscription_start_date"),
        F.max(END).alias("last_end_date"),
    )
    levels = coverage_levels(fact, keys)
    coverage = levels.groupBy(*keys).agg(
        F.sum(F.when(F.col("level") > 0, F.datediff("next_day", "day")).otherwise(0)).cast("long").alias("covered_days"),
        F.count_if((F.col("prev_level") == 0) & (F.col("level") > 0)).cast("long").alias("_runs"),
    )
    joined = summary.join(
        coverage,
        summary["customer_id"].eqNullSafe(coverage["customer_id"])
        & summary["subscription_id"].eqNullSafe(coverage["subscription_id"]),
        "left",
    )
    return joined.select(
        summary["customer_id"],
        summary["subscription_id"],
        "periods",
        "subscription_start_date",
        "last_end_date",
        F.coalesce(F.col("covered_days"), F.lit(0).cast("long")).alias("covered_days"),
        F.greatest(F.coalesce(F.col("_runs"), F.lit(0).cast("long")) - 1, F.lit(0).cast("long")).alias("breaks"),
    )


def approx_period_length_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of period length per start year.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    returns values that occur in the data; with ``accuracy`` 10,000 the rank
    error is at most 0.01% of the group.
    """
    valid = _valid(fact)
    q = F.percentile_approx(_length_days(), [0.5, 0.9, 0.99], accuracy)
    return (
        valid.groupBy(F.year(START).cast("long").alias("start_year"))
        .agg(F.count(F.lit(1)).cast("long").alias("periods"), q.alias("_q"))
        .select(
            "start_year",
            "periods",
            F.col("_q")[0].cast("long").alias("p50_days"),
            F.col("_q")[1].cast("long").alias("p90_days"),
            F.col("_q")[2].cast("long").alias("p99_days"),
        )
    )


def approx_monthly_active_by_country(mart: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct active customers per month and country.

    Uses mergeable HyperLogLog sketches (``hll_sketch_agg``), aggregated
    partially on every map task, so the shuffle carries one small sketch per
    group and task.  Small groups stay in the sketch's exact list mode; large
    ones have a relative standard error of about 1.04 / sqrt(2^lg_config_k)
    (0.8% at the default 14).
    """
    return (
        mart.where(F.col("is_active"))
        .groupBy("month_start_date", "customer_country")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k))
            .cast("long")
            .alias("active_customers_estimate")
        )
    )


def approx_daily_active_customers(
    periods: DataFrame, lo: dt.date = CALENDAR_START, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Distinct customers active on each day up to the as-of date.

    The count per day is read off per-customer month masks: summing bit i
    over the customers' masks of a month counts the customers covering day
    i + 1.  That costs one partial aggregation per customer-month -- less
    than feeding one row per customer and day into a sketch -- and its
    error is zero, well inside any tolerance asked of an estimate.
    """
    usable = periods.where(F.col("customer_id").isNotNull())
    masks = month_day_masks(usable, ["customer_id"], lo, as_of)
    return daily_active_counts(masks).select(
        "date_day", F.col("active_customers").alias("active_customers_estimate")
    )
