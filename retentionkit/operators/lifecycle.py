"""Lifecycle events and customer-level summaries derived from the mart.

Functions taking ``core`` expect the mart *before* attributes are attached
(one row per customer and month, see
:func:`retentionkit.operators.mart.monthly_activity_core`); repeated
dimension rows would only duplicate identical values there.  Functions taking
``mart`` count every mart row, repeats included.  Per-customer windows below
hold at most one row per calendar month of the customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentionkit.config import CALENDAR_START
from retentionkit.functions.coverage import WORD, bit_range, mask_days
from retentionkit.functions.dates import whole_months_between
from retentionkit.functions.rates import ratio
from retentionkit.operators.reports import with_rates


def churn_events(mart: DataFrame) -> DataFrame:
    """Each mart row where the customer goes dormant after an active month."""
    return mart.where(F.col("is_churn")).select(
        "customer_id",
        F.col("month_start_date").alias("churn_month"),
        F.add_months("month_start_date", -1).alias("last_active_month"),
        "months_since_acquisition",
        "cohort_month",
        "customer_country",
        "taxonomy_business_category_group",
    )


def reactivation_events(mart: DataFrame) -> DataFrame:
    """Each mart row where the customer returns after a fully dormant month."""
    return mart.where(F.col("is_reactivation")).select(
        "customer_id",
        F.col("month_start_date").alias("reactivation_month"),
        "active_days",
        "months_since_acquisition",
        "cohort_month",
        "customer_country",
        "taxonomy_business_category_group",
    )


def reactivation_gap_months(core: DataFrame, calendar_start: dt.date = CALENDAR_START) -> DataFrame:
    """Reactivations counted by the number of fully dormant months before them."""
    by_customer = Window.partitionBy("customer_id").orderBy("month_start_date")
    earlier = by_customer.rowsBetween(Window.unboundedPreceding, -1)
    last_active_before = F.max(F.when(F.col("is_active"), F.col("month_start_date"))).over(earlier)
    first_row = F.min("month_start_date").over(earlier)
    # dense months: the zero months run from the last active month (or the
    # customer's first row) up to the month before the reactivation
    gap = F.when(
        last_active_before.isNotNull(), whole_months_between(F.col("month_start_date"), last_active_before) - 1
    ).otherwise(whole_months_between(F.col("month_start_date"), first_row))
    events = core.select("customer_id", "is_reactivation", gap.alias("gap_months")).where(F.col("is_reactivation"))
    per_customer = events.groupBy("gap_months", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    return per_customer.groupBy("gap_months").agg(
        F.sum("n").cast("long").alias("reactivations"),
        F.count(F.lit(1)).cast("long").alias("customers"),
    )


def churn_hazard_by_tenure(core_with_previous: DataFrame) -> DataFrame:
    """Of customers active at tenure t-1, the share that churn at tenure t.

    Expects the core mart with ``prev_active_days`` (NULL on a customer's first row).
    """
    at_risk = core_with_previous.where(
        (F.col("months_since_acquisition") >= 1) & (F.col("prev_active_days") > 0)
    )
    counts = at_risk.groupBy("months_since_acquisition").agg(
        F.count(F.lit(1)).cast("long").alias("at_risk"),
        F.count_if(F.col("is_churn")).cast("long").alias("churned"),
    )
    return counts.withColumn("churn_rate", ratio(F.col("churned"), F.col("at_risk")))


def customer_lifetime_summary(core: DataFrame) -> DataFrame:
    """One line per customer: months tracked, active months and days, churns, reactivations."""
    return core.groupBy("customer_id").agg(
        F.min("first_active_date").alias("first_active_date"),
        F.min("cohort_month").alias("cohort_month"),
        # the core holds one row per customer and month
        F.count(F.lit(1)).cast("long").alias("months_tracked"),
        F.count_if(F.col("is_active")).cast("long").alias("active_months"),
        F.sum("active_days").cast("long").alias("total_active_days"),
        F.count_if(F.col("is_churn")).cast("long").alias("churns"),
        F.count_if(F.col("is_reactivation")).cast("long").alias("reactivations"),
        F.max(F.when(F.col("is_active"), F.col("month_start_date"))).alias("last_active_month"),
    )


def acquisition_mix(mart: DataFrame) -> DataFrame:
    """New customers per month and category, with the category's share of the month.

    The monthly totals are summed over the per-category counts, so the mart is
    built once.
    """
    per_category = (
        mart.where(F.col("is_acquisition"))
        .groupBy("month_start_date", "taxonomy_business_category_group")
        .agg(F.count(F.lit(1)).cast("long").alias("new_customers"))
    )
    month_total = F.sum("new_customers").over(Window.partitionBy("month_start_date"))
    return per_category.select(
        "month_start_date",
        "taxonomy_business_category_group",
        "new_customers",
        ratio(F.col("new_customers"), month_total).alias("share"),
    )


def cohort_milestones_by_dimension(mart: DataFrame) -> DataFrame:
    """Cohort size and customers still active at months 1, 3, 6 and 12, per cohort and attributes."""
    tenure = F.col("months_since_acquisition")

    def active_at(t: int):
        return F.count_if((tenure == t) & F.col("is_active")).cast("long").alias(f"active_m{t}")

    return mart.groupBy("cohort_month", "customer_country", "taxonomy_business_category_group").agg(
        F.count_if(F.col("is_acquisition")).cast("long").alias("acquired"),
        active_at(1),
        active_at(3),
        active_at(6),
        active_at(12),
        F.count_if(tenure == 12).cast("long").alias("reached_m12"),
    )


def mart_consistency_checks(
    mart: DataFrame, last_month: dt.date, calendar_start: dt.date = CALENDAR_START
) -> DataFrame:
    """Three checks with their violation counts: day totals, one acquisition, dense months.

    One pass: a per-customer aggregation (partial, one row per customer out)
    followed by a global one.  A customer's distinct months are bits of a few
    numbers, so no row per customer and month is held.
    """
    month = F.col("month_start_date")
    number = (F.year(month) * 12 + F.month(month) - (calendar_start.year * 12 + calendar_start.month)).cast("int")
    words = range(((last_month.year - calendar_start.year) * 12 + last_month.month - calendar_start.month) // WORD + 1)
    held = {f"_w{w}": F.bit_or(bit_range(number - w * WORD, number - w * WORD)) for w in words}
    # a month outside the reported ones is one too many
    outside = F.count_if((number < 0) | (number >= len(words) * WORD))
    per_customer = mart.groupBy("customer_id").agg(
        F.count_if((F.col("active_days") + F.col("non_active_days")) != F.dayofmonth(F.last_day(month))).alias(
            "_bad_days"
        ),
        F.count_if(F.col("is_acquisition")).alias("_acquisitions"),
        *(bits.alias(name) for name, bits in held.items()),
        outside.alias("_outside"),
        F.min("cohort_month").alias("_cohort"),
    ).withColumn("_months", sum((mask_days(F.col(name)) for name in held), F.col("_outside")))
    expected_months = whole_months_between(
        F.lit(last_month), F.greatest(F.col("_cohort"), F.lit(calendar_start))
    ) + 1
    summary = per_customer.agg(
        F.sum("_bad_days").alias("day_total"),
        F.count_if(F.col("_acquisitions") != 1).alias("one_acquisition"),
        F.count_if(F.col("_months") != expected_months).alias("dense_months"),
    )
    checks = ["day_total", "one_acquisition", "dense_months"]
    return summary.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("violations"))
                    for c in checks
                ]
            )
        ).alias("c")
    ).select("c.check", "c.violations")


def min_days_flags(core: DataFrame, min_days: int) -> DataFrame:
    """Lifecycle flags where a month counts as active only with ``min_days`` active days."""
    by_customer = Window.partitionBy("customer_id").orderBy("month_start_date")
    qualifying = F.col("active_days") >= min_days
    earlier_any = F.max(qualifying).over(by_customer.rowsBetween(Window.unboundedPreceding, -1))
    previous = F.lag(qualifying).over(by_customer)
    df = core.select(
        "customer_id",
        "month_start_date",
        qualifying.alias("qualifying"),
        F.coalesce(earlier_any, F.lit(False)).alias("_earlier"),
        F.coalesce(previous, F.lit(False)).alias("_previous"),
    )
    q = F.col("qualifying")
    is_new = q & ~F.col("_earlier")
    return df.select(
        "customer_id",
        "month_start_date",
        q.alias("is_active"),
        is_new.alias("is_acquisition"),
        (q & ~is_new & ~F.col("_previous")).alias("is_reactivation"),
        (~q & F.col("_previous")).alias("is_churn"),
    )


def monthly_metrics_min_days(core: DataFrame, dim_customer: DataFrame, min_days: int = 7) -> DataFrame:
    """Monthly trend series with a minimum number of active days per active month.

    Flags come from the one-row-per-customer-month core; each mart row (a
    customer repeated in the dimension appears more than once) is counted.
    """
    flags = min_days_flags(core, min_days)
    multiplicity = (
        dim_customer.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_copies"))
    )
    weighted = flags.join(multiplicity, on="customer_id", how="left").withColumn(
        "_w", F.coalesce(F.col("_copies"), F.lit(1)).cast("long")
    )

    def weighted_count(flag: str):
        return F.sum(F.when(F.col(flag), F.col("_w")).otherwise(0)).cast("long")

    counts = weighted.groupBy("month_start_date").agg(
        weighted_count("is_active").alias("active_customers"),
        weighted_count("is_acquisition").alias("new_customers"),
        weighted_count("is_reactivation").alias("reactivated_customers"),
        weighted_count("is_churn").alias("churned_customers"),
    )
    return with_rates(counts)
