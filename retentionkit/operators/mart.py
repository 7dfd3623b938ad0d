"""The customer-by-month activity mart and its building blocks.

One row per customer and calendar month from the customer's cohort month
(month of the first period start) through the as-of month, dormant months
included.  Each row carries the number of distinct active days, the tenure,
the customer's country and acquisition category, and three lifecycle flags:

* ``is_acquisition`` -- the cohort month;
* ``is_reactivation`` -- active after a fully empty previous month;
* ``is_churn`` -- the first empty month after an active one.

The flags follow SQL three-valued logic: the previous month's active days are
NULL on a customer's first row, which makes a flag NULL where its value would
depend on them.

Plan shape: the period table is reduced to one row per customer, with the days
as bits (see :func:`retentionkit.operators.coverage.customer_days`), joined to the customer dimension while there is one row per customer, and only
then expanded to the dense month grid.  The grid -- the largest intermediate --
is never shuffled or sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentionkit.config import DEFAULT_WINDOW, ReportWindow
from retentionkit.functions.coverage import mask_days
from retentionkit.functions.dates import days_in_month, month_number, month_sequence, month_start, whole_months_between
from retentionkit.functions.flags import is_churn, is_reactivation
from retentionkit.operators.coverage import customer_days, month_mask
from retentionkit.operators.periods import customer_bounds
from retentionkit.schemas import MART_COLUMNS

ATTRIBUTES = ("customer_country", "taxonomy_business_category_group")


def _grid(first_active: DataFrame, window: ReportWindow) -> DataFrame:
    """Explode each customer's months; expects ``customer_id, first_active_date``."""
    cohort = month_start("first_active_date")
    first_month = F.greatest(cohort, F.lit(window.calendar_start))
    last_month = F.lit(window.last_reported_month)
    return first_active.where(F.col("first_active_date").isNotNull() & (first_month <= last_month)).select(
        "*",
        cohort.alias("cohort_month"),
        first_month.alias("_first_grid_month"),
        F.explode(month_sequence(first_month, last_month)).alias("month_start_date"),
    )


def customer_month_grid(periods: DataFrame, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Dense customer x month grid from the cohort month through the as-of month.

    Only the earliest period start of each customer is looked at.  Months
    before the calendar start are absent; customers whose first start is
    NULL or after the as-of month get no rows.
    """
    first = customer_bounds(periods).select("customer_id", F.col("first_start_date").alias("first_active_date"))
    return _grid(first, window).select(
        "customer_id",
        "month_start_date",
        "first_active_date",
        "cohort_month",
        days_in_month(F.col("month_start_date")).alias("days_in_month"),
    )


def monthly_activity_core(
    periods: DataFrame, window: ReportWindow = DEFAULT_WINDOW, with_previous: bool = False
) -> DataFrame:
    """The mart without customer attributes: one row per customer-month.

    ``periods`` needs ``customer_id``, ``subscription_period_start_date`` and
    ``subscription_period_end_date``; it may be the period fact or the raw
    activity renamed (see :func:`retentionkit.operators.periods.activity_as_periods`),
    which give the same result.  ``with_previous`` adds ``prev_active_days``,
    the previous month's active days (NULL on a customer's first row).
    """
    per_customer = customer_days(periods, window.calendar_start, window.last_reported_day)
    return core_from_customer_masks(per_customer, window, with_previous)


def core_from_customer_masks(
    per_customer: DataFrame, window: ReportWindow = DEFAULT_WINDOW, with_previous: bool = False
) -> DataFrame:
    """The mart core from one row per customer: ``customer_id, first_active_date, days``.

    ``days`` are those of :func:`retentionkit.operators.coverage.customer_days` from the
    calendar start on.  No month of the NULL customer has an active day.  Only months up to
    the as-of month are looked up, so ``days`` may extend past it.  Attribute columns, if
    there are any, are repeated for each month.
    """
    attributes = [c for c in ATTRIBUTES if c in per_customer.columns]
    month = F.col("month_start_date")
    # no customer is known behind a NULL id, so its months hold no active day
    days = F.when(F.col("customer_id").isNotNull(), F.col("days"))
    i = (month_number(month) - month_number(F.lit(window.calendar_start))).alias("_i")
    own = ["customer_id", "month_start_date", "first_active_date", "cohort_month", *attributes]
    # each count is worked out once, in a step of its own, for all the columns that use it
    numbered = _grid(per_customer.withColumn("days", days), window).select(*own, "_first_grid_month", "days", i)
    counted = numbered.select(
        *own,
        mask_days(month_mask(F.col("days"), F.col("_i"))).alias("active_days"),
        F.when(month > F.col("_first_grid_month"), mask_days(month_mask(F.col("days"), F.col("_i") - 1))).alias("prev_active_days"),
        days_in_month(month).alias("_length"),
    )
    active_days, prev_days = F.col("active_days"), F.col("prev_active_days")
    is_active = active_days > 0
    is_acquisition = month == F.col("cohort_month")
    return counted.select(
        "customer_id",
        "month_start_date",
        "first_active_date",
        "cohort_month",
        whole_months_between(month, F.col("cohort_month")).alias("months_since_acquisition"),
        *attributes,
        "active_days",
        (F.col("_length") - active_days).alias("non_active_days"),
        is_active.alias("is_active"),
        is_acquisition.alias("is_acquisition"),
        is_reactivation(is_active, is_acquisition, prev_days).alias("is_reactivation"),
        is_churn(is_active, prev_days).alias("is_churn"),
        *(["prev_active_days"] if with_previous else []),
    )


def with_attributes(per_customer: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """One row per customer with country and category by ``customer_id``; repeated dimension ids repeat it."""
    return per_customer.join(dim_customer.select("customer_id", *ATTRIBUTES), on="customer_id", how="left")


def monthly_activity(
    periods: DataFrame, dim_customer: DataFrame, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """The published mart ``fct_customer_monthly_activity``."""
    per_customer = customer_days(periods, window.calendar_start, window.last_reported_day)
    return core_from_customer_masks(with_attributes(per_customer, dim_customer), window).select(*MART_COLUMNS)
