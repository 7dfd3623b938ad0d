"""Additive counts from which every filter, trend and cohort curve can be answered.

The cube has one row per month, cohort month, country and category that occur
together.  All its measures are counts of mart rows, so adding up any choice of
rows gives the counts that the mart would give for the same choice, and reports
read thousands of rows where the mart has one per customer and month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentionkit.functions.dates import period_start
from retentionkit.operators import reports

DIMENSIONS = ["month_start_date", "cohort_month", "customer_country", "taxonomy_business_category_group"]


def dashboard_cube(mart: DataFrame) -> DataFrame:
    """The mart's rows and flags counted by month, cohort month, country and category.

    Values are compared exactly and NULL is a value.  The tenure follows from
    month and cohort month, so it is the same for all rows of a cell.  Every
    map task sends at most one row per cell.
    """
    return mart.groupBy(*DIMENSIONS).agg(
        F.min("months_since_acquisition").alias("months_since_acquisition"),
        F.count(F.lit(1)).alias("eligible_customers"),
        F.count_if("is_active").alias("active_customers"),
        F.count_if("is_acquisition").alias("new_customers"),
        F.count_if("is_reactivation").alias("reactivated_customers"),
        F.count_if("is_churn").alias("churned_customers"),
    )


def monthly_metrics(cube: DataFrame, **filters) -> DataFrame:
    """The monthly trend of :func:`retentionkit.operators.reports.monthly_metrics`, with its filters, from the cube."""
    chosen = reports.filtered(cube, **filters)
    counts = chosen.groupBy("month_start_date").agg(*(F.sum(c).alias(c) for c in reports.COUNT_COLUMNS))
    return reports.order_months(reports.with_rates(counts))


def cohort_retention(
    cube: DataFrame, max_tenure_months: int = 24, grain: str = "year", by: Sequence[str] = (), **filters
) -> DataFrame:
    """The curves of :func:`retentionkit.operators.reports.cohort_retention`, with its filters, from the cube."""
    chosen = reports.filter_tenure(reports.filtered(cube, **filters), max_tenure_months)
    counts = chosen.groupBy(*by, period_start("cohort_month", grain).alias("cohort_group"), "months_since_acquisition").agg(
        *(F.sum(c).alias(c) for c in ("active_customers", "eligible_customers"))
    )
    return reports.cohort_curves(counts, by)
