"""Report calculations over the mart: filters, monthly trend, KPIs, cohort curves.

All of them aggregate the mart first (partial aggregation, a handful of rows
per month or cohort cell come out) and only then apply windows, so the
unpartitioned windows below see at most one row per calendar month.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentionkit.functions.dates import period_start
from retentionkit.functions.rates import format_count, format_percent, percent, ratio, round_half_even_1

COUNT_COLUMNS = ["active_customers", "new_customers", "reactivated_customers", "churned_customers"]
RATE_COLUMNS = ["retention_rate", "churn_rate", "acquisition_rate", "reactivation_rate"]
METRIC_COLUMNS = ["month_start_date", *COUNT_COLUMNS, *RATE_COLUMNS]
COHORT_COLUMNS = [
    "cohort_group",
    "months_since_acquisition",
    "active_customers",
    "eligible_customers",
    "retention_pct",
]


# --- filters -----------------------------------------------------------------


def _as_date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def _within(df: DataFrame, column: str, lo: dt.date | str | None, hi: dt.date | str | None) -> DataFrame:
    """Rows whose ``column`` lies within the bounds given; NULLs drop out if there is any."""
    if lo is not None:
        df = df.where(F.col(column) >= F.lit(_as_date(lo)))
    return df if hi is None else df.where(F.col(column) <= F.lit(_as_date(hi)))


def filter_month_range(mart: DataFrame, lo: dt.date | str | None, hi: dt.date | str | None) -> DataFrame:
    """Months within [lo, hi], compared as dates (a mid-month ``lo`` skips that month)."""
    return _within(mart, "month_start_date", lo, hi)


def filter_cohort_range(mart: DataFrame, lo: dt.date | str | None, hi: dt.date | str | None) -> DataFrame:
    """Cohort months within [lo, hi] inclusive."""
    return _within(mart, "cohort_month", lo, hi)


def filter_values(mart: DataFrame, column: str, values: Sequence[str] | None) -> DataFrame:
    """Exact membership filter; an empty selection means no filter and keeps NULLs."""
    if not values:
        return mart
    return mart.where(F.col(column).isin(list(values)))


def filter_countries(mart: DataFrame, values: Sequence[str] | None) -> DataFrame:
    return filter_values(mart, "customer_country", values)


def filter_categories(mart: DataFrame, values: Sequence[str] | None) -> DataFrame:
    return filter_values(mart, "taxonomy_business_category_group", values)


def filter_tenure(mart: DataFrame, max_months: int, min_months: int = 0) -> DataFrame:
    """Tenure from ``min_months`` to ``max_months`` inclusive."""
    return mart.where(F.col("months_since_acquisition").between(min_months, max_months))


def filtered(
    mart: DataFrame,
    countries: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    month_start: dt.date | str | None = None,
    month_end: dt.date | str | None = None,
    cohort_start: dt.date | str | None = None,
    cohort_end: dt.date | str | None = None,
) -> DataFrame:
    """All report filters at once; those left out keep every row."""
    df = filter_categories(filter_countries(mart, countries), categories)
    return filter_cohort_range(filter_month_range(df, month_start, month_end), cohort_start, cohort_end)


# --- monthly trend -------------------------------------------------------------


def _count_true(col: str) -> Column:
    return F.count_if(F.col(col)).cast("long")


def monthly_counts(mart: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per month (and optional group columns): rows whose flag is true (NULL is not true)."""
    return mart.groupBy(*by, "month_start_date").agg(
        _count_true("is_active").alias("active_customers"),
        _count_true("is_acquisition").alias("new_customers"),
        _count_true("is_reactivation").alias("reactivated_customers"),
        _count_true("is_churn").alias("churned_customers"),
    )


def with_rates(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the four rates; the prior active count is the previous row's, per group.

    Retention and churn divide by the previous row's active count, acquisition
    and reactivation by the current one.  A NULL or zero denominator gives NULL.
    """
    order = Window.partitionBy(*by).orderBy("month_start_date") if by else Window.orderBy("month_start_date")
    prior = F.lag("active_customers").over(order)
    active, new, back, lost = (F.col(c) for c in COUNT_COLUMNS)
    return counts.select(
        *by,
        "month_start_date",
        *COUNT_COLUMNS,
        ratio(active - new - back, prior).alias("retention_rate"),
        ratio(lost, prior).alias("churn_rate"),
        ratio(new, active).alias("acquisition_rate"),
        ratio(back, active).alias("reactivation_rate"),
    )


def monthly_metrics(
    mart: DataFrame,
    countries: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    month_start: dt.date | str | None = None,
    month_end: dt.date | str | None = None,
    cohort_start: dt.date | str | None = None,
    cohort_end: dt.date | str | None = None,
) -> DataFrame:
    """The monthly trend series, filtered first and lagged second.

    Because the lag runs over the filtered months, the first month shown has
    no retention or churn rate even when earlier data exists.
    """
    df = filtered(mart, countries, categories, month_start, month_end, cohort_start, cohort_end)
    return order_months(with_rates(monthly_counts(df)).select(*METRIC_COLUMNS))


def monthly_metrics_by(mart: DataFrame, column: str) -> DataFrame:
    """The trend series computed separately for every exact value of ``column`` (NULL is a group)."""
    return with_rates(monthly_counts(mart, [column]), [column])


def order_months(df: DataFrame) -> DataFrame:
    """Month ascending (group columns first when present)."""
    keys = [c for c in df.columns if c in ("customer_country", "taxonomy_business_category_group")]
    return df.orderBy(*keys, "month_start_date")


def latest_kpis(metrics: DataFrame) -> DataFrame:
    """The latest month's active count and its retention, churn and acquisition rates.

    Top-1 by month; an empty series gives no row.
    """
    return (
        metrics.orderBy(F.col("month_start_date").desc())
        .limit(1)
        .select("month_start_date", "active_customers", "retention_rate", "churn_rate", "acquisition_rate")
    )


def active_base_bridge(metrics: DataFrame) -> DataFrame:
    """Opening active + new + reactivated - churned against the closing active count."""
    opening = F.lag("active_customers").over(Window.orderBy("month_start_date"))
    df = metrics.select(
        "month_start_date",
        opening.alias("opening_active"),
        "new_customers",
        "reactivated_customers",
        "churned_customers",
        F.col("active_customers").alias("closing_active"),
    )
    expected = F.col("opening_active") + F.col("new_customers") + F.col("reactivated_customers") - F.col(
        "churned_customers"
    )
    return df.withColumn("residual", (F.col("closing_active") - expected).cast("long"))


# Display names of the four rates, in the order the trend chart draws them.
RATE_LABELS = {
    "retention_rate": "Retention rate",
    "churn_rate": "Churn rate",
    "acquisition_rate": "Acquisition rate",
    "reactivation_rate": "Reactivation rate",
}


def rate_trend_series(metrics: DataFrame) -> DataFrame:
    """The trend chart's data: one row per month and rate, the rate in percent (unrounded).

    ``metric`` is the rate's display name; a missing rate stays NULL.
    """
    long = metrics.unpivot(["month_start_date"], RATE_COLUMNS, "rate", "value")
    label = F.create_map(*[F.lit(x) for kv in RATE_LABELS.items() for x in kv])[F.col("rate")]
    order = F.array_position(F.array(*[F.lit(c) for c in RATE_COLUMNS]), F.col("rate"))
    return long.select(
        "month_start_date",
        label.alias("metric"),
        order.cast("long").alias("metric_order"),
        (F.col("value") * 100.0).alias("pct"),
    ).orderBy("month_start_date", "metric_order")


# Headings of the monthly detail table, in column order.
DETAIL_HEADINGS = [
    "Month",
    "Active customers",
    "New customers",
    "Reactivated customers",
    "Churned customers",
    "Retention rate (%)",
    "Churn rate (%)",
    "Acquisition rate (%)",
    "Reactivation rate (%)",
]


def monthly_detail(metrics: DataFrame) -> DataFrame:
    """Display table: ``yyyy-MM`` month, counts, rates in percent to one decimal."""

    def pct(col: str) -> Column:
        return round_half_even_1(F.col(col) * 100.0)

    values = [
        F.date_format("month_start_date", "yyyy-MM"),
        *[F.col(c) for c in COUNT_COLUMNS],
        *[pct(c) for c in RATE_COLUMNS],
    ]
    return metrics.orderBy("month_start_date").select(*[v.alias(h) for v, h in zip(values, DETAIL_HEADINGS)])


# --- filter options ------------------------------------------------------------


def dimension_pairs(mart: DataFrame) -> DataFrame:
    """Distinct (country, category) pairs of the mart, NULLs included."""
    return mart.select("customer_country", "taxonomy_business_category_group").distinct()


def dimension_values(pairs: DataFrame, column: str) -> DataFrame:
    """One row holding the sorted distinct non-NULL values of ``column``."""
    return pairs.agg(F.array_sort(F.collect_set(column)).alias("values"))


def filter_options(mart: DataFrame) -> DataFrame:
    """One row: sorted distinct countries and categories, first and last month.

    ``collect_set`` is bounded by the number of distinct attribute values,
    and it is aggregated partially on every map task.
    """
    return mart.agg(
        F.array_sort(F.collect_set("customer_country")).alias("countries"),
        F.array_sort(F.collect_set("taxonomy_business_category_group")).alias("categories"),
        F.min("month_start_date").alias("min_month"),
        F.max("month_start_date").alias("max_month"),
    )


# --- cohort curves ---------------------------------------------------------------


def cohort_counts(mart: DataFrame, grain: str = "year", by: Sequence[str] = ()) -> DataFrame:
    """Active and eligible rows per cohort group and tenure; the denominator is per cell."""
    return mart.groupBy(
        *by, period_start("cohort_month", grain).alias("cohort_group"), "months_since_acquisition"
    ).agg(
        _count_true("is_active").alias("active_customers"),
        F.count(F.lit(1)).cast("long").alias("eligible_customers"),
    )


def cohort_retention(
    mart: DataFrame,
    countries: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    cohort_start: dt.date | str | None = None,
    cohort_end: dt.date | str | None = None,
    max_tenure_months: int = 24,
    grain: str = "year",
    by: Sequence[str] = (),
) -> DataFrame:
    """Share of each cohort group active at each tenure month.

    Cohorts are pooled by month, quarter or year; tenure stays relative to
    each customer's own cohort month.  No month range applies.
    """
    df = filtered(mart, countries, categories, cohort_start=cohort_start, cohort_end=cohort_end)
    return cohort_curves(cohort_counts(filter_tenure(df, max_tenure_months), grain, by), by)


def cohort_curves(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Active and eligible customers per cohort group and tenure, with the share of the two, in order."""
    curves = counts.select(
        *by,
        *COHORT_COLUMNS[:-1],
        percent(F.col("active_customers"), F.col("eligible_customers")).alias("retention_pct"),
    )
    return curves.orderBy(*by, "cohort_group", "months_since_acquisition")


def cohort_labels(curves: DataFrame, grain: str = "year") -> DataFrame:
    """Cohort size (eligible at tenure 0) and plot labels such as ``2021 (n=12,345)``."""
    size = F.max(F.when(F.col("months_since_acquisition") == 0, F.col("eligible_customers"))).over(
        Window.partitionBy("cohort_group")
    )
    g = F.col("cohort_group")
    if grain == "year":
        label = F.date_format(g, "yyyy")
    elif grain == "quarter":
        label = F.format_string("%d-Q%d", F.year(g), F.quarter(g))
    elif grain == "month":
        label = F.date_format(g, "yyyy-MM")
    else:
        raise ValueError(f"unknown grain {grain!r}")
    sized = curves.withColumn("cohort_size", size.cast("long"))
    return sized.select(
        "cohort_group",
        F.concat(label, F.lit(" (n="), format_count(F.col("cohort_size")), F.lit(")")).alias("cohort_label"),
        "cohort_size",
        "months_since_acquisition",
        "retention_pct",
    )


def select_cohorts(curves: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Keep the cohorts with the chosen labels, given without their sizes; an empty choice keeps nothing."""
    return curves.where(F.substring_index("cohort_label", " (n=", 1).isin(list(labels)))


def kpi_cards(kpis: DataFrame) -> DataFrame:
    """Latest KPIs formatted for display: grouped count, percentages or an em dash."""
    return kpis.select(
        "month_start_date",
        format_count(F.col("active_customers")).alias("active_customers"),
        format_percent(F.col("retention_rate") * 100.0).alias("retention"),
        format_percent(F.col("churn_rate") * 100.0).alias("churn"),
        format_percent(F.col("acquisition_rate") * 100.0).alias("acquisition"),
    )
