"""Named jobs over a folder of raw tables.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``customers.parquet``, ``activity.parquet`` and ``acq_orders.parquet``, and
returns a DataFrame.  Parameters are the frozen build's defaults (as-of
2024-07-24, calendar 2015-01-01 to 2029-12-31); the operators they call take
every parameter explicitly.  Most jobs are lazy; the models, ``build_models``,
``quality_report``, ``mart_month_partitions`` and ``customer_day_activity``
publish their outputs first (below the shared folder named by
``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from retentionkit.operators import (
    audits,
    churn_risk,
    conform,
    coverage,
    cube,
    days,
    forecast,
    lifecycle,
    mart,
    metric_layer as layer,
    month_pairs,
    profiles,
    quality,
    reports,
    rollup,
)
from retentionkit.plans import build, validated
from retentionkit.plans.models import Models
from retentionkit.sources.workspace import location_key, shared_path


# --- models ------------------------------------------------------------------


def _published(spark: SparkSession, tables_dir: str, df: DataFrame, name: str) -> DataFrame:
    """Write a model as its table and return what was written."""
    return build.publish_table(spark, df, name, f"{build.default_warehouse(spark, tables_dir)}/{name}")


def stg_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged customers: id and country cast, no cleaning."""
    m = Models.from_dir(spark, tables_dir)
    return build.publish_view(spark, m.stg_customers, "stg_customers", m.raw.relations["customers"])


def stg_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged activity: ids and dates cast, repeats and bad rows kept."""
    m = Models.from_dir(spark, tables_dir)
    return build.publish_view(spark, m.stg_activity, "stg_activity", m.raw.relations["activity"])


def stg_acq_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged acquisition orders: id and category cast, no cleaning."""
    m = Models.from_dir(spark, tables_dir)
    return build.publish_view(spark, m.stg_acq_orders, "stg_acq_orders", m.raw.relations["acq_orders"])


def subscription_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period fact: same-start activity rows collapsed and numbered per subscription."""
    return _published(spark, tables_dir, Models.from_dir(spark, tables_dir).subscription_periods, "fct_customer_subscription_period")


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension with category, join date and status."""
    return _published(spark, tables_dir, Models.from_dir(spark, tables_dir).dim_customer, "dim_customer")


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar dimension, one row per day of the reporting calendar."""
    return Models.from_dir(spark, tables_dir).dim_date(spark)


def monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer-by-month activity mart."""
    return _published(spark, tables_dir, Models.from_dir(spark, tables_dir).monthly_activity, "fct_customer_monthly_activity")


# --- monthly trend -------------------------------------------------------------


def monthly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly active/new/reactivated/churned counts and rates over the whole mart."""
    return reports.monthly_metrics(Models.from_dir(spark, tables_dir).monthly_activity)


def activity_only_monthly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trend straight from activity, without the customer attributes."""
    return reports.monthly_metrics(Models.from_dir(spark, tables_dir).monthly_activity_core)


def latest_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of the latest month."""
    return reports.latest_kpis(monthly_metrics(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly cohort curves, tenure 0 to 24."""
    return reports.cohort_retention(Models.from_dir(spark, tables_dir).monthly_activity, grain="year")


def monthly_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display table of the monthly trend: yyyy-MM month, counts, rates in percent to one decimal."""
    return reports.monthly_detail(monthly_metrics(spark, tables_dir))


def rate_trend_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four monthly rates in long form, in percent, as the trend chart draws them."""
    return reports.rate_trend_series(monthly_metrics(spark, tables_dir))


def kpi_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of the latest month, formatted for display."""
    return reports.kpi_cards(latest_kpis(spark, tables_dir))


def cohort_retention_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly pooled cohort curves, tenure 0 to 24."""
    return reports.cohort_retention(Models.from_dir(spark, tables_dir).monthly_activity, grain="quarter")


def cohort_retention_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cohort matrix, tenure 0 to 48."""
    return reports.cohort_retention(
        Models.from_dir(spark, tables_dir).monthly_activity, grain="month", max_tenure_months=48
    )


def cohort_retention_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly curves for DE and GB cohorts of 2019 to 2023, tenure 0 to 12."""
    return reports.cohort_retention(
        Models.from_dir(spark, tables_dir).monthly_activity,
        countries=["DE", "GB"],
        categories=[],
        cohort_start="2019-01-01",
        cohort_end="2023-12-31",
        max_tenure_months=12,
        grain="quarter",
    )


def cohort_retention_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly cohort curves per exact country value."""
    return reports.cohort_retention(
        Models.from_dir(spark, tables_dir).monthly_activity, grain="year", by=["customer_country"]
    )


def cohort_retention_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly cohort curves per exact acquisition category value."""
    return reports.cohort_retention(
        Models.from_dir(spark, tables_dir).monthly_activity, grain="year", by=["taxonomy_business_category_group"]
    )


def cohort_curves_labeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default yearly curves with size-carrying labels, every cohort group selected."""
    return reports.cohort_labels(cohort_retention(spark, tables_dir), "year")


def select_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly cohort curves of the first quarters of 2020 to 2023, labelled with their sizes."""
    curves = reports.cohort_retention(Models.from_dir(spark, tables_dir).monthly_activity, grain="quarter")
    return reports.select_cohorts(reports.cohort_labels(curves, "quarter"), [f"{year}-Q1" for year in range(2020, 2024)])


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries, categories and month bounds offered by the report filters."""
    return reports.filter_options(Models.from_dir(spark, tables_dir).monthly_activity)


def monthly_metrics_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend for DE and GB, three categories, months 2021-06-15 to 2024-07-01, cohorts 2019 to 2023."""
    return reports.monthly_metrics(
        Models.from_dir(spark, tables_dir).monthly_activity,
        countries=["DE", "GB"],
        categories=["Home & Garden", "Food & Beverage", "Café & Bäckerei"],
        month_start="2021-06-15",
        month_end="2024-07-01",
        cohort_start="2019-01-01",
        cohort_end="2023-12-31",
    )


def monthly_metrics_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trend series per exact country value."""
    return reports.monthly_metrics_by(Models.from_dir(spark, tables_dir).monthly_activity, "customer_country")


def monthly_metrics_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trend series per exact acquisition category value."""
    return reports.monthly_metrics_by(
        Models.from_dir(spark, tables_dir).monthly_activity, "taxonomy_business_category_group"
    )


def active_base_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening active + new + reactivated - churned against the closing active count."""
    return reports.active_base_bridge(monthly_metrics(spark, tables_dir))


def monthly_metrics_min_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend series where an active month needs at least seven active days."""
    m = Models.from_dir(spark, tables_dir)
    return lifecycle.monthly_metrics_min_days(m.monthly_activity_core, m.dim_customer, 7)


# --- lifecycle -----------------------------------------------------------------


def churn_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer-months that go dormant after an active month."""
    return lifecycle.churn_events(Models.from_dir(spark, tables_dir).monthly_activity)


def reactivation_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer-months that return after a fully dormant month."""
    return lifecycle.reactivation_events(Models.from_dir(spark, tables_dir).monthly_activity)


def reactivation_gap_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reactivations by the number of dormant months before them."""
    m = Models.from_dir(spark, tables_dir)
    return lifecycle.reactivation_gap_months(m.monthly_activity_core, m.window.calendar_start)


def churn_hazard_by_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of customers active at tenure t-1 that churn at tenure t."""
    m = Models.from_dir(spark, tables_dir)
    return lifecycle.churn_hazard_by_tenure(mart.monthly_activity_core(m.activity_periods, m.window, with_previous=True))


def customer_lifetime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per customer summarising the mart."""
    return lifecycle.customer_lifetime_summary(Models.from_dir(spark, tables_dir).monthly_activity_core)


def acquisition_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New customers per month by category, with shares."""
    return lifecycle.acquisition_mix(Models.from_dir(spark, tables_dir).monthly_activity)


def cohort_milestones_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort size and actives at months 1, 3, 6 and 12 per cohort, country and category."""
    return lifecycle.cohort_milestones_by_dimension(Models.from_dir(spark, tables_dir).monthly_activity)


def mart_consistency_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day totals, one acquisition per customer and dense months."""
    m = Models.from_dir(spark, tables_dir)
    return lifecycle.mart_consistency_checks(m.monthly_activity, m.window.last_reported_month, m.window.calendar_start)


# --- quality and audits ------------------------------------------------------------


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged activity rows with a NULL subscription id."""
    return quality.check_not_null(Models.from_dir(spark, tables_dir).stg_activity, "subscription_id")


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids occurring on more than one staged customers row."""
    return quality.check_unique(Models.from_dir(spark, tables_dir).stg_customers, "customer_id")


def check_unique_combination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged activity rows occurring more than once."""
    return quality.check_unique_combination(
        Models.from_dir(spark, tables_dir).stg_activity, ["customer_id", "subscription_id", "from_date", "to_date"]
    )


def check_period_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged activity rows whose period ends before it starts."""
    return quality.check_period_order(Models.from_dir(spark, tables_dir).stg_activity)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every model, then report the failure counts of the eleven assertions on them."""
    m = Models.from_dir(spark, tables_dir)
    build.build_models(spark, m.raw, build.default_warehouse(spark, tables_dir), m.window)
    return build.published_quality_report(spark)


def orphan_activity_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity customers missing from the customers table."""
    m = Models.from_dir(spark, tables_dir)
    return audits.orphan_activity_customers(m.stg_activity, m.stg_customers)


def orphan_acquisition_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acquisition rows of customers missing from the customers table."""
    m = Models.from_dir(spark, tables_dir)
    return audits.orphan_acquisition_orders(m.stg_acq_orders, m.stg_customers)


def same_start_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity rows merged by the same-start collapse, by start month."""
    return audits.same_start_repeats(Models.from_dir(spark, tables_dir).stg_activity)


def snapshot_tail_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods with disagreeing ends: snapshots near the data end versus corrections."""
    return audits.snapshot_tail_reconciliation(Models.from_dir(spark, tables_dir).stg_activity)


def status_gap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active customers not covered by any period on the as-of date."""
    m = Models.from_dir(spark, tables_dir)
    return audits.status_gap_audit(m.dim_customer, m.activity_periods, m.window.as_of)


def customer_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension rows and customers per status."""
    return audits.customer_status_counts(Models.from_dir(spark, tables_dir).dim_customer)


def customer_base_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension rows and customers per country and status."""
    return audits.customer_status_counts(Models.from_dir(spark, tables_dir).dim_customer, by=("customer_country",))


# --- coverage and days ---------------------------------------------------------------


def active_days_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct covered days per customer and month within the calendar."""
    m = Models.from_dir(spark, tables_dir)
    return coverage.active_days_by_month(m.activity_periods, m.window.calendar_start, m.window.calendar_end)


def customer_month_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense customer x month grid from cohort month to the as-of month."""
    m = Models.from_dir(spark, tables_dir)
    return mart.customer_month_grid(m.activity_periods, m.window)


def period_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every period expanded to the calendar days it covers."""
    m = Models.from_dir(spark, tables_dir)
    return days.period_days(m.subscription_periods, m.window.calendar_start, m.window.calendar_end)


def customer_day_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer x active day with the number of covering periods, published as a day-level table."""
    m = Models.from_dir(spark, tables_dir)
    df = days.customer_day_segments(m.subscription_periods, m.window.calendar_start, m.window.calendar_end)
    folder = shared_path(spark, "published", location_key(tables_dir), "customer_day_activity")
    return build.publish_customer_day_activity(spark, df, folder)


def build_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every model from the raw tables and return the published mart."""
    m = Models.from_dir(spark, tables_dir)
    return build.build_models(spark, m.raw, build.default_warehouse(spark, tables_dir), m.window)


def mart_month_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the mart with one folder per month and read it back."""
    folder = shared_path(spark, "published", location_key(tables_dir), "mart_by_month")
    return build.publish_mart_by_month(spark, Models.from_dir(spark, tables_dir).monthly_activity, folder)


def daily_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and covering periods per day up to the as-of date."""
    m = Models.from_dir(spark, tables_dir)
    return days.daily_active_customers(
        spark, m.activity_periods, m.subscription_periods, m.window.calendar_start, m.window.as_of
    )


def active_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of consecutive covered days per customer."""
    return days.active_spells(Models.from_dir(spark, tables_dir).activity_periods)


def customer_activity_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer activity within 2024-01-01 to 2024-06-30."""
    return days.customer_activity_between(
        Models.from_dir(spark, tables_dir).activity_periods, dt.date(2024, 1, 1), dt.date(2024, 6, 30)
    )


def overlap_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by their greatest number of concurrent subscriptions."""
    return days.overlap_profile(Models.from_dir(spark, tables_dir).activity_periods)


def overlap_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of active customers holding two or more subscriptions on one day, per month."""
    m = Models.from_dir(spark, tables_dir)
    return days.overlap_share_by_month(m.activity_periods, m.window.calendar_start, m.window.as_of)


def weekly_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly cohort curves over the first 26 weeks."""
    m = Models.from_dir(spark, tables_dir)
    return days.weekly_cohort_retention(m.activity_periods, m.window.as_of, 26)


# --- profiles ----------------------------------------------------------------------


def period_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of period lengths in days."""
    return profiles.period_length_profile(Models.from_dir(spark, tables_dir).subscription_periods)


def period_gap_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of days between consecutive renewal periods of a subscription."""
    return profiles.period_gap_profile(Models.from_dir(spark, tables_dir).subscription_periods)


def renewal_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriptions reaching each renewal number and their renewal rate."""
    return profiles.renewal_survival(Models.from_dir(spark, tables_dir).subscription_periods)


def subscription_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subscription: periods, first start, last end, covered days and breaks."""
    return profiles.subscription_lifetimes(Models.from_dir(spark, tables_dir).subscription_periods)


def approx_period_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate period length quantiles per start year."""
    return profiles.approx_period_length_quantiles(Models.from_dir(spark, tables_dir).subscription_periods)


def approx_monthly_active_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct active customers per month and country."""
    return profiles.approx_monthly_active_by_country(Models.from_dir(spark, tables_dir).monthly_activity)


def approx_daily_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active customers per day up to the as-of date."""
    m = Models.from_dir(spark, tables_dir)
    return profiles.approx_daily_active_customers(m.activity_periods, m.window.calendar_start, m.window.as_of)


def subscription_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of subscriptions expected to renew n times, by category; running ones don't count as lost."""
    m = Models.from_dir(spark, tables_dir)
    return profiles.subscription_survival(m.subscription_periods, m.dim_customer, m.window.as_of)


# --- planning, drill-downs and checked publishing ----------------------------------


def dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Additive counts by month, cohort month, country and category, published as a table."""
    return _published(spark, tables_dir, cube.dashboard_cube(Models.from_dir(spark, tables_dir).monthly_activity), "dashboard_cube")


def conformed_dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension with one spelling for each country and acquisition category."""
    m = Models.from_dir(spark, tables_dir)
    return conform.conformed_dim_customer(m.dim_customer, m.stg_customers, m.stg_acq_orders)


def daily_activity_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily and weekly cohort curves of any length, pooled by cohort month."""
    m = Models.from_dir(spark, tables_dir)
    return rollup.daily_activity_rollup(m.activity_periods, m.window.as_of)


def churn_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance of churning next month for the customers active in the last two months."""
    m = Models.from_dir(spark, tables_dir)
    last = m.window.last_reported_month
    before = (last - dt.timedelta(days=1)).replace(day=1)
    return churn_risk.churn_risk_scores(m.activity_periods, [before, last], last)


def validated_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set bad raw rows aside, rebuild every model from the others and publish them if all checks pass."""
    m = Models.from_dir(spark, tables_dir)
    return validated.validated_refresh(spark, m.raw, build.default_warehouse(spark, tables_dir), m.window)


def metric_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every retention metric by month, quarter and year, in total and per segment, published as a table."""
    return _published(spark, tables_dir, layer.metric_layer(Models.from_dir(spark, tables_dir).monthly_activity), "metric_layer")


def month_pair_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers active in both of any two months, estimated from a published table with a summary per month."""
    summaries = month_pairs.month_summaries(Models.from_dir(spark, tables_dir).monthly_activity_core)
    return month_pairs.month_pair_overlap(_published(spark, tables_dir, summaries, "active_customer_summaries"))


def active_months_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months that each active customer is expected to stay active within a year, now and as forecast a year ago."""
    m = Models.from_dir(spark, tables_dir)
    last = m.window.last_reported_month
    return forecast.active_months_forecast(m.subscription_periods, [last.replace(year=last.year - 1), last], last)
