"""Reports over an already published mart.

The named jobs in :mod:`retentionkit.plans.queries` rebuild the mart from the
raw tables every time, which is what a one-off job wants.  A team that
publishes the mart once (``build_models``, ``full_refresh`` or the
incremental store) runs its reports straight off the published table; these
functions take that table and the report parameters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from retentionkit.operators import lifecycle, profiles, reports
from retentionkit.schemas import MART_COLUMNS
from retentionkit.sources.workspace import versions

MART_TABLE = "fct_customer_monthly_activity"


def published_mart(spark: SparkSession, location: str | None = None) -> DataFrame:
    """The published mart, from the catalog or from its folder (the newest version there)."""
    if location:
        df = spark.read.parquet((versions(spark, location) or [location])[-1])
    else:
        df = spark.table(MART_TABLE)
    return df.select(*MART_COLUMNS)


# Reports that need nothing but the mart rows.
MART_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "monthly_metrics": reports.monthly_metrics,
    "latest_kpis": lambda mart: reports.latest_kpis(reports.monthly_metrics(mart)),
    "kpi_cards": lambda mart: reports.kpi_cards(reports.latest_kpis(reports.monthly_metrics(mart))),
    "monthly_detail": lambda mart: reports.monthly_detail(reports.monthly_metrics(mart)),
    "active_base_bridge": lambda mart: reports.active_base_bridge(reports.monthly_metrics(mart)),
    "rate_trend_series": lambda mart: reports.rate_trend_series(reports.monthly_metrics(mart)),
    "monthly_metrics_by_country": lambda mart: reports.monthly_metrics_by(mart, "customer_country"),
    "monthly_metrics_by_category": lambda mart: reports.monthly_metrics_by(mart, "taxonomy_business_category_group"),
    "cohort_retention": reports.cohort_retention,
    "cohort_retention_quarter": lambda mart: reports.cohort_retention(mart, grain="quarter"),
    "cohort_retention_month": lambda mart: reports.cohort_retention(mart, grain="month", max_tenure_months=48),
    "cohort_curves_labeled": lambda mart: reports.cohort_labels(reports.cohort_retention(mart), "year"),
    "filter_options": reports.filter_options,
    "churn_events": lifecycle.churn_events,
    "reactivation_events": lifecycle.reactivation_events,
    "acquisition_mix": lifecycle.acquisition_mix,
    "cohort_milestones_by_dimension": lifecycle.cohort_milestones_by_dimension,
    "approx_monthly_active_by_country": profiles.approx_monthly_active_by_country,
}


def run_report(spark: SparkSession, name: str, location: str | None = None) -> DataFrame:
    """Run one mart report over the published mart."""
    try:
        fn = MART_REPORTS[name]
    except KeyError as exc:
        raise ValueError(f"unknown mart report {name!r}; choose from {sorted(MART_REPORTS)}") from exc
    return fn(published_mart(spark, location))
