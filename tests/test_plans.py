"""Physical plans: no nested-loop or cartesian joins, no Python UDFs, pruned scans, unshuffled grid."""

from __future__ import annotations

import pytest

from retentionkit.plans import queries
from retentionkit.plans.models import Models

BANNED = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")

JOBS = [
    "monthly_activity",
    "monthly_metrics",
    "cohort_retention",
    "dim_customer",
    "subscription_periods",
    "active_days_by_month",
    "daily_active_customers",
    "active_spells",
    "overlap_profile",
    "weekly_cohort_retention",
    "subscription_lifetimes",
    "customer_activity_between",
    "status_gap_audit",
    "same_start_repeats",
]


MODELS = ("monthly_activity", "dim_customer", "subscription_periods", "stg_activity")


def lazy(spark, tables_dir: str, name: str):
    """A job's plan from the raw tables; the models are taken before they are published."""
    if name in MODELS:
        return getattr(Models.from_dir(spark, tables_dir), name)
    return getattr(queries, name)(spark, tables_dir)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_banned_operators(spark, sf001, name):
    text = plan_text(lazy(spark, sf001, name))
    for op in BANNED:
        assert op not in text, op


def test_mart_shuffles(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(lazy(spark, sf001, "monthly_activity"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # per-customer days, customers and acquisition orders; the grid is
    # generated after the per-customer exchange and joined without another one
    assert text.count("Exchange hashpartitioning") == 3
    assert "ReadSchema: struct<customer_id:bigint,from_date:date,to_date:date>" in text
    assert "partial_bit_or" in text
    lines = text.splitlines()
    months = next(i for i, line in enumerate(lines) if "Generate explode(sequence" in line)
    # the customer-months are neither sorted nor shuffled
    assert not [line for line in _ancestors(lines, months) if "Sort" in line or "Exchange" in line]


@pytest.mark.parametrize("name", ["acquisition_mix"])
def test_activity_is_scanned_once_for_the_mart(spark, sf001, name):
    text = plan_text(lazy(spark, sf001, name))
    mart_scans = text.count("activity.parquet")
    assert mart_scans == plan_text(lazy(spark, sf001, "monthly_activity")).count("activity.parquet")


def test_filters_reach_the_scan(spark, sf001):
    df = lazy(spark, sf001, "stg_activity").where("from_date >= DATE'2024-01-01'").select("customer_id")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(from_date), GreaterThanOrEqual(from_date,2024-01-01)]" in text
    assert "ReadSchema: struct<customer_id:bigint,from_date:date>" in text


def _ancestors(lines: list[str], index: int) -> list[str]:
    """Lines of the plan nodes above ``index``, nearest first (by tree indentation)."""
    def depth(line: str) -> int:
        return len(line) - len(line.lstrip(" :+-"))

    out, d = [], depth(lines[index])
    for line in reversed(lines[:index]):
        if depth(line) < d:
            out.append(line)
            d = depth(line)
    return out


AGGREGATING_JOBS = [
    "monthly_activity",
    "active_days_by_month",
    "daily_active_customers",
    "active_spells",
    "overlap_profile",
    "customer_day_activity_segments",
    "subscription_lifetimes",
    "weekly_cohort_retention",
    "same_start_repeats",
    "subscription_periods",
    "orphan_activity_customers",
]


@pytest.mark.parametrize("name", AGGREGATING_JOBS)
def test_activity_is_pre_aggregated_before_its_first_shuffle(spark, sf001, name):
    """A key holding a large share of the activity rows is reduced map-side before any shuffle."""
    if name == "customer_day_activity_segments":
        from retentionkit.operators import days

        m = Models.from_dir(spark, sf001)
        df = days.customer_day_segments(m.subscription_periods)
    else:
        df = lazy(spark, sf001, name)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = plan_text(df).splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scans = [i for i, line in enumerate(lines) if "FileScan parquet" in line and "activity.parquet" in line]
    assert scans
    for i in scans:
        above = _ancestors(lines, i)
        first_exchange = next(k for k, line in enumerate(above) if "Exchange" in line)
        below_exchange = above[first_exchange - 1]
        assert "Aggregate" in below_exchange and "partial_" in below_exchange, below_exchange
