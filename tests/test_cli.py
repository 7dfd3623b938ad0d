"""The command line lists the jobs and runs one to Parquet."""

from __future__ import annotations

import os

from retentionkit.__main__ import job_names, main


def test_job_list_holds_the_jobs():
    names = job_names()
    assert {"monthly_activity", "monthly_metrics", "cohort_retention", "quality_report"} <= set(names)


def test_run_writes_parquet(spark, sf001, scratch):
    out = os.path.join(scratch, "kpis")
    assert main(["run", "latest_kpis", "--tables", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_reports_over_a_published_mart(spark, sf001, scratch):
    from retentionkit.plans import build, published, queries
    from retentionkit.sources.tables import RawTables
    from tests.helpers import assert_same_bag, rows_of

    wh = os.path.join(scratch, "wh")
    build.build_models(spark, RawTables.from_parquet(spark, sf001), wh)
    for name in ("monthly_metrics", "cohort_retention", "churn_events", "filter_options"):
        assert_same_bag(rows_of(published.run_report(spark, name)), rows_of(getattr(queries, name)(spark, sf001)))
    out = os.path.join(scratch, "kpis")
    assert main(["report", "latest_kpis", "--mart", os.path.join(wh, "fct_customer_monthly_activity"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_unknown_report_is_refused(spark):
    import pytest

    from retentionkit.plans import published

    with pytest.raises(ValueError):
        published.run_report(spark, "no_such_report")
