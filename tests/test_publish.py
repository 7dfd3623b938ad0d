"""Publishing: models rebuilt in full, the mart by month, reruns replace."""

from __future__ import annotations

import datetime as dt
import os

from retentionkit.plans import build, queries
from retentionkit.plans.models import Models
from retentionkit.sources.tables import RawTables
from retentionkit.sources.workspace import location_key, versions, write_version
from retentionkit.streaming import sinks
from tests import fixtures
from tests.helpers import assert_same_bag, rows_of


def test_build_models_is_rerunnable(spark, scratch):
    raw = fixtures.clean(spark)
    wh = os.path.join(scratch, "wh")
    first = rows_of(build.build_models(spark, raw, wh))
    counts = {t: spark.table(t).count() for t in build.MODEL_TABLES}
    again = rows_of(build.build_models(spark, raw, wh))
    assert_same_bag(first, again)
    assert {t: spark.table(t).count() for t in build.MODEL_TABLES} == counts
    assert counts["dim_date"] == 5479
    assert counts["fct_customer_subscription_period"] == 14
    assert_same_bag(first, rows_of(Models(raw).monthly_activity))
    report = {r.check_id: r.failures for r in build.published_quality_report(spark).collect()}
    assert report == {i: 0 for i in range(1, 12)}


def test_mart_by_month_reads_back_and_prunes(spark, sf001, scratch):
    mart = Models(RawTables.from_parquet(spark, sf001)).monthly_activity
    folder = os.path.join(scratch, "by_month")
    back = build.publish_mart_by_month(spark, mart, folder)
    assert_same_bag(rows_of(back), rows_of(mart))
    build.publish_mart_by_month(spark, mart, folder)  # a rerun replaces, it does not add
    assert build.read_mart_by_month(spark, folder).count() == mart.count()
    july = build.read_mart_by_month(spark, folder).where("month_start_date = DATE'2024-07-01'")
    plan = july._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month_start_date" in plan
    assert_same_bag(rows_of(july), rows_of(mart.where("month_start_date = DATE'2024-07-01'")))
    newest = versions(spark, folder)[-1].removeprefix("file:")
    assert os.path.isdir(os.path.join(newest, f"month_start_date={dt.date(2024, 7, 1)}"))
    assert back.count() == mart.count()  # what the first run returned is still there


def test_result_stays_readable_after_a_republish(spark, scratch):
    raw, location = fixtures.clean(spark), os.path.join(scratch, "t")
    held = build.publish_table(spark, raw.customers, "republished", location)
    before = rows_of(held)
    build.publish_table(spark, raw.customers.limit(1), "republished", location)
    assert_same_bag(rows_of(held), before)
    assert spark.table("republished").count() == 1
    assert len(versions(spark, location)) == 2


def test_a_version_follows_those_numbered_by_a_fast_clock(spark, scratch):
    ahead, rows = f"{scratch}/v{4 * 10**18:020d}-0000-whole", spark.range(3)
    rows.write.parquet(ahead)
    spark.range(1).write.parquet(f"{scratch}/values")  # not a version
    added = write_version(rows, scratch)
    assert [v.removeprefix("file:") for v in versions(spark, scratch)] == [ahead, added]
    os.remove(f"{added}/_SUCCESS")  # as if the run had stopped
    latest = write_version(rows, scratch)
    assert latest > added and [v.removeprefix("file:") for v in versions(spark, scratch)] == [ahead, latest]


def test_streaming_results_keep_the_last_few_versions(spark, scratch):
    write = sinks.replace_writer(scratch)
    for batch in range(sinks.KEPT + 2):
        write(spark.range(batch), batch)
    assert len(versions(spark, scratch)) == sinks.KEPT
    assert sinks.latest_result(spark, scratch, spark.range(0).schema).count() == sinks.KEPT + 1


def test_model_jobs_leave_their_view_or_table(spark, sf001):
    for job, name in [
        (queries.stg_customers, "stg_customers"),
        (queries.stg_activity, "stg_activity"),
        (queries.stg_acq_orders, "stg_acq_orders"),
        (queries.subscription_periods, "fct_customer_subscription_period"),
        (queries.dim_customer, "dim_customer"),
        (queries.monthly_activity, "fct_customer_monthly_activity"),
    ]:
        assert_same_bag(rows_of(job(spark, sf001)), rows_of(spark.table(name)))
        assert not spark.catalog.getTable(name).isTemporary


def test_each_input_folder_has_its_own_location():
    long = "x" * 200
    paths = ["/data/a/b", "/data/a_b", f"/one/{long}", f"/two/{long}", "data/a/b"]
    assert len({location_key(p) for p in paths}) == len(paths)
    assert location_key("/data/a/b/") == location_key("/data/a/b")
