"""Jobs whose tasks stay small when the tables grow."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from retentionkit.operators import acceptance, coverage, days, lifecycle, periods, quality
from retentionkit.plans import build, validated
from retentionkit.plans.by_customer import PART_ROWS, parts_for
from retentionkit.plans.models import Models
from retentionkit.sources.workspace import versions, write_version
from tests import fixtures


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parts_follow_the_activity(spark):
    assert parts_for(spark.range(100)) == 16
    assert parts_for(spark.range(40 * PART_ROWS + 1)) == 41


def test_overlaps_need_two_numbers_for_a_month(spark):
    jan = dt.date(2024, 1, 1)
    rows = [
        (1, 10, jan, dt.date(2024, 1, 20)),
        (1, 11, dt.date(2024, 1, 20), dt.date(2024, 2, 3)),
        (2, 20, jan, dt.date(2024, 1, 9)),
        (2, 21, dt.date(2024, 1, 10), dt.date(2024, 1, 31)),
        (3, None, jan, jan),
        (3, 30, jan, jan),
    ]
    found = days.overlap_share_by_month(Models(fixtures.raw_tables(spark, rows, [], [])).activity_periods)
    counts = {r.month_start_date.month: (r.active_customers, r.overlapping_customers) for r in found.collect()}
    assert counts == {1: (3, 1), 2: (1, 0)}
    assert _plan(found).count("partial_sum(") < 5


def test_mart_checks_hold_no_row_for_each_month(spark):
    rows = [(1, 10, dt.date(2016, 3, 5), dt.date(2016, 4, 4)), (2, 20, dt.date(2024, 7, 1), dt.date(2024, 7, 9))]
    m = Models(fixtures.raw_tables(spark, rows, [(1, "DE"), (2, "DE")], []))
    # the mart's own aggregates, and one by customer and one overall for the checks
    aggregates = _plan(m.monthly_activity).count("HashAggregate(") + 4

    def violations(mart):
        checks = lifecycle.mart_consistency_checks(mart, m.window.last_reported_month, m.window.calendar_start)
        assert _plan(checks).count("HashAggregate(") <= aggregates
        return {r.check: r.violations for r in checks.collect()}

    assert violations(m.monthly_activity) == {"day_total": 0, "one_acquisition": 0, "dense_months": 0}
    assert violations(m.monthly_activity.where("month_start_date != '2020-02-01'"))["dense_months"] == 1


def test_folders_are_written_without_sorting_the_rows(spark, scratch):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting, None)
    folder = write_version(spark.range(100).selectExpr("id", "id % 3 AS k"), f"{scratch}/t", partition_by=["k"])
    assert spark.read.parquet(folder).where("k = 1").count() == 33
    assert spark.conf.get(setting, None) == before


def test_month_folders_are_written_without_moving_rows(spark, scratch):
    rows = [(c, c, dt.date(2024, 5, 1), dt.date(2024, 6, 9)) for c in (1, 2)]
    mart = Models(fixtures.raw_tables(spark, rows, [], [])).monthly_activity
    by_customer = spark.sparkContext.parallelize(mart.orderBy("customer_id", "month_start_date").collect(), 2)
    build.publish_mart_by_month(spark, spark.createDataFrame(by_customer, mart.schema), f"{scratch}/months")
    written = spark.read.parquet(versions(spark, f"{scratch}/months")[-1])
    files = written.select("month_start_date", F.input_file_name().alias("file")).distinct().groupBy("month_start_date").count()
    assert [r["count"] for r in files.collect()] == [2, 2, 2]


def test_repeated_months_are_counted_by_year(spark):
    # made up: repeats of a month, of another day, of a NULL date and of a NULL customer
    rows = [(1, "2024-01-01")] * 3 + [(1, "2024-02-01"), (1, "2023-01-01"), (1, "2024-01-02"), (2, "2024-01-02"), (2, None)]
    rows += [(2, "2024-01-02"), (2, None), (None, "2024-05-01"), (None, "2024-05-01"), (None, None), (3, None), (3, "2024-01-01")]
    mart = spark.createDataFrame(rows, "customer_id long, month_start_date string").withColumn(
        "month_start_date", F.col("month_start_date").cast("date")
    )
    assert quality.repeated_months(mart, "customer_id", "month_start_date").first().failures == 4
    assert quality.check_unique_combination(mart, mart.columns).count() == 4
    assert quality.repeated_months(mart.limit(0), "customer_id", "month_start_date").first().failures == 0


def test_the_report_moves_no_row_for_each_month(spark):
    m = Models(fixtures.raw_tables(spark, [(1, 10, dt.date(2016, 3, 5), dt.date(2016, 4, 4))], [(1, "DE")], []))
    moved = [line for line in _plan(quality.quality_report(m.as_dict(spark))).splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not [line for line in moved if "month_start_date" in line]


def test_accepted_activity_is_arranged_once(spark):
    rows = [(c, c, dt.date(2024, 5, 1), dt.date(2024, 6, 9)) for c in (1, 1, 2)]
    graded = validated.graded_by_subscription(fixtures.raw_tables(spark, rows, [], [])).persist()
    try:
        assert graded.count() == 2
        activity = acceptance.accepted(graded)
        for df in (periods.subscription_periods(activity), quality.check_unique_combination(activity, activity.columns)):
            above = _plan(df).split("InMemoryTableScan")[0]
            assert "HashAggregate" in above and "Exchange" not in above
    finally:
        graded.unpersist()


def test_days_are_united_without_nulls(spark):
    rows = [(1, 10, dt.date(2024, 1, 5), None), (2, 20, dt.date(2024, 1, 5), dt.date(2024, 1, 6)), (None, 30, None, dt.date(2024, 1, 6))]
    days_of = coverage.customer_days(Models(fixtures.raw_tables(spark, rows, [], [])).activity_periods, dt.date(2024, 1, 1), dt.date(2024, 2, 29))
    assert {r.customer_id: r.days for r in days_of.collect()} == {1: [0], 2: [0b110000], None: [0]}
    # NULLs make this aggregation, the mart's longest step, take three times as long
    assert "ELSE 0 END" in _plan(days_of)
