"""Metrics by period and segment, and the overlap of months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from retentionkit.operators import metric_layer, month_pairs
from retentionkit.plans import queries
from tests.helpers import assert_same_bag, duck_on, rows_of

D = dt.date


def test_months_in_total_equal_the_monthly_trend(spark, sf001):
    layer = queries.metric_layer(spark, sf001).where("grain = 'month' AND segment_type = 'all'")
    trend = queries.activity_only_monthly_metrics(spark, sf001)
    assert_same_bag(rows_of(layer.drop("grain", "segment_type", "customer_country", "taxonomy_business_category_group")), rows_of(trend))


def test_a_customer_counts_once_a_period(spark):
    # active in November, December, and again in July: a pause within the first half-year only
    active = {D(2022, 11, 1), D(2022, 12, 1), D(2023, 7, 1)}
    months = [D(2022, 11, 1), D(2022, 12, 1), *(D(2023, m, 1) for m in range(1, 13)), D(2024, 1, 1)]
    rows = [(1, m, "DE", None, m in active, m == months[0]) for m in months]
    mart = spark.createDataFrame(
        rows,
        "customer_id long, month_start_date date, customer_country string, taxonomy_business_category_group string, "
        "is_active boolean, is_acquisition boolean",
    )
    found = metric_layer.metric_layer(mart.unionAll(mart)).where("segment_type = 'country'").orderBy("period_start")
    counts = ["active_customers", "new_customers", "reactivated_customers", "churned_customers"]
    quarters = found.where("grain = 'quarter'").select("period_start", *counts)
    assert rows_of(quarters) == [
        (D(2022, 10, 1), 1, 1, 0, 0),
        (D(2023, 1, 1), 0, 0, 0, 1),
        (D(2023, 4, 1), 0, 0, 0, 0),
        (D(2023, 7, 1), 1, 0, 1, 0),
        (D(2023, 10, 1), 0, 0, 0, 1),
        (D(2024, 1, 1), 0, 0, 0, 0),
    ]
    years = found.where("grain = 'year'").select("period_start", *counts, "retention_rate")
    assert rows_of(years) == [(D(2022, 1, 1), 1, 1, 0, 0, None), (D(2023, 1, 1), 1, 0, 0, 0, 1.0), (D(2024, 1, 1), 0, 0, 0, 1, 0.0)]


def test_small_months_overlap_exactly(spark, sf001, scratch):
    path = f"{scratch}/mart"
    queries.monthly_activity(spark, sf001).where("is_active").select("customer_id", "month_start_date").distinct().write.parquet(path)
    expected = duck_on(sf001).execute(
        f"""WITH active AS (SELECT * FROM read_parquet('{path}/*.parquet')),
        sizes AS (SELECT month_start_date AS month, count(*) AS n FROM active GROUP BY ALL),
        shared AS (SELECT a.month_start_date AS x, b.month_start_date AS y, count(*) AS n
                   FROM active a JOIN active b USING (customer_id) GROUP BY ALL)
        SELECT a.month, b.month, coalesce(s.n, 0), a.n + b.n - coalesce(s.n, 0)
        FROM sizes a JOIN sizes b ON a.month < b.month LEFT JOIN shared s ON s.x = a.month AND s.y = b.month"""
    )
    assert_same_bag(rows_of(queries.month_pair_overlap(spark, sf001)), expected.fetchall())


def test_large_months_overlap_closely(spark):
    # months of 400,000 customers, each sharing a quarter less with the first
    months = [D(2024, m, 1) for m in range(1, 6)]
    size = 400_000
    rows = spark.range(size * 5).select(
        F.element_at(F.array(*map(F.lit, months)), (F.col("id") / size).cast("int") + 1).alias("month_start_date"),
        (F.col("id") % size + (F.col("id") / size).cast("int") * (size // 4)).alias("customer_id"),
        F.lit(True).alias("is_active"),
    )
    pairs = month_pairs.month_pair_overlap(month_pairs.month_summaries(rows)).collect()
    assert len(pairs) == 10
    for pair in pairs:
        apart = (pair.second_month.month - pair.first_month.month) * size // 4
        assert abs(pair.active_in_both_estimate - (size - apart)) <= 0.02 * (size + apart)
        assert abs(pair.active_in_either_estimate - (size + apart)) <= 0.02 * (size + apart)


def test_a_customer_with_two_countries_counts_once_in_all(spark):
    rows = [(1, "DE", "A"), (1, "BR", "A"), (1, "DE", "B"), (2, "DE", "A")]
    mart = spark.createDataFrame(rows, "customer_id long, customer_country string, taxonomy_business_category_group string").selectExpr(
        "*", "DATE'2024-01-01' AS month_start_date", "true AS is_active", "true AS is_acquisition"
    )
    layer = metric_layer.metric_layer(mart)
    found = {tuple(r)[2:6] for r in layer.where("grain = 'year'").collect()}
    assert found == {
        ("all", None, None, 2), ("country", "DE", None, 2), ("country", "BR", None, 1), ("category", None, "A", 2),
        ("category", None, "B", 1), ("both", "DE", "A", 2), ("both", "BR", "A", 1), ("both", "DE", "B", 1),
    }
    # months are folded into years before a row is repeated for each segment
    plan = layer._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan and "Generate" not in plan[plan.rindex("partial_bit_or") :]
