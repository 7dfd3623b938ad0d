"""Approximate jobs stay within their error bounds of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from retentionkit.plans import queries
from tests.helpers import duck_on


def test_monthly_active_by_country_within_five_percent(spark, odd):
    approx = {
        (r.month_start_date, r.customer_country): r.active_customers_estimate
        for r in queries.approx_monthly_active_by_country(spark, odd).collect()
    }
    mart = queries.monthly_activity(spark, odd).where("is_active")
    exact = {
        (r.month_start_date, r.customer_country): r.n
        for r in mart.groupBy("month_start_date", "customer_country")
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, key


def test_period_length_quantiles_rank_within_one_percent(spark, odd):
    got = {r.start_year: r for r in queries.approx_period_length_quantiles(spark, odd).collect()}
    con = duck_on(odd)
    lengths = con.execute(
        """
        WITH p AS (SELECT customer_id, subscription_id, from_date, max(to_date) AS e FROM activity GROUP BY ALL)
        SELECT year(from_date), list(date_diff('day', from_date, e) + 1 ORDER BY date_diff('day', from_date, e))
        FROM p WHERE from_date IS NOT NULL AND e IS NOT NULL AND e >= from_date GROUP BY ALL
        """
    ).fetchall()
    assert set(got) == {y for y, _ in lengths}
    for year, values in lengths:
        n = len(values)
        row = got[year]
        assert row.periods == n
        for q, v in ((0.5, row.p50_days), (0.9, row.p90_days), (0.99, row.p99_days)):
            assert v in values
            lo = values.index(v)
            hi = n - 1 - values[::-1].index(v)
            target = q * n
            # some position holding the value lies within 1% of n of the exact rank
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (year, q)


def test_daily_active_estimate_is_exact(spark, sf001):
    approx = {r.date_day: r.active_customers_estimate for r in queries.approx_daily_active_customers(spark, sf001).collect()}
    exact = dict(
        duck_on(sf001)
        .execute(
            """
            SELECT CAST(d AS DATE), count(DISTINCT customer_id) FROM (
              SELECT customer_id, unnest(generate_series(greatest(from_date, DATE '2015-01-01'),
                                                         least(to_date, DATE '2024-07-24'), INTERVAL 1 DAY)) AS d
              FROM activity WHERE customer_id IS NOT NULL AND to_date >= from_date
                AND greatest(from_date, DATE '2015-01-01') <= least(to_date, DATE '2024-07-24'))
            GROUP BY 1
            """
        )
        .fetchall()
    )
    assert approx == exact
