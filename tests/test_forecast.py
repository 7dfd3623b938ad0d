"""The forecast of active months: what it rests on, and how well it does."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retentionkit.operators import forecast
from retentionkit.plans import queries
from retentionkit.plans.models import Models
from tests.helpers import assert_same_bag, rows_of

D = dt.date
PERIODS = (
    "customer_id long, subscription_id long, subscription_period_start_date date, "
    "subscription_period_end_date date, subscription_period int"
)


def test_actual_months_are_those_of_the_mart(spark, sf001):
    mart = queries.monthly_activity(spark, sf001).where("is_active").select("customer_id", "month_start_date").distinct()
    later = F.col("month_start_date").between(D(2023, 8, 1), D(2024, 7, 1))
    for month, outcome in ((D(2023, 7, 1), F.count_if(later)), (D(2024, 7, 1), F.lit(None))):
        expected = mart.groupBy("customer_id").agg(outcome.alias("n"), F.max(F.col("month_start_date") == month).alias("now")).where("now")
        found = queries.active_months_forecast(spark, sf001).where(F.col("forecast_month") == month)
        assert_same_bag(rows_of(found.select("customer_id", "actual_active_months")), rows_of(expected.select("customer_id", "n")))


def test_forecast_rests_on_what_was_known(spark, sf001):
    periods = Models.from_dir(spark, sf001).subscription_periods

    def expected(known):
        found = forecast.active_months_forecast(known, [D(2023, 7, 1)], D(2024, 7, 1))
        return {r.customer_id: r.expected_active_months for r in found.collect()}

    everything = expected(periods)
    assert everything and everything == pytest.approx(expected(periods.where("subscription_period_start_date <= DATE'2023-07-31'")))


def test_forecast_comes_close(spark, sf01):
    rows = queries.active_months_forecast(spark, sf01).toPandas()
    assert rows.expected_active_months.between(0, 12).all()
    past = rows[rows.forecast_month == D(2023, 7, 1)]
    actual = past.actual_active_months.astype(float)
    assert len(past) >= 1000 and abs(past.expected_active_months.mean() / actual.mean() - 1) <= 0.05
    assert ((past.expected_active_months - actual) ** 2).mean() <= 0.8 * actual.var(ddof=0)


def test_forecast_by_hand(spark):
    # a year before, one customer in the same state stayed for three more months
    rows = [
        (1, 1, D(2022, 7, 1), D(2022, 7, 31), 1),
        (1, 1, D(2022, 8, 1), D(2022, 10, 5), 2),
        (2, 2, D(2023, 7, 1), D(2023, 7, 31), 1),
        (None, 3, D(2023, 7, 1), D(2023, 7, 31), 1),
        (4, 4, D(2023, 7, 9), D(2023, 7, 1), 1),
    ]
    found = forecast.active_months_forecast(spark.createDataFrame(rows, PERIODS), [D(2023, 7, 1)], D(2024, 7, 1), history=1)
    assert rows_of(found) == [(D(2023, 7, 1), 2, 3.0, 0)]
    alone = forecast.active_months_forecast(spark.createDataFrame(rows[2:], PERIODS), [D(2023, 7, 1)], D(2024, 6, 1), history=1)
    assert rows_of(alone) == [(D(2023, 7, 1), 2, 6.0, None)]
