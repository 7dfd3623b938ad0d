"""Checked publishing, the dashboard cube, common spellings and churn risk."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from dataclasses import replace

import pytest

from retentionkit.operators import acceptance, churn_risk, conform, cube, profiles, reports
from retentionkit.plans import queries, validated
from retentionkit.plans.models import Models
from retentionkit.schemas import CUSTOMERS
from tests import fixtures
from tests.helpers import assert_same_bag, rows_of

D = dt.date


def _with_bad_rows(spark):
    """The clean tables with made-up rows added that each fail a check."""
    activity = fixtures.parse_activity(fixtures.CLEAN_ACTIVITY)
    bad = [activity[0], activity[0], (1, None, D(2024, 5, 1), D(2024, 5, 31)), (2, 20, D(2024, 6, 10), D(2024, 6, 1))]
    customers = [*fixtures.CLEAN_CUSTOMERS, (1, "DE"), (2, "FR"), (None, "DE")]
    return fixtures.raw_tables(spark, activity + bad, customers, [*fixtures.CLEAN_ACQ, (3, "B")])


def test_rows_that_fail_a_check_are_set_aside(spark, scratch):
    raw = _with_bad_rows(spark)
    mart = rows_of(validated.validated_refresh(spark, raw, scratch))
    aside = {name: spark.table(f"{name}_set_aside").collect() for name in acceptance.REFUSED}
    assert Counter((r.failed_check, r.copies) for r in aside["activity"]) == {
        ("repeated_row", 2): 1,
        ("not_null_subscription_id", 1): 1,
        ("period_order", 1): 1,
    }
    assert {(r.customer_id, r.customer_country, r.failed_check) for r in aside["customers"]} == {
        (1, "DE", "repeated_row"),
        (2, "DE", "unique_customer_id"),
        (2, "FR", "unique_customer_id"),
        (None, "DE", "not_null_customer_id"),
    }
    # customer 2 keeps its months without a country, customer 3 without a category
    clean = fixtures.clean(spark)
    kept = replace(clean, customers=clean.customers.where("customer_id != 2"), acq_orders=clean.acq_orders.where("customer_id != 3"))
    assert_same_bag(mart, rows_of(Models(kept).monthly_activity))


def test_a_failed_check_leaves_the_published_mart(spark, scratch, monkeypatch):
    before = rows_of(validated.validated_refresh(spark, fixtures.clean(spark), scratch))
    monkeypatch.setitem(acceptance.REFUSED, "activity", {})  # lets rows through that a later check finds
    with pytest.raises(validated.ChecksFailed) as failed:
        validated.validated_refresh(spark, _with_bad_rows(spark), scratch)
    assert failed.value.failures == {"check 5 of stg_activity": 1, "check 7 of stg_activity": 1}
    assert_same_bag(rows_of(spark.table("fct_customer_monthly_activity")), before)


@pytest.mark.parametrize(
    "filters",
    [{}, {"countries": ["DE", "FR"], "cohort_start": "2020-01-01"}, {"categories": ["no such category"]}, {"cohort_end": "2019-06-15"}],
)
def test_reports_from_the_cube_equal_those_from_the_mart(spark, sf001, filters):
    mart = queries.monthly_activity(spark, sf001)
    counts = queries.dashboard_cube(spark, sf001)
    assert counts.count() < mart.count()
    assert rows_of(cube.monthly_metrics(counts, **filters)) == rows_of(reports.monthly_metrics(mart, **filters))
    for grain in ("year", "quarter"):
        expected = reports.cohort_retention(mart, grain=grain, **filters)
        assert rows_of(cube.cohort_retention(counts, grain=grain, **filters)) == rows_of(expected)


def test_values_take_their_most_common_spelling(spark):
    stored = ["Česko"] * 2 + ["CESKO", "česko ", "česko "] + ["de", "DE"] + ["", "  "] + [None, "Deutschland", "D E"]
    rows = spark.createDataFrame(list(enumerate(stored)), CUSTOMERS)
    merged = conform.with_common_spellings(rows, "customer_country", rows)
    found = [r.customer_country for r in merged.orderBy("customer_id").collect()]
    assert found == ["Česko"] * 5 + ["D E", "D E"] + ["", ""] + [None, "Deutschland", "D E"]
    again = conform.with_common_spellings(merged, "customer_country", merged)
    assert_same_bag(rows_of(again), rows_of(merged))


def test_churn_risk_separates_those_who_leave(spark, sf01):
    scores = queries.churn_risk_scores(spark, sf01).toPandas()
    assert scores.churn_probability.between(0, 1).all()
    known = scores[scores.score_month == D(2024, 6, 1)]
    churned = known.churned.astype(float)
    ranks, lost = known.churn_probability.rank(), churned.sum()
    pairs_right = (ranks[churned == 1].sum() - lost * (lost + 1) / 2) / (lost * (len(known) - lost))
    assert len(known) >= 1000 and pairs_right >= 0.95
    assert ((known.churn_probability - churned) ** 2).mean() <= 0.5 * churned.mean() * (1 - churned.mean())


def test_churn_risk_rests_on_what_was_known(spark, sf001):
    periods = Models.from_dir(spark, sf001).activity_periods
    months = [D(2024, 5, 1), D(2024, 6, 1)]

    def chances(known):
        scores = churn_risk.churn_risk_scores(known, months, D(2024, 7, 1))
        return {(r.score_month, r.customer_id): r.churn_probability for r in scores.collect() if r.score_month == months[0]}

    everything = chances(periods)
    assert everything and everything == chances(periods.where("subscription_period_start_date <= DATE'2024-05-31'"))


def test_churn_risk_by_hand(spark):
    # two customers active in May and June, one of whom leaves in July; a third leaves in June
    rows = [(1, 1, D(2024, 5, 1), D(2024, 7, 9)), (2, 2, D(2024, 5, 1), D(2024, 6, 30)), (3, 3, D(2024, 5, 1), D(2024, 5, 30))]
    columns = ["customer_id", "subscription_id", "subscription_period_start_date", "subscription_period_end_date"]
    scores = churn_risk.churn_risk_scores(spark.createDataFrame(rows, columns), [D(2024, 6, 1)], D(2024, 7, 1), history=1)
    found = {r.customer_id: (round(r.churn_probability, 4), r.churned) for r in scores.collect()}
    # of three customers in May one was lost: a third, which stands for two customers of each state
    assert found == {1: (round(2 / 3 / 4, 4), False), 2: (round(1 / 3, 4), True)}


def test_running_subscriptions_are_not_lost(spark):
    # made-up subscriptions of one category: periods held, and whether the last one reaches the as-of date
    held = {1: (1, False), 2: (1, True), 3: (2, False), 4: (2, True), 5: (3, True)}
    activity = [
        (customer, customer, D(2024, month, 1), D(2024, 12, 1) if running and month == n else D(2024, month, 20))
        for customer, (n, running) in held.items()
        for month in range(1, n + 1)
    ]
    m = Models(fixtures.raw_tables(spark, activity, [(c, "DE") for c in held], [(c, "A") for c in held]))
    rows = profiles.subscription_survival(m.subscription_periods, m.dim_customer).orderBy("subscription_period").collect()
    assert [tuple(r)[1:] for r in rows] == [
        (1, 5, 3, 1, 1, 0.75, 0.75),
        (2, 3, 1, 1, 1, 0.5, 0.375),
        (3, 1, 0, 1, 0, None, None),
    ]
