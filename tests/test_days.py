"""Day-level jobs on the clean fixture, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from retentionkit.operators import calendar, days, profiles
from retentionkit.plans.models import Models
from tests import fixtures

D = dt.date


@pytest.fixture()
def models(spark):
    return Models(fixtures.clean(spark))


def test_active_spells(models):
    got = {(r.customer_id, r.spell_number): (r.spell_start, r.spell_end, r.spell_days) for r in days.active_spells(models.activity_periods).collect()}
    assert got == {
        (1, 1): (D(2024, 1, 15), D(2024, 3, 14), 60),
        (2, 1): (D(2024, 1, 31), D(2024, 1, 31), 1),
        (2, 2): (D(2024, 3, 1), D(2024, 3, 10), 10),
        (3, 1): (D(2024, 4, 1), D(2024, 4, 1), 1),
        (3, 2): (D(2024, 5, 31), D(2024, 8, 16), 78),
        (4, 1): (D(2024, 2, 1), D(2024, 5, 31), 121),
        (6, 1): (D(2024, 6, 25), D(2024, 7, 24), 30),
        (7, 1): (D(2024, 8, 1), D(2024, 8, 16), 16),
        (8, 1): (D(2024, 7, 28), D(2024, 8, 16), 20),
        (9, 1): (D(2024, 6, 1), D(2024, 6, 30), 30),
    }


def test_overlap_profile(models):
    got = {r.max_concurrent: (r.customers, r.share) for r in days.overlap_profile(models.activity_periods).collect()}
    assert got == {1: (6, 0.75), 2: (2, 0.25)}


def test_subscription_lifetimes(models):
    got = {
        (r.customer_id, r.subscription_id): (r.periods, r.covered_days, r.breaks)
        for r in profiles.subscription_lifetimes(models.subscription_periods).collect()
    }
    assert got == {
        (1, 10): (2, 60, 0), (1, 11): (1, 20, 0), (2, 20): (2, 11, 1), (3, 30): (2, 79, 1),
        (4, 40): (1, 121, 0), (4, 41): (1, 3, 0), (4, 42): (1, 2, 0), (6, 60): (1, 30, 0),
        (7, 70): (1, 16, 0), (8, 80): (1, 20, 0), (9, 90): (1, 30, 0),
    }


def test_renewal_survival(models):
    got = {r.subscription_period: (r.subscriptions, r.renewed) for r in profiles.renewal_survival(models.subscription_periods).collect()}
    assert got == {1: (11, 3), 2: (3, 0)}


def test_customer_activity_between(models):
    got = {
        r.customer_id: (r.active_days, r.first_active_day, r.last_active_day, r.subscriptions)
        for r in days.customer_activity_between(models.activity_periods, D(2024, 1, 1), D(2024, 6, 30)).collect()
    }
    assert got == {
        1: (60, D(2024, 1, 15), D(2024, 3, 14), 2),
        2: (11, D(2024, 1, 31), D(2024, 3, 10), 1),
        3: (32, D(2024, 4, 1), D(2024, 6, 30), 1),
        4: (121, D(2024, 2, 1), D(2024, 5, 31), 3),
        6: (6, D(2024, 6, 25), D(2024, 6, 30), 1),
        9: (30, D(2024, 6, 1), D(2024, 6, 30), 1),
    }


def test_customer_days_and_daily_actives_agree_with_the_mart(spark, models):
    per_day = days.customer_day_activity(models.subscription_periods).collect()
    by_month = {}
    for r in per_day:
        if r.date_day <= D(2024, 7, 31):
            by_month[(r.customer_id, r.month_start_date)] = by_month.get((r.customer_id, r.month_start_date), 0) + 1
    mart = {(r.customer_id, r.month_start_date): r.active_days for r in models.monthly_activity.collect() if r.active_days}
    assert by_month == mart
    feb_10 = [r for r in per_day if r.customer_id == 4 and r.date_day == D(2024, 2, 10)]
    assert feb_10[0].covering_periods == 2
    daily = {r.date_day: (r.active_customers, r.covering_periods) for r in days.daily_active_customers(
        spark, models.activity_periods, models.subscription_periods).collect()}
    assert daily[D(2024, 2, 10)] == (2, 4)  # customers 1 and 4; periods 10, 11, 40, 41
    assert D(2024, 7, 25) not in daily  # after the as-of date
    assert len(daily) == len({r.date_day for r in per_day if r.date_day <= D(2024, 7, 24)})


def test_weekly_cohorts(models):
    got = {
        (r.cohort_week, r.weeks_since_acquisition): (r.active_customers, r.eligible_customers)
        for r in days.weekly_cohort_retention(models.activity_periods, D(2024, 7, 24)).collect()
    }
    # customers 2 (Wednesday 2024-01-31) and 4 (Thursday 02-01) share the week of Monday 01-29;
    # customer 2 is away in week 1 and back in week 4, which holds 03-01
    assert got[(D(2024, 1, 29), 0)] == (2, 2)
    assert got[(D(2024, 1, 29), 1)] == (1, 2)
    assert got[(D(2024, 1, 29), 4)] == (2, 2)
    # customer 6 starts Tuesday 2024-06-25: weeks 0..4 are eligible up to the as-of date
    assert max(w for (c, w) in got if c == D(2024, 6, 24)) == 4
    assert (D(2024, 7, 29), 0) not in got  # customer 8 starts after the as-of week


def test_dim_date(spark):
    cal = calendar.dim_date(spark)
    assert cal.count() == 5479
    first = cal.orderBy("date_day").first()
    assert (first.date_day, first.day_of_week, first.day_name, first.is_weekend) == (D(2015, 1, 1), 4, "Thursday", False)
    leap = cal.where("date_day = DATE'2024-02-29'").first()
    assert (leap.month_end_date, leap.month_name, leap.quarter_start_date, leap.year_number) == (
        D(2024, 2, 29), "February", D(2024, 1, 1), 2024
    )


def test_very_long_periods_stay_cheap_and_exact(spark):
    # made-up periods spanning centuries: the boundary-event jobs handle them with two events each
    rows = [(1, 1, D(1900, 1, 1), D(9999, 12, 31)), (1, 2, D(2024, 1, 1), D(2024, 1, 10)), (2, None, D(2024, 1, 1), D(2024, 1, 2))]
    m = Models(fixtures.raw_tables(spark, rows, [(1, "DE"), (2, "DE")], []))
    spells = days.active_spells(m.activity_periods).collect()
    assert sorted((r.customer_id, r.spell_days) for r in spells) == [(1, (D(9999, 12, 31) - D(1900, 1, 1)).days + 1), (2, 2)]
    assert {r.max_concurrent: r.customers for r in days.overlap_profile(m.activity_periods).collect()} == {2: 1, 0: 1}
    life = {r.subscription_id: (r.covered_days, r.breaks) for r in profiles.subscription_lifetimes(m.subscription_periods).collect()}
    assert life[1] == ((D(9999, 12, 31) - D(1900, 1, 1)).days + 1, 0)
    monday = D(1900, 1, 1) - dt.timedelta(days=D(1900, 1, 1).weekday())
    weekly = [r for r in days.weekly_cohort_retention(m.activity_periods, D(2024, 7, 24)).collect() if r.cohort_week == monday]
    assert len(weekly) == 27 and all(r.active_customers == 1 for r in weekly)
