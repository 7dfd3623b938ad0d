"""The eleven assertions pass on clean input and each can be made to fail."""

from __future__ import annotations

import datetime as dt

from retentionkit.operators import quality
from retentionkit.plans.models import Models
from tests import fixtures

D = dt.date


def report(spark, raw) -> dict[int, int]:
    rows = quality.quality_report(Models(raw).as_dict(spark)).collect()
    return {r.check_id: r.failures for r in rows}


def test_clean_fixture_passes_all(spark):
    got = report(spark, fixtures.clean(spark))
    assert got == {i: 0 for i in range(1, 12)}


def test_dirty_fixture_fails_only_period_order(spark):
    got = report(spark, fixtures.dirty(spark))
    assert got == {**{i: 0 for i in range(1, 12)}, 5: 1}


def test_each_seeded_fault_is_reported(spark):
    act = fixtures.parse_activity(fixtures.CLEAN_ACTIVITY)
    act = act + [act[3], (5, None, D(2024, 1, 1), D(2024, 1, 2))]
    customers = fixtures.CLEAN_CUSTOMERS + [(1, "FR"), (None, "DE")]
    acq = fixtures.CLEAN_ACQ + [(2, "C"), (None, "A")]
    got = report(spark, fixtures.raw_tables(spark, act, customers, acq))
    assert got[1] == 1 and got[2] == 1  # customers: repeated id, NULL id
    assert got[3] == 1 and got[4] == 1  # acq_orders: repeated id, NULL id
    assert got[6] == 1  # repeated activity row
    assert got[7] == 1  # NULL subscription id
    assert got[8] == 2  # dim_customer repeats customer 1 (two countries) and 2 (two categories)
    assert got[9] == 1  # the NULL customers row stays in the dimension
    assert got[11] >= 1  # repeated dimension ids repeat mart rows
    assert got[10] == 0


def test_combination_check_on_hand_made_fact(spark):
    fact = spark.createDataFrame(
        [(1, 10, D(2024, 1, 1)), (1, 10, D(2024, 1, 1)), (1, 10, None), (1, 10, None), (2, 20, D(2024, 1, 1))],
        "customer_id long, subscription_id long, subscription_period_start_date date",
    )
    bad = quality.check_unique_combination(
        fact, ["customer_id", "subscription_id", "subscription_period_start_date"]
    ).collect()
    assert sorted((r.subscription_period_start_date is None, r.n_records) for r in bad) == [(False, 2), (True, 2)]


def test_generic_checks(spark):
    df = spark.createDataFrame(
        [(1, D(2024, 1, 2), D(2024, 1, 1)), (1, D(2024, 1, 1), None), (None, D(2024, 1, 1), D(2024, 1, 1))],
        "k long, a date, b date",
    )
    assert quality.check_not_null(df, "k").count() == 1
    assert [tuple(r) for r in quality.check_unique(df, "k").collect()] == [(1, 2)]
    assert quality.check_expression(df, df["b"] >= df["a"]).count() == 1
