"""Audits on hand-built rows: snapshot tails, status gaps, orphans."""

from __future__ import annotations

import datetime as dt

from retentionkit.operators import audits, profiles, staging
from retentionkit.plans.models import Models
from tests import fixtures

D = dt.date


def test_snapshot_tail_reconciliation(spark):
    # made-up exports: one period re-exported while running near the data end, one corrected long ago
    rows = [
        (1, 10, D(2024, 8, 1), D(2024, 8, 5)),
        (1, 10, D(2024, 8, 1), D(2024, 8, 12)),
        (1, 10, D(2024, 8, 1), D(2024, 8, 31)),
        (2, 20, D(2023, 3, 1), D(2023, 3, 31)),
        (2, 20, D(2023, 3, 1), D(2023, 3, 20)),
        (3, 30, D(2024, 8, 16), D(2024, 9, 15)),
        (3, 30, D(2024, 8, 16), D(2024, 9, 15)),
    ]
    act = staging.stg_activity(fixtures.raw_tables(spark, rows, [], []).activity)
    got = {r.customer_id: r for r in audits.snapshot_tail_reconciliation(act).collect()}
    assert set(got) == {1, 2, 3}
    # exact repeats of one end are not disagreements, but the tail is listed whole
    assert (got[3].resolution, got[3].activity_rows, got[3].distinct_ends) == ("ordinary", 2, 1)
    assert (got[1].activity_rows, got[1].distinct_ends, got[1].earliest_end, got[1].kept_end) == (
        3, 3, D(2024, 8, 5), D(2024, 8, 31)
    )
    assert got[1].resolution == "snapshot" and got[1].kept_length_days == 31
    assert got[2].resolution == "correction" and got[2].kept_end == D(2023, 3, 31)


def test_status_gap_audit_on_clean_fixture(spark):
    m = Models(fixtures.clean(spark))
    got = {r.customer_id: r for r in audits.status_gap_audit(m.dim_customer, m.activity_periods, D(2024, 7, 24)).collect()}
    # customers 7 and 8 hold only periods after the as-of date; 3 and 6 are covered on it
    assert set(got) == {7, 8}
    assert got[8].next_start == D(2024, 7, 28) and got[8].latest_end == D(2024, 8, 16)


def test_orphans_on_clean_fixture(spark):
    m = Models(fixtures.clean(spark))
    orphans = audits.orphan_activity_customers(m.stg_activity, m.stg_customers).collect()
    assert [(r.customer_id, r.activity_rows, r.subscriptions) for r in orphans] == [(9, 1, 1)]
    acq = audits.orphan_acquisition_orders(m.stg_acq_orders, m.stg_customers).collect()
    assert [tuple(r) for r in acq] == [(9, "A")]


def test_gaps_look_back_to_the_latest_end(spark):
    # a short period inside a long one, then a renewal the day after the long one ends
    rows = [
        (1, 10, D(2024, 1, 1), D(2024, 1, 31)),
        (1, 10, D(2024, 1, 5), D(2024, 1, 6)),
        (1, 10, D(2024, 2, 1), D(2024, 2, 29)),
        (1, 10, D(2024, 3, 11), D(2024, 3, 31)),
    ]
    fact = Models(fixtures.raw_tables(spark, rows, [], [])).subscription_periods
    assert {r.gap_days: r.renewals for r in profiles.period_gap_profile(fact).collect()} == {-27: 1, 0: 1, 10: 1}
