"""Properties of the mart on generated input, checked against a brute-force day-set model."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from retentionkit.config import ReportWindow
from retentionkit.operators import reports
from retentionkit.plans.models import Models
from tests import fixtures
from tests.helpers import assert_same_bag, rows_of

WINDOW = ReportWindow(as_of=dt.date(2024, 7, 24))
BASE = dt.date(2023, 11, 1)


@st.composite
def periods(draw):
    rows = []
    for cid in range(1, draw(st.integers(1, 5)) + 1):
        for _ in range(draw(st.integers(1, 6))):
            start = BASE + dt.timedelta(days=draw(st.integers(0, 300)))
            length = draw(st.integers(0, 70))
            rows.append((cid, draw(st.integers(1, 3)), start, start + dt.timedelta(days=length)))
    return rows


@st.composite
def odd_periods(draw):
    """Valid periods plus odd rows: NULL ends and starts, inverted periods, NULL customer ids."""
    rows = draw(periods())
    for _ in range(draw(st.integers(0, 4))):
        cid = draw(st.sampled_from([None, 1, 2, 6]))
        start = BASE + dt.timedelta(days=draw(st.integers(-400, 300)))
        kind = draw(st.sampled_from(["null_end", "null_start", "inverted", "valid"]))
        if kind == "null_end":
            rows.append((cid, 9, start, None))
        elif kind == "null_start":
            rows.append((cid, 9, None, start))
        elif kind == "inverted":
            rows.append((cid, 9, start, start - dt.timedelta(days=draw(st.integers(1, 40)))))
        else:
            rows.append((cid, 9, start, start + dt.timedelta(days=draw(st.integers(0, 40)))))
    return rows


def brute_force(rows, window: ReportWindow):
    """Active days per (customer, month) by listing every covered day; NULL ids are one customer, without active days."""
    days: dict = {}
    first: dict = {}
    for cid, _sid, s, e in rows:
        if s is None:
            continue
        first[cid] = min(first.get(cid, s), s)
        if cid is None or e is None or e < s:
            continue
        d = s
        while d <= e:
            days.setdefault(cid, set()).add(d)
            d += dt.timedelta(days=1)
    out = {}
    for cid, f in first.items():
        m = max(f.replace(day=1), window.calendar_start)
        while m <= window.as_of_month:
            nxt = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
            out[(cid, m)] = sum(1 for d in days.get(cid, ()) if m <= d < nxt)
            m = nxt
    return out


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(periods())
def test_active_days_match_day_sets(spark, rows):
    raw = fixtures.raw_tables(spark, rows, [(c, "DE") for c in {r[0] for r in rows}], [])
    mart = Models(raw, WINDOW).monthly_activity.collect()
    expected = brute_force(rows, WINDOW)
    assert {(r.customer_id, r.month_start_date): r.active_days for r in mart} == expected
    for r in mart:
        nxt = (r.month_start_date.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        assert r.active_days + r.non_active_days == (nxt - r.month_start_date).days
    per_customer = {}
    for r in mart:
        per_customer.setdefault(r.customer_id, []).append(r)
    for cid, rs in per_customer.items():
        assert sum(1 for r in rs if r.is_acquisition) == 1
        acq = next(r for r in rs if r.is_acquisition)
        assert acq.is_active  # the cohort month holds the first start, which covers a day


@SETTINGS
@given(periods())
def test_bridge_balances_and_cohorts_start_at_100(spark, rows):
    raw = fixtures.raw_tables(spark, rows, [(c, "DE") for c in {r[0] for r in rows}], [])
    mart = Models(raw, WINDOW).monthly_activity
    metrics = reports.monthly_metrics(mart).collect()
    for prev, cur in zip(metrics, metrics[1:]):
        assert cur.active_customers == (
            prev.active_customers + cur.new_customers + cur.reactivated_customers - cur.churned_customers
        )
        if prev.active_customers:
            assert abs(cur.retention_rate + cur.churn_rate - 1.0) < 1e-9
    for r in reports.cohort_retention(mart, grain="month").where("months_since_acquisition = 0").collect():
        assert r.retention_pct == 100.0


@SETTINGS
@given(periods(), st.data())
def test_duplicates_and_nested_periods_change_nothing(spark, rows, data):
    extra = [rows[data.draw(st.integers(0, len(rows) - 1))]]
    cid, sid, s, e = rows[data.draw(st.integers(0, len(rows) - 1))]
    if e > s:
        extra.append((cid, sid + 10, s + dt.timedelta(days=1), e))
    customers = [(c, "DE") for c in {r[0] for r in rows}]
    a = Models(fixtures.raw_tables(spark, rows, customers, []), WINDOW).monthly_activity
    b = Models(fixtures.raw_tables(spark, rows + extra, customers, []), WINDOW).monthly_activity
    assert_same_bag(rows_of(a), rows_of(b))


@SETTINGS
@given(odd_periods())
def test_odd_rows_follow_the_day_set_model(spark, rows):
    customers = [(c, "DE") for c in {r[0] for r in rows} if c is not None]
    mart = Models(fixtures.raw_tables(spark, rows, customers, []), WINDOW).monthly_activity.collect()
    assert {(r.customer_id, r.month_start_date): r.active_days for r in mart} == brute_force(rows, WINDOW)
    for r in mart:
        if r.is_acquisition:
            assert r.months_since_acquisition == 0
