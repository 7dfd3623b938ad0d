"""The monthly activity mart on hand-built fixtures and against plain SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from retentionkit import reference_sql
from retentionkit.operators import reports
from retentionkit.plans import queries
from retentionkit.plans.models import Models
from tests import fixtures
from tests.helpers import assert_same_bag, duck_on, rows_of

D = dt.date

# Expected active days per customer and month (clean fixture), with flags:
# A acquisition, R reactivation, C churn.
CLEAN_GRID = {
    1: ["17 A", "29", "14", "0 C", "0", "0", "0"],
    2: ["1 A", "0 C", "10 R", "0 C", "0", "0", "0"],
    3: [None, None, None, "1 A", "1", "30", "31"],
    4: [None, "29 A", "31", "30", "31", "0 C", "0"],
    6: [None, None, None, None, None, "6 A", "24"],
    8: [None, None, None, None, None, None, "4 A"],
    9: [None, None, None, None, None, "30 A", "0 C"],
}


def test_clean_mart_matches_golden_grid(spark):
    mart = Models(fixtures.clean(spark)).monthly_activity
    rows = {(r.customer_id, r.month_start_date): r for r in mart.collect()}
    expected = {}
    for cid, cells in CLEAN_GRID.items():
        for i, cell in enumerate(cells):
            if cell is None:
                continue
            days, *flag = cell.split()
            expected[(cid, D(2024, i + 1, 1))] = (int(days), flag[0] if flag else "")
    assert set(rows) == set(expected)
    for key, (days, flag) in expected.items():
        r = rows[key]
        assert r.active_days == days, key
        assert r.is_acquisition == (flag == "A"), key
        assert bool(r.is_reactivation) == (flag == "R"), key
        assert bool(r.is_churn) == (flag == "C"), key
        assert r.active_days + r.non_active_days == (key[1].replace(month=key[1].month % 12 + 1) - key[1]).days if key[1].month < 12 else 31
    # the orphan keeps its rows with NULL attributes
    assert rows[(9, D(2024, 6, 1))].customer_country is None
    assert rows[(9, D(2024, 6, 1))].taxonomy_business_category_group is None
    assert rows[(4, D(2024, 2, 1))].taxonomy_business_category_group is None
    assert rows[(4, D(2024, 2, 1))].customer_country == "BR"


def test_clean_monthly_metrics(spark):
    mart = Models(fixtures.clean(spark)).monthly_activity
    got = {r.month_start_date.month: r for r in reports.monthly_metrics(mart).collect()}
    expected = {
        1: (2, 2, 0, 0, None, None, 1.0, 0.0),
        2: (2, 1, 0, 1, 1 / 2, 1 / 2, 1 / 2, 0.0),
        3: (3, 0, 1, 0, 1.0, 0.0, 0.0, 1 / 3),
        4: (2, 1, 0, 2, 1 / 3, 2 / 3, 1 / 2, 0.0),
        5: (2, 0, 0, 0, 1.0, 0.0, 0.0, 0.0),
        6: (3, 2, 0, 1, 1 / 2, 1 / 2, 2 / 3, 0.0),
        7: (3, 1, 0, 1, 2 / 3, 1 / 3, 1 / 3, 0.0),
    }
    assert set(got) == set(expected)
    for m, exp in expected.items():
        assert tuple(got[m])[1:] == pytest.approx(exp), m


def test_filters_lag_after_filtering(spark):
    mart = Models(fixtures.clean(spark)).monthly_activity
    april = reports.monthly_metrics(mart, month_start=D(2024, 4, 1)).orderBy("month_start_date").first()
    assert april.month_start_date == D(2024, 4, 1)
    assert april.retention_rate is None and april.churn_rate is None
    mid = reports.monthly_metrics(mart, month_start=D(2024, 4, 15)).orderBy("month_start_date").first()
    assert mid.month_start_date == D(2024, 5, 1)
    de = {r.month_start_date.month: r for r in reports.monthly_metrics(mart, countries=["DE"]).collect()}
    for m in (5, 6):
        assert de[m].active_customers == 0
        assert de[m].acquisition_rate is None and de[m].reactivation_rate is None
    both = reports.filter_countries(mart, ["DE", "BR"]).select("customer_id").distinct().collect()
    assert {r.customer_id for r in both} == {1, 2, 3, 4, 8}
    none = reports.filter_countries(mart, []).select("customer_id").distinct().collect()
    assert {r.customer_id for r in none} == {1, 2, 3, 4, 6, 8, 9}


def test_latest_kpis(spark):
    mart = Models(fixtures.clean(spark)).monthly_activity
    k = reports.latest_kpis(reports.monthly_metrics(mart)).collect()
    assert len(k) == 1
    assert k[0].active_customers == 3
    assert k[0].retention_rate == pytest.approx(2 / 3)
    assert k[0].churn_rate == pytest.approx(1 / 3)
    assert k[0].acquisition_rate == pytest.approx(1 / 3)
    empty = reports.latest_kpis(reports.monthly_metrics(mart.limit(0))).collect()
    assert empty == []


def test_quarter_cohort_curves(spark):
    mart = Models(fixtures.clean(spark)).monthly_activity
    got = {
        (r.cohort_group, r.months_since_acquisition): (r.active_customers, r.eligible_customers)
        for r in reports.cohort_retention(mart, grain="quarter").collect()
    }
    q1 = [(3, 3), (2, 3), (3, 3), (1, 3), (0, 3), (0, 3), (0, 2)]
    q2 = [(3, 3), (2, 3), (1, 1), (1, 1)]
    expected = {(D(2024, 1, 1), t): v for t, v in enumerate(q1)}
    expected |= {(D(2024, 4, 1), t): v for t, v in enumerate(q2)}
    expected[(D(2024, 7, 1), 0)] = (1, 1)
    assert got == expected
    labels = {
        r.cohort_group: (r.cohort_label, r.cohort_size)
        for r in reports.cohort_labels(reports.cohort_retention(mart, grain="quarter"), "quarter").collect()
    }
    assert labels[D(2024, 1, 1)] == ("2024-Q1 (n=3)", 3)
    assert labels[D(2024, 7, 1)] == ("2024-Q3 (n=1)", 1)


def test_dim_customer_status(spark):
    dim = {r.customer_id: r for r in Models(fixtures.clean(spark)).dim_customer.collect()}
    assert {k: v.customer_status for k, v in dim.items()} == {
        1: "Expired", 2: "Expired", 3: "Active", 4: "Expired",
        5: "Inactive", 6: "Active", 7: "Active", 8: "Active",
    }
    assert dim[1].customer_join_date == D(2024, 1, 15)
    assert dim[5].customer_join_date is None
    from retentionkit.config import ReportWindow

    early = {r.customer_id: r.customer_status for r in Models(fixtures.clean(spark), ReportWindow(as_of=D(2024, 4, 15))).dim_customer.collect()}
    assert early[3] == "Active"  # in a gap on the as-of date, still Active


def test_dirty_mart_rules(spark):
    mart = Models(fixtures.dirty(spark)).monthly_activity
    rows = mart.collect()
    by = {}
    for r in rows:
        by.setdefault(r.customer_id, []).append(r)
    assert {k: len(v) for k, v in by.items()} == {101: 3, 102: 2, 103: 115, None: 2}
    c101 = {r.month_start_date.month: r for r in by[101]}
    assert c101[5].active_days == 0 and c101[5].is_acquisition and c101[5].is_churn is None
    assert c101[7].active_days == 5 and c101[7].is_reactivation is True
    c103 = sorted(by[103], key=lambda r: r.month_start_date)
    first = c103[0]
    assert first.month_start_date == D(2015, 1, 1) and first.months_since_acquisition == 1
    assert first.active_days == 10 and first.is_reactivation is None and not first.is_acquisition
    assert c103[1].is_churn is True
    assert not any(r.is_acquisition for r in c103)
    # NULL customer ids form one customer, which has months but never an active day
    null_rows = sorted(by[None], key=lambda r: r.month_start_date)
    assert [(r.active_days, r.non_active_days, r.is_active) for r in null_rows] == [(0, 30, False), (0, 31, False)]
    assert null_rows[0].is_acquisition and null_rows[0].is_churn is None
    assert null_rows[1].is_churn is False
    dim = {r.customer_id: r.customer_status for r in Models(fixtures.dirty(spark)).dim_customer.collect()}
    assert dim == {101: "Expired", 102: "Expired", 103: "Expired", 104: "Inactive"}


def test_duplicates_and_nested_periods_leave_mart_unchanged(spark):
    base = fixtures.parse_activity(fixtures.CLEAN_ACTIVITY)
    noisy = base + [base[0], base[5], (4, 43, D(2024, 3, 1), D(2024, 3, 2))]
    a = Models(fixtures.clean(spark)).monthly_activity
    b = Models(fixtures.raw_tables(spark, noisy, fixtures.CLEAN_CUSTOMERS, fixtures.CLEAN_ACQ)).monthly_activity
    assert_same_bag(rows_of(a), rows_of(b))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_mart_matches_day_expansion_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = rows_of(queries.monthly_activity(spark, tables_dir))
    expected = duck_on(tables_dir).execute(reference_sql.load("monthly_activity")).fetchall()
    assert_same_bag(got, expected)
