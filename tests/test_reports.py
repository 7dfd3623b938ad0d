"""Report helpers on the clean fixture: display formats, options, cohort selection."""

from __future__ import annotations

import datetime as dt

from retentionkit.operators import reports
from retentionkit.plans.models import Models
from tests import fixtures

D = dt.date


def test_monthly_detail_and_kpi_cards(spark):
    mart = Models(fixtures.clean(spark)).monthly_activity
    metrics = reports.monthly_metrics(mart)
    detail = reports.monthly_detail(metrics).collect()
    assert [r["Month"] for r in detail] == [f"2024-0{m}" for m in range(1, 8)]
    july = detail[-1]
    assert (july["Active customers"], july["Retention rate (%)"], july["Churn rate (%)"], july["Acquisition rate (%)"]) == (
        3, 66.7, 33.3, 33.3
    )
    assert detail[0]["Retention rate (%)"] is None
    card = reports.kpi_cards(reports.latest_kpis(metrics)).collect()[0]
    assert (card.active_customers, card.retention, card.churn, card.acquisition) == ("3", "66.7%", "33.3%", "33.3%")
    empty = reports.kpi_cards(reports.latest_kpis(reports.monthly_metrics(mart, month_start=D(2024, 7, 1))))
    assert empty.collect()[0].retention == "—"


def test_filter_options_and_pairs(spark):
    mart = Models(fixtures.clean(spark)).monthly_activity
    opts = reports.filter_options(mart).collect()[0]
    assert opts.countries == ["BR", "DE"]
    assert opts.categories == ["A", "B"]
    assert (opts.min_month, opts.max_month) == (D(2024, 1, 1), D(2024, 7, 1))
    pairs = {tuple(r) for r in reports.dimension_pairs(mart).collect()}
    assert (None, None) in pairs and ("BR", None) in pairs
    assert reports.dimension_values(reports.dimension_pairs(mart), "customer_country").collect()[0].values == ["BR", "DE"]


def test_cohort_selection(spark):
    mart = Models(fixtures.clean(spark)).monthly_activity
    labeled = reports.cohort_labels(reports.cohort_retention(mart, grain="month"), "month")
    chosen = reports.select_cohorts(labeled, ["2024-06", "2024-06", "1999-01"]).collect()
    assert {r.cohort_group for r in chosen} == {D(2024, 6, 1)}
    assert reports.select_cohorts(labeled, []).count() == 0
    years = reports.cohort_labels(reports.cohort_retention(mart), "year").collect()
    assert {r.cohort_label for r in years} == {"2024 (n=7)"}


def test_rate_trend_series(spark):
    mart = Models(fixtures.clean(spark)).monthly_activity
    rows = reports.rate_trend_series(reports.monthly_metrics(mart)).collect()
    assert len(rows) == 7 * 4
    july = [r for r in rows if r.month_start_date == D(2024, 7, 1)]
    assert [r.metric for r in july] == ["Retention rate", "Churn rate", "Acquisition rate", "Reactivation rate"]
    assert abs(july[0].pct - 200 / 3) < 1e-9 and july[3].pct == 0.0
    assert [r.pct for r in rows if r.month_start_date == D(2024, 1, 1)][:2] == [None, None]
