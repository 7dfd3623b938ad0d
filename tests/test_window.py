"""The as-of date and the calendar are parameters of every model."""

from __future__ import annotations

import datetime as dt

import pytest

from retentionkit.config import ReportWindow
from retentionkit.plans.models import Models
from tests import fixtures

D = dt.date


def test_window_validation():
    with pytest.raises(ValueError):
        ReportWindow(calendar_start=D(2015, 1, 2))
    with pytest.raises(ValueError):
        ReportWindow(calendar_end=D(2029, 12, 30))
    w = ReportWindow(as_of=D(2024, 2, 10))
    assert (w.as_of_month, w.last_reported_month, w.last_reported_day) == (D(2024, 2, 1), D(2024, 2, 1), D(2024, 2, 29))


def test_earlier_as_of_cuts_at_month_grain(spark):
    mart = Models(fixtures.clean(spark), ReportWindow(as_of=D(2024, 4, 15))).monthly_activity.collect()
    assert {r.customer_id for r in mart} == {1, 2, 3, 4}
    assert max(r.month_start_date for r in mart) == D(2024, 4, 1)
    april = {r.customer_id: r.active_days for r in mart if r.month_start_date == D(2024, 4, 1)}
    # days after the as-of date in its own month still count
    assert april == {1: 0, 2: 0, 3: 1, 4: 30}


def test_shorter_calendar_drops_earlier_months(spark):
    window = ReportWindow(calendar_start=D(2024, 3, 1))
    mart = Models(fixtures.clean(spark), window).monthly_activity.collect()
    c1 = sorted((r.month_start_date, r.active_days, r.is_acquisition, r.is_churn) for r in mart if r.customer_id == 1)
    # customer 1's cohort (January) predates the calendar: its first row is March, with no lag
    assert c1[0] == (D(2024, 3, 1), 14, False, False)
    assert c1[1] == (D(2024, 4, 1), 0, False, True)
