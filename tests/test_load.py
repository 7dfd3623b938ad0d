"""Loading CSV exports into raw tables: typed, all rows kept, all-or-nothing, rerunnable."""

from __future__ import annotations

import os

import pytest

from retentionkit.plans import build
from retentionkit.sources.tables import RawTables

# made-up exports for the tests
CUSTOMERS = 'customer_id,customer_country\n1,DE\n1,DE\n2,\n3,""\n4,"Nowhere, ""quoted"""\n,GB\n'
ACTIVITY = "customer_id,subscription_id,from_date,to_date\n1,10,2024-01-01,2024-01-31\n1,10,2024-01-01,2024-01-31\n2,,2024-02-01,\n"
ACQ = "customer_id,taxonomy_business_category_group\n1,Home & Garden\n2,\n"
BAD_ACTIVITY = "customer_id,subscription_id,from_date,to_date\n1,10,2024-01-01,not-a-date\n"


def write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, f"{name}.csv")
    with open(path, "w") as f:
        f.write(text)
    return path


def test_load_keeps_every_row_and_reruns_identically(spark, scratch):
    paths = {
        "customers": write(scratch, "customers", CUSTOMERS),
        "activity": write(scratch, "activity", ACTIVITY),
        "acq_orders": write(scratch, "acq_orders", ACQ),
    }
    wh = os.path.join(scratch, "wh")
    counts = {r.table_name: r.row_count for r in build.load_raw_tables(spark, paths, wh).collect()}
    assert counts == {"customers": 6, "activity": 3, "acq_orders": 2}
    raw = RawTables.from_catalog(spark)
    first = sorted(map(tuple, raw.customers.collect()), key=str)
    assert (4, 'Nowhere, "quoted"') in first
    assert (3, None) in first and (2, None) in first and (None, "GB") in first
    build.load_raw_tables(spark, paths, wh)
    assert sorted(map(tuple, RawTables.from_catalog(spark).customers.collect()), key=str) == first


def test_bad_value_fails_and_leaves_raw_tables_unchanged(spark, scratch):
    good = {
        "customers": write(scratch, "customers", CUSTOMERS),
        "activity": write(scratch, "activity", ACTIVITY),
        "acq_orders": write(scratch, "acq_orders", ACQ),
    }
    wh = os.path.join(scratch, "wh")
    build.load_raw_tables(spark, good, wh)
    bad_dir = os.path.join(scratch, "bad")
    os.makedirs(bad_dir)
    bad = dict(good, activity=write(bad_dir, "activity", BAD_ACTIVITY))
    with pytest.raises(Exception):
        build.load_raw_tables(spark, bad, wh)
    assert RawTables.from_catalog(spark).activity.count() == 3
    assert RawTables.from_catalog(spark).customers.count() == 6


def test_models_read_csv_exports_in_place(spark, scratch):
    from retentionkit.plans.models import Models

    paths = {
        "customers": write(scratch, "customers", CUSTOMERS),
        "activity": write(scratch, "activity", ACTIVITY),
        "acq_orders": write(scratch, "acq_orders", ACQ),
    }
    mart = Models.from_csv(spark, paths).monthly_activity.collect()
    # customer 1 holds one January period (its repeat collapses), customer 2 only a NULL end
    jan = {(r.customer_id, r.month_start_date.isoformat()[:7]): r.active_days for r in mart if r.month_start_date.month == 1}
    assert jan[(1, "2024-01")] == 31
    assert {r.customer_id for r in mart} == {1, 2}
