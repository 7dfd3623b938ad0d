"""Tables arranged by customer: right whatever the batches, joined and looked up without reading the rest."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from retentionkit import reference_sql
from retentionkit.operators import staging
from retentionkit.plans.by_customer import CustomerTables
from retentionkit.sources.tables import RawTables
from tests.helpers import assert_same_bag, duck_on, rows_of


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profiles_don_t_depend_on_the_batches(spark, request, folder, scratch):
    tables_dir = request.getfixturevalue(folder)
    raw = RawTables.from_parquet(spark, tables_dir)
    tables = CustomerTables(f"{scratch}/tables", "batches", parts=4)
    late = F.pmod(F.hash("from_date", "to_date"), F.lit(3)) == 0
    tables.create(spark, raw.activity.where(~late), staging.stg_customers(raw.customers), staging.stg_acq_orders(raw.acq_orders))
    tables.apply(spark, raw.activity.where(late))
    expected = duck_on(tables_dir).execute(reference_sql.load("customer_profiles")).fetchall()
    assert_same_bag(rows_of(tables.table(spark, "profiles")), expected)

    # rows that were there already change nothing, and only their customer's part is written again
    one = next(row for row in expected if row[0] is not None and row[5])
    before = tables._versions(spark)
    tables.apply(spark, raw.activity.where(F.col("customer_id") == one[0]))
    assert_same_bag(rows_of(tables.table(spark, "profiles")), expected)
    assert sum(version != before[part] for part, version in tables._versions(spark).items()) == 1

    found = tables.profile(spark, one[0])
    assert one in rows_of(found)
    lookup = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*version", lookup), lookup


def test_tables_join_without_a_shuffle(spark, sf001, scratch):
    raw = RawTables.from_parquet(spark, sf001)
    tables = CustomerTables(f"{scratch}/tables", "joined", parts=4)
    tables.create(spark, raw.activity, staging.stg_customers(raw.customers), staging.stg_acq_orders(raw.acq_orders))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        profiles = tables.profiles_of(spark, tables._versions(spark))
        plan = profiles._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
