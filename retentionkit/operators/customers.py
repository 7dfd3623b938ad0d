"""The customer dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentionkit.config import DEFAULT_AS_OF
from retentionkit.functions.flags import customer_status
from retentionkit.operators.periods import customer_bounds


def customer_attributes(stg_customers: DataFrame, stg_acq_orders: DataFrame) -> DataFrame:
    """Every customers row with its acquisition category (left join; repeats multiply)."""
    acq = stg_acq_orders.select("customer_id", "taxonomy_business_category_group")
    return stg_customers.select("customer_id", "customer_country").join(acq, on="customer_id", how="left")


def dim_customer(
    stg_customers: DataFrame, stg_acq_orders: DataFrame, periods: DataFrame, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Every customers row with acquisition category, join date and status.

    Two left equi-joins on ``customer_id`` (NULL ids never match): repeated
    ids in either input multiply rows, exactly as the joins say.  The join
    date and the latest end come from the periods, so a customer without any
    period is ``Inactive``.  All three inputs are partitioned by the same key,
    so the output stays hash-partitioned by ``customer_id`` and the mart's
    attribute join reuses that partitioning.
    """
    return with_status(customer_attributes(stg_customers, stg_acq_orders), periods, as_of)


def with_status(attributes: DataFrame, periods: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The dimension from rows that already have their country and category."""
    joined = attributes.join(customer_bounds(periods), on="customer_id", how="left")
    return joined.select(
        "customer_id",
        "customer_country",
        "taxonomy_business_category_group",
        F.col("first_start_date").alias("customer_join_date"),
        customer_status(F.col("first_start_date"), F.col("last_end_date"), as_of).alias("customer_status"),
    )
