"""Staging models: select and cast the raw columns, nothing else.

No trimming, case folding, deduplication or filtering happens here: repeated
rows, NULLs and inverted periods flow through unchanged so that the quality
checks can see them and the downstream models define what they ignore.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stg_customers(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("customer_id").cast("long").alias("customer_id"),
        F.col("customer_country").cast("string").alias("customer_country"),
    )


def stg_activity(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("customer_id").cast("long").alias("customer_id"),
        F.col("subscription_id").cast("long").alias("subscription_id"),
        F.col("from_date").cast("date").alias("from_date"),
        F.col("to_date").cast("date").alias("to_date"),
    )


def stg_acq_orders(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("customer_id").cast("long").alias("customer_id"),
        F.col("taxonomy_business_category_group").cast("string").alias("taxonomy_business_category_group"),
    )
