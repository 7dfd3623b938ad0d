"""Declared schemas of the raw exports and of the published models."""

from pyspark.sql import types as T

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_country", T.StringType()),
    ]
)

ACTIVITY = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("subscription_id", T.LongType()),
        T.StructField("from_date", T.DateType()),
        T.StructField("to_date", T.DateType()),
    ]
)

ACQ_ORDERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("taxonomy_business_category_group", T.StringType()),
    ]
)

RAW_SCHEMAS = {
    "customers": CUSTOMERS,
    "activity": ACTIVITY,
    "acq_orders": ACQ_ORDERS,
}

MART_COLUMNS = [
    "customer_id",
    "month_start_date",
    "first_active_date",
    "cohort_month",
    "months_since_acquisition",
    "customer_country",
    "taxonomy_business_category_group",
    "active_days",
    "non_active_days",
    "is_active",
    "is_acquisition",
    "is_reactivation",
    "is_churn",
]

MART_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("month_start_date", T.DateType()),
        T.StructField("first_active_date", T.DateType()),
        T.StructField("cohort_month", T.DateType()),
        T.StructField("months_since_acquisition", T.LongType()),
        T.StructField("customer_country", T.StringType()),
        T.StructField("taxonomy_business_category_group", T.StringType()),
        T.StructField("active_days", T.LongType()),
        T.StructField("non_active_days", T.LongType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("is_acquisition", T.BooleanType()),
        T.StructField("is_reactivation", T.BooleanType()),
        T.StructField("is_churn", T.BooleanType()),
    ]
)
