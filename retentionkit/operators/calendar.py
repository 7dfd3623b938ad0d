"""The calendar dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentionkit.config import CALENDAR_END, CALENDAR_START
from retentionkit.functions.dates import iso_weekday, month_start, quarter_start


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` through ``end`` inclusive, column ``date_day``."""
    n_days = (end - start).days + 1
    if n_days < 0:
        raise ValueError("end precedes start")
    return spark.range(n_days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Daily calendar with weekday, weekend flag, month, quarter and year attributes."""
    day = F.col("date_day")
    return date_spine(spark, start, end).select(
        day,
        iso_weekday(day).alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"),
        (F.weekday(day) >= 5).alias("is_weekend"),
        month_start(day).alias("month_start_date"),
        F.last_day(day).alias("month_end_date"),
        F.date_format(day, "MMMM").alias("month_name"),
        quarter_start(day).alias("quarter_start_date"),
        F.year(day).cast("long").alias("year_number"),
    )
