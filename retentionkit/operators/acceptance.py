"""Tell the raw rows that meet the data checks from those to set aside."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What a row must not be, by raw table and name of the check; a NULL date passes.
REFUSED: dict[str, dict[str, str]] = {
    "customers": {"not_null_customer_id": "customer_id IS NULL"},
    "acq_orders": {"not_null_customer_id": "customer_id IS NULL"},
    "activity": {"not_null_subscription_id": "subscription_id IS NULL", "period_order": "to_date < from_date"},
}
#: Columns whose values must belong to a single row.
UNIQUE = {"customers": "customer_id", "acq_orders": "customer_id"}


def graded_rows(df: DataFrame, refused: Mapping[str, str], unique: str | None = None) -> DataFrame:
    """The different rows of `df` with their number of `copies` and a `failed_check`, NULL for rows that pass.

    A row fails the first check of `refused` whose condition is true.  With
    `unique`, all rows fail whose value there is on another, different row, too.
    """
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    failed = [F.when(F.expr(condition), name) for name, condition in refused.items()]
    if unique:
        # NULLs are no rivals; a hash of their rows keeps them from meeting in one task
        apart = F.when(F.col(unique).isNull(), F.xxhash64(*df.columns))
        rivals = F.count(F.lit(1)).over(Window.partitionBy(unique, apart))
        failed.append(F.when(F.col(unique).isNotNull() & (rivals > 1), f"unique_{unique}"))
    return rows.withColumn("failed_check", F.coalesce(*failed, F.lit(None).cast("string")))


def accepted(graded: DataFrame) -> DataFrame:
    """One copy of every row that passes."""
    return graded.where("failed_check IS NULL").drop("copies", "failed_check")


def set_aside(graded: DataFrame) -> DataFrame:
    """The rows not accepted, each with the check it fails and how many `copies` were set aside.

    Of a row that passes, all copies but one fail as `repeated_row`.
    """
    passes = F.col("failed_check").isNull()
    return graded.where(~passes | (F.col("copies") > 1)).withColumns(
        {
            "copies": F.when(passes, F.col("copies") - 1).otherwise(F.col("copies")),
            "failed_check": F.coalesce("failed_check", F.lit("repeated_row")),
        }
    )
