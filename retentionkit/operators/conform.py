"""Spelling variants of the dimension values, merged into their common spelling."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# white space of Unicode: its separators, and the control characters among them
_WHITE_SPACE = r"[\pZ\x09-\x0D\x{85}]+"


def spelling_key(value: str) -> str:
    """What all spelling variants of a value share: its letters without accents, case and white space."""
    bare = "".join(c for c in unicodedata.normalize("NFD", value) if unicodedata.category(c) != "Mn")
    return pc.replace_substring_regex(pa.scalar(bare.upper()), _WHITE_SPACE, "").as_py()


def common_spellings(df: DataFrame, column: str) -> DataFrame:
    """`value` and `spelling` for every value of `column` that has a more common variant.

    The common spelling is the variant on most rows, the smallest by code point
    among equals, exactly as it is stored.  Rows are counted by value first, so
    only distinct values are compared.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [spelling_key(value) for value in batch.column("value").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.string())], ["value", "n", "key"])

    counted = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    variants = counted.mapInArrow(keyed, "value string, n long, key string")
    first = variants.groupBy("key").agg(F.min_by("value", F.struct(-F.col("n"), "value")).alias("spelling"))
    return variants.join(first, "key").where("value != spelling").select("value", "spelling")


def with_common_spellings(df: DataFrame, column: str, counted_in: DataFrame) -> DataFrame:
    """`df` with the values of `column` in the spelling most common in `counted_in`; NULL stays NULL.

    Only the values that change are joined, so the join's right side stays small.
    """
    changed = common_spellings(counted_in, column).select(F.col("value").alias(column), "spelling")
    joined = df.join(changed, column, "left")
    return joined.select(*(F.coalesce("spelling", column).alias(column) if c == column else c for c in df.columns))


def conformed_dim_customer(dim_customer: DataFrame, stg_customers: DataFrame, stg_acq_orders: DataFrame) -> DataFrame:
    """The customer dimension with one spelling for each country and acquisition category.

    Values are variants of each other if they differ only in case, accents or
    white space.  Countries are counted in the customers, categories in the
    acquisition orders; repeated rows stay.
    """
    countries = with_common_spellings(dim_customer, "customer_country", stg_customers)
    return with_common_spellings(countries, "taxonomy_business_category_group", stg_acq_orders)
