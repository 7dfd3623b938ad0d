"""Typed CSV reading for the raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Options of the raw exports: one header row, columns by position, ISO dates,
# RFC 4180 quoting (a quote inside a field is doubled).  FAILFAST makes any
# value that does not parse as its declared type fail the read instead of
# turning into NULL.
CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "true",
    "mode": "FAILFAST",
    "dateFormat": "yyyy-MM-dd",
    "quote": '"',
    "escape": '"',
    "multiLine": "false",
}


def load_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export with a declared schema; empty fields and ``""`` become NULL."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
