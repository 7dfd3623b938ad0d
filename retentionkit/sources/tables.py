"""Read the raw exports from a folder of Parquet files.

Each raw table is one ``<name>.parquet`` file (or folder) under a base
directory.  Reading goes through the declared schema, so the rest of the
library can rely on column names and types; Parquet column pruning and
predicate pushdown still apply to whatever the caller selects or filters.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentionkit.schemas import RAW_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw table, projected and cast to its declared schema."""
    schema = RAW_SCHEMAS[name]
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class RawTables:
    """The three raw exports the models are built from.

    ``relations`` names each of them in SQL, where it has a name that outlives
    the session.
    """

    customers: DataFrame
    activity: DataFrame
    acq_orders: DataFrame
    relations: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_parquet(cls, spark: SparkSession, base_dir: str) -> "RawTables":
        return cls(
            customers=read_raw(spark, base_dir, "customers"),
            activity=read_raw(spark, base_dir, "activity"),
            acq_orders=read_raw(spark, base_dir, "acq_orders"),
            relations={name: f"parquet.`{table_path(base_dir, name).replace('`', '``')}`" for name in RAW_SCHEMAS},
        )

    @classmethod
    def from_csv(cls, spark: SparkSession, paths: dict[str, str]) -> "RawTables":
        """The CSV exports read in place with their declared schemas (see :mod:`retentionkit.sources.csv`)."""
        from retentionkit.sources.csv import load_csv

        return cls(
            customers=load_csv(spark, paths["customers"], RAW_SCHEMAS["customers"]),
            activity=load_csv(spark, paths["activity"], RAW_SCHEMAS["activity"]),
            acq_orders=load_csv(spark, paths["acq_orders"], RAW_SCHEMAS["acq_orders"]),
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str = "raw") -> "RawTables":
        return cls(
            customers=spark.table(f"{database}.customers"),
            activity=spark.table(f"{database}.activity"),
            acq_orders=spark.table(f"{database}.acq_orders"),
            relations={name: f"{database}.{name}" for name in RAW_SCHEMAS},
        )
