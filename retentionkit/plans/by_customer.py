"""Model tables arranged by customer, kept current for a few customers at a time.

The period fact, the customer dimension, the mart and the profiles are bucketed by
customer, each bucket in a folder of its own (its part).  Joins by customer need no
shuffle, a lookup reads one part, and new activity rewrites only the parts of its
customers.  A part is never changed: its next version is written beside it and
takes over once all four tables have it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentionkit.config import DEFAULT_WINDOW, ReportWindow
from retentionkit.operators import customer_profiles, customers, mart, periods, staging
from retentionkit.schemas import ACTIVITY

#: Activity rows in a part, about; its mart has some ten times as many.
PART_ROWS = 250_000


def parts_for(activity: DataFrame, least: int = 16) -> int:
    """How many parts suit so much activity, so that they stay as small when it grows."""
    return max(least, -(-activity.count() // PART_ROWS))


@dataclass(frozen=True)
class CustomerTables:
    """Tables `<name>_periods`, `_dim_customer`, `_mart` and `_profiles`, with their files below `root`.

    `root` is a new folder for each `create`, and one process at a time applies
    activity.  `parts` is their number (see :func:`parts_for`).
    """

    root: str
    name: str = "by_customer"
    parts: int = 64
    window: ReportWindow = DEFAULT_WINDOW

    def _part(self, customer_id: Column) -> Column:
        # the bucket that Spark puts the customer in, so that a part is one bucket
        return F.pmod(F.hash(customer_id), F.lit(self.parts))

    def _versions(self, spark: SparkSession) -> dict[int, str]:
        """The version that counts for each part."""
        applied = spark.read.parquet(f"{self.root}/applied").groupBy("part").agg(F.max_by("version", "number").alias("version"))
        return {r.part: r.version for r in applied.collect()}

    def _write(self, df: DataFrame, table: str, version: str) -> None:
        placed = df.withColumns({"part": self._part(F.col("customer_id")), "version": F.lit(version)})
        writer = placed.repartition(self.parts, "customer_id").write.mode("append").format("parquet")
        writer = writer.partitionBy("part", "version").bucketBy(self.parts, "customer_id").sortBy("customer_id")
        writer.option("path", f"{self.root}/{table}").saveAsTable(f"{self.name}_{table}")

    def _read(self, spark: SparkSession, table: str, versions: dict[int, str]) -> DataFrame:
        """The rows of some parts; Spark opens no other files."""
        stored = spark.table(f"{self.name}_{table}")
        chosen = F.concat_ws("/", "part", "version").isin([f"{part}/{version}" for part, version in versions.items()])
        return stored.where(chosen).drop("part", "version")

    def table(self, spark: SparkSession, table: str) -> DataFrame:
        """The current rows of `periods`, `dim_customer`, `mart` or `profiles`."""
        return self._read(spark, table, self._versions(spark))

    def profile(self, spark: SparkSession, customer_id: int) -> DataFrame:
        """One customer's profile, read from its part alone."""
        part = spark.range(1).select(self._part(F.lit(customer_id).cast("long"))).first()[0]
        versions = {p: v for p, v in self._versions(spark).items() if p == part}
        return self._read(spark, "profiles", versions).where(F.col("customer_id") == customer_id)

    def create(self, spark: SparkSession, activity: DataFrame, stg_customers: DataFrame, stg_acq_orders: DataFrame) -> None:
        """Build all tables from raw activity rows and the staged customers and acquisition orders."""
        for table in ("periods", "dim_customer", "mart", "profiles"):
            spark.sql(f"DROP TABLE IF EXISTS {self.name}_{table}")
        attributes = customers.customer_attributes(stg_customers, stg_acq_orders)
        self._publish(spark, staging.stg_activity(activity), attributes, list(range(self.parts)), 1)

    def apply(self, spark: SparkSession, activity: DataFrame) -> None:
        """Take in later activity rows.

        Rows may come in any order and more than once: a period's latest end counts
        wherever it arrives.  A run that stops changes nothing and can be repeated.
        """
        batch = staging.stg_activity(activity)
        # at most as many rows as there are parts
        touched = [r.part for r in batch.select(self._part(F.col("customer_id")).alias("part")).distinct().collect()]
        if not touched:
            return
        versions = {part: version for part, version in self._versions(spark).items() if part in touched}
        known = self._read(spark, "periods", versions).select(
            "customer_id",
            "subscription_id",
            F.col("subscription_period_start_date").alias("from_date"),
            F.col("subscription_period_end_date").alias("to_date"),
        )
        number = spark.read.parquet(f"{self.root}/applied").agg(F.max("number")).first()[0] + 1
        attributes = self._read(spark, "dim_customer", versions).select("customer_id", *mart.ATTRIBUTES)
        self._publish(spark, known.unionByName(batch.select(ACTIVITY.fieldNames())), attributes, touched, number)

    def _publish(self, spark: SparkSession, activity: DataFrame, attributes: DataFrame, parts: list[int], number: int) -> None:
        version = uuid.uuid4().hex
        new = dict.fromkeys(parts, version)
        self._write(periods.subscription_periods(activity), "periods", version)
        fact = self._read(spark, "periods", new)
        self._write(customers.with_status(attributes, fact, self.window.as_of), "dim_customer", version)
        dim = self._read(spark, "dim_customer", new)
        self._write(mart.monthly_activity(fact, dim, self.window), "mart", version)
        self._write(self.profiles_of(spark, new), "profiles", version)
        done = spark.createDataFrame([(number, part, version) for part in parts], "number long, part int, version string")
        done.coalesce(1).write.mode("append").parquet(f"{self.root}/applied")

    def profiles_of(self, spark: SparkSession, versions: dict[int, str]) -> DataFrame:
        """Profiles worked out from the other tables' parts, without a shuffle."""
        dim, fact, months = (self._read(spark, table, versions) for table in ("dim_customer", "periods", "mart"))
        return customer_profiles.customer_profiles(dim, fact, months, self.window.as_of)
