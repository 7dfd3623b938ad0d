"""Publishing jobs: load the raw exports, rebuild every model, check, refresh.

Every output is written in full to a new folder, and its table is then pointed
at it.  A run that stops at any point leaves the tables whole, and started again
it ends in the same state as one clean run; results that still read an earlier
version stay valid.  Old versions are the operator's to delete.  Each model is written and read back before the next one uses it:
the written table is the lineage cut, so a lost executor costs at most the
stage in flight, never a recomputation of the whole build.  All locations are
given by the caller; :func:`default_warehouse` derives one under the shared
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentionkit.config import DEFAULT_WINDOW, ReportWindow
from retentionkit.operators import calendar, customers, mart, periods, quality, staging
from retentionkit.operators.days import expand_segments
from retentionkit.schemas import MART_COLUMNS, RAW_SCHEMAS
from retentionkit.sources.csv import load_csv
from retentionkit.sources.tables import RawTables
from retentionkit.sources.workspace import (
    fresh_path,
    location_key,
    remove_own_folder,
    shared_path,
    versions,
    write_version,
)

RAW_DATABASE = "raw"
RAW_TABLES = ("customers", "activity", "acq_orders")
STAGING_VIEWS = ("stg_customers", "stg_activity", "stg_acq_orders")
MODEL_TABLES = (
    "fct_customer_subscription_period",
    "dim_customer",
    "dim_date",
    "fct_customer_monthly_activity",
)


#: Month folders that a task keeps open: the months of twenty years.
MART_MONTHS = 240


def default_warehouse(spark: SparkSession, tables_dir: str) -> str:
    return shared_path(spark, "warehouse", location_key(tables_dir))


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count"
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_table(spark: SparkSession, df: DataFrame, name: str, location: str) -> DataFrame:
    """Write ``df`` as a new version below ``location``, point table ``name`` at it and return it."""
    return switch_table(spark, name, write_version(df, location))


def switch_table(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Point table ``name`` at a written version and return it."""
    written = spark.read.parquet(folder)
    if spark.catalog.tableExists(name) and spark.table(name).schema == written.schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{_quoted(folder)}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=folder, source="parquet", schema=written.schema)
    return written


def publish_view(spark: SparkSession, staged: DataFrame, name: str, relation: str | None) -> DataFrame:
    """Publish a staging model as view ``name`` and return it.

    ``relation`` is the raw table's name in SQL; the view is then kept in the
    catalog.  Without it the view lasts as long as the session.
    """
    spark.catalog.dropTempView(name)
    if relation is None:
        staged.createOrReplaceTempView(name)
    else:
        columns = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in staged.schema.fields)
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM {relation}")
    return spark.table(name)


def _quoted(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


# --- load ----------------------------------------------------------------------


def load_raw_tables(spark: SparkSession, csv_paths: dict[str, str], warehouse: str) -> DataFrame:
    """Load the three CSV exports into ``raw.customers``, ``raw.activity`` and ``raw.acq_orders``.

    Every file is first parsed in full into a fresh staging folder; only when
    all three parsed does any raw table get replaced, so an unparseable value
    fails the load and leaves every raw table as it was.  Returns the row
    count of each written table.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {RAW_DATABASE} LOCATION '{_quoted(f'{warehouse}/{RAW_DATABASE}.db')}'")
    staging_root = fresh_path(spark, "staging")
    try:
        staged = {}
        for name in RAW_TABLES:
            folder = f"{staging_root}/{name}"
            load_csv(spark, csv_paths[name], RAW_SCHEMAS[name]).write.mode("overwrite").parquet(folder)
            staged[name] = folder
        counts = []
        for name in RAW_TABLES:
            table = publish_table(
                spark, spark.read.parquet(staged[name]), f"{RAW_DATABASE}.{name}", f"{warehouse}/{RAW_DATABASE}/{name}"
            )
            counts.append(_count(table, name))
    finally:
        remove_own_folder(spark, staging_root)
    # the counts read the written raw tables, not the staging copies
    return _union(counts)


# --- build ---------------------------------------------------------------------


def build_models(
    spark: SparkSession, raw: RawTables, warehouse: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Rebuild staging views, the period fact, both dimensions and the mart; return the mart.

    Order follows the dependencies: the fact from staged activity; the
    customer dimension from staged customers, acquisition orders and the
    written fact; the calendar; the mart from the written fact and the
    written customer dimension.
    """
    stg = {
        "stg_customers": staging.stg_customers(raw.customers),
        "stg_activity": staging.stg_activity(raw.activity),
        "stg_acq_orders": staging.stg_acq_orders(raw.acq_orders),
    }
    for name, df in stg.items():
        publish_view(spark, df, name, raw.relations.get(name.removeprefix("stg_")))
    fact = publish_table(
        spark,
        periods.subscription_periods(spark.table("stg_activity")),
        "fct_customer_subscription_period",
        f"{warehouse}/fct_customer_subscription_period",
    )
    dim = publish_table(
        spark,
        customers.dim_customer(spark.table("stg_customers"), spark.table("stg_acq_orders"), fact, window.as_of),
        "dim_customer",
        f"{warehouse}/dim_customer",
    )
    publish_table(
        spark, calendar.dim_date(spark, window.calendar_start, window.calendar_end), "dim_date", f"{warehouse}/dim_date"
    )
    return publish_table(
        spark,
        mart.monthly_activity(fact, dim, window),
        "fct_customer_monthly_activity",
        f"{warehouse}/fct_customer_monthly_activity",
    ).select(*MART_COLUMNS)


def published_quality_report(spark: SparkSession) -> DataFrame:
    """The eleven assertions over the published views and tables."""
    return quality.quality_report({name: spark.table(name) for name in (*STAGING_VIEWS, *MODEL_TABLES)})


def full_refresh(
    spark: SparkSession, csv_paths: dict[str, str], warehouse: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Load, rebuild, check; return the row count of every published object.

    A failed load raises before any model is replaced.  Failing checks do not
    stop the run; their counts are published as table ``quality_report``.
    """
    load_raw_tables(spark, csv_paths, warehouse)
    build_models(spark, RawTables.from_catalog(spark, RAW_DATABASE), warehouse, window)
    publish_table(spark, published_quality_report(spark), "quality_report", f"{warehouse}/quality_report")
    names = [f"{RAW_DATABASE}.{t}" for t in RAW_TABLES] + list(STAGING_VIEWS) + list(MODEL_TABLES)
    return _union([_count(spark.table(n), n) for n in names])


# --- layouts of the mart ----------------------------------------------------------


def publish_mart_by_month(spark: SparkSession, mart_df: DataFrame, folder: str) -> DataFrame:
    """Write the mart with one folder per ``month_start_date`` and read it back.

    A rerun adds a version, which readers then take.  Readers filtering on the month
    get partition pruning and open only the months they need.  Each task writes
    its customers' rows to all of their months: there is one row for each customer and
    month, by far the most that the job handles, and none of them is shuffled or sorted.
    """
    write_version(mart_df, folder, partition_by=["month_start_date"], open_folders=MART_MONTHS)
    return read_mart_by_month(spark, folder)


def read_mart_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of a mart written by :func:`publish_mart_by_month`."""
    df = spark.read.parquet(versions(spark, folder)[-1])
    return df.withColumn("month_start_date", F.col("month_start_date").cast("date")).select(*MART_COLUMNS)


def publish_customer_day_activity(spark: SparkSession, segments: DataFrame, folder: str) -> DataFrame:
    """Write the day-level activity table, one folder per month, and read it back.

    Takes month-aligned coverage segments
    (:func:`retentionkit.operators.days.customer_day_segments`): they are
    range-partitioned by (month, customer) and only then expanded to days, so
    the shuffle moves segments, not day rows, and each task writes one or a
    few month folders.
    """
    days_df = expand_segments(segments.repartitionByRange("month_start_date", "customer_id"))
    df = spark.read.parquet(write_version(days_df, folder, partition_by=["month_start_date"]))
    return df.select(
        "customer_id", "date_day", F.col("month_start_date").cast("date").alias("month_start_date"), "covering_periods"
    )
