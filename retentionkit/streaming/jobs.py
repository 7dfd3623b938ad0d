"""The streaming jobs.

Sources are folders where activity files land (CSV exports, or Parquet).
Each ``start_*`` function returns the started ``StreamingQuery``; the
``*_result`` functions read what the job has committed so far.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from retentionkit.config import DEFAULT_WINDOW
from retentionkit.functions.coverage import WORD, bit_range, mask_has_day
from retentionkit.operators import staging
from retentionkit.plans import incremental
from retentionkit.plans.build import RAW_DATABASE
from retentionkit.schemas import ACTIVITY
from retentionkit.sources.csv import CSV_OPTIONS
from retentionkit.streaming.sinks import latest_result, replace_writer


def activity_stream(spark: SparkSession, landing: str, fmt: str = "csv", files_per_batch: int | None = None) -> DataFrame:
    """Activity rows from files landing in ``landing``, read with the declared schema.

    CSV files are parsed by position with FAILFAST: a file with an
    unparseable value fails its micro-batch, so none of its rows is written.
    """
    reader = spark.readStream.schema(ACTIVITY)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "csv":
        return reader.options(**CSV_OPTIONS).csv(landing)
    return reader.format(fmt).load(landing)


def _start(df: DataFrame, checkpoint: str, name: str, **kw) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).queryName(name)
    if kw.get("available_now", True):
        writer = writer.trigger(availableNow=True)
    if "output_mode" in kw:
        writer = writer.outputMode(kw["output_mode"])
    if "foreach_batch" in kw:
        writer = writer.foreachBatch(kw["foreach_batch"])
        return writer.start()
    return writer.format("parquet").option("path", kw["path"]).start()


# --- ingest ------------------------------------------------------------------------


def start_activity_ingest(
    spark: SparkSession,
    landing: str,
    table_folder: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Append every landed file's rows to the raw activity table, exactly once.

    The file sink commits each micro-batch in its metadata log together with
    the source offsets in the checkpoint, so a restart neither loses nor
    repeats a file.  With one file per micro-batch a bad file stops the job
    after all earlier files are committed; more files, or None for all that
    have landed, work off a backlog faster.
    """
    rows = activity_stream(spark, landing, "csv", files_per_batch=files_per_batch)
    return _start(rows, checkpoint, "activity_ingest", path=table_folder, available_now=available_now)


def ingested_activity(spark: SparkSession, table_folder: str) -> DataFrame:
    """Rows committed by the ingest job (the sink's metadata log hides uncommitted files)."""
    return spark.read.schema(ACTIVITY).parquet(table_folder)


def publish_ingested_activity(spark: SparkSession, table_folder: str, database: str = RAW_DATABASE) -> DataFrame:
    """Make the ingested rows the raw activity table, which then follows the ingest job."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"DROP TABLE IF EXISTS {database}.activity")
    return spark.catalog.createTable(f"{database}.activity", path=table_folder, source="parquet", schema=ACTIVITY)


# --- quality counters ------------------------------------------------------------------

QUALITY_CHECKS = ["null_subscription_id", "inverted_period", "repeated_rows", "rows"]


def start_quality_counts(
    spark: SparkSession, rows: DataFrame, result_folder: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running data-quality counters over the activity stream.

    The state has a row for each customer's subscription: how many rows it has,
    how many of them are inverted, and its distinct periods as one number each.
    So it holds far fewer rows than the stream, and a row repeated at any time is
    recognised.  The totals of each micro-batch replace one small result.
    """
    # NULL dates count as a day that no calendar has
    start, end = (F.coalesce(F.unix_date(day), F.lit(-(1 << 31))).cast("long") for day in ("from_date", "to_date"))
    subscriptions = rows.groupBy("customer_id", "subscription_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("to_date") < F.col("from_date")).alias("inverted"),
        F.collect_set(F.shiftleft(start, 32).bitwiseOR(end.bitwiseAND((1 << 32) - 1))).alias("periods"),
    )
    write = replace_writer(result_folder)

    def write_totals(batch: DataFrame, batch_id: int) -> None:
        totals = {
            "null_subscription_id": F.sum(F.when(F.col("subscription_id").isNull(), F.col("n"))),
            "inverted_period": F.sum("inverted"),
            "repeated_rows": F.sum(F.col("n") - F.size("periods")),
            "rows": F.sum("n"),
        }
        write(batch.agg(*(total.alias(check) for check, total in totals.items())), batch_id)

    return _start(
        subscriptions,
        checkpoint,
        "quality_counts",
        output_mode="complete",
        foreach_batch=write_totals,
        available_now=available_now,
    )


def quality_counts_result(spark: SparkSession, result_folder: str) -> DataFrame:
    """``check, violations`` from the latest committed counters."""
    schema = T.StructType([T.StructField(check, T.LongType()) for check in QUALITY_CHECKS])
    totals = latest_result(spark, result_folder, schema).agg(*(F.sum(check).alias(check) for check in QUALITY_CHECKS))
    return totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(k).alias("check"), F.coalesce(F.col(k), F.lit(0)).cast("long").alias("violations"))
                    for k in QUALITY_CHECKS
                ]
            )
        ).alias("c")
    ).select("c.check", "c.violations")


# --- distinct active customers per month ---------------------------------------------------


def start_active_customers_by_month(
    spark: SparkSession,
    rows: DataFrame,
    result_folder: str,
    checkpoint: str,
    lo: dt.date = DEFAULT_WINDOW.calendar_start,
    hi: dt.date = DEFAULT_WINDOW.calendar_end,
    available_now: bool = True,
) -> StreamingQuery:
    """Distinct customers with a covered day, per calendar month, kept current as rows arrive.

    The state has one row for each customer, whose months are bits of a few
    numbers.  Rows are folded into these before they are shuffled, and late rows
    simply set bits of old months.  The per-month counts (one row per calendar
    month) are worked out from all customers' bits and replace one small result
    per micro-batch.
    """
    first_day, last_day = F.greatest("from_date", F.lit(lo)), F.least("to_date", F.lit(hi))
    covers = F.col("customer_id").isNotNull() & (F.col("to_date") >= F.col("from_date")) & (last_day >= first_day)

    def month_number(day: Column) -> Column:
        return F.year(day) * 12 + F.month(day) - (lo.year * 12 + lo.month)

    words = range(((hi.year - lo.year) * 12 + hi.month - lo.month) // WORD + 1)
    months = rows.where(covers).select("customer_id", month_number(first_day).alias("first"), month_number(last_day).alias("last"))
    customers = months.groupBy("customer_id").agg(
        *(F.bit_or(bit_range(F.col("first") - w * WORD, F.col("last") - w * WORD)).alias(f"w{w}") for w in words)
    )
    write = replace_writer(result_folder)

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        each = batch.select(F.posexplode(F.array(*(f"w{w}" for w in words))).alias("w", "bits"))
        sums = each.groupBy("w").agg(F.array(*(F.sum(mask_has_day(F.col("bits"), i)) for i in range(WORD))).alias("n"))
        counts = sums.select("w", F.posexplode("n").alias("i", "active_customers")).where("active_customers > 0")
        month = F.add_months(F.lit(lo.replace(day=1)), F.col("w") * WORD + F.col("i")).alias("month_start_date")
        write(counts.select(month, "active_customers"), batch_id)

    return _start(
        customers,
        checkpoint,
        "active_customers_by_month",
        output_mode="complete",
        foreach_batch=write_counts,
        available_now=available_now,
    )


def active_customers_by_month_result(spark: SparkSession, result_folder: str) -> DataFrame:
    schema = T.StructType(
        [T.StructField("month_start_date", T.DateType()), T.StructField("active_customers", T.LongType())]
    )
    return latest_result(spark, result_folder, schema)


# --- the mart, kept current ----------------------------------------------------------------


def start_monthly_activity(
    spark: SparkSession,
    rows: DataFrame,
    customers: DataFrame,
    acq_orders: DataFrame,
    store: incremental.MartStore,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the mart in ``store`` as activity arrives, late rows included.

    Each micro-batch is merged into the store (see
    :class:`retentionkit.plans.incremental.MartStore`): its days and
    earliest starts are folded into the stored summaries and the touched
    customers' mart is worked out anew.  A late row with an old start therefore moves
    cohort months, day counts and flags of earlier months, and a same-start
    row with a later end extends the covered days.  A replayed batch merges
    to the same state, so a restart from the checkpoint neither loses nor
    double-counts anything.
    """
    if not store.exists(spark):
        store.initialize(spark)
    stg_customers = staging.stg_customers(customers)
    stg_acq = staging.stg_acq_orders(acq_orders)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(spark, batch, stg_customers, stg_acq)

    return _start(rows, checkpoint, "monthly_activity", foreach_batch=merge, available_now=available_now)
