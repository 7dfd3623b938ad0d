"""Publish the models only if they pass every data check.

Raw rows that fail a check are set aside and written down with the check they
fail.  All models are built from the other rows as new versions, which nobody
reads yet, and the eleven assertions run over these.  Only when none fails are
the tables switched to the new versions; otherwise they stay as they were.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from retentionkit.config import DEFAULT_WINDOW, ReportWindow
from retentionkit.operators import acceptance, customers, mart, quality
from retentionkit.plans.build import switch_table
from retentionkit.plans.models import Models
from retentionkit.schemas import MART_COLUMNS
from retentionkit.sources.tables import RawTables
from retentionkit.sources.workspace import write_version


class ChecksFailed(RuntimeError):
    """Assertions failed on newly built models, which were therefore not published."""

    def __init__(self, failures: dict[str, int]):
        super().__init__("not published: " + ", ".join(f"{check} has {n} failures" for check, n in failures.items()))
        self.failures = failures


def _accept(spark: SparkSession, raw: RawTables, warehouse: str, activity: DataFrame) -> RawTables:
    """Write the rows set aside as `<table>_set_aside` and return the accepted ones; `activity` is graded already."""
    kept = {}
    for name in acceptance.REFUSED:
        if name == "activity":
            graded = activity
        else:
            graded = spark.read.parquet(write_version(_graded(raw, name), f"{warehouse}/graded/{name}"))
        switch_table(spark, f"{name}_set_aside", write_version(acceptance.set_aside(graded), f"{warehouse}/{name}_set_aside"))
        kept[name] = acceptance.accepted(graded)
    return RawTables(**kept)


def _graded(raw: RawTables, name: str) -> DataFrame:
    return acceptance.graded_rows(getattr(raw, name), acceptance.REFUSED[name], acceptance.UNIQUE.get(name))


def graded_by_subscription(raw: RawTables) -> DataFrame:
    """The graded activity rows, those of a subscription together.

    They are counted before they meet, so a subscription has one row for each pair of dates at most.
    """
    return _graded(raw, "activity").repartition("customer_id", "subscription_id")


def validated_refresh(
    spark: SparkSession, raw: RawTables, warehouse: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Rebuild every model from the raw rows that pass the checks, publish them together and return the mart.

    Raises :class:`ChecksFailed` and publishes no model if an assertion fails
    all the same.  A run that stops earlier publishes none either.

    Activity, by far the largest table, is arranged by subscription once and kept so on
    the executors' disks while the job runs.  The period fact and the checks of activity
    then need no shuffle of their own.
    """
    activity = graded_by_subscription(raw).persist(StorageLevel.DISK_ONLY)
    try:
        folders = _built(spark, _accept(spark, raw, warehouse, activity), warehouse, window)
    finally:
        activity.unpersist()
    for name, folder in folders.items():
        published = switch_table(spark, name, folder)
    return published.select(*MART_COLUMNS)


def _built(spark: SparkSession, accepted: RawTables, warehouse: str, window: ReportWindow) -> dict[str, str]:
    """Write a new version of every model, the mart last, check them all and return their folders by name."""
    built, folders = Models(accepted, window).as_dict(spark), {}

    def write(name: str, df: DataFrame) -> DataFrame:
        folders[name] = write_version(df, f"{warehouse}/{name}")
        built[name] = spark.read.parquet(folders[name])
        return built[name]

    fact = write("fct_customer_subscription_period", built["fct_customer_subscription_period"])
    dim = write("dim_customer", customers.dim_customer(built["stg_customers"], built["stg_acq_orders"], fact, window.as_of))
    write("dim_date", built["dim_date"])
    write("fct_customer_monthly_activity", mart.monthly_activity(fact, dim, window))
    report = quality.quality_report(built).where("failures > 0").collect()
    if report:
        raise ChecksFailed({f"check {r.check_id} of {r.model}": r.failures for r in report})
    return folders
