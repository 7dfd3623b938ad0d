"""Build the models from the raw tables, lazily.

``Models`` wires the operators together the way the published build does:
staging views over the raw tables, the period fact, both dimensions and the
mart.  Nothing is executed until the caller acts on a DataFrame; the
publishing job in :mod:`retentionkit.plans.build` writes and reads back each
model to cut lineage.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from retentionkit.config import DEFAULT_WINDOW, ReportWindow
from retentionkit.operators import calendar, customers, mart, periods, staging
from retentionkit.sources.tables import RawTables


@dataclass
class Models:
    raw: RawTables
    window: ReportWindow = DEFAULT_WINDOW

    @classmethod
    def from_dir(cls, spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> "Models":
        return cls(RawTables.from_parquet(spark, tables_dir), window)

    @classmethod
    def from_csv(
        cls, spark: SparkSession, paths: dict[str, str], window: ReportWindow = DEFAULT_WINDOW
    ) -> "Models":
        """Models over the CSV exports read in place (``customers``, ``activity``, ``acq_orders``)."""
        return cls(RawTables.from_csv(spark, paths), window)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw.customers)

    @cached_property
    def stg_activity(self) -> DataFrame:
        return staging.stg_activity(self.raw.activity)

    @cached_property
    def stg_acq_orders(self) -> DataFrame:
        return staging.stg_acq_orders(self.raw.acq_orders)

    @cached_property
    def subscription_periods(self) -> DataFrame:
        return periods.subscription_periods(self.stg_activity)

    @cached_property
    def activity_periods(self) -> DataFrame:
        """Activity renamed to period columns, for day-union and bound computations."""
        return periods.activity_as_periods(self.stg_activity)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return customers.dim_customer(self.stg_customers, self.stg_acq_orders, self.activity_periods, self.window.as_of)

    def dim_date(self, spark: SparkSession) -> DataFrame:
        return calendar.dim_date(spark, self.window.calendar_start, self.window.calendar_end)

    @cached_property
    def monthly_activity_core(self) -> DataFrame:
        return mart.monthly_activity_core(self.activity_periods, self.window)

    @cached_property
    def monthly_activity(self) -> DataFrame:
        return mart.monthly_activity(self.activity_periods, self.dim_customer, self.window)

    def as_dict(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Every model by its published name."""
        return {
            "stg_customers": self.stg_customers,
            "stg_activity": self.stg_activity,
            "stg_acq_orders": self.stg_acq_orders,
            "fct_customer_subscription_period": self.subscription_periods,
            "dim_customer": self.dim_customer,
            "dim_date": self.dim_date(spark),
            "fct_customer_monthly_activity": self.monthly_activity,
        }
