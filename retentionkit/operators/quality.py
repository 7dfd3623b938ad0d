"""Data-quality assertions.

Each check returns the violating rows or keys; an empty result means the
assertion passes.  ``quality_report`` runs the eleven assertions of the
published build and reports one failure count per check, whether it passes
or fails.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL, all columns, repeats kept."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring on more than one row, with their row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combinations occurring on more than one row; NULLs group together."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1)


def check_expression(df: DataFrame, expression: Column) -> DataFrame:
    """Rows where ``expression`` is false; a NULL result passes."""
    return df.where(~expression)


def check_period_order(stg_activity: DataFrame) -> DataFrame:
    """Activity rows whose period ends before it starts (NULL dates pass)."""
    return check_expression(stg_activity, F.col("to_date") >= F.col("from_date"))


def repeated_months(df: DataFrame, key: str, month: str) -> DataFrame:
    """One row with the number of combinations of ``key`` and date on more than one row, as ``failures``.

    Made for tables with a row for each month: a year's months are counted side by
    side, so a key takes a row for each year and day of the month.  Any date is
    told from any other, and NULLs group together.
    """
    date = F.col(month)
    # a NULL date has no year, so that it can't meet a January
    number = F.coalesce(F.month(date), F.lit(1))
    counts = [F.count_if(number == i).alias(f"_{i}") for i in range(1, 13)]
    years = df.groupBy(key, F.year(date).alias("_year"), F.dayofmonth(date).alias("_day")).agg(*counts)
    repeated = F.size(F.filter(F.array(*(f"_{i}" for i in range(1, 13))), lambda n: n > 1))
    return years.agg(F.coalesce(F.sum(repeated), F.lit(0)).cast("long").alias("failures"))


@dataclass(frozen=True)
class Assertion:
    check_id: int
    model: str
    kind: str  # "unique", "not_null", "order", "combination" or "months", a combination of a key and a month
    columns: tuple[str, ...]
    #: The first columns by which rows are brought together, for tables whose rows don't repeat:
    #: counting them before they are moved would only take memory.
    dealt_by: int = 0


# The eleven assertions of the published build, in report order.
ASSERTIONS = (
    Assertion(1, "stg_customers", "unique", ("customer_id",)),
    Assertion(2, "stg_customers", "not_null", ("customer_id",)),
    Assertion(3, "stg_acq_orders", "unique", ("customer_id",)),
    Assertion(4, "stg_acq_orders", "not_null", ("customer_id",)),
    Assertion(5, "stg_activity", "order", ("from_date", "to_date")),
    Assertion(6, "stg_activity", "combination", ("customer_id", "subscription_id", "from_date", "to_date")),
    Assertion(7, "stg_activity", "not_null", ("subscription_id",)),
    Assertion(8, "dim_customer", "unique", ("customer_id",)),
    Assertion(9, "dim_customer", "not_null", ("customer_id",)),
    Assertion(
        10,
        "fct_customer_subscription_period",
        "combination",
        ("customer_id", "subscription_id", "subscription_period_start_date"),
        dealt_by=2,
    ),
    Assertion(11, "fct_customer_monthly_activity", "months", ("customer_id", "month_start_date")),
)


def failures(assertion: Assertion, df: DataFrame) -> DataFrame:
    """One row ``(check_id, model, failures)`` for an assertion over ``df``."""
    named = [F.lit(assertion.check_id).cast("long").alias("check_id"), F.lit(assertion.model).alias("model"), "failures"]
    if assertion.kind == "months":
        return repeated_months(df, *assertion.columns).select(*named)
    if assertion.kind == "not_null":
        violations = check_not_null(df, assertion.columns[0])
    elif assertion.kind == "unique":
        violations = check_unique(df, assertion.columns[0])
    elif assertion.kind == "combination":
        rows = df.select(*assertion.columns)
        if assertion.dealt_by:
            rows = rows.repartition(*assertion.columns[: assertion.dealt_by])
        violations = check_unique_combination(rows, list(assertion.columns))
    elif assertion.kind == "order":
        start, end = assertion.columns
        violations = check_expression(df, F.col(end) >= F.col(start))
    else:
        raise ValueError(f"unknown assertion kind {assertion.kind!r}")
    return violations.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(*named)


def _model_failures(model: str, assertions: list[Assertion], df: DataFrame) -> DataFrame:
    """Failure counts of all assertions on one model from a single grouped pass.

    The model is grouped once by every column its assertions mention (with
    partial aggregation); not-null, order, unique and combination counts are
    all functions of those groups and their row counts.
    """
    if len(assertions) == 1:
        return failures(assertions[0], df)
    keys: list[str] = []
    for a in assertions:
        keys += [c for c in a.columns if c not in keys]
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    aggs = []
    for a in assertions:
        if a.kind == "not_null":
            expr = F.sum(F.when(F.col(a.columns[0]).isNull(), n).otherwise(0))
        elif a.kind == "order":
            start, end = a.columns
            expr = F.sum(F.when(F.col(end) < F.col(start), n).otherwise(0))
        elif a.kind in ("unique", "combination") and set(a.columns) == set(keys):
            present = F.col(a.columns[0]).isNotNull() if a.kind == "unique" else F.lit(True)
            expr = F.count_if(present & (n > 1))
        else:
            return _union([failures(x, df) for x in assertions])
        aggs.append(F.coalesce(expr, F.lit(0)).cast("long").alias(f"c{a.check_id}"))
    totals = grouped.agg(*aggs)
    return totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(a.check_id).cast("long").alias("check_id"),
                        F.lit(model).alias("model"),
                        F.col(f"c{a.check_id}").alias("failures"),
                    )
                    for a in assertions
                ]
            )
        ).alias("r")
    ).select("r.check_id", "r.model", "r.failures")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(models: dict[str, DataFrame]) -> DataFrame:
    """Failure count of each of the eleven assertions; failures never stop the report.

    Assertions on the same model share one grouped pass over it.
    """
    by_model: dict[str, list[Assertion]] = {}
    for a in ASSERTIONS:
        by_model.setdefault(a.model, []).append(a)
    return _union([_model_failures(m, asserts, models[m]) for m, asserts in by_model.items()])
