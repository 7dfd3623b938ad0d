"""How many of the next twelve months an active customer will stay active.

At the end of a month three things are known that tell customers apart: how far
their periods reach, how many subscriptions are still running, and how often
these have been renewed.  Customers who were in the same state a year or more
earlier show what became of them, and their average is the forecast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentionkit.operators.coverage import END, START

HORIZON = 12
#: Months that a forecast is learned from, the latest of them a year before it.
HISTORY = 3
#: Customers of the wider group that are added to each state, so that rare states aren't taken at face value.
PRIOR = 10.0
#: Renewal numbers at which customers become more loyal.
LOYALTY = (3, 9, 15, 24)
STATE = ["reach", "running", "loyalty"]


def _month_after(month: dt.date, n: int = 1) -> dt.date:
    at = month.year * 12 + month.month - 1 + n
    return dt.date(at // 12, at % 12 + 1, 1)


def month_end_outlook(periods: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """`month`, `customer_id`, the state's columns and `active_months` for each customer active in each of the months.

    `reach` is a step of the days from the month's end to the last covered day,
    `running` counts the subscriptions covered on or beyond the month's end, up to
    three, and `loyalty` grows with the renewals of the subscriptions active in the month.
    Only periods that started by the month's end count for these.  `active_months`
    is the outcome, the months with a covered day among the twelve that follow.

    `periods` is the period fact.  `months` lie within four years, so that all
    months in question fit in the bits of one number.
    """
    first = min(months)
    if max(months) > _month_after(first, 48):
        raise ValueError("months to look at must lie within four years")
    ends = [_month_after(month) - dt.timedelta(days=1) for month in months]

    def place(day: str) -> Column:
        return (F.year(day) - first.year) * 12 + F.month(day) - first.month

    def bit(at: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), at)

    begin, end = F.greatest(place(START), F.lit(0)), F.least(place(END), F.lit(61))
    valid = periods.where(F.col("customer_id").isNotNull() & (F.col(END) >= F.col(START)))
    known = [
        F.struct(
            F.lit(month).alias("month"),
            F.lit(last).alias("month_end"),
            F.max(F.when(F.col(START) <= F.lit(last), F.col(END))).alias("covered_until"),
            F.max(F.when(F.col(START) <= F.lit(last), F.col("subscription_period"))).alias("renewals"),
        )
        for month, last in zip(months, ends, strict=True)
    ]
    subscriptions = valid.groupBy("customer_id", "subscription_id").agg(
        F.bit_or(F.when(end >= begin, bit(end + 1) - bit(begin)).otherwise(F.lit(0))).alias("covered"),
        F.array(*known).alias("known"),
    )
    customers = (
        subscriptions.select("customer_id", "covered", F.explode("known").alias("at"))
        .select("customer_id", "covered", "at.*")
        .groupBy("customer_id", "month", "month_end")
        .agg(
            F.bit_or("covered").alias("covered"),
            F.max("covered_until").alias("covered_until"),
            F.count_if(F.col("covered_until") >= F.col("month_end")).alias("n_running"),
            F.max(F.when(F.col("covered_until") >= F.col("month"), F.col("renewals"))).alias("renewals"),
        )
    )
    ahead = F.least(F.datediff("covered_until", "month_end"), F.lit(366))
    following = F.call_function("shiftright", F.col("covered"), place("month") + 1).bitwiseAND(F.lit((1 << HORIZON) - 1))
    return customers.where(F.col("covered_until") >= F.col("month")).select(
        "month",
        "customer_id",
        # steps of three days up to a month ahead, then of a month
        F.when(ahead <= 30, F.floor(ahead / 3)).otherwise(10 + F.floor(ahead / 30)).cast("int").alias("reach"),
        F.least("n_running", F.lit(3)).cast("int").alias("running"),
        sum((F.col("renewals") >= n).cast("int") for n in LOYALTY).alias("loyalty"),
        F.bit_count(following).cast("long").alias("active_months"),
    )


def active_months_forecast(
    periods: DataFrame, forecast_months: Sequence[dt.date], last_known: dt.date, history: int = HISTORY
) -> DataFrame:
    """Every customer active in each forecast month with the expected active months among the next twelve.

    Returns `forecast_month`, `customer_id`, `expected_active_months` (0 to 12) and
    `actual_active_months`, NULL where the twelve months go beyond `last_known`.  A
    forecast is learned from `history` months whose twelve following ones ended by
    the forecast month, so periods that start later change nothing.  Without any
    past customer it is six months.
    """
    taught = {month: [_month_after(month, -HORIZON - n) for n in range(history)] for month in forecast_months}
    outlook = month_end_outlook(periods, sorted({*forecast_months, *(m for past in taught.values() for m in past)}))

    # states that occur in the forecast month itself take part without a weight, so that each has a forecast
    uses = [(month, past, past != month) for month, months in taught.items() for past in (month, *months)]
    used = outlook.sparkSession.createDataFrame(uses, "forecast_month date, month date, settled boolean")
    seen = outlook.groupBy("month", *STATE).agg(F.count(F.lit(1)).alias("n"), F.sum("active_months").alias("total"))
    counts = seen.join(F.broadcast(used), "month").groupBy("forecast_month", *STATE).agg(
        *(F.sum(F.when(F.col("settled"), F.col(c)).otherwise(0)).alias(c) for c in ("n", "total"))
    )
    everyone, alike = Window.partitionBy("forecast_month"), Window.partitionBy("forecast_month", "reach")

    def average(window: Window, wider: Column) -> Column:
        return (F.sum("total").over(window) + PRIOR * wider) / (F.sum("n").over(window) + PRIOR)

    overall = F.coalesce(F.try_divide(F.sum("total").over(everyone), F.sum("n").over(everyone)), F.lit(HORIZON / 2))
    expected = (F.col("total") + PRIOR * average(alike, overall)) / (F.col("n") + PRIOR)
    forecasts = counts.select("forecast_month", *STATE, expected.alias("expected_active_months"))

    now = outlook.where(F.col("month").isin(list(forecast_months))).withColumnRenamed("month", "forecast_month")
    settled = F.add_months("forecast_month", HORIZON) <= F.lit(last_known)
    # a few hundred states for each forecast month, whatever the number of customers
    return now.join(F.broadcast(forecasts), ["forecast_month", *STATE]).select(
        "forecast_month", "customer_id", "expected_active_months", F.when(settled, F.col("active_months")).alias("actual_active_months")
    )
