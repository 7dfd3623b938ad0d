"""The chance that an active customer churns next month, learned from the months before.

What is known at the end of a month is how far a customer's periods reach.  A
customer covered beyond the month's end can't churn next month.  For the others
the chance depends on how many days ago the cover ran out: a period that ended
yesterday is mostly renewed, one that ended three weeks ago mostly isn't.  How
often customers in each of these states churned is counted over past months.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentionkit.operators.coverage import END, START

#: The months before a scored one that its chances are learned from.
HISTORY = 12
#: Customers with the overall churn rate that are added to each state, so that rare states aren't taken at face value.
PRIOR = 2.0


def _month_after(month: dt.date, n: int = 1) -> dt.date:
    at = month.year * 12 + month.month - 1 + n
    return dt.date(at // 12, at % 12 + 1, 1)


def month_end_states(periods: DataFrame, months: Sequence[dt.date], last_known: dt.date) -> DataFrame:
    """`month`, `customer_id`, `days_lapsed` and `churned` for each customer active in each of the months.

    `days_lapsed` counts the days from the last covered day to the month's end,
    as known on that day, and is -1 for cover beyond it.  `churned` tells whether
    the next month has no covered day; it is NULL for months after `last_known`.
    Only periods that started by the end of a month count for it.  One pass over
    the periods keeps a date per customer and month, reduced before the shuffle.
    """
    needed = sorted({*months, *map(_month_after, months)})
    ends = {month: _month_after(month) - dt.timedelta(days=1) for month in needed}
    valid = periods.where(F.col("customer_id").isNotNull() & (F.col(END) >= F.col(START)))
    reach = valid.groupBy("customer_id").agg(
        F.array(*(F.max(F.when(F.col(START) <= F.lit(ends[month]), F.col(END))) for month in needed)).alias("reach")
    )

    def state(month: dt.date) -> Column:
        following = _month_after(month)
        return F.struct(
            F.lit(month).alias("month"),
            F.lit(ends[month]).alias("month_end"),
            F.col("reach")[needed.index(month)].alias("reach"),
            (F.col("reach")[needed.index(following)] < F.lit(following)).alias("lapsed_next"),
        )

    states = reach.select("customer_id", F.explode(F.array(*map(state, months))).alias("at")).select("customer_id", "at.*")
    return states.where(F.col("reach") >= F.col("month")).select(
        "month",
        "customer_id",
        F.greatest(F.datediff("month_end", "reach"), F.lit(-1)).alias("days_lapsed"),
        F.when(F.col("month") < F.lit(last_known), F.col("lapsed_next")).alias("churned"),
    )


def churn_risk_scores(
    periods: DataFrame, score_months: Sequence[dt.date], last_known: dt.date, history: int = HISTORY
) -> DataFrame:
    """Every customer active in each scored month with the learned chance of churning in the next one.

    Returns `score_month`, `customer_id`, `churn_probability` and `churned`, what
    happened next (NULL after `last_known`, the last month with an outcome).  A
    month's chances come from the outcomes of the `history` months before it, all
    of them settled by its end, so periods that start later change nothing.
    Without any past outcome the chance is one half.
    """
    months = sorted({_month_after(month, -n) for month in score_months for n in range(history + 1)})
    states = month_end_states(periods, months, last_known)
    seen = states.groupBy("month", "days_lapsed").agg(F.count("churned").alias("n"), F.count_if("churned").alias("lost"))
    past = seen.select(F.explode(F.array(*map(F.lit, score_months))).alias("score_month"), "*").where(
        (F.col("month") < F.col("score_month")) & (F.col("month") >= F.add_months("score_month", -history))
    )
    # every state has a row, also one that no customer was in
    states_of_month = [(month, lapsed, 0, 0) for month in score_months for lapsed in range(-1, 31)]
    unseen = states.sparkSession.createDataFrame(states_of_month, "score_month date, days_lapsed int, n long, lost long")
    counts = past.select(unseen.columns).unionAll(unseen).groupBy("score_month", "days_lapsed").agg(
        F.sum("n").alias("n"), F.sum("lost").alias("lost")
    )
    month = Window.partitionBy("score_month")
    share = F.coalesce(F.try_divide(F.sum("lost").over(month), F.sum("n").over(month)), F.lit(0.5))
    rates = counts.select(
        "score_month", "days_lapsed", ((F.col("lost") + PRIOR * share) / (F.col("n") + PRIOR)).alias("churn_probability")
    )
    now = states.where(F.col("month").isin(list(score_months))).withColumnRenamed("month", "score_month")
    # 32 rows for each scored month, whatever the number of customers
    return now.join(F.broadcast(rates), ["score_month", "days_lapsed"]).select(
        "score_month", "customer_id", "churn_probability", "churned"
    )
