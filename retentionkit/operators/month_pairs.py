"""How many customers two months have in common, from one small summary per month.

A month's summary is a theta sketch of its active customers.  Sketches can be
intersected and united, so any two months can be compared without going back to
the mart, also months that are years apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Binary logarithm of the customers a sketch remembers.  With 65,536 the usual error is 0.4% of the
#: customers in either month, and a sketch takes half a megabyte at most; smaller months are exact.
SKETCH_SIZE = 16
#: Tasks that the pairs are spread over; each pair costs a merge of two sketches.
TASKS = 64


def month_summaries(mart: DataFrame) -> DataFrame:
    """`month_start_date` and `customers`, a sketch of the customers active in that month.

    Repeated rows of a customer count once.  Sketches are filled on the map side,
    so the shuffle carries one per month and task.
    """
    active = mart.where("is_active AND customer_id IS NOT NULL")
    return active.groupBy("month_start_date").agg(F.theta_sketch_agg("customer_id", SKETCH_SIZE).alias("customers"))


def month_pair_overlap(summaries: DataFrame) -> DataFrame:
    """Estimated customers active in both and in either month, for every two months with a summary.

    Returns `first_month`, the later `second_month`, `active_in_both_estimate`
    and `active_in_either_estimate`.
    """
    # one array of months, bounded by the calendar
    months = summaries.agg(F.array_sort(F.collect_set("month_start_date")).alias("months"))
    later = F.filter("months", lambda m: m > F.col("first_month"))
    pairs = (
        months.select("months", F.explode("months").alias("first_month"))
        .select("first_month", F.explode(later).alias("second_month"))
        .repartition(TASKS, "first_month", "second_month")
    )

    def sketches(month: str, name: str) -> DataFrame:
        # half a megabyte a month at most, so the whole calendar can be broadcast
        return F.broadcast(summaries.select(F.col("month_start_date").alias(month), F.col("customers").alias(name)))

    both = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    either = F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_SIZE))
    return (
        pairs.join(sketches("first_month", "a"), "first_month")
        .join(sketches("second_month", "b"), "second_month")
        .select(
            "first_month",
            "second_month",
            both.alias("active_in_both_estimate"),
            either.alias("active_in_either_estimate"),
        )
    )
