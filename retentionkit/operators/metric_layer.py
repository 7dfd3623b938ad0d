"""Every retention metric by month, quarter and year, for all customers and each segment.

One definition serves all grains: a customer is active in a period that holds an
active month, and lost in a period without one that follows a period with one.
The metrics can't be added up from months, since a customer counts once a period.
So each customer's months are first folded into bits, a row for each year, from
which every period of the year and the one before it can be read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentionkit.operators.reports import COUNT_COLUMNS, RATE_COLUMNS, with_rates

SEGMENT = ["segment_type", "customer_country", "taxonomy_business_category_group"]
#: The months in a period of each grain.
GRAINS = {"month": 1, "quarter": 3, "year": 12}


def _periods() -> Column:
    """A year's periods, with their months as bits 12 to 23 and those of the period before, which may reach into bits 0 to 11."""
    return F.array(
        *(
            F.struct(
                F.lit(grain).alias("grain"),
                F.lit(first + 1).alias("first_month"),
                F.lit(((1 << n) - 1) << (12 + first)).alias("now"),
                F.lit(((1 << n) - 1) << (12 + first - n)).alias("before"),
            )
            for grain, n in GRAINS.items()
            for first in range(0, 12, n)
        )
    )


def _customer_years(mart: DataFrame) -> DataFrame:
    """Per customer, country, category and year: the months with rows, active ones and the acquisition month.

    Each is a number whose bits 12 to 23 stand for January to December, and bits 0 to
    11 for the months of the year before.
    """
    bit = F.call_function("shiftleft", F.lit(1 << 12), F.month("month_start_date") - 1)
    months = {"held": bit, "active": F.when(F.col("is_active"), bit), "acquired": F.when(F.col("is_acquisition"), bit)}
    own = ["customer_id", *SEGMENT[1:]]
    years = mart.select(*own, F.year("month_start_date").alias("year"), *(m.alias(c) for c, m in months.items())).groupBy(*own, "year").agg(
        *(F.coalesce(F.bit_or(c), F.lit(0)).alias(c) for c in months)
    )
    # at most one row for each year of the calendar
    order = Window.partitionBy(*own).orderBy("year")
    follows = F.lag("year").over(order) == F.col("year") - 1

    def with_year_before(column: str) -> Column:
        return F.col(column).bitwiseOR(F.when(follows, F.shiftright(F.lag(column).over(order), 12)).otherwise(0))

    return years.select(*own, "year", "acquired", with_year_before("held").alias("held"), with_year_before("active").alias("active"))


def _segment_years(years: DataFrame) -> DataFrame:
    """The rows of :func:`_customer_years` per segment: all customers, a country, a category and both.

    A customer with several countries or categories has a row for each, which are
    united where a segment holds more than one.  Hardly any has, so rows are
    multiplied by segment only after that.
    """
    country, category = SEGMENT[1:]

    def segment(kind: str, used: list[str], others: list[str]) -> Column:
        same = Window.partitionBy("customer_id", "year", *used).orderBy(*others)
        whole = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        return F.struct(
            F.lit(kind).alias(SEGMENT[0]),
            *((F.col(c) if c in used else F.lit(None).cast("string")).alias(c) for c in SEGMENT[1:]),
            *(F.bit_or(c).over(whole).alias(c) for c in ("acquired", "held", "active")),
            (F.row_number().over(same) == 1).alias("first"),
        )

    both = F.struct(F.lit("both").alias(SEGMENT[0]), *SEGMENT[1:], "acquired", "held", "active", F.lit(True).alias("first"))
    segments = years.select(
        "year",
        segment("all", [], [country, category]).alias("all"),
        segment("country", [country], [category]).alias("country"),
        segment("category", [category], [country]).alias("category"),
        both.alias("both"),
    )
    return segments.select("year", F.explode(F.array("all", "country", "category", "both")).alias("own")).where("own.first").select("year", "own.*")


def metric_layer(mart: DataFrame) -> DataFrame:
    """Counts of distinct customers and the four rates per grain, period and segment.

    `grain` is 'month', 'quarter' or 'year' and `period_start` the period's first
    day.  `segment_type` is 'all', 'country', 'category' or 'both'; dimensions that
    it doesn't use are NULL, and NULL is also a value of those it uses.  A customer is
    new in the period of the acquisition month, lost in one without an active month
    after one with such, and back in one with an active month after one that has
    rows but no active month.  Rates are those of the monthly trend, set against the
    period before.  The latest quarter and year count the months they have so far.
    The mart holds every month of a customer from the first on.
    """

    def some(months: str, period: str) -> Column:
        return F.col(months).bitwiseAND(F.col(period)) != 0

    periods = _segment_years(_customer_years(mart)).select("*", F.explode(_periods()).alias("period")).select("*", "period.*")
    active, was_active = some("active", "now"), some("active", "before")
    counts = periods.where(some("held", "now")).groupBy(
        "grain", *SEGMENT, F.make_date("year", "first_month", F.lit(1)).alias("month_start_date")
    ).agg(
        F.count_if(active).alias("active_customers"),
        F.count_if(some("acquired", "now")).alias("new_customers"),
        F.count_if(active & some("held", "before") & ~was_active).alias("reactivated_customers"),
        F.count_if(~active & was_active).alias("churned_customers"),
    )
    return with_rates(counts, ["grain", *SEGMENT]).select(
        "grain", F.col("month_start_date").alias("period_start"), *SEGMENT, *COUNT_COLUMNS, *RATE_COLUMNS
    )
