"""retentionkit: subscription retention analytics on Spark DataFrames.

The library turns three raw exports of a subscription business -- customers,
subscription renewal periods ("activity") and the category of each customer's
acquiring order -- into a customer dimension, a calendar, a renewal-period fact
and a customer-by-month activity mart, and computes retention, churn,
acquisition, reactivation and cohort reports from them.

Every operator is a plain function from DataFrames to a DataFrame that
neither collects to the driver nor caches; the caller owns the SparkSession
and decides what to persist.  The publishing, incremental and streaming jobs
write their outputs and say where they bring anything to the driver (never
more than a bounded list, such as the buckets a merge touches).
"""

from retentionkit.config import (
    DEFAULT_AS_OF,
    CALENDAR_START,
    CALENDAR_END,
    ReportWindow,
)

__all__ = ["DEFAULT_AS_OF", "CALENDAR_START", "CALENDAR_END", "ReportWindow"]
