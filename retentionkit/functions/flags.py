"""Lifecycle flags and the customer status rule, under SQL three-valued logic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values of dim_customer.customer_status.
STATUS_ACTIVE = "Active"
STATUS_EXPIRED = "Expired"
STATUS_INACTIVE = "Inactive"


def customer_status(join_date: Column, last_end: Column, as_of: dt.date) -> Column:
    """``Inactive`` without a join date; ``Active`` when as_of <= latest end; else ``Expired``.

    Only the latest end is looked at, so a customer in a gap on ``as_of`` or
    with only future periods is ``Active``; a NULL latest end gives ``Expired``.
    """
    return (
        F.when(join_date.isNull(), F.lit(STATUS_INACTIVE))
        .when(F.lit(as_of) <= last_end, F.lit(STATUS_ACTIVE))
        .otherwise(F.lit(STATUS_EXPIRED))
    )


def is_reactivation(is_active: Column, is_acquisition: Column, prev_active_days: Column) -> Column:
    """Active, not the acquisition month, and the previous month fully empty."""
    return is_active & ~is_acquisition & (prev_active_days == 0)


def is_churn(is_active: Column, prev_active_days: Column) -> Column:
    """Inactive after an active previous month; fires once per dormant spell."""
    return ~is_active & (prev_active_days > 0)
