"""Small hand-built inputs with known results.

The clean set covers same-start repeats, renewals, overlaps, a leap February,
one-day periods, gaps that are and are not churn, nested periods, a customer
without activity, one who starts after the as-of month and an orphan.  The
dirty set holds an inverted period, a NULL end, a start before the calendar,
a NULL start and a NULL customer id.  All values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from retentionkit.schemas import ACQ_ORDERS, ACTIVITY, CUSTOMERS
from retentionkit.sources.tables import RawTables

CLEAN_ACTIVITY = """
1,10,2024-01-15,2024-01-31
1,10,2024-01-15,2024-02-14
1,10,2024-02-15,2024-03-14
1,11,2024-02-01,2024-02-20
2,20,2024-01-31,2024-01-31
2,20,2024-03-01,2024-03-10
3,30,2024-04-01,2024-04-01
3,30,2024-05-31,2024-08-16
4,40,2024-02-01,2024-05-31
4,41,2024-02-10,2024-02-12
4,42,2024-03-05,2024-03-06
6,60,2024-06-25,2024-07-24
7,70,2024-08-01,2024-08-16
8,80,2024-07-28,2024-08-16
9,90,2024-06-01,2024-06-30
"""

CLEAN_CUSTOMERS = [(1, "DE"), (2, "DE"), (3, "BR"), (4, "BR"), (5, "DE"), (6, None), (7, "BR"), (8, "DE")]
CLEAN_ACQ = [(1, "A"), (2, "B"), (3, "A"), (5, "A"), (6, "B"), (7, "A"), (8, "B"), (9, "A")]

DIRTY_ACTIVITY = """
101,1,2024-05-20,2024-05-10
101,1,2024-07-01,2024-07-05
102,1,2024-06-01,
103,1,2014-12-20,2015-01-10
104,1,,2024-08-01
,1,2024-06-01,2024-06-30
"""
DIRTY_CUSTOMERS = [(101, "DE"), (102, "DE"), (103, "DE"), (104, "DE")]


def _d(text: str):
    return dt.date.fromisoformat(text) if text else None


def _i(text: str):
    return int(text) if text else None


def parse_activity(text: str) -> list[tuple]:
    rows = []
    for line in text.strip().splitlines():
        c, s, f, t = line.split(",")
        rows.append((_i(c), _i(s), _d(f), _d(t)))
    return rows


def raw_tables(spark, activity_rows, customer_rows, acq_rows) -> RawTables:
    return RawTables(
        customers=spark.createDataFrame(customer_rows, CUSTOMERS),
        activity=spark.createDataFrame(activity_rows, ACTIVITY),
        acq_orders=spark.createDataFrame(acq_rows, ACQ_ORDERS),
    )


def clean(spark) -> RawTables:
    return raw_tables(spark, parse_activity(CLEAN_ACTIVITY), CLEAN_CUSTOMERS, CLEAN_ACQ)


def dirty(spark) -> RawTables:
    return raw_tables(spark, parse_activity(DIRTY_ACTIVITY), DIRTY_CUSTOMERS, [])
