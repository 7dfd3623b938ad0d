"""Comparison helpers: Spark results against DuckDB statements or brute force."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

RAW_TABLES = ("customers", "activity", "acq_orders")


def duck_on(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm_value(v, digits: int):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, list):
        return tuple(v)
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm_value(v, digits) for v in r) for r in rows)


def assert_same_bag(got_rows, expected_rows, digits: int = 9) -> None:
    got, exp = normalise(got_rows, digits), normalise(expected_rows, digits)
    if got != exp:
        only_got = list((got - exp).items())[:5]
        only_exp = list((exp - got).items())[:5]
        raise AssertionError(
            f"bags differ: {sum(got.values())} vs {sum(exp.values())} rows; "
            f"only in result: {only_got}; only expected: {only_exp}"
        )


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _projection(schema) -> str:
    cols = []
    for f in schema.fields:
        name = '"' + f.name + '"'
        if f.dataType.typeName() in ("double", "float"):
            cols.append(f"round({name}, 9) AS {name}")
        else:
            cols.append(name)
    return ", ".join(cols)


def assert_matches_sql(df, sql: str, con: duckdb.DuckDBPyConnection, scratch: str) -> None:
    """Compare a Spark result with a SQL statement as bags, inside DuckDB.

    The Spark result is written to Parquet and both sides are compared with
    EXCEPT ALL in each direction, doubles rounded to nine decimals.
    """
    path = f"{scratch}/result.parquet"
    df.write.mode("overwrite").parquet(path)
    proj = _projection(df.schema)
    got = f"SELECT {proj} FROM read_parquet('{path}/*.parquet')"
    names = ", ".join('"' + f.name + '"' for f in df.schema.fields)
    exp = f"SELECT {proj} FROM (SELECT * FROM ({sql}) AS e({names}))"
    n_got = con.execute(f"SELECT count(*) FROM ({got})").fetchone()[0]
    n_exp = con.execute(f"SELECT count(*) FROM ({exp})").fetchone()[0]
    extra = con.execute(f"SELECT * FROM (({got}) EXCEPT ALL ({exp})) LIMIT 5").fetchall()
    missing = con.execute(f"SELECT * FROM (({exp}) EXCEPT ALL ({got})) LIMIT 5").fetchall()
    assert not extra and not missing and n_got == n_exp, (
        f"{n_got} vs {n_exp} rows; only in result: {extra}; only expected: {missing}"
    )
