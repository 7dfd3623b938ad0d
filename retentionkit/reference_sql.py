"""Plain-SQL statements of what some jobs return, used to test them.

Each ``<name>.sql`` file beside the operators states one job's result over the
raw tables ``customers``, ``activity`` and ``acq_orders`` in portable SQL (it
runs on DuckDB).  The statements compute by a different method than the
Spark operators -- for instance they expand periods to single days -- so a
match is evidence that both are right.  A statement may embed another one by
writing ``{{other_name}}`` where a subquery is expected.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_SQL_DIR = Path(__file__).resolve().parent / "operators" / "sql"
_REF = re.compile(r"\{\{\s*([a-z_0-9]+)\s*\}\}")


def available() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))


@cache
def load(name: str) -> str:
    text = (_SQL_DIR / f"{name}.sql").read_text()
    return _REF.sub(lambda m: "(" + load(m.group(1)).rstrip().rstrip(";") + ")", text).rstrip().rstrip(";")
