"""Compare a Spark result with a DuckDB run of the SQL that states the job's result."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb

TABLES = ("order_lines", "products", "departments", "events")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, int):
        return float(v)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), places) for x in v.toArray())
    return v


def normalise(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def assert_matches(df, sql: str, data_dir: str, places: int = 6) -> int:
    """Same columns and the same multiset of rows (doubles rounded)."""
    cols, expected = duckdb_rows(sql, data_dir)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    actual = [tuple(r) for r in df.collect()]
    a, e = normalise(actual, places), normalise(expected, places)
    if a != e:
        only_a = list((a - e).items())[:5]
        only_e = list((e - a).items())[:5]
        raise AssertionError(f"{len(actual)} vs {len(expected)} rows; only spark: {only_a}; only duckdb: {only_e}")
    return len(actual)
