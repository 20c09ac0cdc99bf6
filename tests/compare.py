"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(df, root: str, sql: str, columns: list[str] | None = None) -> int:
    """Assert the Spark DataFrame and the SQL give the same multiset of rows."""
    cols, expected = duckdb_rows(root, sql)
    if columns is None:
        columns = df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in columns], (cols, columns)
    got = [tuple(r) for r in df.select(*columns).collect()]
    g, e = normalized(got), normalized(expected)
    if g != e:
        gs, es = set(g), set(e)
        only_g = [r for r in g if r not in es][:5]
        only_e = [r for r in e if r not in gs][:5]
        raise AssertionError(
            f"{len(g)} rows from Spark vs {len(e)} from SQL\n"
            f"only in Spark: {only_g}\nonly in SQL: {only_e}")
    return len(g)
