"""Row comparison between a Spark DataFrame and a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("news", "prices", "lexicon", "modifiers", "watchlist")


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x) if isinstance(x, tuple) else x) for x in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql: str, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def sort_rows(rows, key_len: int):
    return sorted(rows, key=lambda r: (_key(r[:key_len]), _key(tuple(
        round(x, 6) if isinstance(x, float) else x for x in r[key_len:]))))


def assert_same_rows(left, right, key_len: int = 0, rel: float = 1e-9, abs_: float = 1e-9):
    """Equal multisets of rows; floats within tolerance. Rows are sorted by
    their first ``key_len`` values, then the rest."""
    assert len(left) == len(right), f"row counts differ: {len(left)} != {len(right)}"
    a = sort_rows(left, key_len)
    b = sort_rows(right, key_len)
    for x, y in zip(a, b):
        assert len(x) == len(y)
        ok = all(_close(p, q, rel, abs_) for p, q in zip(x, y))
        assert ok, f"rows differ:\n  spark: {x}\n  duckdb: {y}"
