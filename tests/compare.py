"""Compare a Spark result with a DuckDB reference query over the same
Parquet tables, as multisets of rows with a float tolerance."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("businesses", "users", "reviews")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (bool,)):
        return bool(v)
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return str(v)


def _key(row):
    return tuple((0, "") if x is None else (1, x) if isinstance(x, str) else (2, round(x, 6))
                 if isinstance(x, float) else (3, str(x)) for x in row)


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=_key)


def close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, sql: str, data_dir: str) -> int:
    """Raises AssertionError on any difference; returns the row count."""
    columns = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    con = duck(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_raw = [dict(zip(names, r)) for r in res.fetchall()]
    assert set(names) >= set(columns), (names, columns)
    want = rows_of(want_raw, columns)
    assert len(got) == len(want), f"rows: spark {len(got)} vs duckdb {len(want)}"
    for g, w in zip(got, want):
        assert all(close(x, y) for x, y in zip(g, w)), f"spark {g} vs duckdb {w}"
    return len(got)
