"""Comparison of a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["ratings_log", "movies", "rating_lines", "movie_lines"]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(df, folder: str, sql: str, rel=1e-9):
    """Row sets equal, columns by name, doubles within a relative tolerance."""
    cols, expected = duckdb_rows(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    got.sort(key=_key)
    expected = sorted(expected, key=_key)
    for g, e in zip(got, expected):
        for name, a, b in zip(cols, g, e):
            if hasattr(b, "tzinfo") and b is not None and a is not None:
                assert a.timestamp() == b.timestamp(), (name, g, e)
                continue
            assert _close(a, b, rel=rel), (name, g, e)
