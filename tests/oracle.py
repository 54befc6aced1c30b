"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in row)


def assert_same_rows(df, data_dir: str, sql: str, rel_tol: float = 1e-9):
    """Multiset equality of rows, columns matched by name."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert sorted(df.columns) == sorted(cols), (df.columns, cols)
    got = [tuple(r[c] for c in cols) for r in df.collect()]
    norm_got = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    norm_exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(norm_got) == len(norm_exp), (len(norm_got), len(norm_exp))
    for g, e in zip(norm_got, norm_exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-9), _show(g, e)
            else:
                assert a == b, _show(g, e)


def _show(got, expected, width=300):
    return repr(got)[:width], repr(expected)[:width]
