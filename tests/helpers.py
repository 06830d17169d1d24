"""Compare a Spark result with DuckDB SQL over the same Parquet tables (test helper)."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

os.environ.setdefault("TZ", "UTC")


def duck(source: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(source, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else (0.0 if v == 0 else v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for x in row:
        if isinstance(x, float) and not math.isinf(x):
            out.append((1, "", round(x, 5)))
        else:
            out.append((0 if x is not None else 2, str(x), 0.0))
    return tuple(out)


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return _close(b, a, tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=_sort_key)


def rows_of_sql(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_sort_key)


def compare(df, source: str, sql: str, tol: float = 1e-6, columns=None) -> tuple[bool, str]:
    """Rows of ``df`` against the rows of ``sql`` run by DuckDB over the tables in ``source``;
    floats agree within ``tol`` (relative or absolute)."""
    columns = columns or df.columns
    con = duck(source)
    got = rows_of_spark(df, columns)
    want = rows_of_sql(con, sql, columns)
    if len(got) != len(want):
        return False, f"spark {len(got)} rows, sql {len(want)} rows; first spark {got[:2]}; first sql {want[:2]}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, tol)]
    if not bad:
        return True, f"{len(got)} rows equal"
    return False, f"{len(bad)} of {len(got)} rows differ, e.g. spark {bad[0][0]} sql {bad[0][1]}"
