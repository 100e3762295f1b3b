"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.8g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, con, sql: str, columns: list[str] | None = None) -> None:
    cols = columns or spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in cols if c not in names]
    assert not missing, f"reference SQL lacks columns {missing}"
    idx = [names.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"row differs:\n  got  {g}\n  want {w}"


def beside(written, name: str):
    """The table ``name`` that a job wrote into the same folder as its rows."""
    folder = written.inputFiles()[0].rsplit("/rows/", 1)[0]
    return written.sparkSession.read.parquet(f"{folder}/{name}")


def canon(rows) -> list[tuple]:
    """Rows as a sorted list of tuples, nulls ordered first, NaN made comparable."""
    def cell(v):
        if isinstance(v, float) and math.isnan(v):
            return (1, "NaN")
        return (0, v) if v is not None else (-1, 0)
    return sorted((tuple(r) for r in rows), key=lambda r: tuple(cell(v) for v in r))
