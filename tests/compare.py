"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import defaultdict


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{f}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _plain(v):
    """Comparable form of a non-float value; timestamps lose their zone (both are UTC)."""
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _split(row):
    key = tuple(("f", None) if isinstance(v, float) else ("v", _plain(v)) for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return key, floats


def _float_order(v: float):
    return (0, 0.0) if math.isnan(v) else (1, v)


def _close(x: float, y: float) -> bool:
    if math.isnan(x) or math.isnan(y):
        return math.isnan(x) and math.isnan(y)
    if math.isinf(x) or math.isinf(y):
        return x == y
    return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)


def same_rows(a: list[tuple], b: list[tuple]) -> str | None:
    """None when both are the same multiset of rows (doubles within 1e-9), else a message."""
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    ga, gb = defaultdict(list), defaultdict(list)
    for r in a:
        k, f = _split(r)
        ga[repr(k)].append(f)
    for r in b:
        k, f = _split(r)
        gb[repr(k)].append(f)
    if ga.keys() != gb.keys():
        only_a = sorted(set(ga) - set(gb))[:5]
        only_b = sorted(set(gb) - set(ga))[:5]
        return f"rows only in first: {only_a}; only in second: {only_b}"
    for k in ga:
        fa = sorted(ga[k], key=lambda t: tuple(map(_float_order, t)))
        fb = sorted(gb[k], key=lambda t: tuple(map(_float_order, t)))
        if len(fa) != len(fb):
            return f"{k}: {len(fa)} vs {len(fb)} rows"
        for x, y in zip(fa, fb):
            if not all(_close(p, q) for p, q in zip(x, y)):
                return f"{k}: {x} vs {y}"
    return None


def assert_same_rows(df, sql: str, folder: str, ordered: bool = False) -> None:
    """Same columns and the same multiset (or sequence) of rows as the reference SQL."""
    s_cols = df.columns
    s_rows = [tuple(r) for r in df.collect()]
    d_cols, d_rows = duckdb_rows(sql, folder)
    assert s_cols == d_cols, (s_cols, d_cols)
    if ordered:
        assert len(s_rows) == len(d_rows)
        for x, y in zip(s_rows, d_rows):
            assert same_rows([x], [y]) is None, (x, y)
        return
    msg = same_rows(s_rows, d_rows)
    assert msg is None, msg
