"""Comparison helpers for query results."""

from __future__ import annotations

import math


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def close(a, b, tol=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, con, sql, tol=1e-6):
    got = sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)
    rel = con.execute(sql)
    assert [d[0] for d in rel.description] == df.columns
    want = sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert close(g, w, tol), (g, w)
