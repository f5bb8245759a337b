"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df):
    return sorted([tuple(norm(x) for x in r) for r in df.collect()], key=_key)


def same_rows(got, exp, float_slack=1e-6):
    """Multiset equality; floats may differ by ``float_slack`` (rounded means may land on
    either side of a decimal midpoint, so those tests pass 0.1)."""
    if len(got) != len(exp):
        return False
    strip = lambda r: tuple(x for x in r if not isinstance(x, float))
    pool = {}
    for r in exp:
        pool.setdefault(strip(r), []).append(r)
    for r in got:
        cands = pool.get(strip(r), [])
        hit = next((c for c in cands if all(
            (abs(a - b) <= float_slack) if isinstance(a, float) and isinstance(b, float)
            else a == b for a, b in zip(r, c))), None)
        if hit is None:
            return False
        cands.remove(hit)
    return True
