"""Row comparison helpers shared by the tests."""

from __future__ import annotations

import math
from collections import Counter


def norm(v, digits: int = 9):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def by_key(df, *key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}
