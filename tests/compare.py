"""Row-set comparison of Spark results with DuckDB results."""

import math


def _norm(v):
    if isinstance(v, float):
        return v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, round(x, 4) if isinstance(x, float) else str(x)) for x in row)


def assert_same_rows(got, expected):
    got = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    expected = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    assert len(got) == len(expected), f"{len(got)} rows vs {len(expected)}"
    for a, b in zip(got, expected):
        assert len(a) == len(b), f"{a} vs {b}"
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-6), f"{a} vs {b}"
            else:
                assert x == y, f"{a} vs {b}"
