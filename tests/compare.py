"""Order-insensitive comparison of a Spark result with a pandas frame."""

import datetime as dt
import math
from decimal import Decimal

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if getattr(v, "tzinfo", None) is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0:
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 6) if isinstance(x, float) else x) for x in row)


def rows_of(frame: pd.DataFrame, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for _, r in frame.iterrows()), key=lambda r: _key(r))


def assert_same_rows(spark_rows, expected: pd.DataFrame, cols, rel=1e-6, abs_=1e-9):
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in spark_rows), key=lambda r: _key(r))
    exp = rows_of(expected, cols)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        for c, a, b in zip(cols, g, e):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, f"{c}: {g} vs {e}"
                else:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_), f"{c}: {a} != {b} in {g} vs {e}"
            else:
                assert a == b, f"{c}: {a!r} != {b!r} in {g} vs {e}"
