"""Column selection, derived columns, predicates, binning, sampling and row-wise reductions."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gearbox.operators.window import exact_quantiles, global_cumsum


def select_columns(df: DataFrame, names: Sequence[str] | None = None, like: str | None = None,
                   dtype: str | None = None, drop: bool = False) -> DataFrame:
    """Pick (or drop) columns by name list, substring or Spark type name, keeping schema order."""
    chosen = [
        f.name for f in df.schema.fields
        if (names is None or f.name in names)
        and (like is None or like in f.name)
        and (dtype is None or f.dataType.simpleString() == dtype)
    ]
    if names is not None and like is None and dtype is None and not drop:
        chosen = [n for n in names if n in df.columns]
    return df.drop(*chosen) if drop else df.select(*chosen)


def clean_names(df: DataFrame, case: str = "lower", mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Rename columns: explicit mapping first, then spaces and punctuation to underscores."""
    out = []
    for c in df.columns:
        n = (mapping or {}).get(c, c)
        n = re.sub(r"[^0-9A-Za-z_]+", "_", n.strip()).strip("_")
        n = n.lower() if case == "lower" else n.upper() if case == "upper" else n
        out.append(n)
    return df.toDF(*out)


def slice_period(df: DataFrame, ts: str, start: str, end: str | None = None) -> DataFrame:
    """Rows whose ``ts`` falls in the periods named by partial dates (``2017``, ``2017-2``,
    ``2017-02-03``), both ends inclusive, as a half-open range the scan can prune on."""

    def bounds(text: str) -> tuple[str, str]:
        parts = [int(p) for p in text.split("-")]
        if len(parts) == 1:
            return f"{parts[0]:04d}-01-01", f"{parts[0] + 1:04d}-01-01"
        if len(parts) == 2:
            y, m = parts
            ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
            return f"{y:04d}-{m:02d}-01", f"{ny:04d}-{nm:02d}-01"
        return f"{parts[0]:04d}-{parts[1]:02d}-{parts[2]:02d}", None

    lo, _ = bounds(start)
    e_lo, e_hi = bounds(end or start)
    c = F.col(ts)
    hi = F.date_add(F.lit(e_lo).cast("date"), 1) if e_hi is None else F.lit(e_hi).cast("date")
    return df.where((c >= F.lit(lo).cast("date")) & (c < hi))


def case_when(branches: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """First matching branch wins; values may be literals or columns."""
    expr = None
    for cond, val in branches:
        v = val if isinstance(val, Column) else F.lit(val)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if expr is None else expr.otherwise(d)


def recode(col: str, mapping: Mapping, keep_unmapped: bool = True) -> Column:
    """Dictionary recoding through a map literal; unmapped values stay (or become NULL).
    A value mapped to ``None`` becomes NULL."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    hit = F.try_element_at(m, F.col(col))
    return F.when(F.map_contains_key(m, F.col(col)), hit).otherwise(F.col(col)) if keep_unmapped else hit


def cast_columns(df: DataFrame, types: Mapping[str, str], coerce: bool = True) -> DataFrame:
    """Cast columns; with ``coerce`` bad values become NULL (``try_cast``) instead of failing."""
    cast = (lambda c, t: F.col(c).try_cast(t)) if coerce else (lambda c, t: F.col(c).cast(t))
    return df.select(*[cast(c, types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def narrow_types(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Cast integer columns to the narrowest integer type holding their observed range
    (one aggregation pass for all ranges)."""
    ints = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))]
    cols = [c for c in (cols or ints) if c in ints]
    if not cols:
        return df
    r = df.agg(*[x for c in cols for x in (F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}"))]).first()
    target = {}
    for c in cols:
        lo, hi = r[f"lo_{c}"], r[f"hi_{c}"]
        if lo is None:
            continue
        for t, lim in (("tinyint", 127), ("smallint", 32767), ("int", 2147483647), ("bigint", None)):
            if lim is None or (-lim - 1 <= lo and hi <= lim):
                target[c] = t
                break
    return df.select(*[F.col(c).cast(target[c]).alias(c) if c in target else F.col(c) for c in df.columns])


def cut(col: str, edges: Sequence[float], labels: Sequence[str] | None = None, right: bool = True,
        include_lowest: bool = False) -> Column:
    """Fixed bins: right-closed ``(a, b]`` by default, left-closed ``[a, b)`` with
    ``right=False``; values outside the edges are NULL (the lowest edge itself only
    with ``include_lowest``).  Returns the label or the 0-based bin index."""
    c = F.col(col)
    expr = None
    for i in range(len(edges) - 1):
        a, b = edges[i], edges[i + 1]
        if right:
            inside = ((c > a) | ((c == a) & F.lit(include_lowest and i == 0))) & (c <= b)
        else:
            inside = (c >= a) & (c < b)
        val = F.lit(labels[i]) if labels else F.lit(i)
        expr = F.when(inside, val) if expr is None else expr.when(inside, val)
    return expr


def qcut(df: DataFrame, col: str, q: int, out: str = "bin") -> DataFrame:
    """Equal-frequency bins from exact quantile edges (ties share a bin, so bins can be
    uneven), applied as a ``cut``."""
    edges = sorted(set(exact_quantiles(df, col, [i / q for i in range(q + 1)])))
    return df.withColumn(out, cut(col, edges, right=True, include_lowest=True))


def sample_rows(df: DataFrame, fraction: float, seed: int = 0, key: str | None = None) -> DataFrame:
    """Random rows; with ``key`` the choice is a hash of the key, repeatable however the
    data is partitioned."""
    if key is None:
        return df.sample(fraction=fraction, seed=seed)
    u = (F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1_000_000)) / 1_000_000.0)
    return df.where(u < fraction)


def row_reduce(cols: Sequence[str], fn: str = "sum") -> Column:
    """Across the columns of a row: sum, mean (NULLs skipped), any, all, or max/min."""
    arr = F.array(*[F.col(c) for c in cols])
    vals = F.filter(arr, lambda x: x.isNotNull())
    if fn == "sum":
        return F.aggregate(vals, F.lit(0.0), lambda a, x: a + x)
    if fn == "mean":
        return F.try_divide(F.aggregate(vals, F.lit(0.0), lambda a, x: a + x), F.size(vals))
    if fn == "max":
        return F.greatest(*[F.col(c) for c in cols])
    if fn == "min":
        return F.least(*[F.col(c) for c in cols])
    if fn == "any":
        return F.exists(vals, lambda x: x.cast("boolean"))
    if fn == "all":
        return F.forall(vals, lambda x: x.cast("boolean"))
    raise ValueError(fn)


def update_where(df: DataFrame, pred: Column, values: Mapping[str, object]) -> DataFrame:
    """UPDATE as a new version: rows where ``pred`` is true get ``values``; NULL leaves the row."""
    hit = F.coalesce(pred, F.lit(False))
    return df.select(*[
        F.when(hit, v if isinstance(v, Column) else F.lit(v)).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
        for c, v in ((c, values.get(c)) for c in df.columns)
    ])


def delete_where(df: DataFrame, pred: Column) -> DataFrame:
    """DELETE as a new version; a NULL predicate keeps the row."""
    return df.where(~F.coalesce(pred, F.lit(False)))


def row_positions(df: DataFrame, order: str, out: str = "pos") -> DataFrame:
    """0-based position of every row in ``order`` without a single-task window
    (value ranges with broadcast offsets; ``order`` must be a numeric, unique key)."""
    d = df.withColumn("_one", F.lit(1))
    return global_cumsum(d, order, ["_one"]).withColumnRenamed("_one_before", out).drop("_one")


def slice_rows(df: DataFrame, order: str, start: int, stop: int | None = None, step: int = 1) -> DataFrame:
    """Positional slice ``[start:stop:step]`` by a total order, distributed."""
    p = row_positions(df, order, "_pos")
    cond = (F.col("_pos") >= start) & (F.pmod(F.col("_pos") - start, F.lit(step)) == 0)
    if stop is not None:
        cond = cond & (F.col("_pos") < stop)
    return p.where(cond).drop("_pos")
