"""Window operators: shifts, running totals, rolling and Gaussian windows, fills, interpolation.

Every operator takes the partition keys ``by`` and a total ``order``; none
opens an unpartitioned window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(by) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def shift(df: DataFrame, by, order, col: str, n: int = 1, out: str | None = None) -> DataFrame:
    w = Window.partitionBy(*_keys(by)).orderBy(order)
    c = F.lag(col, n).over(w) if n >= 0 else F.lead(col, -n).over(w)
    return df.withColumn(out or f"{col}_shift{n}", c)


def cumulative(df: DataFrame, by, order, col: str, fn: str = "sum", out: str | None = None) -> DataFrame:
    """Running sum/min/max/count up to the current row; NULL stays NULL at NULL inputs."""
    w = Window.partitionBy(*_keys(by)).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    agg = {"sum": F.sum, "min": F.min, "max": F.max, "count": F.count}[fn]
    return df.withColumn(out or f"cum_{fn}_{col}", F.when(F.col(col).isNotNull(), agg(col).over(w)))


def rolling(df: DataFrame, by, order, col: str, n: int, fn: str = "avg", min_periods: int | None = None,
            out: str | None = None) -> DataFrame:
    """Trailing ``n``-row window; NULL until ``min_periods`` non-NULL values are in it."""
    w = Window.partitionBy(*_keys(by)).orderBy(order).rowsBetween(-(n - 1), Window.currentRow)
    agg = {"avg": F.avg, "sum": F.sum, "min": F.min, "max": F.max, "std": F.stddev_samp}[fn]
    mp = n if min_periods is None else min_periods
    return df.withColumn(out or f"roll_{fn}_{col}", F.when(F.count(col).over(w) >= mp, agg(col).over(w)))


def rolling_centred(df: DataFrame, by, order: Sequence[str], col: str, half_width: int, part: Column, out: str = "centre_mean",
                    n_out: str = "n_window", min_periods: int = 1) -> DataFrame:
    """Mean of ``col`` over each row and up to ``half_width`` rows on either side of it, and how
    many those are; the mean is NULL below ``min_periods``.

    ``part`` must never fall with ``order``, as a day does with a time.  Each part of a group is
    sorted on its own, and only rows near its borders meet those of its neighbours, so one long
    group is spread over many tasks.
    """
    keys = _keys(by)

    def averaged(rows: DataFrame, *within: str) -> DataFrame:
        w = Window.partitionBy(*within).orderBy(*order).rowsBetween(-half_width, half_width)
        return rows.withColumns({n_out: F.count(F.lit(1)).over(w).cast("int"), out: F.avg(col).over(w)})

    w = Window.partitionBy(*keys, "_part")
    rows = df.withColumn("_part", part).withColumn("_edge", F.least(
        F.row_number().over(w.orderBy(*order)), F.row_number().over(w.orderBy(*[F.desc(c) for c in order]))))
    inner = averaged(rows, *keys, "_part").where(F.col("_edge") > half_width)
    edges = averaged(rows.where(F.col("_edge") <= 2 * half_width), *keys).where(F.col("_edge") <= half_width)
    return inner.unionByName(edges).withColumn(out, F.when(F.col(n_out) >= min_periods, F.col(out))).drop("_part", "_edge")


def gaussian_smooth(df: DataFrame, by, order, col: str, half_width: int = 3, std: float = 2.0,
                    out: str = "smooth") -> DataFrame:
    """Centred Gaussian-weighted mean over rows at offsets ``-half_width..half_width``;
    missing neighbours at the ends drop out and the weights are renormalised."""
    w = Window.partitionBy(*_keys(by)).orderBy(order)
    num, den = F.lit(0.0), F.lit(0.0)
    for k in range(-half_width, half_width + 1):
        wk = math.exp(-(k * k) / (2.0 * std * std))
        v = F.col(col) if k == 0 else (F.lag(col, -k).over(w) if k < 0 else F.lead(col, k).over(w))
        num = num + F.coalesce(v * wk, F.lit(0.0))
        den = den + F.when(v.isNotNull(), F.lit(wk)).otherwise(F.lit(0.0))
    return df.withColumn(out, num / den)


def fill_forward(df: DataFrame, by, order, col: str, out: str | None = None, limit: int | None = None) -> DataFrame:
    lo = Window.unboundedPreceding if limit is None else -limit
    w = Window.partitionBy(*_keys(by)).orderBy(order).rowsBetween(lo, Window.currentRow)
    return df.withColumn(out or col, F.last(col, ignorenulls=True).over(w))


def fill_backward(df: DataFrame, by, order: str, col: str, out: str | None = None, limit: int | None = None) -> DataFrame:
    """Next non-NULL value; written as a running frame in descending order, which Spark
    evaluates in one pass (a frame ending at unbounded following is re-evaluated per row)."""
    lo = Window.unboundedPreceding if limit is None else -limit
    w = Window.partitionBy(*_keys(by)).orderBy(F.desc(order)).rowsBetween(lo, Window.currentRow)
    return df.withColumn(out or col, F.last(col, ignorenulls=True).over(w))


def interpolate_linear(df: DataFrame, by, pos: str, col: str, out: str = "filled") -> DataFrame:
    """Linear interpolation by numeric position between the nearest known neighbours;
    gaps before the first or after the last known value stay NULL."""
    keys = _keys(by)
    known = F.when(F.col(col).isNotNull(), F.struct(F.col(pos).alias("p"), F.col(col).alias("v")))
    before = Window.partitionBy(*keys).orderBy(pos).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # the next known value as a running frame in descending order (one pass, not per row)
    after = Window.partitionBy(*keys).orderBy(F.desc(pos)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = df.withColumn("_prev", F.last(known, ignorenulls=True).over(before)).withColumn(
        "_next", F.last(known, ignorenulls=True).over(after)
    )
    frac = (F.col(pos) - F.col("_prev.p")) / (F.col("_next.p") - F.col("_prev.p"))
    val = F.when(F.col(col).isNotNull(), F.col(col)).otherwise(
        F.col("_prev.v") + (F.col("_next.v") - F.col("_prev.v")) * frac
    )
    return d.withColumn(out, val).drop("_prev", "_next")


def row_index(df: DataFrame, by: Sequence[str], order) -> Column:
    return F.row_number().over(Window.partitionBy(*by).orderBy(order))


def global_cumsum(df: DataFrame, order: str, cols: Sequence[str], buckets: int = 64,
                  suffix: str = "_before") -> DataFrame:
    """Totals of ``cols`` over all rows with a smaller ``order`` value, for a frame with
    one row per distinct ``order`` value.

    A whole-table ordered window would run in one task.  Instead the rows are
    split into ``buckets`` value ranges at approximate quantiles, each range's
    totals are offset by the ranges before it (a table of ``buckets`` rows),
    and the running sum is taken within each range in parallel.
    """
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(F.col(order).cast("double"), probs, 10000).alias("b")).collect()[0]["b"] or []
    edges = sorted(set(float(b) for b in bounds if b is not None))
    arr = F.array(*[F.lit(e) for e in edges]) if edges else F.array().cast("array<double>")
    d = df.withColumn("_bkt", F.size(F.filter(arr, lambda e: e < F.col(order).cast("double"))))
    tot = d.groupBy("_bkt").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    wb = Window.orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offs = tot.select("_bkt", *[F.coalesce(F.sum(f"_t_{c}").over(wb), F.lit(0)).alias(f"_o_{c}") for c in cols])
    w = Window.partitionBy("_bkt").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.join(F.broadcast(offs), on="_bkt")
    for c in cols:
        d = d.withColumn(f"{c}{suffix}", F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(w), F.lit(0)))
    return d.drop("_bkt", *[f"_o_{c}" for c in cols])


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> list[float | None]:
    """Exact quantiles with linear interpolation (NULLs skipped; ``None`` without values).

    They are read off running counts per distinct value, so no task holds the column.
    """
    counts = df.select(F.col(col).cast("double").alias("x")).where("x is not null").groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    n = counts.agg(F.sum("c")).first()[0]
    if not n:
        return [None] * len(probs)
    places = [p * (n - 1) for p in probs]
    upto = F.col("c_before") + F.col("c")
    at = [F.min(F.when(upto > k, F.col("x"))) for p in places for k in (math.floor(p), math.ceil(p))]
    found = global_cumsum(counts, "x", ["c"]).agg(F.array(*at)).first()[0]
    return [lo + (hi - lo) * (p % 1) for p, lo, hi in zip(places, found[::2], found[1::2])]


def dense_index(df: DataFrame, col: str, out: str = "idx", buckets: int = 64) -> DataFrame:
    """Distinct values of ``col`` numbered 0..n-1 without a single-task window.

    Values are spread over hash buckets, each bucket's size is offset by the
    sizes of the buckets before it (a ``buckets``-row table), and values are
    numbered within their bucket in parallel.
    """
    d = df.select(col).distinct().withColumn("_bkt", F.pmod(F.xxhash64(col), F.lit(buckets)))
    sizes = d.groupBy("_bkt").agg(F.count(F.lit(1)).alias("_n"))
    offs = sizes.select("_bkt", F.coalesce(F.sum("_n").over(Window.orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    w = Window.partitionBy("_bkt").orderBy(col)
    return d.join(F.broadcast(offs), on="_bkt").select(col, (F.col("_off") + F.row_number().over(w) - 1).cast("int").alias(out))


def group_index(df: DataFrame, by: Sequence[str], key: str, out: str = "idx", buckets: int = 64) -> DataFrame:
    """Number the rows of each ``by`` group 0..n-1 in a repeatable hash order of ``key``.

    A group as large as a third of the table is still numbered in parallel:
    rows are spread over hash buckets within the group, bucket sizes become
    offsets (``buckets`` rows per group), and each bucket is numbered on its own.
    """
    keys = list(by)
    d = df.withColumn("_h", F.xxhash64(key)).withColumn("_bkt", F.pmod(F.col("_h"), F.lit(buckets)))
    sizes = d.groupBy(*keys, "_bkt").agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offs = sizes.select(*keys, "_bkt", F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_off"))
    w = Window.partitionBy(*keys, "_bkt").orderBy("_h", key)
    return d.join(offs, on=keys + ["_bkt"]).withColumn(out, F.col("_off") + F.row_number().over(w) - 1).drop("_h", "_bkt", "_off")


def percent_of_total(df: DataFrame, cols: Sequence[str], by=None) -> DataFrame:
    """Share of the column total (per group when ``by`` is given); totals are aggregated
    and joined back rather than computed in an unpartitioned window."""
    keys = _keys(by) if by is not None else []
    tot = df.groupBy(*keys).agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    j = df.crossJoin(F.broadcast(tot)) if not keys else df.join(tot, on=keys)
    for c in cols:
        j = j.withColumn(f"{c}_share", F.col(c) / F.col(f"_t_{c}"))
    return j.drop(*[f"_t_{c}" for c in cols])


def pct_change(df: DataFrame, by, order, col: str, n: int = 1) -> DataFrame:
    """Absolute and relative change from ``n`` rows earlier; NULL ratio on a zero base."""
    w = Window.partitionBy(*_keys(by)).orderBy(order)
    prev = F.lag(col, n).over(w)
    return df.withColumn(f"{col}_diff", F.col(col) - prev).withColumn(f"{col}_pct", F.try_divide(F.col(col) - prev, prev))


def waterfall(df: DataFrame, order: str, amount: str, label: str) -> DataFrame:
    """Start and end level of each step plus a final total row (steps in ``order``)."""
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    steps = df.select(label, order, amount, F.coalesce(F.sum(amount).over(w), F.lit(0)).alias("start"))
    steps = steps.withColumn("end", F.col("start") + F.col(amount))
    total = df.agg(F.lit("Total").alias(label), F.max(order).alias(order), F.sum(amount).alias(amount))
    total = total.select(label, (F.col(order) + 1).alias(order), amount, F.lit(0).alias("start"), F.col(amount).alias("end"))
    return steps.unionByName(total)
