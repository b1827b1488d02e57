"""Grouped summaries: frequencies, descriptions, quantiles, correlations, histograms, shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gearbox.operators.joins import broadcast_if_small


def _keys(by) -> list[str]:
    return [] if by is None else ([by] if isinstance(by, str) else list(by))


def value_counts(df: DataFrame, cols: Sequence[str], by=None) -> DataFrame:
    """Frequency, share and running (Pareto) share of each value combination, largest first.

    The running share is ordered over the per-value table, whose size is the
    number of distinct values."""
    keys = _keys(by)
    c = df.groupBy(*keys, *cols).agg(F.count(F.lit(1)).alias("n"))
    part = Window.partitionBy(*keys)
    w = part.orderBy(F.desc("n"), *[F.asc(x) for x in cols]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return c.withColumn("share", F.col("n") / F.sum("n").over(part)).withColumn("cum_share", F.sum("share").over(w))


def quantiles(df: DataFrame, col: str, probs: Sequence[float], by=None, exact: bool = True) -> DataFrame:
    """Linearly interpolated quantiles (exact), or approximate ones for very large groups."""
    keys = _keys(by)
    x = F.col(col).cast("double")
    agg = F.percentile(x, list(probs)) if exact else F.percentile_approx(x, list(probs), 10000)
    out = df.groupBy(*keys).agg(agg.alias("_q"))
    return out.select(*keys, *[F.col("_q")[i].alias(f"q{int(round(p * 100)):02d}") for i, p in enumerate(probs)])


def describe(df: DataFrame, cols: Sequence[str], by=None) -> DataFrame:
    """Count, mean, sample std, min, quartiles, max, standard error, skewness and excess
    kurtosis (population moments) per column, in one aggregation, long format."""
    keys = _keys(by)
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.struct(F.lit(c).alias("column"), F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
                          F.min(x).alias("min"), F.percentile(x, 0.25).alias("q25"), F.percentile(x, 0.5).alias("median"),
                          F.percentile(x, 0.75).alias("q75"), F.max(x).alias("max"),
                          (F.stddev_samp(x) / F.sqrt(F.count(x))).alias("sem"), F.skewness(x).alias("skewness"),
                          F.kurtosis(x).alias("kurtosis")).alias(f"_{len(aggs)}")]
    wide = df.groupBy(*keys).agg(*aggs)
    return wide.select(*keys, F.explode(F.array(*[F.col(f"_{i}") for i in range(len(aggs))])).alias("s")).select(*keys, "s.*")


def corr_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson correlation and sample covariance of every ordered pair
    (diagonal included), from a single aggregation."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa, xb = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
        aggs += [F.count_if(both).alias(f"n{i}"), F.corr(xa, xb).alias(f"r{i}"), F.covar_samp(xa, xb).alias(f"c{i}")]
    row = df.agg(*aggs)
    parts = []
    for i, (a, b) in enumerate(pairs):
        parts.append(f"'{a}', '{b}', n{i}, r{i}, c{i}")
        if a != b:
            parts.append(f"'{b}', '{a}', n{i}, r{i}, c{i}")
    return row.selectExpr(f"stack({len(parts)}, {', '.join(parts)}) as (var_a, var_b, n, corr, cov)")


def top_correlated(df: DataFrame, target: str, cols: Sequence[str], k: int) -> DataFrame:
    """The ``k`` columns most correlated (by absolute value) with ``target``."""
    row = df.agg(*[F.corr(F.col(c).cast("double"), F.col(target).cast("double")).alias(f"r{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', r{i}" for i, c in enumerate(cols))
    long = row.selectExpr(f"stack({len(cols)}, {stack}) as (column, corr)")
    return long.orderBy(F.desc(F.abs("corr")), "column").limit(k)


def histogram(df: DataFrame, col: str, lo: float, hi: float, bins: int, by=None, density: bool = False) -> DataFrame:
    """Counts per equal-width bin (``width_bucket``), every bin listed, optional density.
    The last bin includes its upper edge."""
    keys = _keys(by)
    width = (hi - lo) / bins
    b = F.width_bucket(F.col(col).cast("double"), F.lit(lo), F.lit(hi), F.lit(bins))
    b = F.least(b, F.lit(bins))
    c = df.where((F.col(col) >= lo) & (F.col(col) <= hi)).groupBy(*keys, (b - 1).cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    if keys:
        grid = c.select(*keys).distinct().crossJoin(F.broadcast(grid))
    full = grid.join(c, on=keys + ["bin"], how="left").fillna(0, ["n"])
    full = full.withColumn("lower", F.lit(lo) + F.col("bin") * width).withColumn("upper", F.col("lower") + width)
    if density:
        full = full.withColumn("density", F.col("n") / (F.sum("n").over(Window.partitionBy(*keys)) * width))
    return full


def conditional_ratio(df: DataFrame, by, value: str, pred: Column) -> DataFrame:
    """Share of the group total of ``value`` that meets ``pred``; NULL when the total is 0."""
    g = df.groupBy(*_keys(by)).agg(F.sum(value).alias("total"), F.sum(F.when(pred, F.col(value))).alias("part"))
    return g.withColumn("ratio", F.try_divide(F.coalesce("part", F.lit(0)), F.when(F.col("total") != 0, F.col("total"))))


def arg_extreme(df: DataFrame, by, value: str, payload: Sequence[str], largest: bool = True, tiebreak: str | None = None) -> DataFrame:
    """Payload of the row with the largest (or smallest) ``value`` per group, as a partial
    ``max_by``/``min_by``; ties go to the smaller ``tiebreak``."""
    order = F.struct(F.col(value), -F.col(tiebreak)) if (tiebreak and largest) else (F.struct(F.col(value), F.col(tiebreak)) if tiebreak else F.col(value))
    pick = F.max_by if largest else F.min_by
    g = df.where(F.col(value).isNotNull()).groupBy(*_keys(by)).agg(pick(F.struct(value, *payload), order).alias("_p"))
    return g.select(*_keys(by), "_p.*")


def top_share(df: DataFrame, by, item: str, n: int) -> DataFrame:
    """Share of each group's rows held by its ``n`` most frequent items (ties by item)."""
    keys = _keys(by)
    c = df.groupBy(*keys, item).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(F.desc("_c"), item)
    r = c.withColumn("_r", F.row_number().over(w))
    return r.groupBy(*keys).agg(F.sum("_c").alias("total"), F.sum(F.when(F.col("_r") <= n, F.col("_c")).otherwise(0)).alias("top")).withColumn(
        "share", F.col("top") / F.col("total"))


def filter_groups(df: DataFrame, by, pred_agg: Column) -> DataFrame:
    """Every row of the groups whose aggregate predicate holds (semi-join on passing keys)."""
    keys = _keys(by)
    ok = df.groupBy(*keys).agg(pred_agg.alias("_ok")).where("_ok").select(*keys)
    return df.join(broadcast_if_small(ok), on=keys, how="left_semi")


def box_stats(df: DataFrame, by, col: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers (most extreme values inside the fences) and outlier count."""
    keys = _keys(by)
    x = F.col(col).cast("double")
    q = df.groupBy(*keys).agg(F.count(x).alias("n"), F.percentile(x, 0.25).alias("q1"), F.percentile(x, 0.5).alias("median"),
                              F.percentile(x, 0.75).alias("q3"))
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    j = df.select(*keys, x.alias("_x")).where(F.col("_x").isNotNull()).join(broadcast_if_small(q.select(*keys, "_lo", "_hi")), on=keys)
    w = j.groupBy(*keys).agg(F.min(F.when(F.col("_x") >= F.col("_lo"), F.col("_x"))).alias("low_whisker"),
                             F.max(F.when(F.col("_x") <= F.col("_hi"), F.col("_x"))).alias("high_whisker"),
                             F.count_if((F.col("_x") < F.col("_lo")) | (F.col("_x") > F.col("_hi"))).alias("outliers"))
    return q.drop("_lo", "_hi").join(w, on=keys)


def vif_prune(df: DataFrame, cols: Sequence[str], threshold: float = 10.0) -> tuple[list[str], dict[str, float]]:
    """Drop the column with the highest variance inflation factor until none exceeds
    ``threshold``.  The correlation matrix comes from one aggregation; only the small
    matrix inverse runs locally.  Returns the kept columns and their final factors."""
    import numpy as np

    c = corr_matrix(df, cols).collect()
    r = {(x.var_a, x.var_b): x.corr for x in c}
    keep = list(cols)
    while len(keep) > 1:
        m = np.array([[1.0 if a == b else r[(a, b)] for b in keep] for a in keep])
        vif = np.diag(np.linalg.pinv(m))
        worst = int(np.argmax(vif))
        if vif[worst] <= threshold:
            return keep, dict(zip(keep, vif.tolist()))
        keep.pop(worst)
    return keep, {keep[0]: 1.0} if keep else {}
