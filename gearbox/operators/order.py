"""Ranks, top-k, per-group selection, level ordering and set operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gearbox.operators.joins import broadcast_if_small


def _keys(by) -> list[str]:
    return [] if by is None else ([by] if isinstance(by, str) else list(by))


def rank(df: DataFrame, by, col: str, method: str = "average", ascending: bool = True, out: str = "rank") -> DataFrame:
    """Ranks within groups: ``average`` (ties share the mean position), ``min``, ``dense`` or
    ``first``; NULL values stay unranked."""
    keys = _keys(by)
    o = F.col(col).asc() if ascending else F.col(col).desc()
    w = Window.partitionBy(*keys).orderBy(o)
    nn = df.where(F.col(col).isNotNull())
    if method == "min":
        r = F.rank().over(w)
    elif method == "dense":
        r = F.dense_rank().over(w)
    elif method == "first":
        r = F.row_number().over(w)
    else:
        ties = F.count(F.lit(1)).over(Window.partitionBy(*keys, col))
        r = F.rank().over(w) + (ties - 1) / 2.0
    ranked = nn.withColumn(out, r.cast("double"))
    return ranked.unionByName(df.where(F.col(col).isNull()).withColumn(out, F.lit(None).cast("double")))


def top_k(df: DataFrame, col: str, k: int, largest: bool = True, keep_ties: bool = False) -> DataFrame:
    """The ``k`` largest (or smallest) rows; with ``keep_ties`` every row tied with the
    k-th value is kept (a threshold filter instead of a cut)."""
    o = F.desc(col) if largest else F.asc(col)
    head = df.where(F.col(col).isNotNull()).orderBy(o).limit(k)
    if not keep_ties:
        return head
    thr = head.agg((F.min if largest else F.max)(col).alias("_t"))
    cmp = (F.col(col) >= F.col("_t")) if largest else (F.col(col) <= F.col("_t"))
    return df.crossJoin(F.broadcast(thr)).where(cmp).drop("_t")


def top_k_per_group(df: DataFrame, by, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows per group; Spark applies the limit per partition before the shuffle."""
    w = Window.partitionBy(*_keys(by)).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def nth_per_group(df: DataFrame, by, order: Sequence[Column], positions: Sequence[int]) -> DataFrame:
    """Rows at the given 0-based positions of each group (negative counts from the end)."""
    keys = _keys(by)
    w = Window.partitionBy(*keys).orderBy(*order)
    d = df.withColumn("_pos", F.row_number().over(w) - 1).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    pos = F.col("_pos")
    cond = F.lit(False)
    for p in positions:
        cond = cond | (pos == (p if p >= 0 else F.col("_n") + p))
    return d.where(cond).drop("_pos", "_n")


def sort_by_levels(df: DataFrame, col: str, levels: Sequence[str], descending: bool = False) -> DataFrame:
    """Sort by an ordered category; values outside ``levels`` come last."""
    arr = F.array(*[F.lit(x) for x in levels])
    place = F.array_position(arr, F.col(col))
    key = F.when(place > 0, place)
    return df.orderBy(key.desc_nulls_last() if descending else key.asc_nulls_last())


def concat(frames: Sequence[DataFrame], keys: Sequence[str] | None = None, join: str = "outer", label: str = "source") -> DataFrame:
    """Stack frames by column name, with all (``outer``) or only shared (``inner``) columns
    and an optional source label column."""
    if join == "inner":
        common = [c for c in frames[0].columns if all(c in f.columns for f in frames[1:])]
        frames = [f.select(*common) for f in frames]
    if keys is not None:
        frames = [f.withColumn(label, F.lit(k)) for f, k in zip(frames, keys)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def union_distinct(df: DataFrame, other: DataFrame) -> DataFrame:
    return df.unionByName(other).distinct()


def concat_columns(left: DataFrame, right: DataFrame, left_order: str, right_order: str) -> DataFrame:
    """Side by side by position: both sides get distributed row positions, then a full join."""
    from gearbox.operators.select import row_positions

    a = row_positions(left, left_order, "_pos")
    b = row_positions(right, right_order, "_pos")
    return a.join(b, on="_pos", how="full").drop("_pos")


def semi_on_keys(df: DataFrame, keys: DataFrame, on) -> DataFrame:
    return df.join(broadcast_if_small(keys), on=on, how="left_semi")
