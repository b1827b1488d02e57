"""Large matrices as ``(i, j, v)`` tables: products, Gram matrices, axis reductions, Markov steps,
and nearest neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearbox.operators.joins import broadcast_if_small


def matmul(a: DataFrame, b: DataFrame) -> DataFrame:
    """``C = A B`` for sparse ``(i, j, v)`` tables: join on the inner index, sum the products."""
    x = a.select(F.col("i"), F.col("j").alias("k"), F.col("v").alias("va"))
    y = b.select(F.col("i").alias("k"), F.col("j"), F.col("v").alias("vb"))
    return x.join(y, on="k").groupBy("i", "j").agg(F.sum(F.col("va") * F.col("vb")).alias("v"))


def transpose_ijv(a: DataFrame) -> DataFrame:
    return a.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")


def gram(a: DataFrame) -> DataFrame:
    """``A^T A``."""
    return matmul(transpose_ijv(a), a)


def axis_reduce(a: DataFrame, axis: int = 0, fn: str = "sum") -> DataFrame:
    """Column (axis 0) or row (axis 1) sums, means, minima or maxima of an ``(i, j, v)`` table
    (missing cells are zeros only for ``sum``)."""
    key = "j" if axis == 0 else "i"
    agg = {"sum": F.sum, "mean": F.avg, "min": F.min, "max": F.max}[fn]
    return a.groupBy(key).agg(agg("v").alias("v"))


def markov_steps(transitions: DataFrame, start: DataFrame, n: int) -> DataFrame:
    """State distribution after each of ``n`` steps: ``(step, state, prob)``.

    ``transitions(a, b, p)`` is small (states squared) and broadcast after a size
    check; each step is one join and aggregation of the current distribution."""
    p = broadcast_if_small(transitions)
    cur = start.select("state", "prob")
    out = cur.withColumn("step", F.lit(0))
    for s in range(1, n + 1):
        cur = cur.join(p, cur["state"] == p["a"]).groupBy(F.col("b").alias("state")).agg(F.sum(F.col("prob") * F.col("p")).alias("prob"))
        out = out.unionByName(cur.withColumn("step", F.lit(s)))
    return out


def knn(points: DataFrame, queries: DataFrame, k: int, key: str = "id", vec: str = "v") -> DataFrame:
    """The ``k`` nearest points (Euclidean) to each query.

    The query set is broadcast after a size check and each point is scored
    against it; only the best ``k`` per query survive (a per-partition group
    limit before the shuffle).  For two large sides use an LSH join instead."""
    q = broadcast_if_small(queries.select(F.col(key).alias("query"), F.col(vec).alias("qv")))
    d2 = F.aggregate(F.zip_with(vec, "qv", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, z: acc + z)
    pairs = points.select(key, vec).join(q, how="inner", on=F.lit(True)).select("query", key, F.sqrt(d2).alias("distance"))
    w = Window.partitionBy("query").orderBy("distance", key)
    return pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
