"""Density clustering (DBSCAN) of low-dimensional points as Spark joins.

Points are bucketed into grid cells of side ``eps``; neighbours are found by an
equi-join of each point with the 3 x 3 adjacent cells, so the work per point
is bounded by the local density instead of the data size.  Clusters are the
connected components of core points, found by iterative min-label
propagation; lineage is cut with reliable checkpoints.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def neighbours(points: DataFrame, eps: float, key: str = "id", x: str = "x", y: str = "y") -> DataFrame:
    """Pairs ``(a, b)`` of points within ``eps`` of each other (self pairs included)."""
    p = points.select(F.col(key).alias("a"), F.col(x).alias("ax"), F.col(y).alias("ay"),
                      F.floor(F.col(x) / eps).alias("cx"), F.floor(F.col(y) / eps).alias("cy"))
    offs = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    probe = p.select("a", "ax", "ay", F.explode(offs).alias("o")).select(
        "a", "ax", "ay", (F.floor(F.col("ax") / eps) + F.col("o.dx")).alias("cx"), (F.floor(F.col("ay") / eps) + F.col("o.dy")).alias("cy"))
    build = p.select(F.col("a").alias("b"), F.col("ax").alias("bx"), F.col("ay").alias("by"), "cx", "cy")
    j = probe.join(build, on=["cx", "cy"])
    return j.where(F.pow(F.col("ax") - F.col("bx"), 2) + F.pow(F.col("ay") - F.col("by"), 2) <= eps * eps).select("a", "b")


def dbscan(points: DataFrame, eps: float, min_points: int, key: str = "id", x: str = "x", y: str = "y",
           checkpoint_every: int = 1) -> DataFrame:
    """``(id, cluster, is_core)``: cluster is the smallest core id of the component a point
    belongs to; noise points get a NULL cluster.  Border points join the cluster of their
    core neighbour with the smallest label."""
    nb = neighbours(points, eps, key, x, y)
    core = nb.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_points).select(F.col("a").alias("id"))
    edges = nb.join(core.withColumnRenamed("id", "a"), on="a", how="left_semi").join(
        core.withColumnRenamed("id", "b"), on="b", how="left_semi").where(F.col("a") != F.col("b")).checkpoint(eager=True)
    labels = core.select("id", F.col("id").alias("label")).checkpoint(eager=True)
    for i in count():  # until no label changes, however long a chain of points is
        incoming = edges.join(labels.withColumnRenamed("id", "a"), on="a").groupBy(F.col("b").alias("id")).agg(
            F.min("label").alias("cand"))
        new = labels.join(incoming, on="id", how="left").select("id", F.least("label", F.coalesce("cand", F.col("label"))).alias("label"))
        # A label's own label is further along the chain, which halves what is left of it.
        jump = new.select(F.col("id").alias("label"), F.col("label").alias("further"))
        new = new.join(jump, on="label").select("id", F.least("label", "further").alias("label"))
        if (i + 1) % checkpoint_every == 0:
            new = new.checkpoint(eager=True)
        changed = new.join(labels.withColumnRenamed("label", "old"), on="id").where(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    border = nb.join(core.withColumnRenamed("id", "a"), on="a", how="left_anti").join(
        labels.withColumnRenamed("id", "b"), on="b").groupBy(F.col("a").alias("id")).agg(F.min("label").alias("label"))
    assigned = labels.withColumn("is_core", F.lit(True)).unionByName(border.withColumn("is_core", F.lit(False)))
    return points.select(F.col(key).alias("id")).join(assigned, on="id", how="left").select(
        "id", F.col("label").alias("cluster"), F.coalesce("is_core", F.lit(False)).alias("is_core"))
