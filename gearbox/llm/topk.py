"""Exact search for the vectors with the largest inner products.

Vectors are lifted onto a sphere by one more component, so that the largest inner product
with a query is the smallest distance from it.  Each vector is keyed by its nearest pivot
and its distance from that pivot, in rings.  By the triangle inequality a ring whose
distances lie between ``lo`` and ``hi`` holds nothing nearer to a query at distance ``d``
from the pivot than ``max(lo - d, d - hi)``.  Rings are searched from the nearest on, and
those that can't hold a better result than the ones found are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gearbox.llm.common import read, stored

RINGS = 64
BLOCK = 4096
QUERIES = 20_000


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat, offsets = rows.flatten().to_numpy(zero_copy_only=False), rows.offsets.to_numpy() - rows.offsets[0].as_py()
    if len(flat) == width * len(rows):
        return flat.reshape(-1, width)
    out = np.zeros((len(rows), width), dtype=np.int64)
    for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
        out[i, :b - a] = flat[a:b]
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, in floating point where that is exact."""
    top = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.astype(float).T).astype(np.int64) if top < 2**53 else a @ b.T


class Pivots:
    """The pivots, and distances from them on the sphere of squared radius ``reach``."""

    def __init__(self, vectors: np.ndarray, reach: int):
        self.vectors, self.reach = vectors.astype(float), float(reach)
        self.lift = np.sqrt(np.maximum(0, self.reach - (self.vectors**2).sum(axis=1)))
        self.ring = np.sqrt(2 * self.reach) / RINGS * (1 + 1e-9) or 1.0

    def near(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest pivot of each vector and the distance from it."""
        x = vectors.astype(float)
        lift = np.sqrt(np.maximum(0, self.reach - (x**2).sum(axis=1)))
        d = np.sqrt(np.maximum(0, 2 * self.reach - 2 * (x @ self.vectors.T + np.outer(lift, self.lift))))
        at = d.argmin(axis=1)
        return at, d[np.arange(len(x)), at]

    def best_scores(self, queries: np.ndarray, pivot: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        """For each query and ring the largest inner product that the ring can hold."""
        x = queries.astype(float)
        size = (x**2).sum(axis=1)[:, None] + self.reach
        d = np.sqrt(np.maximum(0, size - 2 * (x @ self.vectors.T)))[:, pivot]
        gap = np.maximum(0, np.maximum(lo - d, d - hi) - 1e-6 * np.sqrt(size))
        return (size - gap**2) / 2 + 1e-6 * size + 1


def _keyed(vectors: DataFrame, pivots: Pivots) -> DataFrame:
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, distance = pivots.near(_matrix(batch.column("v"), pivots.vectors.shape[1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("v"), pa.array(at, pa.int32()), pa.array((distance / pivots.ring).astype(np.int32)), pa.array(distance)],
                ["id", "v", "pivot", "ring", "distance"])

    return vectors.select("id", "v").mapInArrow(placed, "id bigint, v array<bigint>, pivot int, ring int, distance double")


def _routed(queries: DataFrame, pivots: Pivots, rings: list, after: int, upto: int) -> DataFrame:
    """``id, v, spots``: the rings to search for each query, by their places in ``rings``.

    From the most promising ring on, these are the ones that begin between the ``after``th and
    the ``upto``th vector and can match the query's ``least`` score.
    """
    pivot, lo, hi, count = (np.array([r[i] for r in rings]) for i in (0, 2, 3, 4))

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 512):
                batch = whole.slice(start, 512)
                best = pivots.best_scores(_matrix(batch.column("v"), pivots.vectors.shape[1]), pivot, lo, hi)
                order = np.argsort(-best, axis=1, kind="stable")
                held = np.cumsum(count[order], axis=1) - count[order]
                least = np.array([-np.inf if x is None else x for x in batch.column("least").to_pylist()])
                wanted = (held >= after) & (held < upto) & (np.take_along_axis(best, order, axis=1) >= least[:, None])
                offsets = np.append(0, np.cumsum(wanted.sum(axis=1)))
                spots = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(order[wanted], pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("v"), spots], ["id", "v", "spots"])

    return queries.select("id", "v", "least").mapInArrow(routed, "id bigint, v array<bigint>, spots array<int>")


def _searched(sent: DataFrame, index: DataFrame, rings: list, width: int, k: int) -> DataFrame:
    """The ``k`` best of every block for each query sent there.  A ring with many vectors has
    several blocks.  Its vectors are copied only where more than ``QUERIES`` queries ask for
    them, and those of rings that none asks for stay where they are."""
    asked = sent.select("id", "v", F.explode("spots").alias("spot"))
    counts = asked.groupBy("spot").count().collect()  # a row for each ring at most
    splits = F.broadcast(sent.sparkSession.createDataFrame(
        [(r.spot, *rings[r.spot][:2], -(-rings[r.spot][4] // BLOCK), -(-r["count"] // QUERIES)) for r in counts],
        "spot int, pivot int, ring int, blocks int, parts int"))
    asked = asked.join(splits, "spot").select("id", "v", "spot", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                                              F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"))
    held = index.join(splits, ["pivot", "ring"]).select("id", "v", "spot", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"),
                                                        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))

    def best(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        rows: list[np.ndarray] = [np.empty((0, 3), dtype=np.int64)]
        if len(queries) and len(vectors):
            order = np.argsort(vectors["id"].to_numpy(), kind="stable")
            ids, matrix = vectors["id"].to_numpy()[order], _matrix(vectors["v"], width)[order]
            for start in range(0, len(queries), 512):
                own = queries.slice(start, 512)
                names, scores = own["id"].to_numpy(), _products(_matrix(own["v"], width), matrix)
                for name, score in zip(names, scores):
                    other = np.flatnonzero(ids != name)
                    score = score[other]
                    if len(score) > k:  # ids ascend, so a stable sort settles ties
                        kept = np.flatnonzero(score >= np.partition(score, len(score) - k)[len(score) - k])
                        other, score = other[kept], score[kept]
                    top = np.argsort(-score, kind="stable")[:k]
                    rows.append(np.column_stack([np.full(len(top), name), ids[other[top]], score[top]]))
        found = np.vstack(rows)
        return pa.table({"query_id": found[:, 0], "vec_id": found[:, 1], "score": found[:, 2]})

    key = ["spot", "block", "part"]
    return asked.groupBy(*key).cogroup(held.groupBy(*key)).applyInArrow(best, "query_id bigint, vec_id bigint, score bigint")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, key: str, vector: str, asks: Column, k: int = 5, pivots: int = 128) -> DataFrame:
    """For each vector where ``asks`` holds, the ``k`` others with the largest inner product.

    ``vector`` is an array of whole numbers; missing places at its end count as 0, and NULL
    vectors or keys take no part.  ``pivots`` vectors, taken by a hash of their content,
    make the pivots; every vector is indexed.  Ties go to the smaller key.  Columns:
    ``query_id, rank, vec_id, score``.
    """
    rows = stored(vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<bigint>").alias("v"), asks.alias("asks"))
                  .where("id is not null and v is not null"), "vectors")
    size = F.aggregate("v", F.lit(0).cast("bigint"), lambda s, x: s + x * x)
    reach, width, n_queries = rows.agg(F.max(size), F.max(F.size("v")), F.count_if("asks")).first()
    if not n_queries:
        return rows.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    chosen = rows.groupBy("v").agg(F.xxhash64("v").alias("h")).orderBy("h", "v").limit(pivots).select("v").toArrow()
    centres = Pivots(_matrix(chosen["v"], max(1, width)), reach)
    index = stored(_keyed(rows, centres), "rings")
    rings = [tuple(r) for r in index.groupBy("pivot", "ring").agg(F.min("distance"), F.max("distance"), F.count(F.lit(1))).collect()]
    total = sum(r[4] for r in rings)
    queries = rows.where("asks").select("id", "v")
    asked, best, after = queries.withColumn("least", F.lit(None).cast("bigint")), None, 0
    # Each round searches further out, and the scores found so far close rings to the next one.
    for upto in (k + 1, k + 1 + math.isqrt((k + 1) * total), total + 1):
        sent = stored(_routed(asked, centres, rings, after, upto), "asked-rings")
        new = _searched(sent, index, rings, max(1, width), k)
        best = stored(_ranked(new if best is None else best.drop("rank").unionByName(new), k), "best-so-far")
        least = best.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("least"))
        asked, after = queries.join(least, "id", "left"), upto
    return best.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 nearest vectors by inner product of every fiftieth embedding, in steps of 1/256."""
    table = read(spark, base_dir, "embeddings")
    x = F.col("embedding").cast("array<double>")
    whole = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    steps = F.when(whole, F.transform(x, lambda c: F.floor(c * 256)))
    return top_k(table.select("vec_id", steps.alias("v")), "vec_id", "v", F.col("vec_id") % 50 == 0)
