import numpy as np
import pytest
from pyspark.sql import functions as F

from gearbox.llm import topk
from gearbox.llm.topk import embedding_neighbours, top_k


def brute(vectors: dict, asks, k: int) -> set:
    out = set()
    for q in vectors:
        if asks(q):
            scored = sorted((-sum(int(a) * int(b) for a, b in zip(vectors[q], x)), i) for i, x in vectors.items() if i != q)[:k]
            out |= {(q, r, i, -s) for r, (s, i) in enumerate(scored, 1)}
    return out


@pytest.mark.parametrize(("scale", "block", "queries"), [(20, 4096, 20_000), (5, 7, 9), (3_000_000_00, 50, 50)])
def test_same_as_scoring_every_pair(spark, monkeypatch, scale, block, queries):
    monkeypatch.setattr(topk, "BLOCK", block)
    monkeypatch.setattr(topk, "QUERIES", queries)
    rng = np.random.default_rng(scale)
    centres = rng.normal(size=(6, 8)) * scale
    vectors = {i * 3: (centres[i % 6] + rng.normal(size=8) * scale / 5).astype(int).tolist() for i in range(300)}
    vectors |= {1000 + i: vectors[0] for i in range(40)} | {2000: [0] * 8}
    rows = [(i, v, 0) for i, v in vectors.items()] + [(5001, None, 0), (None, [1] * 8, 0)]
    df = spark.createDataFrame(rows, "i long, v array<long>, score int").repartition(3)
    got = {tuple(r) for r in top_k(df, "i", "v", F.col("i") % 4 == 0, pivots=10).collect()}
    assert got == brute(vectors, lambda i: i % 4 == 0, 5)


def test_embeddings_with_unusable_rows(spark, tmp_path):
    bad = [None, [1.0, None], [float("nan"), 1.0], [float("inf"), 0.0]]
    rows = [(0, [0.5, -0.001]), (1, [1.0, 0.0]), (2, [1.0, 0.0])] + [(50 * (i + 1), v) for i, v in enumerate(bad)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert [tuple(r) for r in embedding_neighbours(spark, str(tmp_path)).orderBy("rank").collect()] == [(0, 1, 1, 32768), (0, 2, 2, 32768)]
    one = spark.createDataFrame([(1, [1])], "i long, v array<long>")
    assert top_k(one, "i", "v", F.lit(True)).collect() == [] == top_k(one.limit(0), "i", "v", F.lit(True)).collect()
