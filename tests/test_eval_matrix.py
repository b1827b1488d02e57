"""Evaluation, matrix and sequence operators against plain calculations on small invented data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gearbox.operators import evaluation, matrix
from gearbox.plans.sequences import anagram_groups, complement_and_translate


def test_auc_matches_pair_counting(spark):
    rows = [(1, 0.9), (0, 0.8), (1, 0.8), (0, 0.3), (1, 0.6), (0, 0.1)]
    d = spark.createDataFrame(rows, "target int, score double")
    pos = [s for t, s in rows if t == 1]
    neg = [s for t, s in rows if t == 0]
    want = np.mean([1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg])
    assert evaluation.auc(d).first().auc == pytest.approx(want)


def test_adjusted_rand_identical_and_matmul(spark):
    d = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y"), (2, "y"), (3, "z")], "a int, b string")
    assert evaluation.adjusted_rand(d, "a", "b").first().adjusted_rand == pytest.approx(1.0)
    a = np.array([[1.0, 2.0], [0.0, 3.0]])
    b = np.array([[4.0, 0.0], [5.0, 6.0]])
    ta = spark.createDataFrame([(i, j, float(a[i, j])) for i in range(2) for j in range(2) if a[i, j]], "i int, j int, v double")
    tb = spark.createDataFrame([(i, j, float(b[i, j])) for i in range(2) for j in range(2) if b[i, j]], "i int, j int, v double")
    got = {(r.i, r.j): r.v for r in matrix.matmul(ta, tb).collect()}
    want = a @ b
    assert all(got.get((i, j), 0.0) == want[i, j] for i in range(2) for j in range(2))


def test_markov_steps_and_knn(spark):
    p = spark.createDataFrame([("A", "A", 0.5), ("A", "B", 0.5), ("B", "B", 1.0)], "a string, b string, p double")
    s = spark.createDataFrame([("A", 1.0)], "state string, prob double")
    got = {(r.step, r.state): r.prob for r in matrix.markov_steps(p, s, 2).collect()}
    assert got[(2, "A")] == pytest.approx(0.25) and got[(2, "B")] == pytest.approx(0.75)
    pts = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 0.0]), (3, [5.0, 5.0])], "id int, v array<double>")
    q = spark.createDataFrame([(9, [0.9, 0.1])], "id int, v array<double>")
    assert [r.id for r in matrix.knn(pts, q, 2).orderBy("rank").collect()] == [2, 1]


def test_sequence_helpers(spark):
    d = spark.createDataFrame([("ACGTT",)], "seq string")
    r = complement_and_translate(d).first()
    assert (r.complement, r.reverse_complement, r.rna) == ("TGCAA", "AACGT", "ACGUU")
    w = spark.createDataFrame([("listen",), ("silent",), ("enlist",), ("stone",), ("Silent",)], "word string")
    groups = [r.words for r in anagram_groups(w).collect()]
    assert groups == [["enlist", "listen", "silent"]]
