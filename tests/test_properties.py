"""Laws the jobs promise, checked on the sf0.01 tables and on small invented frames."""

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from gearbox.operators.window import dense_index, global_cumsum, group_index
from gearbox.plans import feed, stats


def test_bootstrap_within_stated_tolerance(spark, sf001):
    out = stats.amount_bootstrap(spark, sf001).collect()
    vals = stats.family_amounts(spark, sf001).groupBy("part_family").agg(F.stddev_samp("x").alias("s")).collect()
    sd = {r.part_family: r.s for r in vals}
    for r in out:
        if r.n >= 30:
            se = sd[r.part_family] / math.sqrt(r.n)
            assert abs(r.boot_se - se) <= 0.1 * se
            assert abs(r.lo - (r.mean - 1.96 * se)) <= 0.25 * se
            assert abs(r.hi - (r.mean + 1.96 * se)) <= 0.25 * se


def test_permutation_test_matches_exact_enumeration_on_small_sample(spark):
    # invented amounts for two small groups; every relabelling can be enumerated
    from itertools import combinations

    a, b = [12.0, 15.0, 9.0, 20.0, 14.0], [10.0, 8.0, 11.0, 13.0, 7.0, 9.5]
    pool = a + b
    obs = np.mean(a) - np.mean(b)
    diffs = []
    for idx in combinations(range(len(pool)), len(a)):
        ga = [pool[i] for i in idx]
        gb = [pool[i] for i in range(len(pool)) if i not in idx]
        diffs.append(np.mean(ga) - np.mean(gb))
    exact = np.mean(np.array(diffs) >= obs - 1e-12)
    rows = [("MRV", x) for x in a] + [("KTN", x) for x in b]
    v = spark.createDataFrame(rows, "g string, x double")
    got = stats.permutation_test_values(v, "MRV", "KTN", replicates=20000).collect()[0]
    assert got.observed == pytest.approx(obs)
    assert abs(got.p_value - exact) <= 0.02


def test_global_cumsum_and_dense_indexes(spark):
    df = spark.createDataFrame([(float(x), 1) for x in range(500)] + [(1000.0, 3)], "v double, c int")
    got = {r.v: r.c_before for r in global_cumsum(df, "v", ["c"], buckets=7).collect()}
    assert got[0.0] == 0 and got[499.0] == 499 and got[1000.0] == 500
    ids = [r.i for r in dense_index(df, "v", "i", buckets=5).collect()]
    assert sorted(ids) == list(range(501))
    g = spark.createDataFrame([("a", k) for k in range(37)] + [("b", k) for k in range(5)], "g string, k long")
    idx = group_index(g, ["g"], "k", buckets=4).collect()
    assert sorted(r.idx for r in idx if r.g == "a") == list(range(37))
    assert sorted(r.idx for r in idx if r.g == "b") == list(range(5))


def test_feed_load_is_idempotent(spark, sf001):
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "complaints")
    first, skipped = feed.load_complaints(spark, sf001, target)
    again, _ = feed.load_complaints(spark, sf001, target)
    assert first > 0 and again == 0 and skipped > 0
    t = spark.read.parquet(target)
    assert t.count() == t.select("msg_id").distinct().count() == first
