"""Generic operators against pandas on small frames with NULLs, ties and empty groups."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gearbox.functions.dates import parse_number, regex_extract, round_time, zero_pad
from gearbox.operators import aggregate as agg
from gearbox.operators import order, reshape, select
from gearbox.operators.window import fill_backward, fill_forward, interpolate_linear, rolling

ROWS = [("a", 1, 3.0), ("a", 2, 3.0), ("a", 3, None), ("a", 4, 1.0), ("b", 1, 5.0), ("b", 2, 2.0), ("c", 1, None)]


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(ROWS, "g string, t int, x double")


def test_average_rank_matches_pandas(df):
    got = {(r.g, r.t): r.rank for r in order.rank(df, "g", "x").collect()}
    p = pd.DataFrame(ROWS, columns=["g", "t", "x"])
    p["rank"] = p.groupby("g")["x"].rank(method="average")
    for g, t, r in p[["g", "t", "rank"]].itertuples(index=False):
        assert (got[(g, t)] is None and pd.isna(r)) or got[(g, t)] == r


def test_cut_right_closed_and_qcut(spark):
    v = spark.createDataFrame([(x,) for x in [0.0, 1.0, 1.5, 2.0, 3.0, 9.0]], "x double")
    got = [r.b for r in v.select(select.cut("x", [0, 1, 2, 3], ["lo", "mid", "hi"]).alias("b")).collect()]
    want = pd.cut(pd.Series([0.0, 1.0, 1.5, 2.0, 3.0, 9.0]), [0, 1, 2, 3], labels=["lo", "mid", "hi"]).astype(object)
    assert got == [None if pd.isna(w) else w for w in want]
    q = select.qcut(v, "x", 2).collect()
    assert {r.bin for r in q} == {0, 1}


def test_fills_and_interpolation(df):
    out = fill_forward(df, "g", "t", "x", out="ff")
    out = fill_backward(out, "g", "t", "x", out="bf")
    out = interpolate_linear(out.withColumn("p", F.col("t").cast("double")), "g", "p", "x", out="lin")
    got = {(r.g, r.t): (r.ff, r.bf, r.lin) for r in out.collect()}
    assert got[("a", 3)] == (3.0, 1.0, 2.0)
    assert got[("c", 1)] == (None, None, None)


def test_rolling_min_periods(df):
    got = {(r.g, r.t): r.m for r in rolling(df, "g", "t", "x", 2, "avg", min_periods=2, out="m").collect()}
    assert got[("a", 2)] == 3.0 and got[("a", 3)] is None and got[("b", 2)] == 3.5


def test_value_counts_and_crosstab(spark):
    d = spark.createDataFrame([("x", "p"), ("x", "q"), ("y", "p"), ("x", "p")], "r string, c string")
    vc = {r.r: (r.n, r.share) for r in agg.value_counts(d, ["r"]).collect()}
    assert vc["x"] == (3, 0.75)
    ct = {(r.r, r.c): (r.n, r.row_share) for r in reshape.crosstab(d, "r", "c").collect()}
    assert ct[("x", "p")] == (2, 2 / 3) and ct[("All", "All")] == (4, 1.0) and ct[("All", "p")][0] == 3


def test_melt_pivot_round_trip(spark):
    wide = spark.createDataFrame([("A", 1.0, 2.0), ("B", 3.0, None)], "k string, m1 double, m2 double")
    long = reshape.melt(wide, ["k"], ["m1", "m2"])
    back = reshape.pivot(long, ["k"], "variable", "value", levels=["m1", "m2"])
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, wide.collect()))
    with pytest.raises(ValueError):
        reshape.pivot(long.unionByName(long), ["k"], "variable", "value")


def test_flatten_multiplies_sibling_arrays(spark):
    d = spark.createDataFrame([(1, {"a": 1}, [1, 2], ["x", "y", "z"]), (2, {"a": 2}, [], ["w"])],
                              "id int, s struct<a:int>, p array<int>, q array<string>")
    out = reshape.flatten(d)
    assert out.count() == 6 and "s_a" in out.columns


def test_scalar_helpers(spark):
    d = spark.createDataFrame([("$1,234.50", "7", "ab-12", dt.datetime(2017, 1, 1, 10, 30, 0))], "a string, b string, c string, ts timestamp")
    r = d.select(parse_number("a").alias("n"), zero_pad("b", 3).alias("z"), zero_pad(F.lit("12345"), 3).alias("z2"),
                 regex_extract("c", r"(\d+)").alias("m"), regex_extract("c", r"(zz)").alias("none"),
                 round_time("ts", "hour", "nearest").alias("even"), round_time("ts", "hour", "nearest_up").alias("up")).first()
    assert (r.n, r.z, r.z2, r.m, r.none) == (1234.5, "007", "12345", "12", None)
    assert r.even == dt.datetime(2017, 1, 1, 10, 0) and r.up == dt.datetime(2017, 1, 1, 11, 0)


def test_top_k_keeps_ties_and_slice_rows(spark):
    d = spark.createDataFrame([(i, float(v)) for i, v in enumerate([5, 3, 5, 1, 4, 5])], "i long, v double")
    assert order.top_k(d, "v", 2, keep_ties=True).count() == 3
    got = [r.i for r in select.slice_rows(d, "i", 1, 5, 2).orderBy("i").collect()]
    assert got == [1, 3]


def test_shuffles_start_with_more_partitions_for_larger_tables(spark):
    from gearbox.plans.common import STORED_SHARE, spread

    names = [f"spark.sql.adaptive.{x}" for x in ("coalescePartitions.initialPartitionNum", "advisoryPartitionSizeInBytes")]
    before = {n: spark.conf.get(n, None) for n in names}
    try:
        for n in names:
            spark.conf.unset(n)
        spread(spark, STORED_SHARE)
        assert [spark.conf.get(n, None) for n in names] == [None, "16m"]
        spread(spark, 300 * STORED_SHARE)
        spread(spark, 20 * STORED_SHARE)
        assert spark.conf.get(names[0]) == "300"
        spark.conf.set(names[1], "8m")
        spread(spark, 301 * STORED_SHARE)
        assert [spark.conf.get(n) for n in names] == ["301", "8m"]
    finally:
        for n, value in before.items():
            spark.conf.unset(n) if value is None else spark.conf.set(n, value)
