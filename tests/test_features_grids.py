"""Feature, grouped-function and calendar-grid operators on small frames."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gearbox.operators import timegrid, udfs
from gearbox.operators.window import pct_change, percent_of_total, waterfall


def test_apply_groups_carries_state_in_order(spark):
    d = spark.createDataFrame([("a", 3, 1.0), ("a", 1, 2.0), ("a", 2, 4.0)], "g string, t int, x double")

    def running(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.assign(acc=pdf["x"].cumsum())[["g", "t", "acc"]]

    got = sorted((r.t, r.acc) for r in udfs.apply_groups(d, ["g"], ["t"], running, "g string, t int, acc double").collect())
    assert got == [(1, 2.0), (2, 6.0), (3, 7.0)]


def test_resample_emits_empty_months_labelled_by_end(spark):
    d = spark.createDataFrame([("k", dt.datetime(2017, 1, 5), 1.0), ("k", dt.datetime(2017, 3, 9), 3.0)], "k string, ts timestamp, v double")
    out = timegrid.resample(d, ["k"], "ts", "month", {"n": F.count("v"), "s": F.sum("v")}).orderBy("period").collect()
    assert [(r.period, r.n) for r in out] == [(dt.date(2017, 1, 31), 1), (dt.date(2017, 2, 28), None), (dt.date(2017, 3, 31), 1)]


def test_as_of_takes_latest_at_or_before(spark):
    obs = spark.createDataFrame([("k", dt.datetime(2017, 1, 1, 9, 30), 1.0), ("k", dt.datetime(2017, 1, 1, 10, 0), 2.0)],
                                "k string, ts timestamp, v double")
    grid = spark.createDataFrame([("k", dt.datetime(2017, 1, 1, 10, 0)), ("k", dt.datetime(2017, 1, 1, 11, 0))], "k string, grid_ts timestamp")
    got = sorted((r.grid_ts.hour, r.v) for r in timegrid.as_of(obs, ["k"], "ts", "v", grid).collect())
    assert got == [(10, 2.0), (11, 2.0)]


def test_window_helpers(spark):
    d = spark.createDataFrame([("a", 1, 10.0), ("a", 2, 0.0), ("a", 3, 5.0)], "g string, t int, x double")
    pc = {r.t: r.x_pct for r in pct_change(d, "g", "t", "x").collect()}
    assert pc == {1: None, 2: -1.0, 3: None}
    share = {r.t: r.x_share for r in percent_of_total(d, ["x"]).collect()}
    assert share[1] == pytest.approx(10 / 15)
    wf = {r.g: (r.start, r.end) for r in waterfall(d.withColumnRenamed("g", "lbl").withColumn("g", F.col("t").cast("string")), "t", "x", "g").collect()}
    assert wf["3"] == (10.0, 15.0) and wf["Total"] == (0.0, 15.0)
