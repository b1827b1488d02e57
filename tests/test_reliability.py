"""Golden values for the life-data operators on small hand-built unit tables."""

import math

import pytest
from pyspark.sql import functions as F

from gearbox.operators import reliability as rel

FAILS = [30, 49, 82, 90, 96]
SUSP = [10, 45, 100]


def _units(spark, fails, susp, group="G"):
    rows = [(group, i, float(t), True) for i, t in enumerate(fails)]
    rows += [(group, 100 + i, float(t), False) for i, t in enumerate(susp)]
    return spark.createDataFrame(rows, "g string, uid long, time double, failed boolean")


def test_adjusted_ranks_match_recurrence(spark):
    out = rel.adjusted_ranks(_units(spark, FAILS, SUSP), "g", "time", "failed", "uid")
    got = [r.adjusted_rank for r in out.where("failed").orderBy("time").collect()]
    assert got == pytest.approx([1.125, 2.4375, 3.75, 5.0625, 6.375])
    assert out.where("not failed").where(F.col("adjusted_rank").isNotNull()).count() == 0


def test_adjusted_ranks_equal_loop_with_ties(spark):
    # ties between failures and suspensions, and among failures
    fails = [5, 5, 7, 9, 9, 9, 12]
    susp = [5, 8, 9, 13]
    units = sorted([(t, 0, i) for i, t in enumerate(fails)] + [(t, 1, 100 + i) for i, t in enumerate(susp)])
    n, prev, want = len(units), 0.0, {}
    for pos, (t, s, uid) in enumerate(units, start=1):
        if s == 0:
            r = n - pos + 1
            prev = (r * prev + n + 1) / (r + 1)
            want[uid] = prev
    out = rel.adjusted_ranks(_units(spark, fails, susp), "g", "time", "failed", "uid")
    got = {r.uid: r.adjusted_rank for r in out.where("failed").collect()}
    assert got == pytest.approx(want)


def test_rank_regression_golden(spark):
    fit = rel.weibull_rank_regression(_units(spark, FAILS, SUSP), "g").collect()[0]
    assert fit.shape == pytest.approx(2.024259, abs=1e-6)
    assert fit.scale == pytest.approx(94.997943, abs=1e-5)
    assert (fit.n_units, fit.n_failures) == (8, 5)


def test_rank_regression_needs_two_failure_times(spark):
    fit = rel.weibull_rank_regression(_units(spark, [40, 40], [10]), "g").collect()[0]
    assert fit.shape is None and fit.scale is None


def test_mle_golden(spark):
    fit = rel.weibull_mle(_units(spark, FAILS, SUSP), "g").collect()[0]
    assert fit.converged
    assert fit.shape == pytest.approx(3.017019, abs=1e-5)
    assert fit.scale == pytest.approx(87.956292, abs=1e-4)
    times = [85, 135, 150, 150, 190, 200, 200, 240, 240, 250]
    full = rel.weibull_mle(_units(spark, times, []), "g").collect()[0]
    # the uncensored likelihood maximum; 3.415951 / 204.936018 is the rank-regression fit
    assert full.shape == pytest.approx(4.323635, abs=1e-5)
    assert full.scale == pytest.approx(202.752060, abs=1e-4)
    rr = rel.weibull_rank_regression(_units(spark, times, []), "g").collect()[0]
    assert rr.shape == pytest.approx(3.415951, abs=1e-6)
    assert rr.scale == pytest.approx(204.936018, abs=1e-5)


def test_kaplan_meier_worked_table(spark):
    failed = [9, 10, 4, 4, 5]
    at_risk = [6000, 5004, 4006, 3013, 2017]
    rows, uid = [], 0
    for i, (d, n) in enumerate(zip(failed, at_risk)):
        nxt = at_risk[i + 1] if i + 1 < len(at_risk) else 0
        for _ in range(d):
            rows.append(("G", uid, float(i + 1), True)); uid += 1
        for _ in range(n - d - nxt):
            rows.append(("G", uid, float(i + 1), False)); uid += 1
    units = spark.createDataFrame(rows, "g string, uid long, time double, failed boolean")
    out = rel.kaplan_meier(units, "g").orderBy("time").collect()
    assert [r.at_risk for r in out] == at_risk
    assert out[-1].survival == pytest.approx(0.991723444, abs=1e-9)
    assert out[-1].cum_hazard == pytest.approx(-math.log(0.991723444), abs=1e-8)


def test_kaplan_meier_all_fail(spark):
    units = _units(spark, [1, 2], [])
    out = rel.kaplan_meier(units, "g").orderBy("time").collect()
    assert out[-1].survival == 0.0 and out[-1].cum_hazard is None
