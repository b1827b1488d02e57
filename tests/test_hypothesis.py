"""Randomised checks of the distributed ordering helpers against plain loops."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gearbox.operators import reliability as rel
from gearbox.operators.window import global_cumsum

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(values=st.lists(st.integers(-1000, 1000), min_size=1, max_size=60, unique=True),
       buckets=st.integers(1, 9))
def test_global_cumsum_matches_loop(spark, values, buckets):
    rows = [(float(v), (i % 5) + 1) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "v double, c int")
    got = {r.v: r.c_before for r in global_cumsum(df, "v", ["c"], buckets=buckets).collect()}
    want, acc = {}, 0
    for v, c in sorted(rows):
        want[v] = acc
        acc += c
    assert got == want


@SETTINGS
@given(units=st.lists(st.tuples(st.integers(1, 15), st.booleans()), min_size=1, max_size=40))
def test_adjusted_ranks_match_recurrence(spark, units):
    rows = [("g", i, float(t), f) for i, (t, f) in enumerate(units)]
    df = spark.createDataFrame(rows, "g string, uid long, time double, failed boolean")
    got = {r.uid: r.adjusted_rank for r in rel.adjusted_ranks(df, "g", "time", "failed", "uid").collect()}
    order = sorted(rows, key=lambda r: (r[2], 0 if r[3] else 1, r[1]))
    n, prev, want = len(order), 0.0, {}
    for pos, (_, uid, _, failed) in enumerate(order, start=1):
        if failed:
            rr = n - pos + 1
            prev = (rr * prev + n + 1) / (rr + 1)
            want[uid] = prev
        else:
            want[uid] = None
    for uid, a in want.items():
        b = got[uid]
        assert (a is None and b is None) or abs(a - b) <= 1e-9 * max(1.0, abs(a))


@SETTINGS
@given(units=st.lists(st.tuples(st.integers(1, 12), st.booleans()), min_size=1, max_size=40))
def test_kaplan_meier_matches_product_limit(spark, units):
    rows = [("g", i, float(t), f) for i, (t, f) in enumerate(units)]
    df = spark.createDataFrame(rows, "g string, uid long, time double, failed boolean")
    got = {r.time: (r.at_risk, r.failed, r.survival) for r in rel.kaplan_meier(df, "g").collect()}
    s, want = 1.0, {}
    for t in sorted({t for t, f in units if f}):
        n = sum(1 for u, _ in units if u >= t)
        d = sum(1 for u, f in units if u == t and f)
        s *= 1 - d / n
        want[float(t)] = (n, d, s)
    assert set(got) == set(want)
    for t, (n, d, s_) in want.items():
        assert got[t][0] == n and got[t][1] == d and abs(got[t][2] - s_) <= 1e-12
