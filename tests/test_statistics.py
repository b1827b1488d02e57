"""Test statistics against plain formulas over the same claims."""

import math
import zipfile
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from gearbox.operators.window import exact_quantiles
from gearbox.plans import forecasting, stats
from gearbox.sources.files import read_archives


@pytest.fixture(scope="module")
def claims(sf0001):
    c = pd.read_parquet(f"{sf0001}/claims.parquet").sort_values("clm_version").groupby("clm_sk").tail(1)
    v = pd.read_parquet(f"{sf0001}/vehicles.parquet")[["vin_sk", "fctry_cd", "mdl_nm"]]
    c = c.merge(v, on="vin_sk")
    return c.assign(amt=c.claim_amt.astype(float), mdl_nm=c.mdl_nm.str.strip().str.upper())


def _groups(claims):
    known = claims[claims.amt.notna()]
    return {g: x.amt.to_numpy() for g, x in known.groupby("fctry_cd")}


def _f(groups):
    pool = np.concatenate(groups)
    between = sum(len(g) * (g.mean() - pool.mean()) ** 2 for g in groups) / (len(groups) - 1)
    return between / (sum(((g - g.mean()) ** 2).sum() for g in groups) / (len(pool) - len(groups)))


def test_variance_tests(spark, sf0001, claims):
    groups = list(_groups(claims).values())
    assert stats.factory_amount_anova(spark, sf0001).first().f == pytest.approx(_f(groups))
    spread = [np.abs(g - np.median(g)) for g in groups]
    assert stats.factory_brown_forsythe(spark, sf0001).first().f == pytest.approx(_f(spread))


def test_two_sample_tests(spark, sf0001, claims):
    a, b = (_groups(claims)[g] for g in (stats.GROUP_A, stats.GROUP_B))
    va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    t = stats.factory_welch_t_test(spark, sf0001).first()
    assert (t.n_a, t.n_b) == (len(a), len(b))
    assert t.t == pytest.approx((a.mean() - b.mean()) / math.sqrt(va + vb))
    assert t.df == pytest.approx((va + vb) ** 2 / (va**2 / (len(a) - 1) + vb**2 / (len(b) - 1)))
    u = (a[:, None] > b).sum() + (a[:, None] == b).sum() / 2
    assert stats.factory_mann_whitney(spark, sf0001).first().u == pytest.approx(u)
    gap = max(abs((a <= x).mean() - (b <= x).mean()) for x in np.concatenate([a, b]))
    assert stats.factory_ks_test(spark, sf0001).first().d == pytest.approx(gap)


def test_chi_square_of_symptoms_and_factories(spark, sf0001, claims):
    seen = pd.crosstab(claims.symp_class, claims.fctry_cd).to_numpy()
    expected = np.outer(seen.sum(axis=1), seen.sum(axis=0)) / seen.sum()
    got = stats.symptom_factory_chi_square(spark, sf0001).first()
    assert got.chi2 == pytest.approx(((seen - expected) ** 2 / expected).sum())
    assert (got.n, got.dof) == (seen.sum(), (seen.shape[0] - 1) * (seen.shape[1] - 1))


def test_mean_and_standard_error_per_model(spark, sf0001, claims):
    got = {r.mdl_nm: r for r in stats.model_amount_mean_ci(spark, sf0001).collect()}
    want = claims[claims.amt.notna()].groupby("mdl_nm").amt.agg(["size", "mean", "sem"])
    assert set(got) == set(want.index)
    for name, (n, mean, sem) in want.iterrows():
        assert got[name].n == n and got[name].mean == pytest.approx(mean)
        if n > 1:
            assert got[name].se == pytest.approx(sem) and got[name].lo < mean < got[name].hi


def test_binomial_tail_per_model(spark, sf0001):
    for r in stats.part_binomial_test(spark, sf0001, p=0.02).collect():
        below = sum(math.comb(r.sold, k) * 0.02**k * 0.98 ** (r.sold - k) for k in range(r.failed))
        assert r.p_value == pytest.approx(1 - below, abs=1e-9)


def test_normality_does_not_depend_on_run_length(spark, sf0001, claims):
    x = claims.labor_hrs.dropna().astype(float)
    whole, cut = (stats.labor_normality(spark, sf0001, run=n).first() for n in (10**6, 7))
    assert whole.asDict() == pytest.approx(cut.asDict())
    assert 0 < whole.w < 1 and whole.n >= len(x)


def test_portmanteau_statistic(spark, sf0001, claims):
    got = {r.mdl_nm: r for r in forecasting.monthly_claims_ljung_box(spark, sf0001).collect()}
    dated = claims[claims.ro_date.notna()]
    assert set(got) == set(dated.mdl_nm)
    for name, c in dated.groupby("mdl_nm"):
        months = pd.to_datetime(c.ro_date).dt.to_period("M").value_counts()
        e = np.diff(months.reindex(pd.period_range(months.index.min(), months.index.max()), fill_value=0).to_numpy(float))
        assert got[name].n == len(e)
        if len(e) <= 13:
            assert got[name].q is None and got[name].dw is None
            continue
        d, n = e - e.mean(), len(e)
        r = [(d[k:] * d[:-k]).sum() / (d**2).sum() for k in range(1, 13)]
        assert got[name].q == pytest.approx(n * (n + 2) * sum(x**2 / (n - k) for k, x in enumerate(r, 1)))
        assert got[name].dw == pytest.approx((np.diff(e) ** 2).sum() / (e**2).sum())


def test_permutation_keeps_group_sizes(spark):
    # With sizes kept, one value of group a exceeds the rest in exactly one of four deals.
    v = spark.createDataFrame([("a", 9.0), ("b", 1.0), ("b", 2.0), ("b", 3.0), ("c", 50.0), ("b", None)], "g string, x double")
    got = stats.permutation_test_values(v, "a", "b", replicates=4000).first()
    assert (got.n_a, got.n_b, got.observed) == (1, 3, 7.0) and got.p_value == pytest.approx(0.25, abs=0.03)
    assert stats.permutation_test_values(v, "a", "z", replicates=10).first().p_value is None


def test_quantiles_interpolate_between_values(spark):
    x = [5.0, 1.0, 1.0, 2.0, 9.0, 9.0, 9.0]
    df = spark.createDataFrame([(v,) for v in [*x, None]], "x double")
    probs = [0.0, 0.1, 0.45, 0.5, 0.99, 1.0]
    assert exact_quantiles(df, "x", probs) == pytest.approx(np.quantile(x, probs))
    assert exact_quantiles(df.where("x > 99"), "x", [0.5]) == [None]


def test_archived_fields_may_be_quoted(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as z:
        z.writestr("x.csv", 'id,note\r\n1,"a, ""b""\nc"\r\n\r\n2,d\r\n')
        z.writestr("empty.csv", "")
    rows = read_archives(spark, f"{tmp_path}/*.zip").collect()
    assert [r.fields for r in rows] == [{"id": "1", "note": 'a, "b"\nc'}, {"id": "2", "note": "d"}]
