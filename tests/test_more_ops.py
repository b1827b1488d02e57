"""Distribution fits, VIF pruning, PACF, alignment, holiday tags and codon translation."""

import datetime as dt

import numpy as np
import pytest

from gearbox.operators.aggregate import vif_prune
from gearbox.operators.distfit import fit_distribution, gamma_shape
from gearbox.operators.joins import align, tag_holidays
from gearbox.operators.timeseries import pacf_from_acf
from gearbox.plans.sequences import translate_codons


def test_gamma_and_normal_fit(spark):
    rng = np.random.default_rng(1)
    x = rng.gamma(2.5, 3.0, 20000)
    d = spark.createDataFrame([(float(v),) for v in x], "x double")
    r = fit_distribution(d, "x").first()
    assert r.gamma_shape == pytest.approx(2.5, rel=0.05) and r.gamma_scale == pytest.approx(3.0, rel=0.05)
    assert r.normal_mean == pytest.approx(x.mean()) and r.normal_std == pytest.approx(x.std(ddof=1))
    assert gamma_shape(np.log(x.mean()) - np.log(x).mean()) == pytest.approx(r.gamma_shape)


def test_vif_prune_drops_collinear(spark):
    rng = np.random.default_rng(2)
    a = rng.normal(size=500)
    b = rng.normal(size=500)
    c = a + b + rng.normal(scale=0.01, size=500)
    d = spark.createDataFrame([(float(x), float(y), float(z)) for x, y, z in zip(a, b, c)], "a double, b double, c double")
    keep, vif = vif_prune(d, ["a", "b", "c"])
    assert len(keep) == 2 and max(vif.values()) < 10


def test_pacf_of_ar1():
    r = np.array([0.6 ** k for k in range(1, 6)])
    p = pacf_from_acf(r)
    assert p[0] == pytest.approx(0.6) and np.allclose(p[1:], 0, atol=1e-12)


def test_align_and_holidays(spark):
    l = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double")
    r = spark.createDataFrame([("a", 10.0), ("c", 5.0)], "k string, v double")
    got = {x.k: x.result for x in align(l, r, ["k"], "v").collect()}
    assert got == {"a": 11.0, "b": None, "c": None}
    cal = spark.createDataFrame([(dt.date(2017, 7, 4), "Independence Day")], "date date, holiday string")
    days = spark.createDataFrame([(dt.date(2017, 7, 3),), (dt.date(2017, 7, 10),)], "d date")
    tagged = {x.d: (x.holiday, x.holiday_offset) for x in tag_holidays(days, "d", cal, offsets=(-1, 0, 1)).collect()}
    assert tagged[dt.date(2017, 7, 3)] == ("Independence Day", -1) and tagged[dt.date(2017, 7, 10)] == (None, None)


def test_codon_translation(spark):
    d = spark.createDataFrame([("ATGGCCTAAGGGTGA",)], "seq string")
    r = translate_codons(d).first()
    assert r.protein == "MA*G*" and r.peptides == ["MA", "G"]


def test_stl_recovers_components():
    from gearbox.operators.timeseries import stl

    rng = np.random.default_rng(7)
    t = np.arange(96, dtype=float)
    season = 10 * np.sin(2 * np.pi * t / 12)
    trend = 50 + 0.8 * t
    y = trend + season + rng.normal(scale=0.5, size=96)
    tr, se, re_ = stl(y, 12)
    assert np.corrcoef(se[12:-12], season[12:-12])[0, 1] > 0.98
    assert np.abs(tr[12:-12] - trend[12:-12]).max() < 2.0
    assert np.allclose(tr + se + re_, y)


def _lcs_dp(a, b):
    d = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            d[i][j] = d[i - 1][j - 1] + 1 if a[i - 1] == b[j - 1] else max(d[i - 1][j], d[i][j - 1])
    return d[-1][-1]


def test_lcs_matches_dynamic_programming(spark):
    from gearbox.plans.sequences import compare_sequences, lcs_length

    rng = np.random.default_rng(9)
    for _ in range(200):
        a = "".join(rng.choice(list("ACGT"), rng.integers(0, 40)))
        b = "".join(rng.choice(list("ACGT"), rng.integers(0, 40)))
        assert lcs_length(a, b) == _lcs_dp(a, b)
    d = spark.createDataFrame([("ACGTAC", "ACGAAC")], "seq_a string, seq_b string")
    r = compare_sequences(d).first()
    assert (r.hamming, r.alignment_score, r.shared_kmers) == (1, 5, 1)
