"""Curve fits, smoothing, GLM, discriminant scoring and payload parsing on small invented data."""

import json

import numpy as np
import pytest

from gearbox.operators.curves import curve_fit, lowess_by
from gearbox.sources.files import parse_series_payloads


def test_curve_fit_recovers_exponential(spark):
    x = np.linspace(0, 4, 30)
    rows = [("g", float(a), float(2.0 * np.exp(0.5 * a))) for a in x]
    d = spark.createDataFrame(rows, "g string, x double, y double")
    r = curve_fit(d, "g", "x", "y", "exponential").first()
    assert r.converged and r.a == pytest.approx(2.0, rel=1e-4) and r.b == pytest.approx(0.5, rel=1e-4)


def test_lowess_follows_a_line(spark):
    rows = [("g", float(i), 3.0 * i + 1.0) for i in range(20)]
    out = lowess_by(spark.createDataFrame(rows, "g string, x double, y double"), "g", "x", "y").collect()
    assert all(abs(r.smooth - r.y) < 1e-6 for r in out)


def test_parse_series_payloads(spark):
    # made-up statistics-API response for the test
    payload = json.dumps({"Results": {"series": [{"seriesID": "S1", "data": [
        {"year": "2016", "period": "M02", "value": "1,234.5"}, {"year": "2016", "period": "M13", "value": "9"}]}]}})
    rows = parse_series_payloads(spark.createDataFrame([(payload,)], "payload string")).collect()
    assert [(r.series_id, str(r.month), r.value) for r in rows] == [("S1", "2016-02-01", 1234.5)]
