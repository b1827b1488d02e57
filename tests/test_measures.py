"""Fits and estimates of the measure reports, against NumPy and against the plain median."""

import numpy as np
import pandas as pd
from gearbox.operators.timeseries import fit_smoothing
from gearbox.plans import forecasting


def test_smoothing_finds_the_least_errors():
    rng = np.random.default_rng(3)
    for y in (np.cumsum(rng.normal(1, 3, 40)), rng.poisson(20, 60).astype(float), np.array([1.0, 5.0, 2.0]), np.full(9, 4.0)):
        fine = np.linspace(0, 1, 201)
        for trend in False, True:
            least = np.inf
            for a in fine:
                level, slope = np.full(201 if trend else 1, y[0]), (y[1] - y[0]) * np.ones(201) if trend else np.zeros(1)
                sse = np.zeros_like(level)
                for v in y[1:]:
                    sse += (v - level - slope) ** 2
                    new = a * v + (1 - a) * (level + slope)
                    if trend:
                        slope = fine * (new - level) + (1 - fine) * slope
                    level = new
                least = min(least, sse.min())
            alpha, beta, sse, *_ = fit_smoothing(y, trend)
            assert sse <= least * 1.001 + 1e-12 and 0 <= alpha <= 1 and (beta is None) != trend


def test_smoothing_forecasts(spark, sf0001):
    rows = forecasting.claims_smoothing_forecast(spark, sf0001).toPandas()
    assert (rows.groupby(["mdl_nm", "method"]).size() == 3).all()
    assert (rows[rows.method == "simple"].groupby("mdl_nm").forecast.nunique() <= 1).all()
