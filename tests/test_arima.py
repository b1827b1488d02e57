"""ARIMA fits against invented series with known parameters, and the reports made from them."""

import numpy as np
import pytest

from gearbox.operators.arima import Order, fit_arima, forecast_arima
from gearbox.plans import forecasting


def invented(n: int, ar: dict, ma: dict, seed: int) -> np.ndarray:
    """A made-up series: weights of earlier values and of earlier shocks by lag."""
    rng = np.random.default_rng(seed)
    shock, y = rng.normal(size=n + 200), np.zeros(n + 200)
    for t in range(30, n + 200):
        y[t] = shock[t] + sum(w * y[t - k] for k, w in ar.items()) + sum(w * shock[t - k] for k, w in ma.items())
    return y[200:]


def test_finds_the_parameters_of_invented_series():
    fit = fit_arima(50 + 3 * invented(4000, {1: 0.6}, {1: 0.4}, 1), Order(p=1, q=1))
    assert fit.ar == pytest.approx([0.6], abs=0.05) and fit.ma == pytest.approx([0.4], abs=0.05)
    assert fit.mean == pytest.approx(50, abs=0.7) and fit.sigma2 == pytest.approx(9, rel=0.06)
    fit = fit_arima(invented(4000, {1: 0.5, 2: -0.3}, {}, 2), Order(p=2))
    assert fit.ar == pytest.approx([0.5, -0.3], abs=0.05)
    # Differenced once and by season, with shocks that echo after a month and after a year.
    echo = invented(4000, {}, {1: -0.5, 12: -0.4, 13: 0.2}, 3)
    y = np.zeros(4013)
    for t in range(13, 4013):
        y[t] = echo[t - 13] + y[t - 1] + y[t - 12] - y[t - 13]
    fit = fit_arima(y, Order(0, 1, 1, 0, 1, 1))
    assert fit.ma == pytest.approx([-0.5, -0.4], abs=0.05) and fit.sigma2 == pytest.approx(1, rel=0.06)


def test_autoregression_equals_least_squares():
    y = invented(300, {1: 0.7}, {}, 4) + 10
    design = np.column_stack([np.ones(299), y[:-1]])
    (c, a), sse = np.linalg.lstsq(design, y[1:], rcond=None)[:2]
    fit = fit_arima(y, Order(p=1))
    assert fit.ar == pytest.approx([a], abs=1e-5) and fit.mean == pytest.approx(c / (1 - a), abs=1e-4)
    assert fit.sigma2 * 299 == pytest.approx(sse[0]) and fit.n_obs == 299
    rows = forecast_arima(y, fit, 3)
    assert rows[0][0] == pytest.approx(c + a * y[-1], abs=1e-4) and rows[1][0] == pytest.approx(c + a * rows[0][0], abs=1e-4)
    half = 1.959964 * np.sqrt(fit.sigma2 * np.cumsum([1, a**2, a**4]))
    assert [r[2] - r[0] for r in rows] == pytest.approx(half, rel=1e-4)


def test_forecasts_of_a_random_walk_and_of_short_series():
    y = np.cumsum(invented(200, {}, {}, 5))
    rows = forecast_arima(y, fit_arima(y, Order(d=1)), 4)
    assert [r[0] for r in rows] == pytest.approx([y[-1]] * 4)
    assert rows[3][2] - rows[3][0] == pytest.approx(2 * (rows[0][2] - rows[0][0]))
    assert fit_arima(y[:5], Order(p=1)) is None is fit_arima(np.ones(50), Order(d=1))


def test_selection_prefers_the_order_that_made_the_series():
    y = np.cumsum(invented(600, {}, {1: 0.6}, 6))
    aic = {o: fit_arima(y, o, skip=14).aic for o in (Order(p=1), Order(d=1), Order(d=1, q=1), Order(D=1), Order(p=1, d=1))}
    assert min(aic, key=aic.get) == Order(d=1, q=1)


def test_reports_hold_every_model(spark, sf001):
    models = {r.mdl_nm for r in forecasting.monthly_claims_adf(spark, sf001).collect()}
    rows = forecasting.claims_order_selection(spark, sf001).toPandas()
    assert set(rows.mdl_nm) == models
    for _, own in rows[rows.aic.notna()].groupby("mdl_nm"):
        assert own.n_obs.nunique() == 1 and own.chosen.sum() == 1
        assert own.aic[own.chosen].item() == own.aic.min()
    rows = forecasting.claims_sarima(spark, sf001).toPandas()
    assert (rows.groupby("mdl_nm").h.nunique() == 12).all() and set(rows.mdl_nm) == models
    held = rows[rows.forecast.notna()]
    assert len(held) and (held.lo < held.forecast).all() and (held.forecast < held.hi).all()
