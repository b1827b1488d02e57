"""Seasonal ARIMA fits by the conditional sum of squares, for one series of months at a time.

A model predicts each value from those before it.  The prediction errors don't depend on how
often the series was differenced on the way, so fits of any order can be compared, as long as
they are judged by the errors of the same months.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from gearbox.functions.distributions import norm_ppf
from gearbox.operators.timeseries import gauss_newton

# Fits get close within a few steps; near the edge of what is stable they creep on for long.
STEPS = 30


class Order(NamedTuple):
    """Numbers of autoregressive terms, differences and moving-average terms; capitals count
    those at whole seasons."""

    p: int = 0
    d: int = 0
    q: int = 0
    P: int = 0
    D: int = 0
    Q: int = 0

    def reach(self, season: int) -> int:
        """How many earlier values a prediction needs."""
        return self.p + self.d + season * (self.P + self.D)


class Fit(NamedTuple):
    order: Order
    ar: np.ndarray  # coefficients of the terms, those at whole seasons last
    ma: np.ndarray
    mean: float
    sigma2: float
    aic: float
    n_obs: int


def _stable(free: np.ndarray) -> np.ndarray:
    """Coefficients of a stable recursion from any real numbers: their tanh are taken as its
    partial autocorrelations."""
    out = np.empty(0)
    for partial in np.tanh(free):
        out = np.append(out - partial * out[::-1], partial)
    return out


def _filter(terms: np.ndarray, short: int, season: int) -> np.ndarray:
    """Weights of the present and earlier values in ``(1 - sum a_i B^i)(1 - sum b_i B^(i season))``."""
    near, far = np.append(1.0, -terms[:short]), np.zeros(season * (len(terms) - short) + 1)
    far[0], far[season::season] = 1.0, -terms[short:]
    return np.convolve(near, far)


def _weights(order: Order, ar: np.ndarray, ma: np.ndarray, season: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights of values and of errors, differences included."""
    values = _filter(ar, order.p, season)
    for _ in range(order.d):
        values = np.convolve(values, _filter(np.ones(1), 1, season))
    for _ in range(order.D):
        values = np.convolve(values, _filter(np.ones(1), 0, season))
    return values, _filter(-ma, order.q, season)


def _errors(y: np.ndarray, values: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """Prediction errors from the first month with enough values before it; earlier ones are 0."""
    raw = np.convolve(y, values, mode="valid").tolist()
    lags = [(int(k), float(errors[k])) for k in np.flatnonzero(errors) if k]
    for t in range(len(raw) if lags else 0):
        raw[t] -= sum(w * raw[t - k] for k, w in lags if k <= t)
    return np.array(raw)


def fit_arima(y: np.ndarray, order: Order, season: int = 12, skip: int = 0) -> Fit | None:
    """The model of this order with the smallest squared errors after the first ``skip`` values,
    or None where fewer than three errors a parameter are left or the fit breaks down.

    A series that is not differenced varies around a mean, which is fitted too.
    """
    skip = max(skip, order.reach(season))
    cuts = np.cumsum([order.p, order.P, order.q, order.Q])
    size = int(cuts[-1]) + (order.d + order.D == 0)
    n = len(y) - skip
    if n < 3 * (size + 1):
        return None
    centre, scale = float(np.mean(y)), float(np.std(y)) or 1.0
    z = (y - centre) / scale

    def terms(free: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        p, P, q, Q, mean = np.split(free, cuts)
        return np.append(_stable(p), _stable(P)), -np.append(_stable(q), _stable(Q)), float(mean.sum())

    def errors(_, free: np.ndarray) -> np.ndarray:
        ar, ma, mean = terms(free)
        return _errors(z - mean, *_weights(order, ar, ma, season))[-n:]

    free = np.zeros(size)
    if size:
        try:
            free = gauss_newton(errors, np.empty(n), np.zeros(n), np.full(size, 0.1), STEPS)[0]
        except np.linalg.LinAlgError:
            return None
    sse = float((errors(None, free) ** 2).sum()) * scale**2
    if not 0 < sse < math.inf:
        return None
    ar, ma, mean = terms(free)
    return Fit(order, ar, ma, centre + scale * mean if order.d + order.D == 0 else 0.0, sse / n, n * math.log(sse / n) + 2 * (size + 1), n)


def forecast_arima(y: np.ndarray, fit: Fit, horizon: int, season: int = 12, level: float = 0.95) -> list[tuple[float, float, float]]:
    """Forecasts with the bounds of their normal prediction intervals."""
    values, errors = _weights(fit.order, fit.ar, fit.ma, season)
    known = (y - fit.mean).tolist()
    wrong = np.append(np.zeros(len(errors)), _errors(y - fit.mean, values, errors)).tolist()
    echo: list[float] = []  # how much of an error is left in the value so many months later
    rows, spread = [], 0.0
    for h in range(horizon):
        known.append(sum(w * wrong[-k] for k, w in enumerate(errors) if k) - sum(w * known[-k] for k, w in enumerate(values) if k))
        wrong.append(0.0)
        echo.append((errors[h] if h < len(errors) else 0.0) - sum(values[k] * echo[h - k] for k in range(1, min(h + 1, len(values)))))
        spread += echo[h] ** 2 * fit.sigma2
        wide = norm_ppf(0.5 + level / 2) * math.sqrt(spread)
        rows.append((known[-1] + fit.mean, known[-1] + fit.mean - wide, known[-1] + fit.mean + wide))
    return rows
