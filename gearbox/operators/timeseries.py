"""Per-series model fits for monthly counts, run per key with ``applyInPandas``.

The input to each call is one series (a few dozen to a few hundred months),
so the work per task is bounded by the length of the calendar, not by the
volume of claims behind the counts.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _ols(X: np.ndarray, y: np.ndarray):
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    return beta, resid


def adf_statistic(y: np.ndarray) -> tuple[int, float] | None:
    """Augmented Dickey-Fuller t statistic with constant; lag chosen by AIC.

    All candidate lags 0..max_lag are compared on the same rows, then the chosen
    lag is refitted on every usable row.
    """
    n = len(y)
    if n < 20:
        return None
    max_lag = int(math.floor(12 * (n / 100.0) ** 0.25))
    dy = np.diff(y)

    def design(p, start):
        rows = range(start, n)  # index t of y_t; dy_t = y_t - y_{t-1} is dy[t-1]
        X = [[1.0, y[t - 1]] + [dy[t - 1 - i] for i in range(1, p + 1)] for t in rows]
        Y = [dy[t - 1] for t in rows]
        return np.array(X), np.array(Y)

    best_p, best_aic = 0, math.inf
    for p in range(0, max_lag + 1):
        X, Y = design(p, max_lag + 1)
        if len(Y) <= X.shape[1]:
            continue
        _, r = _ols(X, Y)
        ssr = float(r @ r)
        aic = len(Y) * math.log(ssr / len(Y)) + 2 * (p + 2) if ssr > 0 else -math.inf
        if aic < best_aic:
            best_p, best_aic = p, aic
    X, Y = design(best_p, best_p + 1)
    beta, r = _ols(X, Y)
    dof = len(Y) - X.shape[1]
    if dof <= 0:
        return None
    s2 = float(r @ r) / dof
    cov = s2 * np.linalg.pinv(X.T @ X)
    se = math.sqrt(cov[1, 1]) if cov[1, 1] > 0 else float("nan")
    return best_p, float(beta[1] / se) if se and not math.isnan(se) else None


def holt_winters(y: np.ndarray, season: int = 12, horizon: int = 12):
    """Additive-trend, additive-season Holt-Winters; smoothing weights by grid search on
    one-step squared error. Returns (alpha, beta, gamma, sse, forecasts)."""
    n = len(y)
    if n < 2 * season:
        return None
    level0 = y[:season].mean()
    trend0 = (y[season:2 * season].mean() - y[:season].mean()) / season
    seas0 = y[:season] - level0
    grid = [0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9]
    best = None
    for a in grid:
        for b in [0.01, 0.05, 0.1, 0.2, 0.3]:
            for g in [0.05, 0.1, 0.2, 0.3, 0.5]:
                lv, tr, s = level0, trend0, list(seas0)
                sse = 0.0
                for t in range(n):
                    f = lv + tr + s[t % season]
                    if t >= season:
                        sse += (y[t] - f) ** 2
                    nl = a * (y[t] - s[t % season]) + (1 - a) * (lv + tr)
                    tr = b * (nl - lv) + (1 - b) * tr
                    s[t % season] = g * (y[t] - nl) + (1 - g) * s[t % season]
                    lv = nl
                if best is None or sse < best[3]:
                    fc = [lv + (h + 1) * tr + s[(n + h) % season] for h in range(horizon)]
                    best = (a, b, g, sse, fc)
    return best


def series_frame(pdf: pd.DataFrame) -> np.ndarray:
    return pdf.sort_values("month")["y"].to_numpy(float)


def pacf_from_acf(r: np.ndarray) -> np.ndarray:
    """Partial autocorrelations from autocorrelations r[1..K] by Durbin-Levinson."""
    K = len(r)
    out = np.full(K, np.nan)
    phi = np.zeros((K + 1, K + 1))
    for k in range(1, K + 1):
        if k == 1:
            phi[1, 1] = r[0]
        else:
            num = r[k - 1] - sum(phi[k - 1, j] * r[k - 1 - j] for j in range(1, k))
            den = 1 - sum(phi[k - 1, j] * r[j - 1] for j in range(1, k))
            if den == 0:
                break
            phi[k, k] = num / den
            for j in range(1, k):
                phi[k, j] = phi[k - 1, j] - phi[k, k] * phi[k - 1, k - j]
        out[k - 1] = phi[k, k]
    return out


def lowess(x: np.ndarray, y: np.ndarray, frac: float = 2 / 3, iterations: int = 3) -> np.ndarray:
    """Locally weighted linear regression with tricube weights and bisquare robustness steps."""
    n = len(x)
    r = max(2, int(np.ceil(frac * n)))
    order = np.argsort(x, kind="mergesort")
    xs, ys = x[order], y[order]
    fit = np.zeros(n)
    robust = np.ones(n)
    for _ in range(iterations + 1):
        for i in range(n):
            d = np.abs(xs - xs[i])
            h = np.sort(d)[r - 1]
            w = np.clip(1 - (d / h) ** 3, 0, 1) ** 3 if h > 0 else (d == 0).astype(float)
            w = w * robust
            sw = w.sum()
            mx, my = (w * xs).sum() / sw, (w * ys).sum() / sw
            vx = (w * (xs - mx) ** 2).sum()
            b = (w * (xs - mx) * (ys - my)).sum() / vx if vx > 0 else 0.0
            fit[i] = my + b * (xs[i] - mx)
        resid = ys - fit
        s = np.median(np.abs(resid))
        if s == 0:
            break
        u = resid / (6 * s)
        robust = np.clip(1 - u ** 2, 0, 1) ** 2
    out = np.empty(n)
    out[order] = fit
    return out


def gauss_newton(f, x: np.ndarray, y: np.ndarray, p0: np.ndarray, iterations: int = 100):
    """Non-linear least squares by damped Gauss-Newton with a numerical Jacobian.
    Returns ``(parameters, residual sum of squares, converged)``."""
    p = np.asarray(p0, float)
    lam = 1e-3
    sse = float(((y - f(x, p)) ** 2).sum())
    for _ in range(iterations):
        now = f(x, p)
        r = y - now
        J = np.empty((len(x), len(p)))
        for j in range(len(p)):
            h = 1e-6 * max(1.0, abs(p[j]))
            q = p.copy()
            q[j] += h
            J[:, j] = (f(x, q) - now) / h
        A = J.T @ J
        step = np.linalg.solve(A + lam * np.diag(np.diag(A) + 1e-12), J.T @ r)
        q = p + step
        new = float(((y - f(x, q)) ** 2).sum())
        if new < sse:
            done = abs(sse - new) <= 1e-12 * max(sse, 1e-300)
            p, sse, lam = q, new, lam / 10
            if done or np.all(np.abs(step) <= 1e-10 * (np.abs(p) + 1e-10)):
                return p, sse, True
        else:
            lam *= 10
            if lam > 1e10:
                return p, sse, False
    return p, sse, False


# Model families offered to the per-group curve fit.
CURVES = {
    "exponential": (lambda x, p: p[0] * np.exp(p[1] * x), ("a", "b")),
    "power": (lambda x, p: p[0] * np.power(x, p[1]), ("a", "b")),
    "logistic": (lambda x, p: p[0] / (1 + np.exp(-p[1] * (x - p[2]))), ("k", "r", "x0")),
}


def _centred_mean(v: np.ndarray, width: int) -> np.ndarray:
    """Moving average of ``width`` points centred on each point; ends use the points available."""
    n = len(v)
    out = np.empty(n)
    half_lo, half_hi = (width - 1) // 2, width // 2
    c = np.concatenate([[0.0], np.cumsum(v)])
    for i in range(n):
        a, b = max(0, i - half_lo), min(n, i + half_hi + 1)
        out[i] = (c[b] - c[a]) / (b - a)
    return out


def stl(y: np.ndarray, period: int = 12, seasonal_span: int = 7, inner: int = 2, robust_steps: int = 0):
    """Seasonal-trend decomposition by LOESS (after Cleveland et al.): cycle-subseries
    smoothing, a low-pass filter of the seasonal curve, and a LOESS trend, iterated.
    Series ends use the available points instead of extended subseries.
    Returns ``(trend, seasonal, remainder)``."""
    n = len(y)
    t = np.arange(n, dtype=float)
    trend = np.zeros(n)
    seasonal = np.zeros(n)
    trend_frac = min(1.0, max(3, int(1.5 * period / (1 - 1.5 / seasonal_span)) | 1) / n)
    low_frac = min(1.0, (period + (period % 2 == 0)) / n)
    for _ in range(inner):
        detr = y - trend
        cycle = np.empty(n)
        for p in range(period):
            idx = np.arange(p, n, period)
            if len(idx) >= 3:
                cycle[idx] = lowess(idx.astype(float), detr[idx], min(1.0, seasonal_span / len(idx)), robust_steps)
            else:
                cycle[idx] = detr[idx]
        low = _centred_mean(_centred_mean(_centred_mean(cycle, period), period), 3)
        low = lowess(t, low, low_frac, 0) if n >= 3 else low
        seasonal = cycle - low
        trend = lowess(t, y - seasonal, trend_frac, robust_steps) if n >= 3 else y - seasonal
    return trend, seasonal, y - trend - seasonal


def smoothed(y: np.ndarray, alpha: np.ndarray, beta: np.ndarray | None = None):
    """Simple (no ``beta``) or trend-following exponential smoothing of one series, for many
    weights at once: the summed squares of the one-step errors, and the last level and trend."""
    level, trend = np.full(alpha.shape, y[0]), np.full(alpha.shape, 0.0 if beta is None else y[1] - y[0])
    sse = np.zeros(alpha.shape)
    for value in y[1:]:
        error = value - (level + trend)
        sse += error * error
        before, level = level, level + trend + alpha * error
        if beta is not None:
            trend = beta * (level - before) + (1 - beta) * trend
    return sse, level, trend


def fit_smoothing(y: np.ndarray, with_trend: bool, points: int = 41, starts: int = 8, rounds: int = 12):
    """``(alpha, beta, sse, level, trend)`` with the least squared one-step errors; ``beta`` is None
    without a trend.

    The errors can have several valleys, so a grid over all weights comes first, and the search
    goes on around each of its best ``starts`` points, in ever smaller grids.
    """
    def grid(centre, width):
        axes = [np.clip(np.linspace(c - width, c + width, points), 0, 1) for c in centre]
        return [a.ravel() for a in np.meshgrid(*axes)]

    found, centres, width = [], [[0.5] * (1 + with_trend)], 0.5
    for _ in range(rounds):
        tried = []
        for centre in centres:
            weights = grid(centre, width)
            sse = smoothed(y, *weights)[0]
            best = np.argsort(sse, kind="stable")[: starts if len(centres) == 1 else 1]
            tried += [(sse[i], *(w[i] for w in weights)) for i in best]
        found = sorted([*found, *tried])[:starts]
        centres, width = [f[1:] for f in found], width * 4 / points
    alpha, beta = found[0][1], found[0][2] if with_trend else None
    sse, level, trend = smoothed(y, np.array(alpha), None if beta is None else np.array(beta))
    return float(alpha), beta, float(sse), float(level), float(trend)
