"""Seasonal ARIMA regressions for one series, in numpy.

A candidate (p, q, P, Q) on the differenced series is fitted by the Hannan-Rissanen two-stage regression (Hannan and
Rissanen 1982): a long autoregression estimates the innovations, then one least-squares fit on lagged values and lagged
innovations gives the AR and MA coefficients. d comes from repeated KPSS tests, D from the strength of the seasonal
component. Seasonal and non-seasonal lags enter additively (the cross lags of the multiplicative form are left out).

All candidates choose among the same `COLUMNS` on the same rows. The triangular factor of that one matrix therefore holds
all that any of their fits needs, whatever the length of the series, and their AIC values compare.
"""

from __future__ import annotations

import math

import numpy as np

from fareline.functions import stats

MAX_LAG, MAX_SEASONAL = 5, 2
# The constant, lagged values, seasonally lagged values, and the same of the innovations.
COLUMNS = 1 + 2 * (MAX_LAG + MAX_SEASONAL)
# Seasonal strength above which one seasonal difference is taken.
SEASONAL_STRENGTH = 0.64
LEAST_ROWS = 20
# Share of the explained sum of squares below which errors are rounding: fits that leave no more are equally exact.
ROUNDING = 1e-20


def difference(y: np.ndarray, d: int, sd: int, m: int) -> np.ndarray:
    for _ in range(sd):
        y = y[m:] - y[:-m]
    return np.diff(y, d)


def undo_differences(y: np.ndarray, steps: np.ndarray, d: int, sd: int, m: int) -> np.ndarray:
    """Prices that follow `y` when its differences go on with `steps`."""
    for order in reversed(range(d)):
        steps = difference(y, order, sd, m)[-1] + np.cumsum(steps)
    for order in reversed(range(sd)):
        known = difference(y, 0, order, m).tolist()
        for step in steps.tolist():
            known.append(step + known[-m])
        steps = np.asarray(known[len(known) - len(steps):])
    return steps


def seasonal_strength(y: np.ndarray, m: int) -> float:
    """1 - var(remainder) / var(seasonal + remainder) of a classical additive decomposition."""
    if m < 2 or len(y) < 2 * m + 1:
        return 0.0
    kernel = np.ones(m) / m if m % 2 else np.r_[0.5, np.ones(m - 1), 0.5] / m
    trend = np.convolve(y, kernel, mode="valid")
    detrended = y[m // 2 : m // 2 + len(trend)] - trend
    phase = np.arange(len(detrended)) % m
    means = np.array([detrended[phase == k].mean() for k in range(m)])
    remainder = detrended - (means - means.mean())[phase]
    total = np.var(detrended)
    return 0.0 if total <= 0 else max(0.0, 1.0 - np.var(remainder) / total)


def choose_d(y: np.ndarray, max_d: int = 2) -> int:
    d = 0
    while d < max_d:
        got = stats.kpss_test(np.diff(y, d) if d else y)
        if got is None or got[1] >= 0.05:
            break
        d += 1
    return d


def lags(m: int) -> list[int]:
    return [*range(1, MAX_LAG + 1), *(m * j for j in range(1, MAX_SEASONAL + 1))]


def innovations(w: np.ndarray, m: int) -> np.ndarray:
    """Residuals of a long autoregression; zero for the first values, which have no full history."""
    k = max(3 * m, 10)
    x = np.column_stack([np.ones(len(w) - k)] + [w[k - i : len(w) - i] for i in range(1, k + 1)])
    e = np.zeros(len(w))
    e[k:] = w[k:] - x @ np.linalg.lstsq(x, w[k:], rcond=None)[0]
    return e


def regressors(w: np.ndarray, e: np.ndarray, m: int) -> tuple[np.ndarray, np.ndarray]:
    """The `COLUMNS` of all candidates and the values that they explain."""
    start = max(3 * m, 10) + max(lags(m))
    rows = len(w) - start
    return np.column_stack([np.ones(rows)] + [x[start - lag : len(w) - lag] for x in (w, e) for lag in lags(m)]), w[start:]


def summarise(y: np.ndarray, m: int) -> dict | None:
    """Differences taken, rows and triangular factor of a series' regressions; None where it is too short for them."""
    if len(y) < 3 * m + 10 or not np.all(np.isfinite(y)):
        return None
    sd = int(seasonal_strength(y, m) > SEASONAL_STRENGTH)
    d = choose_d(difference(y, 0, sd, m))
    w = difference(y, d, sd, m)
    if len(w) - max(3 * m, 10) - max(lags(m)) < LEAST_ROWS:
        return None
    x, target = regressors(w, innovations(w, m), m)
    return {"d": d, "seasonal_d": sd, "rows": len(target), "factor": np.linalg.qr(np.column_stack([x, target]), "r").ravel()}


def is_stationary(ar: dict[int, float]) -> bool:
    """True when every root of the AR polynomial lies outside the unit circle (companion eigenvalues < 1)."""
    order = max(ar)
    companion = np.zeros((order, order))
    for lag, a in ar.items():
        companion[0, lag - 1] = a
    companion[1:, :-1] += np.eye(order - 1)
    return bool(np.max(np.abs(np.linalg.eigvals(companion))) < 1.0 - 1e-6)


def fit_candidate(factor: np.ndarray, rows: int, m: int, p: int, q: int, sp: int, sq: int, constant: bool) -> dict | None:
    """AIC, error variance and the coefficient of each column (0 if unused); None if the fit is not stationary."""
    def chosen(order, seasonal):
        return [i < order for i in range(MAX_LAG)] + [i < seasonal for i in range(MAX_SEASONAL)]

    used = np.flatnonzero([constant, *chosen(p, sp), *chosen(q, sq)])
    factor = np.reshape(factor, (COLUMNS + 1, COLUMNS + 1))
    coefficients = np.zeros(COLUMNS)
    if len(used):
        coefficients[used] = np.linalg.lstsq(factor[:, used], factor[:, -1], rcond=None)[0]
    left = factor[:, -1] - factor[:, :-1] @ coefficients
    variance = max(float(left @ left), ROUNDING * float(factor[:, -1] @ factor[:, -1]), 1e-300) / rows
    ar: dict[int, float] = {}
    for lag, a in zip(lags(m), coefficients[1:].tolist()):  # a short period's seasonal lags are ordinary ones too
        ar[lag] = ar.get(lag, 0.0) + a
    if p + sp and not is_stationary(ar):
        return None
    return {"aic": rows * math.log(variance) + 2.0 * (len(used) + 1), "sigma2": variance, "coefficients": coefficients}


def forecast(y: np.ndarray, m: int, d: int, sd: int, coefficients: np.ndarray, h: int) -> np.ndarray:
    """Go on with the differenced series for `h` steps, future innovations being zero, and undo the differences."""
    w = difference(y, d, sd, m)
    e = np.append(innovations(w, m), np.zeros(h)).tolist()
    w, n = w.tolist(), len(w)
    constant, *weights = np.asarray(coefficients).tolist()
    back = lags(m)
    for t in range(n, n + h):
        w.append(constant + sum(a * w[t - lag] + b * e[t - lag] for lag, a, b in zip(back, weights, weights[len(back):])))
    return undo_differences(y, np.asarray(w[n:]), d, sd, m)


def residuals(y: np.ndarray, m: int, d: int, sd: int, coefficients: np.ndarray) -> np.ndarray:
    """What the fit leaves of the values that it explains."""
    w = difference(y, d, sd, m)
    x, target = regressors(w, innovations(w, m), m)
    return target - x @ coefficients
