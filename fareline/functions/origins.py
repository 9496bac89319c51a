"""Forecasts from many past days of one series by models that are fitted once, all days at a time in numpy.

An origin is the position of the last known price. Each function returns a row per origin and a column per day ahead.
"""

from __future__ import annotations

import numpy as np

from fareline.functions import models


def repeated(prices: np.ndarray, origins: np.ndarray, h: int, period: int) -> np.ndarray:
    """The last ``period`` prices up to each origin, repeated."""
    return prices[origins[:, None] + 1 - period + np.arange(h) % period]


def arima_and_hybrid(prices: np.ndarray, known: int, origins: np.ndarray, h: int) -> tuple[np.ndarray, np.ndarray]:
    """ARIMA(1,1,1), and the same with its smoothed residuals added; both fitted on the first ``known`` prices.

    Later prices move the forecasts on but not the coefficients. Where no model fits, both are the constant price of seven
    days before the end of what is known at the origin.
    """
    fitted = models.fit_arima111(prices[:known], h)
    if fitted is None:
        constant = np.repeat(prices[origins - 6][:, None], h, axis=1)
        return constant, constant
    _, residuals, phi, theta, _ = fitted
    _, alpha = models.simple_smoothing_level(residuals[1:])
    changes = np.diff(prices)
    errors, variances, _ = models.arma11_innovations(changes.tolist(), phi, theta)
    step = phi * changes + theta * np.array(errors) / np.array(variances)  # the next change, seen from each day
    levels = np.empty(len(errors))
    level = errors[0]
    for i, error in enumerate(errors):
        level += alpha * (error - level)
        levels[i] = level
    base = prices[origins][:, None] + step[origins - 1][:, None] * np.cumsum(phi ** np.arange(h))
    return base, np.maximum(base + levels[origins - 1][:, None], 0.0)


def windows(prices: np.ndarray, origins: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` prices up to each origin."""
    return prices[origins[:, None] + np.arange(1 - n, 1)]
