"""Seasonal ARIMA by exact likelihood: against the plain ARIMA(1,1,1), the full covariance and simulated coefficients."""

import datetime as dt

import numpy as np
import pytest

from fareline.functions import arima
from fareline.functions.arima import Order


def simulated(order, values, n, seed):
    """Made-up prices that follow the given coefficients."""
    ar, ma = (part[0] for part in arima.polynomials(order, np.array([values])))
    e, w = np.random.default_rng(seed).normal(size=n + 400), np.zeros(n + 400)
    for t in range(20, len(w)):
        w[t] = ar @ w[t - len(ar) : t][::-1] + ma @ e[t - len(ma) + 1 : t + 1][::-1]
    return 200 + np.cumsum(w[400:])


def test_seasonal_likelihood_is_that_of_the_full_covariance():
    order, values = Order(1, 0, 1, 1, 0, 1, 4), np.array([[0.5, -0.4, 0.6, -0.3]])
    ar, ma = arima.polynomials(order, values)
    response = np.zeros(600)  # to a single shock
    for t in range(600):
        response[t] = (ma[0][t] if t < len(ma[0]) else 0) + sum(a * response[t - k] for k, a in enumerate(ar[0], 1) if k <= t)
    n = 150
    w = np.random.default_rng(1).normal(size=n)
    lag = np.abs(np.arange(n)[:, None] - np.arange(n))
    covariance = np.array([response[: 600 - k] @ response[k:] for k in range(n)])[lag]
    noise = w @ np.linalg.solve(covariance, w) / n
    direct = -0.5 * n * (np.log(2 * np.pi * noise) + 1) - 0.5 * np.linalg.slogdet(covariance)[1]
    assert arima.log_likelihood(w[None], np.array([n]), ar, ma)[0] == pytest.approx(direct, rel=1e-8)
