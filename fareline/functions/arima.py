"""Seasonal ARIMA by exact likelihood, for many series at once.

Ordinary and seasonal terms multiply. A Kalman filter steps all series of a batch through time together, one array
operation for all of them; all begin together. The search for the coefficients also moves all series
in step, each with a simplex of its own.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

STEADY = 1e-10  # a smaller difference from the last covariance: the errors' variance no longer changes
BLOCK, CHECKED = 64, 16  # days solved at once, and between two looks at the variance
FAILED = 1e300


@dataclass(frozen=True)
class Order:
    """Numbers of autoregressive terms, differences and moving-average terms, ordinary ones and those a period apart."""

    p: int = 1
    d: int = 1
    q: int = 1
    seasonal_p: int = 0
    seasonal_d: int = 0
    seasonal_q: int = 0
    period: int = 7

    @property
    def terms(self) -> int:
        return self.p + self.q + self.seasonal_p + self.seasonal_q

    def differences(self) -> np.ndarray:
        """The differencing polynomial, from lag 0 on."""
        found = np.ones(1)
        for lag in [1] * self.d + [self.period] * self.seasonal_d:
            found = np.convolve(found, np.r_[1, np.zeros(lag - 1), -1])
        return found


def stationary(partial: np.ndarray) -> np.ndarray:
    """Autoregressive coefficients, a row for each series, from partial autocorrelations between -1 and 1."""
    found = np.zeros((len(partial), 0))
    for k in range(partial.shape[1]):
        last = partial[:, k : k + 1]
        found = np.concatenate([found - last * found[:, ::-1], last], axis=1)
    return found


def coefficients(order: Order, free: np.ndarray) -> np.ndarray:
    """Stationary and invertible coefficients from unbounded numbers: p, q, seasonal p and seasonal q of them in a row."""
    bounded = np.split(np.tanh(free), np.cumsum([order.p, order.q, order.seasonal_p]), axis=1)
    return np.concatenate([sign * stationary(sign * part) for sign, part in zip((1, -1, 1, -1), bounded)], axis=1)


def polynomials(order: Order, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The multiplied autoregressive terms from lag 1 on and moving-average terms from lag 0 on, of equal length."""
    ar, ma, seasonal_ar, seasonal_ma = np.split(values, np.cumsum([order.p, order.q, order.seasonal_p]), axis=1)

    def multiplied(plain: np.ndarray, seasonal: np.ndarray, size: int) -> np.ndarray:
        found = np.zeros((len(values), size))
        found[:, 0], found[:, 1 : plain.shape[1] + 1] = 1, plain
        whole = found.copy()
        for k in range(seasonal.shape[1]):
            lag = order.period * (k + 1)
            whole[:, lag:] += seasonal[:, k : k + 1] * found[:, : size - lag]
        return whole

    size = max(order.p + order.period * order.seasonal_p, order.q + order.period * order.seasonal_q + 1)
    return -multiplied(-ar, -seasonal_ar, size + 1)[:, 1:], multiplied(ma, seasonal_ma, size)


def filtered(w: np.ndarray, lengths: np.ndarray, ar: np.ndarray, ma: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One-step errors, their variances (in units of the noise) and the state behind the last day.

    `w` has a series in each row, filled up with zeros behind its length. The state holds what is known of the values
    behind its end; the first entry is the next one.
    """
    moves, power = np.zeros((len(w), ar.shape[1], ar.shape[1])), ma[:, :, None] * ma[:, None, :]
    moves[:, :, 0] = ar
    moves[:, np.arange(ar.shape[1] - 1), np.arange(1, ar.shape[1])] = 1
    spread = power.copy()
    for _ in range(60):  # the stationary covariance, of twice as many past shocks each time
        more = moves @ spread @ moves.transpose(0, 2, 1)
        spread, moves = spread + more, moves @ moves
        if np.abs(more).max() <= 1e-14 * np.abs(spread).max():
            break
    errors, variances, final, size = np.zeros_like(w), np.ones_like(w), np.zeros_like(ar), ar.shape[1]
    rows, state, waits = np.arange(len(w)), np.zeros_like(ar), np.zeros(len(w), bool)
    for t in range(w.shape[1]):
        if t % CHECKED == 0:  # series whose errors' variance no longer changes, since the last check at least, need no filter
            steady = np.abs(spread - power[rows]).max(axis=(1, 2)) < STEADY
            done = steady & waits & (t > size)
            if done.any():
                ready = rows[done]
                errors[ready, t:] = steady_errors(w[ready], errors[ready], ar[ready], ma[ready], t)
                final[ready] = np.where((lengths[ready] > t)[:, None], state_behind(w[ready], errors[ready], lengths[ready], ar[ready], ma[ready]), final[ready])
                rows, state, spread, steady = rows[~done], state[~done], spread[~done], steady[~done]
                if not len(rows):
                    break
            waits, own_ar, own_w, own_power, ends = steady, ar[rows], w[rows], power[rows], set((lengths[rows] - 1).tolist())
        variance = spread[:, 0, 0]
        gain = spread[:, :, 0] / variance[:, None]
        error = own_w[:, t] - state[:, 0]
        errors[rows, t], variances[rows, t] = error, variance
        following = own_power.copy()
        following[:, :-1, :-1] += (spread - gain[:, :, None] * spread[:, None, 0])[:, 1:, 1:]
        moved = own_ar * own_w[:, t : t + 1]
        moved[:, :-1] += state[:, 1:] + gain[:, 1:] * error[:, None]
        state, spread = moved, following
        if t in ends:
            ending = lengths[rows] == t + 1
            final[rows[ending]] = state[ending]
    return errors, variances, final


def state_behind(w: np.ndarray, errors: np.ndarray, lengths: np.ndarray, ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """The state behind each series' end in the steady part; a term reaches as many days ahead as its lag."""
    state, rows, size = np.zeros_like(ar), np.arange(len(w)), ar.shape[1]
    for k in range(size):
        place = np.maximum(lengths - 1 - k, 0)
        state[:, : size - k] += ar[:, k:] * w[rows, place, None]
        state[:, : size - 1 - k] += ma[:, k + 1 :] * errors[rows, place, None]
    return state


def steady_errors(w: np.ndarray, errors: np.ndarray, ar: np.ndarray, ma: np.ndarray, first: int) -> np.ndarray:
    """The errors from day `first` on, once their variance no longer changes: what is left of each day without all terms.

    Days are solved `BLOCK` at a time, as the moving-average terms within a block form a triangular matrix.
    """
    lags, n = ma.shape[1] - 1, w.shape[1] - first
    rest = w[:, first:].copy()
    for k in range(ar.shape[1]):
        rest -= ar[:, k : k + 1] * w[:, first - k - 1 : w.shape[1] - k - 1]
    if not lags or not n:
        return rest
    answer = np.zeros((len(w), BLOCK))  # to a single shock
    answer[:, 0] = 1
    for t in range(1, BLOCK):
        near = min(t, lags)
        answer[:, t] = -(ma[:, 1 : near + 1] * answer[:, t - near : t][:, ::-1]).sum(1)
    place = np.arange(BLOCK)[:, None] - np.arange(BLOCK)
    solved = np.where(place >= 0, answer[:, np.maximum(place, 0)], 0)
    lag = np.arange(BLOCK)[:, None] + lags - np.arange(lags)  # from a day of the block to one before it
    before = solved @ np.where(lag <= lags, ma[:, np.minimum(lag, lags)], 0)
    blocks = -(-n // BLOCK)
    padded = np.concatenate([rest, np.zeros((len(w), blocks * BLOCK - n))], axis=1).reshape(len(w), blocks, BLOCK)
    found = np.concatenate([errors[:, first - lags : first], (padded @ solved.transpose(0, 2, 1)).reshape(len(w), -1)], axis=1)
    for start in range(lags, found.shape[1], BLOCK):
        found[:, start : start + BLOCK] -= (before @ found[:, start - lags : start, None])[:, :, 0]
    return found[:, lags : lags + n]


def log_likelihood(w: np.ndarray, lengths: np.ndarray, ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Exact Gaussian log-likelihood of each series, at the best noise variance; minus infinity where there is none."""
    errors, variances, _ = filtered(w, lengths, ar, ma)
    inside = np.arange(w.shape[1]) < lengths[:, None]
    noise = (errors**2 / variances).sum(1, where=inside) / lengths
    with np.errstate(divide="ignore", invalid="ignore"):
        found = -0.5 * lengths * (np.log(2 * np.pi * noise) + 1) - 0.5 * np.log(variances).sum(1, where=inside)
    return np.where((noise > 0) & np.isfinite(found), found, -np.inf)


def minimised(value: Callable[[np.ndarray, np.ndarray], np.ndarray], start: np.ndarray, step: float = 0.3, rounds: int = 400, tolerance: float = 1e-9) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row of `start` a minimum by the simplex method, its value, and whether the search came to its end.

    `value(points, rows)` gives the values at one point for each of some rows.
    """
    size, everyone = start.shape[1], np.arange(len(start))
    points = np.repeat(start[:, None], size + 1, axis=1)
    points[:, np.arange(1, size + 1), np.arange(size)] += step
    values = np.stack([value(points[:, i], everyone) for i in range(size + 1)], axis=1)
    open_rows = everyone
    for _ in range(rounds):
        order = values[open_rows].argsort(axis=1, kind="stable")
        values[open_rows] = np.take_along_axis(values[open_rows], order, 1)
        points[open_rows] = np.take_along_axis(points[open_rows], order[:, :, None], 1)
        best, worst = values[open_rows, 0], values[open_rows, -1]
        open_rows = open_rows[worst - best > tolerance * (np.abs(best) + tolerance)]
        if not len(open_rows):
            break
        own, known = points[open_rows], values[open_rows]
        middle = own[:, :-1].mean(axis=1)
        away = middle - own[:, -1]
        mirrored = value(middle + away, open_rows)
        factor = np.where(mirrored < known[:, 0], 2.0, np.where(mirrored < known[:, -2], 1.0, -0.5))
        second, again = mirrored.copy(), factor != 1
        if again.any():
            second[again] = value((middle + factor[:, None] * away)[again], open_rows[again])
        factor = np.where((factor == 2) & (second >= mirrored), 1.0, factor)
        found = np.where(factor == 1, mirrored, second)
        better = (factor > 0) | (found < known[:, -1])
        points[open_rows[better], -1] = (middle + factor[:, None] * away)[better]
        values[open_rows[better], -1] = found[better]
        for row in (shrunk := open_rows[~better])[:1]:
            points[shrunk, 1:] = (points[shrunk, 1:] + points[shrunk, :1]) / 2
            for i in range(1, size + 1):
                values[shrunk, i] = value(points[shrunk, i], shrunk)
    place = values.argmin(axis=1)
    return points[everyone, place], values[everyone, place], ~np.isin(everyone, open_rows)


@dataclass(frozen=True)
class Fit:
    """One series' coefficients (p, q, seasonal p, seasonal q of them), errors, forecasts and whether the search ended."""

    coefficients: np.ndarray
    residuals: np.ndarray
    forecasts: np.ndarray
    log_likelihood: float
    converged: bool


def _stacked(series: list[np.ndarray], order: Order) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """All differenced series, filled up to one length, their own lengths, and each with the values before the first difference."""
    delta = order.differences()
    whole = [np.convolve(y, delta)[: len(y)] for y in series]
    known = [w[len(delta) - 1 :] for w in whole]
    lengths = np.array([len(w) for w in known])
    return np.stack([np.r_[w, np.zeros(lengths.max() - len(w))] for w in known]), lengths, whole


def forecast(series: list[np.ndarray], order: Order, values: np.ndarray, h: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Forecasts for 1 to h steps and one-step errors of each series with known coefficients.

    The days before the first difference have what differencing with zeros gives as their errors.
    """
    w, lengths, whole = _stacked(series, order)
    ar, ma = polynomials(order, values)
    errors, _, state = filtered(w, lengths, ar, ma)
    ahead, found, delta = np.zeros((len(series), h)), [], order.differences()
    for step in range(h):
        ahead[:, step] = state[:, 0]
        state = ar * state[:, :1] + np.concatenate([state[:, 1:], np.zeros((len(state), 1))], axis=1)
    for y, n, own, steps, error in zip(series, lengths, whole, ahead, errors):
        path = list(y[-len(delta) :])
        for step in steps:
            path.append(step - sum(c * path[-k] for k, c in enumerate(delta) if k))
        found.append((np.array(path[len(path) - h :]), np.r_[own[: len(delta) - 1], error[:n]]))
    return found


def fit(series: list[np.ndarray], order: Order = Order(), h: int = 30) -> list[Fit | None]:
    """Fit each series without a constant; None where it is too short, constant after differencing or not finite."""
    lead = len(order.differences()) - 1
    usable = [i for i, y in enumerate(series) if len(y) >= lead + order.terms + 1 and np.isfinite(y).all()
              and np.ptp(np.convolve(y, order.differences())[lead : len(y)]) > 0]
    found: list[Fit | None] = [None] * len(series)
    if not usable:
        return found
    chosen = [np.asarray(series[i], float) for i in usable]
    w, lengths, _ = _stacked(chosen, order)

    def loss(free: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.minimum(-log_likelihood(w[rows], lengths[rows], *polynomials(order, coefficients(order, free))), FAILED)

    sides = np.repeat([0.5, -0.5, 0.5, -0.5], [order.p, order.q, order.seasonal_p, order.seasonal_q])
    tries = [minimised(loss, np.tile(scale * sides, (len(chosen), 1))) for scale in (0, 1)]
    second = tries[1][1] < tries[0][1]
    free, least, ended = (np.where(second[:, None] if a.ndim > 1 else second, b, a) for a, b in zip(*tries))
    values = coefficients(order, free)
    for i, own, loss_found, end, (ahead, errors) in zip(usable, values, least, ended, forecast(chosen, order, values, h)):
        if loss_found < FAILED:
            found[i] = Fit(own, errors, ahead, -float(loss_found), bool(end))
    return found
