"""Small numeric helpers for per-series statistics (numpy only).

They run inside grouped-map tasks on one daily series at a time, whose length
is bounded by the calendar (days), not by the number of bookings behind it.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

_STD_NORMAL = NormalDist()


def norm_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def norm_sf(x: float) -> float:
    return 0.5 * math.erfc(x / math.sqrt(2.0))


def norm_ppf(p: float) -> float:
    return _STD_NORMAL.inv_cdf(p)


def gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x): series below a + 1, continued fraction above."""
    if x <= 0.0:
        return 1.0
    log_front = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(10000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(log_front))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(log_front) * h


def chi2_sf(q: float, df: float) -> float:
    """Upper tail of the chi-square distribution."""
    return gamma_q(df / 2.0, q / 2.0)


def t_sf(t: float, df: float) -> float:
    """Upper tail of Student's t via the regularised incomplete beta (continued fraction)."""
    x = df / (df + t * t)
    half = 0.5 * _beta_inc(df / 2.0, 0.5, x)
    return half if t >= 0 else 1.0 - half


def _beta_inc(a: float, b: float, x: float) -> float:
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                     + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_cf(a, b, x) / a
    return 1.0 - front * _beta_cf(b, a, 1.0 - x) / b


def _beta_cf(a: float, b: float, x: float) -> float:
    tiny = 1e-300
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1.0)
    d = 1.0 / (tiny if abs(d) < tiny else d)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((a + m2 - 1.0) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (tiny if abs(d) < tiny else d)
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        h *= d * c
        aa = -(a + m) * (a + b + m) * x / ((a + m2) * (a + m2 + 1.0))
        d = 1.0 + aa * d
        d = 1.0 / (tiny if abs(d) < tiny else d)
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return h


def durbin_levinson(acf: list[float] | np.ndarray) -> list[float]:
    """Partial autocorrelations phi_kk for k = 1..len(acf) from autocorrelations r_1..r_K."""
    r = np.asarray(acf, dtype=float)
    out: list[float] = []
    phi = np.zeros(0)
    for k in range(1, len(r) + 1):
        if k == 1:
            last = r[0]
            phi = np.array([last])
        else:
            num = r[k - 1] - np.dot(phi, r[k - 2::-1])
            den = 1.0 - np.dot(phi, r[:k - 1])
            last = num / den if den != 0 else float("nan")
            phi = np.append(phi - last * phi[::-1], last)
        out.append(float(last))
    return out


# MacKinnon (1994) response-surface coefficients for the Dickey-Fuller t
# statistic, regression with a constant, one variable: the statistic bounds,
# the switch point, and the normal-quantile polynomials (constant term first)
# below and above the switch point.
ADF_C_TAU_MAX = 2.74
ADF_C_TAU_MIN = -18.83
ADF_C_TAU_STAR = -1.61
ADF_C_SMALL_P = (2.1659, 1.4412, 0.038269)
ADF_C_LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)


def mackinnon_p(stat: float) -> float:
    """Approximate p-value of an ADF t statistic (constant, no trend)."""
    if stat > ADF_C_TAU_MAX:
        return 1.0
    if stat < ADF_C_TAU_MIN:
        return 0.0
    coef = ADF_C_SMALL_P if stat <= ADF_C_TAU_STAR else ADF_C_LARGE_P
    return norm_cdf(sum(c * stat ** i for i, c in enumerate(coef)))


def _ols_fit(y: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    beta, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    return beta, float(resid @ resid), x


def _aic(ssr: float, nobs: int, k: int) -> float:
    return nobs * (math.log(2 * math.pi) + math.log(ssr / nobs) + 1.0) + 2.0 * k


def _lagged_design(x: np.ndarray, lags: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows t = lags+1..n-1 of [x_{t-1}, dx_{t-1}, ..., dx_{t-lags}] and dx_t."""
    dx = np.diff(x)
    nobs = len(dx) - lags
    cols = [x[lags:lags + nobs]]
    for j in range(1, lags + 1):
        cols.append(dx[lags - j:lags - j + nobs])
    return np.column_stack(cols), dx[lags:]


def adf_test(x: np.ndarray) -> tuple[float, float, int, int] | None:
    """ADF with a constant; lag order by lowest AIC on the common sample.

    Returns (statistic, p_value, used_lag, n_obs), or None for a constant or
    too short series.
    """
    x = np.asarray(x, dtype=float)
    n = len(x)
    if n < 4 or np.all(x == x[0]):
        return None
    maxlag = int(math.ceil(12.0 * (n / 100.0) ** 0.25))
    maxlag = min(n // 2 - 2, maxlag)
    if maxlag < 0:
        return None
    full, y = _lagged_design(x, maxlag)
    rhs = np.column_stack([np.ones(len(y)), full])
    best = None
    for k in range(2, maxlag + 3):
        _, ssr, _ = _ols_fit(y, rhs[:, :k])
        aic = _aic(ssr, len(y), k) if ssr > 0 else -math.inf
        if best is None or aic < best[0]:
            best = (aic, k)
    lag = best[1] - 2
    design, y = _lagged_design(x, lag)
    design = np.column_stack([design, np.ones(len(y))])
    beta, ssr, _ = _ols_fit(y, design)
    dof = len(y) - design.shape[1]
    if dof <= 0 or ssr <= 0:
        return None
    sigma2 = ssr / dof
    cov = sigma2 * np.linalg.pinv(design.T @ design)
    stat = float(beta[0] / math.sqrt(cov[0, 0]))
    return stat, mackinnon_p(stat), lag, len(y)


# KPSS level-stationarity critical values and their upper-tail probabilities.
KPSS_C_CRITICAL = (0.347, 0.463, 0.574, 0.739)
KPSS_C_PVALUES = (0.10, 0.05, 0.025, 0.01)


def kpss_test(x: np.ndarray) -> tuple[float, float, int] | None:
    """KPSS around a level, Bartlett long-run variance, Hobijn et al. lag rule."""
    x = np.asarray(x, dtype=float)
    n = len(x)
    e = x - x.mean()
    if n < 2 or not np.any(e != 0):
        return None
    cov_lags = int(n ** (2.0 / 9.0))
    s0 = float(e @ e) / n
    s1 = 0.0
    for i in range(1, cov_lags + 1):
        prod = float(e[i:] @ e[:n - i]) / (n / 2.0)
        s0 += prod
        s1 += i * prod
    ratio = s1 / s0
    lags = int(1.1447 * (ratio * ratio) ** (1.0 / 3.0) * n ** (1.0 / 3.0))
    lags = min(lags, n - 1)
    s2 = float(e @ e)
    for i in range(1, lags + 1):
        s2 += 2.0 * float(e[i:] @ e[:n - i]) * (1.0 - i / (lags + 1.0))
    s2 /= n
    stat = float(np.sum(np.cumsum(e) ** 2) / (n * n) / s2)
    p = float(np.interp(stat, KPSS_C_CRITICAL, KPSS_C_PVALUES))
    return stat, p, lags


# Royston (1995) Shapiro-Wilk constants: polynomials (constant term first) for
# the two largest coefficients, the small-sample gamma bound, and the mean and
# log standard deviation of the normalising transform for n <= 11 and n >= 12.
SW_C1 = (0.0, 0.221157, -0.147981, -2.07119, 4.434685, -2.706056)
SW_C2 = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
SW_G = (-2.273, 0.459)
SW_C3 = (0.5440, -0.39978, 0.025054, -6.714e-4)
SW_C4 = (1.3822, -0.77857, 0.062767, -0.0020322)
SW_C5 = (-1.5861, -0.31082, -0.083751, 0.0038915)
SW_C6 = (-0.4803, -0.082676, 0.0030302)


def _poly(coef: tuple[float, ...], x: float) -> float:
    return sum(c * x ** i for i, c in enumerate(coef))


def shapiro_wilk(values: np.ndarray) -> tuple[float, float] | None:
    """Shapiro-Wilk W and its p-value (Royston's approximation), n >= 3."""
    x = np.sort(np.asarray(values, dtype=float))
    n = len(x)
    if n < 3 or x[-1] == x[0]:
        return None
    half = n // 2
    if n == 3:
        a = np.array([math.sqrt(0.5)])
    else:
        m = np.array([norm_ppf((i - 0.375) / (n + 0.25)) for i in range(1, half + 1)])
        summ2 = 2.0 * float(m @ m)
        ssumm2 = math.sqrt(summ2)
        rsn = 1.0 / math.sqrt(n)
        a1 = _poly(SW_C1, rsn) - m[0] / ssumm2
        a = -m.copy()
        if n > 5:
            a2 = -m[1] / ssumm2 + _poly(SW_C2, rsn)
            fac = math.sqrt((summ2 - 2 * m[0] ** 2 - 2 * m[1] ** 2) / (1 - 2 * a1 ** 2 - 2 * a2 ** 2))
            a = -m / fac
            a[1] = a2
        else:
            fac = math.sqrt((summ2 - 2 * m[0] ** 2) / (1 - 2 * a1 ** 2))
            a = -m / fac
        a[0] = a1
    full = np.zeros(n)
    full[:half] = -a
    full[n - half:] = a[::-1]
    xc = x - x.mean()
    ac = full - full.mean()
    w = float((ac @ xc) ** 2 / ((ac @ ac) * (xc @ xc)))
    w = min(w, 1.0)
    if n == 3:
        p = max(0.0, 1.90985931710274 * (math.asin(math.sqrt(w)) - 1.04719755119660))
        return w, p
    w1 = math.log(1.0 - w) if w < 1.0 else -math.inf
    if n <= 11:
        gamma = _poly(SW_G, n)
        if w1 >= gamma:
            return w, 1e-99
        y = -math.log(gamma - w1)
        mu = _poly(SW_C3, n)
        sd = math.exp(_poly(SW_C4, n))
    else:
        ln = math.log(n)
        y = w1
        mu = _poly(SW_C5, ln)
        sd = math.exp(_poly(SW_C6, ln))
    return w, norm_sf((y - mu) / sd)
