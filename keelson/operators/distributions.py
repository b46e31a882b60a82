"""Tail probabilities and quantiles for model inference, evaluated on the driver.

They apply to a handful of fitted coefficients, never to data rows. Student t integrates its density
by Gauss-Legendre quadrature; chi-square with whole degrees of freedom is a finite sum; the normal
comes from ``statistics.NormalDist``.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(200)


def t_two_sided_p(t: float, df: float) -> float | None:
    """P(|T| >= |t|) for Student t with ``df`` degrees of freedom.

    With ``t = sqrt(df) * tan(a)`` the density becomes ``cos(a) ** (df - 1)``, and the tail is its
    integral from ``a`` to a right angle. That is taken over the part where it is not negligible.
    """
    if t is None or df is None or df <= 0 or math.isnan(t):
        return None
    if t == 0.0:
        return 1.0
    start = math.atan(abs(t) / math.sqrt(df))
    right = math.pi / 2.0
    log_scale = math.lgamma((df + 1.0) / 2.0) - math.lgamma(df / 2.0) - math.log(math.pi) / 2.0
    if df < 2.0:
        # The density may be infinite at the right angle, so measure from there: b = u ** (1 / df).
        top = (right - start) ** df
        u = (_NODES + 1.0) * top / 2.0
        b = u ** (1.0 / df)
        total = float(_WEIGHTS @ (np.sinc(b / math.pi) ** (df - 1.0))) * top / 2.0 / df
        return min(1.0, 2.0 * math.exp(log_scale) * total)
    width = min(right - start, 12.0 / math.sqrt(df), 45.0 / ((df - 1.0) * math.tan(start)))
    a = start + (_NODES + 1.0) * width / 2.0
    log_density = (df - 1.0) * np.log(np.maximum(np.cos(a), 1e-300)) + log_scale
    return min(1.0, 2.0 * float(_WEIGHTS @ np.exp(log_density)) * width / 2.0)


def t_quantile(q: float, df: float) -> float | None:
    """The ``q`` quantile of Student t (``q`` in (0, 1)), by bisection on the tail."""
    if df is None or df <= 0:
        return None
    if q == 0.5:
        return 0.0
    upper_tail = 1.0 - q if q > 0.5 else q
    lo, hi = 0.0, 1.0
    while t_two_sided_p(hi, df) / 2.0 > upper_tail:
        hi *= 2.0
        if hi > 1e12:
            return math.inf if q > 0.5 else -math.inf
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if t_two_sided_p(mid, df) / 2.0 > upper_tail:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-13 * max(1.0, hi):
            break
    t = (lo + hi) / 2.0
    return t if q > 0.5 else -t


def normal_two_sided_p(z: float) -> float | None:
    """P(|Z| >= |z|) for a standard normal."""
    if z is None or math.isnan(z):
        return None
    return 2.0 * NormalDist().cdf(-abs(z))


def normal_quantile(q: float) -> float:
    """The ``q`` quantile of the standard normal."""
    return NormalDist().inv_cdf(q)


def chi2_upper_p(x: float, df: int) -> float | None:
    """P(X >= x) for chi-square with ``df`` degrees of freedom, a whole number.

    The tail is ``exp(-x/2)`` times a sum of powers of ``x/2`` over gamma values: whole powers for even
    ``df``; for odd ``df`` half powers, beside the normal tail that is the case of one degree.
    """
    if x is None or df is None or df <= 0 or math.isnan(x):
        return None
    if x <= 0:
        return 1.0
    half, odd = x / 2.0, df % 2
    total = math.erfc(math.sqrt(half)) if odd else 0.0
    for k in range(int(df) // 2):
        power = k + odd / 2.0
        total += math.exp(power * math.log(half) - half - math.lgamma(power + 1.0))
    return min(1.0, total)
