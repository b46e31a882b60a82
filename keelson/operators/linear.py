"""Ordinary least squares with inference, from distributed means and covariances.

Executors compute the means and centred covariances of all variables per group in one aggregate with
map-side partial aggregation; only a ``p x p`` system per group reaches the driver, so the cost
is one pass over the data whatever its size, and a large common offset costs no precision. Rows missing any variable are left out, NaN
included. Within a group, a column that is constant or a linear combination of the terms before it cannot be
estimated: it is left out of that group's fit and reported with NULL statistics.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.distributions import t_quantile, t_two_sided_p


@dataclass
class OlsFit:
    """One least-squares fit: per-term statistics (NULL where not estimable) and fit statistics."""
    group: tuple
    terms: list[str]
    n_obs: int
    estimate: list
    std_error: list
    t_value: list
    p_value: list
    df_resid: int | None
    residual_se: float | None
    r_squared: float | None
    adj_r_squared: float | None
    f_stat: float | None

    def interval(self, level: float) -> tuple[list, list]:
        """Student-t interval per term: ``estimate -/+ t((1+level)/2, df) * std_error``."""
        q = t_quantile(0.5 + level / 2.0, self.df_resid) if self.df_resid else None
        lo, hi = [], []
        for est, se in zip(self.estimate, self.std_error):
            if est is None or se is None or q is None:
                lo.append(None)
                hi.append(None)
            else:
                lo.append(est - q * se)
                hi.append(est + q * se)
        return lo, hi


def _finite(x):
    return None if x is None or not math.isfinite(x) else float(x)


def moments(df: DataFrame, y: str, xs: list[str], group_by: list[str]):
    """Per group: row count, means, and population covariances of ``[xs..., y]``."""
    cols = [F.col(c).cast("double") for c in (*xs, y)]
    ok = F.lit(True)
    for c in cols:
        ok = ok & c.isNotNull() & ~F.isnan(c)
    k = len(cols)
    return df.where(ok).groupBy(*group_by).agg(
        F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
        *[F.covar_pop(cols[i], cols[j]).alias(f"c_{i}_{j}") for i in range(k) for j in range(i, k)]
    ).collect()


def fit_ols(df: DataFrame, y: str, xs: list[str], group_by: list[str] | None = None,
            terms: list[str] | None = None, all_terms: bool = False) -> list[OlsFit]:
    """Least squares of ``y`` on an intercept and ``xs``, one fit per group.

    With ``all_terms`` a column that cannot be estimated leaves the whole fit without statistics.
    """
    group_by = list(group_by or [])
    terms = terms or (["intercept"] + list(xs))
    k, fits = len(xs) + 1, []
    for row in moments(df, y, xs, group_by):
        cov = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                cov[i, j] = cov[j, i] = row[f"c_{i}_{j}"] or 0.0
        mean = np.array([row[f"m_{i}"] or 0.0 for i in range(k)])
        fits.append(_solve(tuple(row[g] for g in group_by), terms, int(row["_n"]), mean, cov,
                           all_terms))
    return fits


def fit_ols_cells(terms: list[str], cells: list[tuple], group: tuple = ()) -> OlsFit:
    """Least squares on indicators from the rows, mean and variance of ``y`` per indicator row.

    ``cells`` has ``(rows, x, mean, population variance)`` entries, which hold all that the fit needs.
    """
    n = np.array([c[0] for c in cells], dtype=float)
    values = np.array([[*c[1], c[2]] for c in cells], dtype=float)
    mean = n @ values / n.sum()
    cov = (values - mean).T @ ((values - mean) * (n / n.sum())[:, None])
    cov[-1, -1] += n @ np.array([c[3] for c in cells], dtype=float) / n.sum()
    return _solve(group, terms, int(n.sum()), mean, cov, False)


def _independent(cov: np.ndarray) -> list[int]:
    """Columns, in order, that are no linear combination of a constant and the columns before them."""
    keep = []
    for j in range(len(cov)):
        if cov[j, j] > 0.0:
            some = [*keep, j]
            spread = np.sqrt(np.diag(cov)[some])
            if np.linalg.matrix_rank(cov[np.ix_(some, some)] / np.outer(spread, spread), hermitian=True) == len(some):
                keep = some
    return keep


def _solve(group, terms, n, mean, cov, all_terms) -> OlsFit:
    p = len(terms)
    est, se, tv, pv = ([None] * p for _ in range(4))
    none = OlsFit(group, terms, n, est, se, tv, pv, None, None, None, None, None)
    keep = _independent(cov[:-1, :-1])
    if n == 0 or all_terms and len(keep) < p - 1:
        return none
    spread = np.sqrt(np.diag(cov)[keep])
    alike = cov[np.ix_(keep, keep)] / np.outer(spread, spread)
    inverse = np.linalg.inv(alike) / np.outer(spread, spread) if keep else np.zeros((0, 0))
    slopes, centre = inverse @ cov[keep, -1], mean[keep]
    tss = n * float(cov[-1, -1])
    rss = max(tss - n * float(slopes @ cov[keep, -1]), 0.0)
    df_resid = n - len(keep) - 1
    sigma2 = rss / df_resid if df_resid > 0 else None
    found = [(0, mean[-1] - slopes @ centre, (1.0 + centre @ inverse @ centre) / n)]
    found += [(j + 1, slopes[i], inverse[i, i] / n) for i, j in enumerate(keep)]
    for j, value, unit in found:
        est[j] = float(value)
        if sigma2:
            se[j] = math.sqrt(sigma2 * unit)
            tv[j] = est[j] / se[j]
            pv[j] = t_two_sided_p(tv[j], df_resid)
    r2 = 1.0 - rss / tss if tss > 0 else None
    adj = (1.0 - (1.0 - r2) * (n - 1) / df_resid) if (r2 is not None and df_resid > 0) else None
    q = len(keep)
    f = ((tss - rss) / q) / (rss / df_resid) if (q > 0 and df_resid > 0 and rss > 0) else None
    return OlsFit(group, terms, n, est, se, tv, pv, df_resid if df_resid > 0 else None,
                  _finite(math.sqrt(sigma2)) if sigma2 is not None else None,
                  _finite(r2), _finite(adj), _finite(f))
