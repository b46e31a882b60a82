"""Cross-validation of the outcome classifiers on passengers that they were not trained on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.logistic import arrays, fit_patterns, pattern_counts

SCHEMA = ("model string, fold int, n_train bigint, n_test bigint, accuracy double, "
          "constant_accuracy double, auc double, log_loss double")


def _auc(score: np.ndarray, positives: np.ndarray, negatives: np.ndarray) -> float | None:
    """Chance that a random positive scores above a random negative, equal scores counting half."""
    if not positives.sum() or not negatives.sum():
        return None
    _, place = np.unique(np.round(score, 6), return_inverse=True)
    pos, neg = np.bincount(place, positives), np.bincount(place, negatives)
    return float(pos @ (np.cumsum(neg) - neg / 2) / (pos.sum() * neg.sum()))


def cross_validate(design: DataFrame, features: list[str], model: str, folds: int = 10,
                   c: float = 1.0) -> DataFrame:
    """Score each fold (``passenger_id`` modulo ``folds``) by the L2 classifier of the other folds.

    The features are discrete, so one aggregate gives the counts per fold and feature pattern from which
    all fits and figures follow. Rows without an id belong to no fold and are left out.
    """
    fold = F.pmod("passenger_id", F.lit(folds)).cast("int").alias("fold")
    patterns = pattern_counts(design.where(F.col("passenger_id").isNotNull()), "survived", features,
                              [fold])
    x, n, s = arrays(patterns, len(features))
    of, rows = np.array([r["fold"] for r in patterns], dtype=int), []
    for k in sorted(set(of.tolist())):
        held, rest = of == k, of != k
        n_train, n_test = int(n[rest].sum()), int(n[held].sum())
        if not n_train:
            rows.append((model, k, 0, n_test, None, None, None, None))
            continue
        fit = fit_patterns(x[rest], n[rest], s[rest], features, l2=1.0 / c)
        score = fit.coefficients[0] + x[held] @ np.array(fit.coefficients[1:])
        pos, neg = s[held], n[held] - s[held]
        common = pos if 2 * s[rest].sum() > n_train else neg
        loss = pos @ np.logaddexp(0, -score) + neg @ np.logaddexp(0, score)
        rows.append((model, k, n_train, n_test, float(np.where(score > 0, pos, neg).sum() / n_test),
                     float(common.sum() / n_test), _auc(score, pos, neg), float(loss / n_test)))
    return design.sparkSession.createDataFrame(rows, SCHEMA)
