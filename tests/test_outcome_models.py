"""Logistic fits against closed forms and an independent NumPy Newton solver; scoring rules."""

import math
import os

import numpy as np
import pytest
from keelson.plans.outcome import passengers as p


def _numpy_l2(x, y, c=1.0):
    """Minimise 0.5 |beta|^2 + C sum log(1 + exp(-(2y-1) x.beta)), intercept column included."""
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        pr = 1 / (1 + np.exp(-(x @ beta)))
        grad = beta - c * x.T @ (y - pr)
        hess = np.eye(len(beta)) + c * x.T @ (x * (pr * (1 - pr))[:, None])
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_cross_validation_of_one_fold_only(spark):
    from keelson.plans.outcome.validation import cross_validate
    df = spark.createDataFrame([(10, 1, 1), (20, 0, 0), (None, 1, 1)], "passenger_id bigint, survived int, a int")
    assert [tuple(r) for r in cross_validate(df, ["a"], "x").collect()] == [("x", 0, 0, 2, None, None, None, None)]
