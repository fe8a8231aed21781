"""The Huber regression on small invented data with a known answer."""

import numpy as np
import pytest

from postcast import reports


def reference_objective(X, y, s, alpha, delta, rounds=400):
    """Minimum of J by exact reweighted least squares (normal equations)."""
    n, d = X.shape
    Xc = np.hstack([X, np.ones((n, 1))])
    u = s.copy()
    for _ in range(rounds):
        A = Xc.T @ (u[:, None] * Xc) / n
        A[:d, :d] += alpha * np.eye(d)
        coef = np.linalg.solve(A, Xc.T @ (u * y) / n)
        r = y - Xc @ coef
        u = s * np.minimum(1.0, delta / np.maximum(np.abs(r), 1e-300))
    return huber_objective(X, y, s, coef[:d], coef[d], alpha, delta)


def huber_objective(X, y, s, w, b, alpha, delta):
    r = y - X @ w - b
    a = np.abs(r)
    h = np.where(a <= delta, r * r / 2, delta * a - delta * delta / 2)
    return float((s * h).sum() / len(y) + alpha / 2 * (w @ w))


def frame(spark, X, y, s):
    rows = [([(j, float(v)) for j, v in enumerate(X[i])], float(s[i]), float(y[i])) for i in range(len(y))]
    return spark.createDataFrame(rows, "features array<struct<index:int,value:double>>, weight double, y double")


@pytest.fixture(scope="module")
def planted():
    # Invented data: a linear signal in two of six features plus noise.
    rng = np.random.default_rng(7)
    n = 300
    X = rng.normal(size=(n, 6))
    y = 1.5 * X[:, 0] - 0.7 * X[:, 3] + 0.5 + rng.normal(size=n) * 0.05
    s = rng.integers(1, 20, size=n).astype(float)
    return X, y, s


def test_training_vectors_are_built_without_ngram_arrays(spark, sf001):
    plan = reports.text_training_set(spark, sf001)._jdf.queryExecution().toString()
    assert "zip_with" not in plan and "transform(" not in plan
