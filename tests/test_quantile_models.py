"""Quantile regression against the exact optimum, which lies on a hyperplane through as many rows as coefficients."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from barcast.models.quantile import fit_quantiles


def mean_loss(q, u):
    return np.maximum(q * u, (q - 1) * u).mean()


def least_loss(q, x, y):
    design = np.column_stack([np.ones(len(y)), x])
    best = np.inf
    for rows in combinations(range(len(y)), design.shape[1]):
        part = design[list(rows)]
        if abs(np.linalg.det(part)) > 1e-12:
            best = min(best, mean_loss(q, y - design @ np.linalg.solve(part, y[list(rows)])))
    return best


@pytest.mark.parametrize("seed", range(2))
def test_reaches_the_exact_optimum(spark, seed):
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.normal(size=45) * 1000, rng.integers(0, 2, 45)])
    y = 1e-3 * x[:, 0] + rng.standard_t(2, size=45) * (1 + x[:, 1])
    df = spark.createDataFrame([(*map(float, r), float(v), 1.0) for r, v in zip(x, y)], "a double, b double, target double, one double")
    for q, fit in fit_quantiles(df, ["a", "one", "b"]).items():
        loss = mean_loss(q, y - fit.intercept - np.column_stack([x[:, 0], np.ones(45), x[:, 1]]) @ fit.coef)
        best = least_loss(q, x, y)
        assert best * (1 - 1e-9) <= loss <= best * 1.0001 and loss == pytest.approx(fit.loss, rel=1e-6)
        assert fit.gap <= 1e-4 and fit.coef[1] == 0


def test_shares_below_each_quantile(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(20000, 3))
    y = x @ [1.0, 0.0, -2.0] + (1 + np.abs(x[:, 0])) * rng.normal(size=20000)
    df = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)], "a double, b double, c double, target double").persist()
    for q, fit in fit_quantiles(df, ["a", "b", "c"]).items():
        assert np.mean(y < fit.intercept + x @ fit.coef) == pytest.approx(q, abs=0.002)


def test_perfect_fit_and_no_rows(spark):
    df = spark.createDataFrame([(float(i), 2.0 * i + 1) for i in range(30)], "a double, target double")
    fit = fit_quantiles(df, ["a"], (0.5,))[0.5]
    assert fit.intercept + fit.coef[0] * 10 == pytest.approx(21, rel=1e-3)
    with pytest.raises(ValueError, match="no rows"):
        fit_quantiles(df.limit(0), ["a"])
