"""Forecasters on planted signals, checked against direct NumPy computations."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from barcast.plans import models
from barcast.plans.models import boosted_search


def _planted(spark, n=600, listings=3, seed=0):
    """Linear target with two zero coefficients and mixed scales, plus noise."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 5)) * np.array([1.0, 10.0, 0.1, 100.0, 1.0])
    beta = np.array([0.5, -0.02, 0.0, 0.003, 0.0])
    y = 0.1 + x @ beta + rng.normal(scale=0.05, size=n)
    start = dt.date(2020, 1, 1)
    rows = [(int(i % listings), start + dt.timedelta(days=int(i // listings)), *map(float, x[i]), float(y[i]))
            for i in range(n)]
    df = spark.createDataFrame(rows, "listing_id long, ts date, x1 double, x2 double, x3 double, "
                                     "x4 double, x5 double, target double")
    return df, x, y


PRED = ["x1", "x2", "x3", "x4", "x5"]


def _month_end(m: int) -> dt.date:
    year, month = 2010 + m // 12, m % 12 + 1
    return dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)


def test_settings_that_share_a_fit_score_like_separate_fits(spark):
    df, _, _ = _planted(spark, n=450)
    df = df.withColumn("role", F.lit("train"))
    short, long = ({"rounds": n, "depth": 2, "step": 0.2, "subsample": 0.7} for n in (2, 6))
    together = [score for _, score in boosted_search(df, PRED, [short, long], k=2)]
    apart = [boosted_search(df, PRED, [setting], k=2)[0][1] for setting in (short, long)]
    assert together == pytest.approx(apart, rel=1e-9) and together[0] != together[1]


def test_tuning_searches_share_one_design(spark, monkeypatch):
    built, given = object(), []

    def search(rows):
        return lambda spark, data_dir, built=None, **_: given.append(built) or rows

    fitted = "SELECT 'm' model, 1.0D alpha, 1.0D l1_ratio, 0.1D actual, 0.2D prediction"
    winner = ("SELECT true chosen, 20 rounds, 3 depth, 0.1D step, 1.0D subsample, '1.0' feature_share, "
              "0.1D test_mae, 0.1D test_rmse, 0.0D test_r2, 0.0D test_dir_up, 1L test_rows")
    monkeypatch.setattr(models, "wide_design", lambda *_: built)
    for name in ("ridge_cv", "lasso_cv", "elastic_net_cv"):
        monkeypatch.setattr(models, name, search(spark.sql(fitted)))
    monkeypatch.setattr(models, "random_search", search(spark.sql(winner)))
    assert models.tuning_report(spark, "").count() == 4
    assert given == [built] * 4
