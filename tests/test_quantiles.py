"""Exact quantiles by narrowing against sorting each group."""

from __future__ import annotations

import numpy as np
import pytest

from barcast.operators.quantiles import exact_quantiles
from barcast.plans.profile import eda_profile

QS = (0.0, 0.05, 0.5, 0.9, 1.0)


@pytest.mark.parametrize("sorted_rows", [1, 50, 100_000])
def test_equals_sorting_each_group(spark, sorted_rows):
    rng = np.random.default_rng(5)
    groups = {
        ("even", 1): rng.normal(size=4000), ("ties", 1): rng.integers(0, 4, 3000).astype(float),
        ("one value", 2): np.full(500, 2.5), ("single", 2): np.array([7.0]), ("pair", None): np.array([1.0, 2.0]),
        (None, None): 10.0 ** rng.uniform(-300, 300, 1500) * rng.choice([-1, 1], 1500),
        ("mostly one", 3): np.concatenate([np.zeros(2000), rng.normal(size=300)])}
    rows = [(*key, float(v)) for key, values in groups.items() for v in values]
    rows += [("even", 1, None), ("even", 1, float("nan")), ("no values", 1, None)]
    df = spark.createDataFrame(rows, "a string, b int, v double").repartition(4)
    found = {(r.a, r.b, r.q): r.value for r in exact_quantiles(df, "v", QS, ("a", "b"), sorted_rows).collect()}
    assert len(found) == len(groups) * len(QS)
    for key, values in groups.items():
        assert [found[(*key, q)] for q in QS] == pytest.approx(list(np.quantile(values, QS)), rel=1e-12)


def test_without_groups_or_rows(spark):
    df = spark.createDataFrame([(float(i),) for i in range(11)], "v double")
    assert [(r.q, r.value) for r in exact_quantiles(df, "v", (0.25,), sorted_rows=2).collect()] == [(0.25, 2.5)]
    assert exact_quantiles(df.limit(0), "v", (0.25,)).collect() == []


def test_profile_describes_the_columns_once(spark, tiny_dir):
    out = eda_profile(spark, tiny_dir)
    assert out._jdf.queryExecution().optimizedPlan().toString().count("FlatMapGroupsInArrow") == 1
