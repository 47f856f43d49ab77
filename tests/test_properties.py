"""Properties of the feature jobs: order-free, series-independent, no look-ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from barcast.operators import features, profile, splits


def _bars(spark, n=80, keys=(1, 2), seed=0):
    import random

    rnd = random.Random(seed)
    rows = []
    for k in keys:
        price = 50.0
        for i in range(n):
            price = max(1.0, price * (1 + rnd.uniform(-0.05, 0.05)))
            rows.append((k, dt.date(2024, 1, 1) + dt.timedelta(days=i), price, price * 1.01, price * 0.99,
                         price, None, rnd.randint(0, 1000)))
    return spark.createDataFrame(rows, "listing_id long, ts date, open double, high double, low double, "
                                       "close double, adj_close double, volume long")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_row_order_and_partitioning_do_not_matter(spark):
    bars = _bars(spark)
    a = features.build_features(bars)
    b = features.build_features(bars.repartition(7).orderBy(F.rand(5)))
    assert _rows(a) == _rows(b)


def test_adding_a_series_leaves_others_unchanged(spark):
    one = features.build_features(_bars(spark, keys=(1,)))
    two = features.build_features(_bars(spark, keys=(1, 2))).filter(F.col("listing_id") == 1)
    assert _rows(one) == _rows(two)


def test_future_rows_do_not_change_past_features(spark):
    bars = _bars(spark, keys=(1,))
    cut = dt.date(2024, 2, 15)
    changed = bars.withColumn("close", F.when(F.col("ts") > cut, F.col("close") * 3).otherwise(F.col("close")))
    a = features.build_features(bars).filter(F.col("ts") <= cut)
    b = features.build_features(changed).filter(F.col("ts") <= cut)
    assert _rows(a) == _rows(b)


def test_rsi_in_range(spark):
    rsi = features.rsi(_bars(spark)).filter(F.col("rsi").isNotNull())
    lo, hi = rsi.agg(F.min("rsi"), F.max("rsi")).first()
    assert 0.0 <= lo and hi <= 100.0


def test_gap_drops_last_train_rows(spark):
    bars = _bars(spark, keys=(1,), n=50)
    plain = splits.chronological_split(bars, 0.8)
    gapped = splits.chronological_split(bars, 0.8, gap=5)
    assert plain.filter("role = 'train'").count() - gapped.filter("role = 'train'").count() == 5
    assert plain.filter("role = 'test'").count() == gapped.filter("role = 'test'").count()


def test_columns_are_described_without_another_shuffle(spark):
    rows = [(1, 1.0, 5), (1, 2.0, None), (1, 4.0, 7), (2, 3.0, None)]
    df = spark.createDataFrame(rows, "listing_id long, a double, b long").repartition(3, "listing_id")
    out = profile.describe_columns(df)
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    got = {(r[0], r[1]): tuple(r)[2:] for r in out.collect()}
    assert got[1, "b"] == (2, 6.0, 2.0 ** 0.5, 5.0, 5.5, 6.0, 6.5, 7.0)
    assert got[1, "a"][4:] == (1.5, 2.0, 3.0, 4.0)
    assert got[2, "a"] == (1, 3.0, None, *[3.0] * 5) and got[2, "b"] == (0, *[None] * 7)
