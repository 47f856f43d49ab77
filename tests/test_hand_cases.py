"""Hand-worked cases of the cleaning, indicator, split, metric and alignment rules."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from barcast.functions.metrics import scorecard_columns
from barcast.operators import align, clean, encoders, features, profile, splits
from barcast.sources.tables import RAW_BARS


def D(s):
    return dt.date.fromisoformat(s)


def _raw(spark, rows):
    """Delivered rows (seq, date_text, open, high, low, close, volume) of one listing and one file."""
    data = [(1, "f.csv", seq, dt.datetime(2024, 2, 1), "X", text, o, h, l, c, None, v)
            for seq, text, o, h, l, c, v in rows]
    return spark.createDataFrame(data, RAW_BARS)


def test_dirty_bars_first_row_wins_then_incomplete_dropped(spark):
    # Made-up delivery: a junk date, a repeated date and a first copy missing its close.
    raw = _raw(spark, [
        (0, "2024-01-03", 11.0, 12.0, 10.0, 11.5, 200),
        (1, "2024-01-02", 10.0, 11.0, 9.0, 10.5, 100),
        (2, "junk", 10.0, 11.0, 9.0, 10.5, 100),
        (3, "2024-01-03", 99.0, 99.0, 99.0, 99.0, 999),
        (4, "2024-01-04", 12.0, 13.0, 11.0, None, 300),
        (5, "2024-01-04", 12.0, 13.0, 11.0, 12.5, 300),
    ])
    bars = {r["ts"]: r["close"] for r in clean.clean_bars(raw).collect()}
    assert bars == {D("2024-01-02"): 10.5, D("2024-01-03"): 11.5}
    audit = clean.cleaning_audit(raw).first().asDict()
    assert (audit["rows_in"], audit["bad_dates"], audit["duplicates"], audit["null_close"],
            audit["rows_out"]) == (6, 1, 2, 1, 2)


def test_nan_price_counts_as_missing(spark):
    raw = _raw(spark, [(0, "2024-01-02", 1.0, 1.0, 1.0, float("nan"), 5)])
    assert clean.clean_bars(raw).count() == 0


def test_date_layouts(spark):
    texts = ["2019-02-30", "2015-01-05", " 2015-01-06 ", "2015-01-30 00:00:00", "01/21/2015",
             "31/12/2018", "2015-1-5", "N/A", "", None, "2015-13-01"]
    df = spark.createDataFrame([(t,) for t in texts], "date_text string")
    got = [r["ts"] for r in clean.parse_bar_dates(df).collect()]
    assert got == [None, D("2015-01-05"), D("2015-01-06"), D("2015-01-30"), D("2015-01-21"),
                   None, None, None, None, None, None]


def _series(spark, closes, start="2024-01-01", key=1, volume=100):
    first = D(start)
    rows = [(key, first + dt.timedelta(days=i), float(c), float(c), float(c), float(c), None, volume)
            for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "listing_id long, ts date, open double, high double, low double, "
                                       "close double, adj_close double, volume long")


def test_rsi_simple_means_window_three(spark):
    df = features.rsi(_series(spark, [10, 11, 13, 12, 12, 12, 12]), window=3)
    got = [r["rsi"] for r in df.orderBy("ts").collect()]
    assert got[0] is None and got[1] is None and got[6] is None
    assert got[2:6] == pytest.approx([100.0, 75.0, 66.6666667, 0.0])


def test_regular_series_row_counts(spark):
    bars = _series(spark, [100 + i + (i % 3) for i in range(100)])
    feats = features.build_features(bars)
    labelled = features.forward_target(feats)
    split = splits.chronological_split(labelled)
    roles = {r["role"]: r["count"] for r in split.groupBy("role").count().collect()}
    assert (feats.count(), labelled.count(), roles["train"], roles["test"]) == (79, 58, 46, 12)


def test_walk_forward_blocks(spark):
    df = _series(spark, range(1, 21))
    folds = splits.walk_forward_folds(df, 5).filter(F.col("role") == "validation")
    starts = sorted(r["start"] for r in folds.groupBy("fold").agg(F.min("i").alias("start")).collect())
    sizes = {r["count"] for r in folds.groupBy("fold").count().collect()}
    assert starts == [5, 8, 11, 14, 17] and sizes == {3}


def test_metrics_worked_example(spark):
    rows = [(0.1, 0.2), (-0.2, -0.1), (0.0, -0.1), (0.3, -0.1), (None, 0.5)]
    df = spark.createDataFrame(rows, "actual double, prediction double")
    m = df.agg(*scorecard_columns(ts=None)).first()
    assert m["mae"] == pytest.approx(0.175)
    assert m["rmse"] == pytest.approx(0.217945, abs=1e-6)
    assert m["r2"] == pytest.approx(-0.461538, abs=1e-6)
    assert m["mape"] == pytest.approx(0.944444, abs=1e-6)
    assert (m["dir_up"], m["dir_sign"], m["n_rows"]) == (0.75, 0.5, 4)


def test_r2_constant_actual(spark):
    exact = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0)], "actual double, prediction double")
    off = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "actual double, prediction double")
    assert exact.agg(*scorecard_columns(ts=None)).first()["r2"] == 1.0
    assert off.agg(*scorecard_columns(ts=None)).first()["r2"] == 0.0


def test_asof_fill_backward(spark):
    monthly_rows = spark.createDataFrame(
        [(1, "m", D("2024-01-31"), 1.0), (1, "m", D("2024-02-29"), 2.0)],
        "listing_id long, model string, month_end date, value double")
    days = spark.createDataFrame([(1, D(d)) for d in ("2024-01-30", "2024-01-31", "2024-02-15", "2024-03-01")],
                                 "listing_id long, ts date")
    got = [r["value"] for r in align.asof_fill(days, monthly_rows).orderBy("ts").collect()]
    assert got == [None, 1.0, 1.0, 2.0]


def test_month_dummies_learned_on_train(spark):
    df = spark.createDataFrame([(1, "train"), (2, "train"), (3, "train"), (2, "test"), (4, "test")],
                               "month int, role string")
    out, cols = encoders.one_hot_month(df, df.filter(F.col("role") == "train"))
    assert cols == ["month_2", "month_3"]
    test = [(r["month_2"], r["month_3"]) for r in out.filter(F.col("role") == "test").orderBy("month").collect()]
    assert test == [(1, 0), (0, 0)]


def test_exact_quantile_skips_nulls(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, None)], "listing_id long, v double")
    assert profile.exact_quantile(df, "v").first()["q90"] == pytest.approx(1.9)


def test_histogram_counts_and_last_bin_closed(spark):
    df = spark.createDataFrame([(1, float(v)) for v in range(11)] + [(2, 5.0), (2, 5.0)],
                               "listing_id long, return_1 double")
    hist = profile.return_histogram(df, bins=5).collect()
    by = {}
    for r in hist:
        by.setdefault(r["listing_id"], {})[r["bin"]] = r["count"]
    assert by[1] == {0: 2, 1: 2, 2: 2, 3: 2, 4: 3}
    assert by[2] == {0: 2, 1: 0, 2: 0, 3: 0, 4: 0}


def test_correlation_symmetric_and_constant_null(spark):
    rows = [(1, float(i), float(i * i), 3.0) for i in range(6)]
    df = spark.createDataFrame(rows, "listing_id long, a double, b double, c double")
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in profile.correlation_matrix(df).collect()}
    xs = list(range(6))
    ys = [i * i for i in xs]
    mx, my = sum(xs) / 6, sum(ys) / 6
    expect = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / math.sqrt(
        sum((x - mx) ** 2 for x in xs) * sum((y - my) ** 2 for y in ys))
    assert got[("a", "b")] == got[("b", "a")] == pytest.approx(expect)
    assert got[("a", "a")] == 1.0 and got[("c", "c")] is None and got[("a", "c")] is None


def test_density_matches_direct_sum(spark):
    values = [0.0, 0.1, 0.15, 0.4, 1.0]
    df = spark.createDataFrame([(1, v) for v in values], "listing_id long, return_1 double")
    got = {r["j"]: r for r in profile.return_density(df, points=5).collect()}
    n = len(values)
    mean = sum(values) / n
    s = math.sqrt(sum((v - mean) ** 2 for v in values) / (n - 1))
    h = s * n ** -0.2
    for j in range(5):
        x = j / 4
        dens = sum(math.exp(-0.5 * ((x - v) / h) ** 2) / math.sqrt(2 * math.pi) for v in values) / n / h
        assert got[j]["density"] == pytest.approx(dens)
        assert got[j]["scaled"] == pytest.approx(dens * n * 1.0 / 50)


def month_end(m: int) -> dt.date:
    year, month = 2015 + m // 12, m % 12 + 1
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def test_bar_gaps_skip_weekends_and_fixed_holidays(spark):
    bars = spark.createDataFrame([
        (1, D("2019-12-20")),  # Friday
        (1, D("2019-12-23")),  # Monday after a weekend: no gap
        (1, D("2019-12-24")),
        (1, D("2019-12-27")),  # 25 Dec is a holiday; 26 Dec is missing
        (1, D("2020-01-02")),  # 30 and 31 Dec missing, 1 Jan a holiday
        (1, D("2020-03-02")),  # a halt: every trading day of Jan 3 .. Feb 28 missing
        (2, D("2020-01-06")),  # a listing with one bar has no gaps
    ], "listing_id long, ts date")
    got = {(r["prev_ts"], r["gap_start"], r["gap_end"], r["missing_days"])
           for r in clean.bar_gaps(bars).collect()}
    halt = [D("2020-01-03") + dt.timedelta(days=k) for k in range(0, 58)]
    halt = [d for d in halt if d.weekday() < 5]
    assert got == {
        (D("2019-12-24"), D("2019-12-26"), D("2019-12-26"), 1),
        (D("2019-12-27"), D("2019-12-30"), D("2019-12-31"), 2),
        (D("2020-01-02"), halt[0], halt[-1], len(halt)),
    }
