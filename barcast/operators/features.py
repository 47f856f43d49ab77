"""Technical indicators, calendar parts and the forward-return label.

All indicators of one listing share one window specification
(``partitionBy(listing_id).orderBy(ts)``), so Spark plans the whole feature
table as one shuffle on listing_id and one sort; the lags, trailing means,
standard deviations and the NULL filter run inside that stage.

A listing's clean series has at most one row per trading day, so the rows
one window task holds are bounded by the calendar, whatever the raw volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.numeric import ratio_minus_one
from barcast.functions.windows import guarded_mean, guarded_stddev, series_window
from barcast.spec import (FEATURE_COLUMNS, HORIZON, KEY, MA_WINDOWS, RETURN_WINDOWS,
                          RSI_WINDOW, TARGET, TS, VOLATILITY_WINDOW, VOLUME_WINDOW)


def lagged_returns(df: DataFrame, windows=RETURN_WINDOWS, price: str = "close",
                   key: str = KEY, ts: str = TS) -> DataFrame:
    """``return_k`` = price / (price k rows back) - 1; NULL without such a row or when it is 0."""
    w = series_window(key, ts)
    return df.withColumns({
        f"return_{k}": ratio_minus_one(F.col(price), F.lag(price, k).over(w)) for k in windows
    })


def moving_averages(df: DataFrame, windows=MA_WINDOWS, price: str = "close",
                    key: str = KEY, ts: str = TS) -> DataFrame:
    """``ma_k``: mean price over the current and k-1 earlier rows, NULL until k values exist."""
    return df.withColumns({f"ma_{k}": guarded_mean(price, k, key, ts) for k in windows})


def rolling_volatility(df: DataFrame, window: int = VOLATILITY_WINDOW, price: str = "close",
                       key: str = KEY, ts: str = TS) -> DataFrame:
    """``vol_k``: sample standard deviation of 1-row returns over k rows; not annualised."""
    if "return_1" not in df.columns:
        df = lagged_returns(df, (1,), price, key, ts)
    return df.withColumn(f"vol_{window}", guarded_stddev("return_1", window, key, ts))


def rsi(df: DataFrame, window: int = RSI_WINDOW, price: str = "close",
        key: str = KEY, ts: str = TS) -> DataFrame:
    """Relative strength index from simple (not Wilder-smoothed) means of gains and losses.

    The first difference of a listing counts as 0. No losses give 100; a
    window without gains or losses gives NULL.
    """
    w = series_window(key, ts)
    d = F.coalesce(F.col(price) - F.lag(price, 1).over(w), F.lit(0.0))
    gain = guarded_mean(F.greatest(d, F.lit(0.0)), window, key, ts)
    loss = guarded_mean(F.greatest(-d, F.lit(0.0)), window, key, ts)
    return df.withColumn("rsi", F.try_divide(F.lit(100.0) * gain, gain + loss))


def volume_features(df: DataFrame, window: int = VOLUME_WINDOW, volume: str = "volume",
                    key: str = KEY, ts: str = TS) -> DataFrame:
    """``vol_ma_k``: mean volume over k rows; ``vol_ratio_k``: volume over that mean."""
    ma = guarded_mean(F.col(volume).cast("double"), window, key, ts)
    df = df.withColumn(f"vol_ma_{window}", ma)
    return df.withColumn(f"vol_ratio_{window}",
                         F.try_divide(F.col(volume).cast("double"), F.col(f"vol_ma_{window}")))


def calendar_features(df: DataFrame, ts: str = TS) -> DataFrame:
    """``day_of_week`` (Monday = 0 .. Sunday = 6), ``month`` (1-12), ``quarter`` (1-4)."""
    return df.withColumns({
        "day_of_week": F.weekday(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "quarter": F.quarter(ts).cast("int"),
    })


def add_indicators(bars: DataFrame, key: str = KEY, ts: str = TS) -> DataFrame:
    """All derived columns of the feature table, before the NULL drop."""
    df = lagged_returns(bars, key=key, ts=ts)
    df = moving_averages(df, key=key, ts=ts)
    df = rolling_volatility(df, key=key, ts=ts)
    df = rsi(df, key=key, ts=ts)
    df = volume_features(df, key=key, ts=ts)
    return calendar_features(df, ts=ts)


def build_features(bars: DataFrame) -> DataFrame:
    """The feature table: clean bars plus indicators, rows with any NULL dropped.

    A regular listing loses its first 21 rows (the 21-row return needs them).
    """
    df = add_indicators(bars).select(*FEATURE_COLUMNS)
    return df.na.drop("any")


def forward_target(features: DataFrame, horizon: int = HORIZON, price: str = "close",
                   key: str = KEY, ts: str = TS) -> DataFrame:
    """Adds ``target`` = price ``horizon`` rows later / price - 1 and drops unlabelled rows.

    Rows are counted over the table given (after the feature NULL drop), so
    a regular series of n clean bars keeps n - 42 labelled rows.
    """
    w = series_window(key, ts)
    labelled = features.withColumn(
        TARGET, ratio_minus_one(F.lead(price, horizon).over(w), F.col(price)))
    return labelled.filter(F.col(TARGET).isNotNull())
