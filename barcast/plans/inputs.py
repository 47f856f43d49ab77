"""Jobs that shape labelled rows into model inputs: splits, folds, encoders, flags, windows."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators import encoders, flags, sequences, splits
from barcast.operators.align import asof_fill, merge_forecast_revisions, merge_predictions
from barcast.plans.common import CLEAN_BARS_CTES, LABELLED_CTES, SPLIT_CTES, clean, labelled
from barcast.plans.forecasts import split_labelled
from barcast.sources import tables
from barcast.spec import KEY, TARGET, TS


def core_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The core predictors and the label of every labelled row."""
    return encoders.core_feature_set(labelled(spark, data_dir))


def one_hot_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month dummies learned on the training rows of all listings, applied to both splits."""
    # Kept, since the levels are learned before the rows are encoded.
    split = split_labelled(spark, data_dir).select(KEY, TS, "role", "month").persist(StorageLevel.MEMORY_AND_DISK)
    out, cols = encoders.one_hot_month(split, split.filter(F.col("role") == "train"))
    return out.select(KEY, TS, "role", *cols)


def one_hot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday, month and quarter dummies replacing the calendar columns."""
    out, cols = encoders.one_hot_calendar(labelled(spark, data_dir))
    return out.select(KEY, TS, *cols)


def wide_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide predictor set with the label, one row per labelled row."""
    flagged = flags.high_volatility_flag(labelled(spark, data_dir))
    wide, predictors = encoders.wide_design_matrix(flagged)
    return wide.select(KEY, TS, *predictors, TARGET)


def split_by_date(spark: SparkSession, data_dir: str, cut: str = "2023-01-01") -> DataFrame:
    """Train before the cut date, test on or after it."""
    return splits.split_by_date(labelled(spark, data_dir), cut).select(KEY, TS, "role")


def walk_forward_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Expanding walk-forward folds of each listing's labelled rows."""
    return splits.walk_forward_folds(labelled(spark, data_dir), k).select(KEY, TS, "fold", "i", "role")


def sequence_windows(spark: SparkSession, data_dir: str, length: int = 30) -> DataFrame:
    """Thirty-row look-back windows of the core predictors with the current label."""
    return sequences.sequence_windows(labelled(spark, data_dir), length)


def validation_tail(spark: SparkSession, data_dir: str, v: float = 0.1) -> DataFrame:
    """Fit and validation roles within each listing's training rows."""
    train = split_labelled(spark, data_dir).filter(F.col("role") == "train")
    return splits.validation_tail(train, v).select(KEY, TS, "role")


def high_volatility_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose 10-row volatility exceeds the listing's exact 90th percentile."""
    return flags.high_volatility_flag(labelled(spark, data_dir)).select(KEY, TS, "vol_10r", "q90", "high_vol")


def approx_high_volatility_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the high-volatility flag, with an approximate percentile for very long series."""
    return flags.high_volatility_flag(labelled(spark, data_dir), approx=True).select(
        KEY, TS, "vol_10r", "q90", "high_vol")


def regime_flag(spark: SparkSession, data_dir: str, cut: str = "2020-01-01") -> DataFrame:
    """regime = 1 on or after the cut date for every clean bar."""
    return flags.regime_flag(clean(spark, data_dir), cut).select(KEY, TS, "regime")


def stack_inputs(labelled_rows: DataFrame, predictions: DataFrame, forecasts: DataFrame,
                 cut: str = "2020-01-01") -> DataFrame:
    """Boosted, sequence and seasonal forecasts, regime flag and label side by side.

    The two daily models come from the merged single-split predictions; the
    seasonal value is the latest merged monthly return forecast dated on or
    before the day. Rows missing any input are dropped.
    """
    merged = merge_predictions(predictions).filter(F.col("fold").isNull() & F.col("prediction").isNotNull())
    daily = (merged.filter(F.col("model").isin("boosted", "sequence"))
             .groupBy(KEY, TS).agg(
                 F.max(F.when(F.col("model") == "boosted", F.col("prediction"))).alias("boosted"),
                 F.max(F.when(F.col("model") == "sequence", F.col("prediction"))).alias("sequence")))
    monthly = merge_forecast_revisions(forecasts).filter(F.col("model") == "seasonal_return")
    seasonal = asof_fill(labelled_rows.select(KEY, TS), monthly).select(
        KEY, TS, F.col("value").alias("seasonal"))
    rows = flags.regime_flag(labelled_rows.select(KEY, TS, TARGET), cut)
    out = rows.join(daily, [KEY, TS], "inner").join(seasonal, [KEY, TS], "inner")
    return out.select(KEY, TS, "boosted", "sequence", "seasonal", "regime", TARGET).na.drop("any")


def stack_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacking inputs for every labelled row that has all of them."""
    return stack_inputs(labelled(spark, data_dir), tables.predictions(spark, data_dir),
                        tables.forecasts(spark, data_dir))


# Reference SQL (DuckDB) of the jobs above, over a view named raw_bars.
CORE_FEATURE_SET_SQL = f"""WITH {LABELLED_CTES}
SELECT listing_id, ts, return_1, return_5, rsi, vol_ratio_20, month, target FROM labelled"""

SPLIT_BY_DATE_SQL = f"""WITH {LABELLED_CTES}
SELECT listing_id, ts, CASE WHEN ts < DATE '2023-01-01' THEN 'train' ELSE 'test' END AS role FROM labelled"""

REGIME_FLAG_SQL = f"""WITH {CLEAN_BARS_CTES}
SELECT listing_id, ts, CAST(ts >= DATE '2020-01-01' AS INTEGER) AS regime FROM clean"""

VALIDATION_TAIL_SQL = f"""WITH {SPLIT_CTES}
SELECT listing_id, ts, CASE WHEN j < floor(m * CAST(0.9 AS DOUBLE)) THEN 'fit' ELSE 'validation' END AS role
FROM (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY ts) - 1 AS j,
        count(*) OVER (PARTITION BY listing_id) AS m FROM split WHERE role = 'train')"""

WALK_FORWARD_FOLDS_SQL = f"""WITH {LABELLED_CTES},
pos AS (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY ts) - 1 AS i,
          count(*) OVER (PARTITION BY listing_id) AS n FROM labelled),
sized AS (SELECT *, n // 6 AS s FROM pos WHERE n // 6 > 0),
folds AS (SELECT * FROM sized, range(5) AS f(fold))
SELECT listing_id, ts, CAST(fold AS INTEGER) AS fold, i,
  CASE WHEN i < n - (5 - fold) * s THEN 'train' ELSE 'validation' END AS role
FROM folds WHERE i < n - (5 - fold - 1) * s"""

HIGH_VOLATILITY_FLAG_SQL = f"""WITH {LABELLED_CTES},
r AS (SELECT *, close / NULLIF(lag(close) OVER (PARTITION BY listing_id ORDER BY ts), 0) - 1 AS r1 FROM labelled),
v AS (SELECT listing_id, ts,
        CASE WHEN count(r1) OVER w = 10 THEN stddev_samp(r1) OVER w END AS vol_10r
      FROM r WINDOW w AS (PARTITION BY listing_id ORDER BY ts ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)),
q AS (SELECT listing_id, quantile_cont(vol_10r, 0.9) AS q90 FROM v GROUP BY listing_id)
SELECT v.listing_id, v.ts, v.vol_10r, q.q90, CASE WHEN v.vol_10r > q.q90 THEN 1 ELSE 0 END AS high_vol
FROM v JOIN q USING (listing_id)"""
