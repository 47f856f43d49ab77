"""Jobs that derive indicators, calendar parts, labels and flags per listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barcast.operators import features as ops
from barcast.plans.common import (FEATURE_CTES, INDICATOR_CTES, LABELLED_CTES, clean, features, labelled,
                                  output_path)
from barcast.spec import FEATURE_COLUMNS, KEY, TS


def lagged_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """return_1, return_5 and return_21 of every clean bar."""
    return ops.lagged_returns(clean(spark, data_dir)).select(KEY, TS, "return_1", "return_5", "return_21")


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """ma_5, ma_10 and ma_20 of every clean bar."""
    return ops.moving_averages(clean(spark, data_dir)).select(KEY, TS, "ma_5", "ma_10", "ma_20")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """vol_10 of every clean bar."""
    return ops.rolling_volatility(clean(spark, data_dir)).select(KEY, TS, "vol_10")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-row RSI of every clean bar."""
    return ops.rsi(clean(spark, data_dir)).select(KEY, TS, "rsi")


def volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """vol_ma_20 and vol_ratio_20 of every clean bar."""
    return ops.volume_features(clean(spark, data_dir)).select(KEY, TS, "vol_ma_20", "vol_ratio_20")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday (Monday = 0), month and quarter of every clean bar."""
    return ops.calendar_features(clean(spark, data_dir)).select(KEY, TS, "day_of_week", "month", "quarter")


def feature_table_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Builds and writes the feature table; records the row count before and after the NULL drop.

    Both counts are observed while the table is written (``DataFrame.observe``),
    so the indicators are computed once. They land in ``<out_path>_counts``
    as a one-row table.
    """
    out_path = out_path or output_path(spark, data_dir, "features")
    raw_features = ops.add_indicators(clean(spark, data_dir)).select(*FEATURE_COLUMNS)
    complete = F.lit(True)
    for c in FEATURE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    seen = Observation("feature_rows")
    (raw_features.observe(seen, F.count(F.lit(1)).alias("rows_before"),
                          F.count(F.when(complete, F.lit(1))).alias("rows_after"))
     .filter(complete).sortWithinPartitions(KEY, TS)
     .write.mode("overwrite").parquet(out_path))
    counts = seen.get
    spark.createDataFrame([(int(counts["rows_before"]), int(counts["rows_after"]))],
                          "rows_before long, rows_after long").write.mode("overwrite").parquet(out_path + "_counts")
    return spark.read.parquet(out_path).select(*FEATURE_COLUMNS)


def forward_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows labelled with their 21-row forward return."""
    return labelled(spark, data_dir)


def indicator_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: close, its averages, volatility, and volume ratio with the same-day return."""
    return features(spark, data_dir).select(
        KEY, TS, "close", "ma_5", "ma_10", "ma_20", "vol_10", "vol_ratio_20", "return_1")


# Reference SQL (DuckDB) of the jobs above, over a view named raw_bars.
LAGGED_RETURNS_SQL = f"WITH {INDICATOR_CTES} SELECT listing_id, ts, return_1, return_5, return_21 FROM indicators"
MOVING_AVERAGES_SQL = f"WITH {INDICATOR_CTES} SELECT listing_id, ts, ma_5, ma_10, ma_20 FROM indicators"
ROLLING_VOLATILITY_SQL = f"WITH {INDICATOR_CTES} SELECT listing_id, ts, vol_10 FROM indicators"
RSI_SQL = f"WITH {INDICATOR_CTES} SELECT listing_id, ts, rsi FROM indicators"
VOLUME_FEATURES_SQL = f"WITH {INDICATOR_CTES} SELECT listing_id, ts, vol_ma_20, vol_ratio_20 FROM indicators"
CALENDAR_FEATURES_SQL = f"WITH {INDICATOR_CTES} SELECT listing_id, ts, day_of_week, month, quarter FROM indicators"
FEATURE_TABLE_SQL = f"WITH {FEATURE_CTES} SELECT * FROM features"
FORWARD_TARGET_SQL = f"WITH {LABELLED_CTES} SELECT * FROM labelled"
INDICATOR_SERIES_SQL = f"""WITH {FEATURE_CTES}
SELECT listing_id, ts, close, ma_5, ma_10, ma_20, vol_10, vol_ratio_20, return_1 FROM features"""
