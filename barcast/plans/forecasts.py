"""Forecast jobs that need no fitting: the naive forecast and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.metrics import scorecard_columns
from barcast.operators.splits import chronological_split
from barcast.plans.common import SPLIT_CTES, labelled, metric_sql
from barcast.spec import KEY, TARGET, TS


def split_labelled(spark: SparkSession, data_dir: str, frac: float = 0.8, gap: int = 0) -> DataFrame:
    return chronological_split(labelled(spark, data_dir), frac, gap)


def chronological_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with their position and 80/20 role per listing."""
    return split_labelled(spark, data_dir).select(KEY, TS, "i", "role")


def naive_predictions(split: DataFrame) -> DataFrame:
    """Test rows with the trailing 21-row return as the prediction."""
    return (split.filter(F.col("role") == "test")
            .select(KEY, TS, F.lit("naive").alias("model"),
                    F.col(TARGET).alias("actual"), F.col("return_21").alias("prediction")))


def naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The naive forecast of each test row: the trailing 21-row return."""
    return naive_predictions(split_labelled(spark, data_dir))


def naive_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the trailing 21-row return predicts the next 21-row return, per listing, on test rows."""
    preds = naive_forecast(spark, data_dir)
    return (preds.groupBy(KEY).agg(*scorecard_columns("actual", "prediction", TS))
            .select(KEY, "mae", "rmse", "r2", "mape", "dir_up", "dir_sign", "n_rows", "first_ts", "last_ts"))


# Reference SQL (DuckDB) of the jobs above, over a view named raw_bars.
CHRONOLOGICAL_SPLIT_SQL = f"WITH {SPLIT_CTES} SELECT listing_id, ts, i, role FROM split"

NAIVE_FORECAST_SQL = f"""WITH {SPLIT_CTES}
SELECT listing_id, ts, 'naive' AS model, target AS actual, return_21 AS prediction FROM split WHERE role = 'test'"""

NAIVE_FORECAST_REPORT_SQL = f"""WITH {SPLIT_CTES},
scored AS (SELECT listing_id, ts, target AS y, return_21 AS p FROM split WHERE role = 'test')
SELECT listing_id, {metric_sql()},
  min(CASE WHEN y IS NOT NULL AND p IS NOT NULL THEN ts END) AS first_ts,
  max(CASE WHEN y IS NOT NULL AND p IS NOT NULL THEN ts END) AS last_ts
FROM scored GROUP BY listing_id"""
