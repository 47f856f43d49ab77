"""Forecasts that look further than a test score: ranges of returns, and days whose outcome isn't known yet."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barcast.models.linear import ordinary_least_squares, prediction_column
from barcast.models.quantile import fit_quantiles
from barcast.operators.encoders import dummies, learn_levels
from barcast.operators.features import forward_target
from barcast.plans.common import features
from barcast.plans.models import core_design
from barcast.sources import tables
from barcast.spec import HORIZON, KEY, TARGET, TS

PREDICTORS = ("return_1", "return_5", "rsi", "vol_ratio_20")


def quantile_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 %, 50 % and 90 % quantiles of each test row's 21-row forward return.

    Each is a linear function of the core predictors and month dummies, fitted
    on the train rows of all listings. The three may cross; they are left so.
    """
    design, predictors = core_design(spark, data_dir)
    train = design.filter(F.col("role") == "train").select(*predictors, TARGET).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fits = fit_quantiles(train, predictors)
    finally:
        train.unpersist()
    return design.filter(F.col("role") == "test").select(
        KEY, TS, F.col(TARGET).alias("actual"),
        *[prediction_column(fit.coef, fit.intercept, predictors).alias(f"q{round(100 * q)}") for q, fit in fits.items()])


def outlook(feature_rows: DataFrame, active: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast returns over the next ``horizon`` rows for the newest rows of the ``active`` listings.

    Those are the rows with no row ``horizon`` places later. The forecast is
    the least-squares fit on every row whose outcome is known, of all
    listings; a month without such rows counts as the first one.
    """
    known = forward_target(feature_rows)
    levels = learn_levels(known, ["month"])
    predictors = [*PREDICTORS, *[f"month_{m}" for m in levels["month"][1:]]]
    coef, intercept = ordinary_least_squares(dummies(known, levels, replace=False), predictors)
    newest_first = Window.partitionBy(KEY).orderBy(F.desc(TS))
    newest = feature_rows.join(active.select(KEY), KEY, "left_semi").withColumn(
        "age", F.row_number().over(newest_first)).filter(F.col("age") <= horizon)
    return dummies(newest, levels, replace=False).select(
        KEY, TS, "close", prediction_column(coef, intercept, predictors).alias("prediction"))


def current_return_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coming 21-row return of every listing still traded, for the newest days whose outcome isn't known yet."""
    traded = tables.listings(spark, data_dir).filter(F.col("last_date").isNull())
    return outlook(features(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK), traded)
