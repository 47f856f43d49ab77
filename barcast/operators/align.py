"""Revisions, as-of lookups and alignment of forecasts with actuals.

"Latest revision per key" is a grouped ``max`` over a struct led by the
revision order, so Spark reduces each key map-side before the shuffle even
when one key is revised many times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.numeric import nan_to_null, ratio_minus_one
from barcast.spec import KEY, PREDICTION_MODELS, TARGET, TS


def latest_per_key(df: DataFrame, keys, order, values) -> DataFrame:
    """The row with the largest ``order`` per ``keys`` (NULL key parts form their own group)."""
    payload = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])
    best = df.groupBy(*keys).agg(F.max(payload).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in (*order, *values)])


def merge_forecast_revisions(forecasts: DataFrame) -> DataFrame:
    """The latest revision per (listing_id, model, month_end); ties go to the larger forecast_id."""
    merged = latest_per_key(forecasts, (KEY, "model", "month_end"),
                            ("made_at", "forecast_id"), ("value",))
    return merged.select(KEY, "model", "month_end", "forecast_id", "value")


def merge_predictions(predictions: DataFrame) -> DataFrame:
    """One current prediction per (model, listing_id, ts, fold): latest made_at, then larger id."""
    merged = latest_per_key(predictions, ("model", KEY, TS, "fold"),
                            ("made_at", "prediction_id"), ("run_id", "prediction"))
    return merged.select("model", KEY, TS, "fold", "prediction_id", "run_id", "prediction")


def scored_predictions(predictions: DataFrame, labelled: DataFrame, extra=()) -> DataFrame:
    """Merged predictions, NULL and NaN ones dropped, joined to the realised target at (listing_id, ts).

    Predictions without a labelled row are dropped (inner join on the bar
    key). ``extra`` are further columns of ``labelled`` to keep.
    """
    merged = merge_predictions(predictions).withColumn("prediction", nan_to_null("prediction"))
    actual = labelled.select(KEY, TS, F.col(TARGET).alias("actual"), *extra)
    return merged.filter(F.col("prediction").isNotNull()).join(actual, [KEY, TS], "inner").select(
        "model", KEY, TS, "fold", "actual", "prediction", *extra)


def asof_fill(days: DataFrame, monthly: DataFrame, value: str = "value",
              key: str = KEY, ts: str = TS, stamp: str = "month_end",
              by: str = "model") -> DataFrame:
    """Backward as-of join: each day takes the latest ``monthly`` row dated on or before it.

    For every (day, ``by``) pair whose listing has monthly rows of that
    ``by``, returns the matched row's stamp and value; NULL before the
    first. A matched NULL value stays NULL (no skipping back).

    Plan: days and monthly rows are unioned and a running ``last`` over
    (listing, by) in time order carries the latest monthly row forward;
    monthly rows sort before days on the same date. This is one shuffle on
    the listing key and one sort, with no range join.
    """
    pairs = monthly.select(key, by).distinct()
    day_rows = (days.select(key, ts).join(pairs, key, "inner")
                .select(key, by, F.col(ts).alias("_t"), F.lit(1).alias("_side"),
                        F.lit(None).cast("struct<m:date,v:double>").alias("_hit")))
    month_rows = monthly.select(
        key, by, F.col(stamp).alias("_t"), F.lit(0).alias("_side"),
        F.struct(F.col(stamp).alias("m"), F.col(value).cast("double").alias("v")).alias("_hit"))
    w = (Window.partitionBy(key, by).orderBy("_t", "_side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = (day_rows.unionByName(month_rows)
              .withColumn("_last", F.last("_hit", ignorenulls=True).over(w))
              .filter(F.col("_side") == 1))
    return filled.select(key, F.col("_t").alias(ts), by,
                         F.col("_last.m").alias(stamp), F.col("_last.v").alias(value))


def align_forecast(actual: DataFrame, forecast: DataFrame, keys=(KEY, "month_end"),
                   actual_col: str = "ret", forecast_col: str = "forecast") -> DataFrame:
    """Every actual row with the forecast at the same key (or NULL), and whether both exist."""
    joined = actual.join(forecast.select(*keys, forecast_col), list(keys), "left")
    return joined.withColumn(
        "complete", F.col(actual_col).isNotNull() & F.col(forecast_col).isNotNull())


def forecast_returns(closes: DataFrame, value: str = "value", key: str = KEY,
                     stamp: str = "month_end") -> DataFrame:
    """Month-on-month returns of forecast closes; NULL closes take the latest earlier one.

    The first forecast month of each listing has no return and is dropped.
    """
    w = Window.partitionBy(key).orderBy(stamp)
    filled = F.last(F.col(value), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    df = closes.withColumn("_filled", filled)
    df = df.withColumns({
        "_prev": F.lag("_filled", 1).over(w),
        "_pos": F.row_number().over(w),
    })
    df = df.filter(F.col("_pos") > 1)
    return df.select(key, stamp, ratio_minus_one(F.col("_filled"), F.col("_prev")).alias("forecast_ret"))


def actual_vs_predicted(scored: DataFrame, models=PREDICTION_MODELS) -> DataFrame:
    """One row per (listing_id, ts): the actual and one prediction column per model.

    A single grouped aggregation with one conditional column per model (a
    pivot with known values), so there is one shuffle and no join. Should a
    model hold several fold predictions for one day, the one of the lowest
    fold is shown.
    """
    def pick(m):
        hit = F.col("model") == F.lit(m)
        rank = F.coalesce(F.col("fold"), F.lit(-1))
        return F.min_by(F.when(hit, F.col("prediction")),
                        F.when(hit & F.col("prediction").isNotNull(), rank)).alias(m)

    return (scored.groupBy(KEY, TS)
            .agg(F.max("actual").alias("actual"), *[pick(m) for m in models])
            .select(KEY, TS, "actual", *models))
