"""Jobs over monthly closes and the outside monthly forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.metrics import scorecard_columns
from barcast.operators import align, monthly
from barcast.plans.common import CLEAN_BARS_CTES, clean, metric_sql, output_path
from barcast.sources import tables
from barcast.sources.current import upsert_latest
from barcast.spec import KEY, TS


def monthly_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last close per listing and calendar month; empty months NULL."""
    return monthly.monthly_last(clean(spark, data_dir)).select(KEY, "month_end", "close")


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-on-month returns of the monthly close, empty months carried forward."""
    return monthly.monthly_returns(monthly.monthly_last(clean(spark, data_dir)))


def monthly_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's return on the current month's row."""
    return monthly.monthly_forward_returns(monthly.monthly_last(clean(spark, data_dir)))


def seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, seasonal and residual parts of monthly closes, period 12."""
    return monthly.seasonal_decompose(monthly.monthly_last(clean(spark, data_dir)))


def merged_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return align.merge_forecast_revisions(tables.forecasts(spark, data_dir))


def forecast_revision_merge(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Upserts forecast revisions into a current-forecasts table (latest made_at wins) and returns it."""
    out_path = out_path or output_path(spark, data_dir, "forecasts_by_month")
    return merge_forecasts(tables.forecasts(spark, data_dir), out_path).select(
        KEY, "model", "month_end", "forecast_id", "value")


def merge_forecasts(batch: DataFrame, path: str) -> DataFrame:
    """Merges a batch of forecast revisions into the current-forecasts table at ``path``."""
    return upsert_latest(batch, path, (KEY, "model", "month_end"), ("made_at", "forecast_id"), ("value",),
                         date="month_end")


def asof_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean bar with the latest merged monthly forecast of each model dated on or before it."""
    return align.asof_fill(clean(spark, data_dir), merged_forecasts(spark, data_dir)).select(
        KEY, TS, "model", "month_end", "value")


def align_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised monthly returns with the outside seasonal return forecast of the same month."""
    fc = (merged_forecasts(spark, data_dir).filter(F.col("model") == "seasonal_return")
          .select(KEY, "month_end", F.col("value").alias("forecast")))
    return align.align_forecast(monthly_returns(spark, data_dir), fc).select(
        KEY, "month_end", "ret", "forecast", "complete")


def monthly_forecast_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing, the outside monthly return forecasts scored against realised returns."""
    rows = align_forecast(spark, data_dir).filter(F.col("complete"))
    card = rows.groupBy(KEY).agg(*scorecard_columns("ret", "forecast", "month_end"))
    return card.select(KEY, "mae", "rmse", "r2", "mape", "dir_up", "dir_sign", "n_rows",
                       "first_ts", "last_ts")


def seasonal_close_forecast_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outside close forecasts turned into monthly returns and aligned to realised returns."""
    closes = merged_forecasts(spark, data_dir).filter(F.col("model") == "seasonal_close")
    fret = align.forecast_returns(closes)
    return align.align_forecast(monthly_returns(spark, data_dir), fret,
                                forecast_col="forecast_ret").select(
        KEY, "month_end", "ret", "forecast_ret", "complete")


# Reference SQL (DuckDB) of the jobs above, over views raw_bars and forecasts.
MONTHLY_CTES = f"""{CLEAN_BARS_CTES},
spans AS (SELECT listing_id, date_trunc('month', min(ts)) AS lo, date_trunc('month', max(ts)) AS hi
          FROM clean GROUP BY listing_id),
spine AS (SELECT listing_id, CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end
          FROM spans, LATERAL (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS m)),
lasts AS (SELECT listing_id, CAST(last_day(ts) AS DATE) AS month_end, arg_max(close, ts) AS close
          FROM clean GROUP BY ALL),
monthly_last AS (SELECT s.listing_id, s.month_end, l.close FROM spine s
                 LEFT JOIN lasts l USING (listing_id, month_end)),
filled AS (SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY listing_id ORDER BY month_end
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f FROM monthly_last),
monthly_returns AS (
  SELECT listing_id, month_end, ret FROM (
    SELECT listing_id, month_end,
      f / NULLIF(lag(f) OVER (PARTITION BY listing_id ORDER BY month_end), 0) - 1 AS ret FROM filled)
  WHERE ret IS NOT NULL)"""

MONTHLY_LAST_SQL = f"WITH {MONTHLY_CTES} SELECT listing_id, month_end, close FROM monthly_last"

MONTHLY_RETURNS_SQL = f"WITH {MONTHLY_CTES} SELECT listing_id, month_end, ret FROM monthly_returns"

MONTHLY_FORWARD_RETURNS_SQL = f"""WITH {MONTHLY_CTES}
SELECT listing_id, month_end, next_ret FROM (
  SELECT listing_id, month_end,
    lead(f) OVER (PARTITION BY listing_id ORDER BY month_end) / NULLIF(f, 0) - 1 AS next_ret FROM filled)
WHERE next_ret IS NOT NULL"""

FORECAST_REVISION_MERGE_SQL = """
SELECT listing_id, model, month_end, forecast_id, value FROM forecasts
QUALIFY row_number() OVER (PARTITION BY listing_id, model, month_end ORDER BY made_at DESC, forecast_id DESC) = 1"""

ALIGN_FORECAST_SQL = f"""WITH {MONTHLY_CTES},
merged AS ({FORECAST_REVISION_MERGE_SQL})
SELECT r.listing_id, r.month_end, r.ret, m.value AS forecast,
  (r.ret IS NOT NULL AND m.value IS NOT NULL) AS complete
FROM monthly_returns r LEFT JOIN merged m
  ON m.model = 'seasonal_return' AND m.listing_id = r.listing_id AND m.month_end = r.month_end"""

MONTHLY_FORECAST_SCORECARD_SQL = f"""WITH aligned AS ({ALIGN_FORECAST_SQL})
SELECT listing_id, {metric_sql('ret', 'forecast')}, min(month_end) AS first_ts, max(month_end) AS last_ts
FROM aligned WHERE complete GROUP BY listing_id"""

ASOF_FILL_SQL = f"""WITH {CLEAN_BARS_CTES},
merged AS ({FORECAST_REVISION_MERGE_SQL}),
pairs AS (SELECT DISTINCT listing_id, model FROM merged),
days AS (SELECT c.listing_id, c.ts, p.model FROM clean c JOIN pairs p USING (listing_id))
SELECT d.listing_id, d.ts, d.model, m.month_end, m.value
FROM days d ASOF LEFT JOIN merged m
  ON d.listing_id = m.listing_id AND d.model = m.model AND d.ts >= m.month_end"""
