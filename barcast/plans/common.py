"""Shared stages of the jobs: clean bars, feature table, labelled rows."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from barcast.operators.clean import clean_bars
from barcast.operators.features import build_features, forward_target
from barcast.session import shared_dir
from barcast.sources import tables
from barcast.spec import OHLCV


# Every value column of a clean bar; jobs that do not output adj_close leave it out of the dedup.
ALL_VALUES = (*OHLCV, "adj_close")


def clean(spark: SparkSession, data_dir: str, values=OHLCV) -> DataFrame:
    """Clean bars carrying ``values`` (open, high, low, close and volume by default)."""
    return clean_bars(tables.raw_bars(spark, data_dir), values)


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table; adj_close is not a feature, so the dedup shuffle leaves it out."""
    return build_features(clean(spark, data_dir, OHLCV))


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return forward_target(features(spark, data_dir))


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Stable output folder of table ``name`` built from ``data_dir``, under the shared folder."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/barcast/tables/{tag}/{name}"


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for checking the jobs above. Tables are
# views named after the input tables. These CTEs state the cleaning and
# feature rules plainly; each job module composes them into full queries.

_TRIMMED = r"regexp_replace(date_text, '^\s+|\s+$', '', 'g')"

CLEAN_BARS_CTES = rf"""
parsed AS (
  SELECT *,
    CASE
      WHEN regexp_matches({_TRIMMED}, '^\d{{4}}-\d{{2}}-\d{{2}}$')
        THEN CAST(try_strptime({_TRIMMED}, '%Y-%m-%d') AS DATE)
      WHEN regexp_matches({_TRIMMED}, '^\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}$')
        THEN CAST(try_strptime({_TRIMMED}, '%Y-%m-%d %H:%M:%S') AS DATE)
      WHEN regexp_matches({_TRIMMED}, '^\d{{2}}/\d{{2}}/\d{{4}}$')
        THEN CAST(try_strptime({_TRIMMED}, '%m/%d/%Y') AS DATE)
    END AS ts
  FROM raw_bars),
valued AS (
  SELECT listing_id, file_name, row_no, file_ts, date_text, ts, volume,
    CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
    CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
    CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
    CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
    CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close
  FROM parsed),
firsts AS (
  SELECT * FROM valued WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY listing_id, ts ORDER BY file_ts, file_name, row_no) = 1),
clean AS (
  SELECT listing_id, ts, open, high, low, close, adj_close, volume FROM firsts
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND volume IS NOT NULL)"""


def _guarded_avg(expr: str, k: int) -> str:
    frame = f"(PARTITION BY listing_id ORDER BY ts ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count({expr}) OVER {frame} = {k} THEN avg({expr}) OVER {frame} END"


INDICATOR_CTES = CLEAN_BARS_CTES + f""",
ind1 AS (
  SELECT *,
    close / NULLIF(lag(close, 1) OVER w, 0) - 1 AS return_1,
    close / NULLIF(lag(close, 5) OVER w, 0) - 1 AS return_5,
    close / NULLIF(lag(close, 21) OVER w, 0) - 1 AS return_21,
    {_guarded_avg('close', 5)} AS ma_5,
    {_guarded_avg('close', 10)} AS ma_10,
    {_guarded_avg('close', 20)} AS ma_20,
    coalesce(close - lag(close, 1) OVER w, 0) AS d,
    {_guarded_avg('CAST(volume AS DOUBLE)', 20)} AS vol_ma_20,
    CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week,
    CAST(month(ts) AS INTEGER) AS month,
    CAST(quarter(ts) AS INTEGER) AS quarter
  FROM clean WINDOW w AS (PARTITION BY listing_id ORDER BY ts)),
ind2 AS (
  SELECT *,
    CASE WHEN count(return_1) OVER w10 = 10 THEN stddev_samp(return_1) OVER w10 END AS vol_10,
    {_guarded_avg('greatest(d, 0)', 14)} AS gain,
    {_guarded_avg('greatest(-d, 0)', 14)} AS loss,
    volume / NULLIF(vol_ma_20, 0) AS vol_ratio_20
  FROM ind1 WINDOW w10 AS (PARTITION BY listing_id ORDER BY ts ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)),
indicators AS (
  SELECT listing_id, ts, open, high, low, close, volume, return_1, return_5, return_21,
    ma_5, ma_10, ma_20, vol_10, 100 * gain / NULLIF(gain + loss, 0) AS rsi, vol_ma_20, vol_ratio_20,
    day_of_week, month, quarter
  FROM ind2)"""

FEATURE_CTES = INDICATOR_CTES + """,
features AS (
  SELECT * FROM indicators
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND volume IS NOT NULL AND return_1 IS NOT NULL AND return_5 IS NOT NULL
    AND return_21 IS NOT NULL AND ma_5 IS NOT NULL AND ma_10 IS NOT NULL AND ma_20 IS NOT NULL
    AND vol_10 IS NOT NULL AND rsi IS NOT NULL AND vol_ma_20 IS NOT NULL
    AND vol_ratio_20 IS NOT NULL)"""

LABELLED_CTES = FEATURE_CTES + """,
labelled AS (
  SELECT * FROM (
    SELECT *, lead(close, 21) OVER (PARTITION BY listing_id ORDER BY ts) / NULLIF(close, 0) - 1 AS target
    FROM features) WHERE target IS NOT NULL)"""

SPLIT_CTES = LABELLED_CTES + """,
split AS (
  SELECT *, CASE WHEN i < floor(n * CAST(0.8 AS DOUBLE)) THEN 'train' ELSE 'test' END AS role
  FROM (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY ts) - 1 AS i,
          count(*) OVER (PARTITION BY listing_id) AS n FROM labelled))"""


def metric_sql(y: str = "y", p: str = "p") -> str:
    """Scorecard aggregates over rows where both y and p are present (DuckDB)."""
    both = f"{y} IS NOT NULL AND {p} IS NOT NULL"
    return f"""
    avg(CASE WHEN {both} THEN abs({y} - {p}) END) AS mae,
    sqrt(avg(CASE WHEN {both} THEN ({y} - {p}) * ({y} - {p}) END)) AS rmse,
    CASE WHEN count(CASE WHEN {both} THEN 1 END) * var_pop(CASE WHEN {both} THEN {y} END) = 0
         THEN CASE WHEN sum(CASE WHEN {both} THEN ({y} - {p}) * ({y} - {p}) END) = 0 THEN 1.0 ELSE 0.0 END
         ELSE 1 - sum(CASE WHEN {both} THEN ({y} - {p}) * ({y} - {p}) END)
                  / (count(CASE WHEN {both} THEN 1 END) * var_pop(CASE WHEN {both} THEN {y} END)) END AS r2,
    avg(CASE WHEN {both} AND {y} <> 0 THEN abs(({y} - {p}) / {y}) END) AS mape,
    avg(CASE WHEN {both} THEN CAST(({y} > 0) = ({p} > 0) AS DOUBLE) END) AS dir_up,
    avg(CASE WHEN {both} THEN CAST(sign({y}) = sign({p}) AS DOUBLE) END) AS dir_sign,
    CAST(count(CASE WHEN {both} THEN 1 END) AS BIGINT) AS n_rows"""
