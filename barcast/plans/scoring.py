"""Jobs that merge recorded predictions and scorecards and score models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.metrics import scorecard_columns
from barcast.operators import align, flags, scoring
from barcast.plans.common import LABELLED_CTES, labelled, metric_sql, output_path
from barcast.plans.inputs import HIGH_VOLATILITY_FLAG_SQL
from barcast.sources import tables
from barcast.sources.current import upsert_latest
from barcast.spec import KEY, TS


def prediction_merge(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Upserts the prediction runs into a current-predictions table and returns it.

    The table is keyed by (model, listing_id, ts, fold). Later runs win by
    made_at, then by prediction_id, so merging the runs in batches gives the
    same table as one merge.
    """
    out_path = out_path or output_path(spark, data_dir, "predictions_by_month")
    return merge_predictions(tables.predictions(spark, data_dir), out_path).select(
        "model", KEY, TS, "fold", "prediction_id", "run_id", "prediction")


def merge_predictions(batch: DataFrame, path: str) -> DataFrame:
    """Merges a batch of prediction rows into the current-predictions table at ``path``."""
    return upsert_latest(batch, path, ("model", KEY, TS, "fold"), ("made_at", "prediction_id"),
                         ("run_id", "prediction"), date=TS)


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current non-NULL predictions with the realised 21-row forward return."""
    return align.scored_predictions(tables.predictions(spark, data_dir), labelled(spark, data_dir))


def prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics per (model, listing_id, fold) of the recorded predictions."""
    return scoring.prediction_metrics(scored(spark, data_dir))


def pooled_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scorecard row per model, pooling listings and folds."""
    return scoring.pooled_scorecard(scored(spark, data_dir))


def sector_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scorecard row per sector and model; listings without a sector or registry row form the NULL sector."""
    sectors = tables.listings(spark, data_dir).select(KEY, "sector")
    rows = scored(spark, data_dir).join(sectors, KEY, "left")
    both = F.col("actual").isNotNull() & F.col("prediction").isNotNull()
    card = rows.groupBy("sector", "model").agg(
        *scorecard_columns("actual", "prediction", TS), F.countDistinct(F.when(both, F.col(KEY))).alias("n_listings"))
    return card.filter("n_rows > 0").select(
        "sector", "model", *scoring.METRIC_NAMES, "n_listings", "n_rows", "first_ts", "last_ts")


def forecast_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each model errs: residual bias, spread and quantiles, and direction, on calm and on volatile days."""
    days = flags.high_volatility_flag(labelled(spark, data_dir))
    rows = align.scored_predictions(tables.predictions(spark, data_dir), days, extra=("high_vol",))
    return scoring.residual_quantiles(rows, ("model", "high_vol"))


def fold_mean_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of per-fold metrics for walk-forward models."""
    return scoring.fold_mean_metrics(scored(spark, data_dir)).select(
        "model", "mae", "rmse", "r2", "dir_up", "n_folds")


def rounded_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pooled scorecard rounded half to even at 4 places."""
    card = scoring.rounded(pooled_scorecard(spark, data_dir), places=4)
    return card.select("model", "mae", "rmse", "r2", "mape", "dir_up", "dir_sign")


def best_per_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model with the lowest MAE, highest directional accuracy and highest R²."""
    return scoring.best_per_metric(pooled_scorecard(spark, data_dir))


def award_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pooled scorecard with award text."""
    card = pooled_scorecard(spark, data_dir)
    return scoring.award_labels(card).select("model", "mae", "rmse", "r2", "dir_up", "award")


def union_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded scorecards plus freshly computed per-listing scores."""
    return scoring.union_scorecards(tables.scorecards(spark, data_dir), prediction_metrics(spark, data_dir))


def first_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first recorded score of each model name."""
    return scoring.first_per_model(tables.scorecards(spark, data_dir))


def scorecard_upsert(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Merges fresh per-listing scores into the current scorecard and writes the result."""
    out_path = out_path or output_path(spark, data_dir, "scorecard")
    current = scoring.current_scores(tables.scorecards(spark, data_dir))
    merged = scoring.upsert_scores(current, prediction_metrics(spark, data_dir))
    merged.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path).select(
        "model", KEY, "fold", "source", "mae", "rmse", "r2", "dir_up", "n_rows")


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The realised forward return with every model's prediction per listing and day."""
    return align.actual_vs_predicted(scored(spark, data_dir))


# Reference SQL (DuckDB) of the jobs above, over views raw_bars, predictions and scorecards.
PREDICTION_MERGE_SQL = """
SELECT model, listing_id, ts, fold, prediction_id, run_id, prediction FROM predictions
QUALIFY row_number() OVER (PARTITION BY model, listing_id, ts, fold
                           ORDER BY made_at DESC, prediction_id DESC) = 1"""

SCORED_PREDICTIONS_CTES = f"""{LABELLED_CTES},
merged AS ({PREDICTION_MERGE_SQL}),
scored AS (
  SELECT m.model, m.listing_id, m.ts, m.fold, l.target AS y, m.prediction AS p
  FROM merged m JOIN labelled l ON m.listing_id = l.listing_id AND m.ts = l.ts
  WHERE NOT isnan(m.prediction))"""

_SPAN = """min(CASE WHEN y IS NOT NULL AND p IS NOT NULL THEN ts END) AS first_ts,
  max(CASE WHEN y IS NOT NULL AND p IS NOT NULL THEN ts END) AS last_ts"""

PREDICTION_METRICS_SQL = f"""WITH {SCORED_PREDICTIONS_CTES}
SELECT model, listing_id, fold, {metric_sql()}, {_SPAN}
FROM scored GROUP BY model, listing_id, fold"""

POOLED_SCORECARD_SQL = f"""WITH {SCORED_PREDICTIONS_CTES}
SELECT model, {metric_sql()}, {_SPAN} FROM scored GROUP BY model"""

SECTOR_SCORECARD_SQL = f"""WITH {SCORED_PREDICTIONS_CTES}
SELECT g.sector, s.model, {metric_sql()}, count(DISTINCT s.listing_id) AS n_listings, {_SPAN}
FROM scored s LEFT JOIN listings g ON s.listing_id = g.listing_id GROUP BY g.sector, s.model"""

FORECAST_DIAGNOSTICS_SQL = f"""WITH flagged AS ({HIGH_VOLATILITY_FLAG_SQL}),
scored AS (WITH {SCORED_PREDICTIONS_CTES} SELECT * FROM scored)
SELECT model, high_vol, count(*) AS n_rows, avg(CAST(sign(y) = sign(p) AS DOUBLE)) AS dir_sign, avg(y - p) AS bias,
  stddev_samp(y - p) AS resid_std, quantile_cont(y - p, 0.05) AS p05, quantile_cont(y - p, 0.5) AS p50,
  quantile_cont(y - p, 0.95) AS p95
FROM scored JOIN flagged USING (listing_id, ts) GROUP BY model, high_vol"""

FOLD_MEAN_METRICS_SQL = f"""WITH {SCORED_PREDICTIONS_CTES},
per_fold AS (SELECT model, fold, {metric_sql()} FROM scored WHERE fold IS NOT NULL GROUP BY model, fold)
SELECT model, avg(mae) AS mae, avg(rmse) AS rmse, avg(r2) AS r2, avg(dir_up) AS dir_up,
  CAST(count(*) AS BIGINT) AS n_folds FROM per_fold GROUP BY model"""

ROUNDED_SCORECARD_SQL = f"""WITH {SCORED_PREDICTIONS_CTES},
card AS (SELECT model, {metric_sql()} FROM scored GROUP BY model)
SELECT model, round_even(mae, 4) AS mae, round_even(rmse, 4) AS rmse, round_even(r2, 4) AS r2,
  round_even(mape, 4) AS mape, round_even(dir_up, 4) AS dir_up, round_even(dir_sign, 4) AS dir_sign FROM card"""

BEST_PER_METRIC_SQL = f"""WITH {SCORED_PREDICTIONS_CTES},
card AS (SELECT model, {metric_sql()} FROM scored GROUP BY model),
longs AS (
  SELECT 'mae' AS metric, model, mae AS value, mae AS k FROM card
  UNION ALL SELECT 'dir_up', model, dir_up, -dir_up FROM card
  UNION ALL SELECT 'r2', model, r2, -r2 FROM card)
SELECT metric, model, value FROM longs WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY metric ORDER BY k, model) = 1"""

FIRST_PER_MODEL_SQL = """
SELECT model, score_id, listing_id, fold, mae, recorded_at FROM scorecards
QUALIFY row_number() OVER (PARTITION BY model ORDER BY recorded_at, score_id) = 1"""
