"""Forecasting jobs: fitted models, walk-forward backtests, searches, seasonal, sequence, stack.

Every model is fitted on training rows of all listings pooled (one
distributed fit) and emits the long prediction table
(listing_id, ts, model, actual, prediction).
"""

from __future__ import annotations

import random

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.metrics import METRICS, dir_up, scorecard_columns
from barcast.models import linear as lin
from barcast.models import seasonal, trees
from barcast.models.solvers import fit_ridge
from barcast.models.staged import staged_predictions
from barcast.operators import encoders, flags, monthly, sequences, splits
from barcast.plans.common import clean, labelled, output_path
from barcast.plans.forecasts import naive_predictions, split_labelled
from barcast.plans.inputs import stack_inputs
from barcast.session import ship_package
from barcast.sources import tables
from barcast.spec import CORE_FEATURES, KEY, TARGET, TS

PREDICTION_COLUMNS = (KEY, TS, "model", "actual", "prediction")


def _as_predictions(df: DataFrame, model: str, actual: str = TARGET) -> DataFrame:
    return df.select(KEY, TS, F.lit(model).alias("model"), F.col(actual).alias("actual"),
                     F.col("prediction").cast("double").alias("prediction"))


def core_design(spark: SparkSession, data_dir: str, frac: float = 0.8, gap: int = 0):
    """Labelled rows with role and month dummies learned on train; returns (frame, predictors)."""
    split = split_labelled(spark, data_dir, frac, gap).persist(StorageLevel.MEMORY_AND_DISK)
    enc, month_cols = encoders.one_hot_month(split, split.filter(F.col("role") == "train"))
    return enc, ["return_1", "return_5", "rsi", "vol_ratio_20", *month_cols]


def wide_design(spark: SparkSession, data_dir: str, frac: float = 0.8):
    """The wide design matrix with its 80/20 role; returns (frame, predictors)."""
    split = split_labelled(spark, data_dir, frac)
    flagged = flags.high_volatility_flag(split).persist(StorageLevel.MEMORY_AND_DISK)
    return encoders.wide_design_matrix(flagged)


# ---------------------------------------------------------------- single-split models

def linear_predictions(design: DataFrame, predictors) -> DataFrame:
    """Least squares with intercept (MLlib normal equations, no penalty or scaling) on train rows."""
    train = trees.assemble(design.filter(F.col("role") == "train"), predictors)
    est = LinearRegression(featuresCol=trees.FEATURES, labelCol=TARGET, solver="normal",
                           regParam=0.0, standardization=False, fitIntercept=True)
    model = est.fit(train)
    test = trees.assemble(design.filter(F.col("role") == "test"), predictors)
    return _as_predictions(model.transform(test), "linear")


def linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled least-squares forecast of the 21-row forward return on each listing's test rows."""
    design, predictors = core_design(spark, data_dir)
    return linear_predictions(design.persist(StorageLevel.MEMORY_AND_DISK), predictors)


def forest_forecast(spark: SparkSession, data_dir: str, num_trees: int = 100, max_depth: int = 30) -> DataFrame:
    """Pooled random-forest forecast: 100 bootstrap trees, all predictors at each split, seed 42."""
    design, predictors = core_design(spark, data_dir)
    design = design.persist(StorageLevel.MEMORY_AND_DISK)
    out = trees.forest_in_parts(design.filter(F.col("role") == "train"), design.filter(F.col("role") == "test"),
                                predictors, num_trees=num_trees, max_depth=max_depth, keep=(KEY, TS, TARGET))
    return _as_predictions(out, "forest")


def boosted_forecast(spark: SparkSession, data_dir: str, rounds: int = 100) -> DataFrame:
    """Pooled gradient-boosted trees: 100 rounds, learning rate 0.3, depth 6, seed 42."""
    design, predictors = core_design(spark, data_dir)
    design = design.persist(StorageLevel.MEMORY_AND_DISK)
    out = trees.fit_predict(trees.boosted(rounds=rounds), design.filter(F.col("role") == "train"),
                            design.filter(F.col("role") == "test"), predictors, (KEY, TS, TARGET))
    return _as_predictions(out, "boosted")


def baseline_report(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Naive and pooled least-squares forecasts scored on all test rows; MAE and RMSE to 5 places.

    The two-row report is stored under the shared folder and returned.
    """
    out_path = out_path or output_path(spark, data_dir, "baseline_report")
    design, predictors = core_design(spark, data_dir)
    design = design.persist(StorageLevel.MEMORY_AND_DISK)
    naive = naive_predictions(design).withColumn("model", F.lit("Naïve"))
    lin_preds = linear_predictions(design, predictors).withColumn("model", F.lit("LinearRegression"))
    both = naive.unionByName(lin_preds)
    report = both.groupBy("model").agg(*scorecard_columns(metrics=("mae", "rmse"), ts=None))
    report = report.select("model", F.bround("mae", 5).alias("mae"), F.bround("rmse", 5).alias("rmse"),
                           "n_rows")
    report.write.mode("overwrite").parquet(out_path)
    design.unpersist()
    return spark.read.parquet(out_path)


# ---------------------------------------------------------------- walk-forward backtests

def _fold_summary(per_fold: DataFrame) -> DataFrame:
    """Per-fold rows plus a fold NULL row with the plain mean of the fold metrics."""
    mean = per_fold.agg(*[F.avg(m).alias(m) for m in ("mae", "rmse", "r2", "dir_up")]).select(
        F.lit(None).cast("int").alias("fold"), "mae", "rmse", "r2", "dir_up",
        F.lit(None).cast("long").alias("n_rows"))
    return per_fold.select("fold", "mae", "rmse", "r2", "dir_up", "n_rows").unionByName(mean)


def naive_walk_forward_backtest(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Naive forecast scored on each walk-forward fold's validation rows, and the mean of folds."""
    blocked = lin.with_fold_block(labelled(spark, data_dir), k).filter(F.col("block") >= 1)
    rows = blocked.select((F.col("block") - 1).alias("fold"), F.col(TARGET).alias("actual"),
                          F.col("return_21").alias("prediction"))
    per_fold = rows.groupBy("fold").agg(*scorecard_columns(metrics=("mae", "rmse", "r2", "dir_up"), ts=None))
    return _fold_summary(per_fold)


def walk_forward_predictions(design: DataFrame, predictors, estimator_for_fold, k: int = 5,
                             workers: int = 4) -> DataFrame:
    """Refits an estimator on each walk-forward fold's training rows and predicts its validation block.

    The blocked table is persisted once and shared by all fits, which run as
    concurrent Spark jobs. Returns (listing_id, ts, fold, actual, prediction).
    """
    blocked = lin.with_fold_block(design, k).persist(StorageLevel.MEMORY_AND_DISK)

    def task(fold):
        def run():
            train = blocked.filter((F.col("block") >= 0) & (F.col("block") <= fold))
            val = blocked.filter(F.col("block") == fold + 1)
            out = trees.fit_predict(estimator_for_fold(fold), train, val, predictors, (KEY, TS, TARGET))
            return out.select(KEY, TS, F.lit(fold).alias("fold"), F.col(TARGET).alias("actual"),
                              "prediction")
        return run

    parts = trees.run_concurrently([task(f) for f in range(k)], workers)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def walk_forward_backtest(spark: SparkSession, data_dir: str, k: int = 5, rounds: int = 100) -> DataFrame:
    """The boosted model refitted on each walk-forward fold and scored on the next block."""
    design, predictors = core_design(spark, data_dir, frac=1.0)
    preds = walk_forward_predictions(design, predictors, lambda fold: trees.boosted(rounds=rounds), k)
    per_fold = preds.groupBy("fold").agg(*scorecard_columns(metrics=("mae", "rmse", "r2", "dir_up"), ts=None))
    return _fold_summary(per_fold)


# ---------------------------------------------------------------- searches

# Boosted-tree search spaces: rounds, depth, learning rate, row sample (and column share).
CORE_GRID = {"rounds": (100, 200, 300), "depth": (3, 5, 7), "step": (0.01, 0.1, 0.2),
             "subsample": (0.6, 0.8, 1.0)}
WIDE_GRID = {"rounds": (50, 100, 200), "depth": (3, 5, 7), "step": (0.01, 0.05, 0.1),
             "subsample": (0.7, 0.8, 1.0), "subset": ("0.7", "0.8", "1.0")}
# Smaller spaces for routine runs; the two above are the full presets.
QUICK_GRID = {"rounds": (20, 40), "depth": (3, 5), "step": (0.1, 0.2), "subsample": (0.8, 1.0)}
QUICK_WIDE_GRID = QUICK_GRID | {"subset": ("0.7", "1.0")}


def draw_settings(grid: dict, n_iter: int, seed: int = 42) -> list[dict]:
    """``n_iter`` distinct settings drawn without replacement from the grid's product."""
    keys = sorted(grid)
    product = [[]]
    for k in keys:
        product = [p + [v] for p in product for v in grid[k]]
    rng = random.Random(seed)
    picks = rng.sample(product, min(n_iter, len(product)))
    return [dict(zip(keys, p)) for p in picks]


def _estimator(setting: dict):
    subset = setting.get("subset", "all")
    subset = "all" if subset in ("1.0", 1.0) else subset
    return trees.boosted(rounds=setting["rounds"], step=setting["step"], max_depth=setting["depth"],
                         subsample=setting.get("subsample", 1.0), subset=subset)


def boosted_search(design: DataFrame, predictors, settings: list[dict], k: int = 3,
                   workers: int = 8, metric=None):
    """Mean walk-forward validation score of each boosted setting on the training rows.

    The score is the MAE, or ``metric``, an aggregate Column of (y, p). The
    first rounds of a long fit are those of a shorter one, so settings that
    differ in their rounds alone share one fit per fold, and the fits of a fold
    share their passes. The folds run concurrently over one persisted blocked
    table. Returns
    [(setting, mean score)] in the given order.
    """
    train = design.filter(F.col("role") == "train").drop("i", "role")
    blocked = lin.with_fold_block(train, k).persist(StorageLevel.MEMORY_AND_DISK)

    def shape(setting):
        return tuple(sorted((name, value) for name, value in setting.items() if name != "rounds"))

    longest = {}
    for setting in settings:
        longest[shape(setting)] = max(longest.get(shape(setting), 0), setting["rounds"])

    rounds = {of: sorted({s["rounds"] for s in settings if shape(s) == of}) for of in longest}
    score = metric or (lambda y, p: F.avg(F.abs(y - p)))

    def task(fold):
        def run():
            fit_rows = blocked.filter((F.col("block") >= 0) & (F.col("block") <= fold))
            val = blocked.filter(F.col("block") == fold + 1)
            found = {}
            fits = trees.fit_boosted([_estimator({**dict(of), "rounds": longest[of]}) for of in longest], fit_rows, predictors)
            for of, model in zip(longest, fits):
                staged = staged_predictions(model, val, predictors, rounds[of], (TARGET,))
                found[of] = dict(zip(rounds[of], staged.agg(*[score(F.col(TARGET), F.col("staged")[i])
                                                              for i in range(len(rounds[of]))]).first()))
            return found
        return run

    found = trees.run_concurrently([task(fold) for fold in range(k)], workers)
    blocked.unpersist()
    scores = []
    for setting in settings:
        vals = [found[fold][shape(setting)][setting["rounds"]] for fold in range(k)]
        vals = [v for v in vals if v is not None and not np.isnan(v)]  # a fold without validation rows has no score
        scores.append((setting, float(np.mean(vals)) if vals else None))
    return scores


def random_search(spark: SparkSession, data_dir: str, grid: dict | None = None, n_iter: int = 20,
                  k: int = 3, wide: bool = False, seed: int = 42, metric=None,
                  greater_is_better: bool = False, built=None) -> DataFrame:
    """Random search over boosted-tree settings by mean walk-forward score on train rows.

    The score is the MAE, or a caller's ``metric`` ``(y, p) -> aggregate
    Column`` with its direction. ``n_iter`` settings are drawn from ``grid``,
    or all of a smaller grid.
    The winner is refitted on all train rows and scored on the test rows.
    One row per drawn setting with its search score; the winner's row also
    carries its test metrics.

    The default grids have 20 and 40 rounds. The full search,
    ``grid=CORE_GRID`` (``WIDE_GRID`` and ``k=5`` with ``wide=True``), fits
    up to 300 rounds per setting and fold. ``built`` is a (design,
    predictors) that the caller has at hand and keeps.
    """
    grid = grid or (QUICK_WIDE_GRID if wide else QUICK_GRID)
    design, predictors = built or (wide_design(spark, data_dir) if wide else core_design(spark, data_dir))
    if not built:
        design = design.persist(StorageLevel.MEMORY_AND_DISK)
    settings = draw_settings(grid, n_iter, seed)
    scores = boosted_search(design, predictors, settings, k, metric=metric)
    sign = -1.0 if greater_is_better else 1.0
    best = min(range(len(scores)), key=lambda i: (scores[i][1] is None, sign * (scores[i][1] or 0.0), i))
    winner = settings[best]
    preds = trees.fit_predict(_estimator(winner), design.filter(F.col("role") == "train"),
                              design.filter(F.col("role") == "test"), predictors, (KEY, TS, TARGET))
    test = preds.agg(*scorecard_columns(TARGET, "prediction", None,
                                        metrics=("mae", "rmse", "r2", "dir_up"))).first()
    rows = []
    for i, (setting, score) in enumerate(scores):
        win = i == best
        rows.append((i, int(setting["rounds"]), int(setting["depth"]), float(setting["step"]),
                     float(setting.get("subsample", 1.0)), str(setting.get("subset", "1.0")),
                     score, win,
                     test["mae"] if win else None, test["rmse"] if win else None,
                     test["r2"] if win else None, test["dir_up"] if win else None,
                     int(test["n_rows"]) if win else None))
    if not built:
        design.unpersist()
    schema = ("draw int, rounds int, depth int, step double, subsample double, feature_share string, "
              "cv_score double, chosen boolean, test_mae double, test_rmse double, test_r2 double, "
              "test_dir_up double, test_rows long")
    return spark.createDataFrame(rows, schema)


def directional_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boosted-tree search that looks for the setting which most often gets the direction right."""
    return random_search(spark, data_dir, metric=dir_up, greater_is_better=True)


def _penalized(spark: SparkSession, data_dir: str, model: str, kind: str, candidates,
               select: str = "mae", custom=None, extra=(), built=None) -> DataFrame:
    design, predictors = built or wide_design(spark, data_dir)
    if not built:
        design = design.persist(StorageLevel.MEMORY_AND_DISK)
    result = lin.penalized_search(design.filter(F.col("role") == "train"), predictors, TARGET, 5,
                                  candidates, kind, select, custom)
    pred = lin.prediction_column(result.coef, result.intercept, predictors)
    out = design.filter(F.col("role") == "test").select(
        KEY, TS, F.lit(model).alias("model"), F.col(TARGET).alias("actual"), pred.alias("prediction"),
        F.lit(float(result.params["alpha"])).alias("alpha"),
        *[F.lit(float(result.params[e])).alias(e) for e in extra])
    return out


def ridge_cv(spark: SparkSession, data_dir: str, built=None) -> DataFrame:
    """Ridge on the wide set: penalty by walk-forward MAE over 40 log-spaced alphas, refit, predict."""
    return _penalized(spark, data_dir, "ridge", "ridge", [{"alpha": a} for a in lin.ALPHAS], "mae", built=built)


def lasso_cv(spark: SparkSession, data_dir: str, built=None) -> DataFrame:
    """Lasso on the wide set: penalty by walk-forward mean squared error, refit, predict."""
    cands = [{"alpha": a, "l1_ratio": 1.0} for a in lin.ALPHAS]
    return _penalized(spark, data_dir, "lasso", "elastic_net", cands, "mse", built=built)


def elastic_net_cv(spark: SparkSession, data_dir: str, built=None) -> DataFrame:
    """Elastic net on the wide set: penalty and L1 ratio by walk-forward mean squared error."""
    cands = [{"alpha": a, "l1_ratio": r} for r in lin.L1_RATIOS for a in lin.ALPHAS]
    return _penalized(spark, data_dir, "elastic_net", "elastic_net", cands, "mse", extra=("l1_ratio",), built=built)


def custom_scorer_search(spark: SparkSession, data_dir: str, metric=dir_up, greater_is_better: bool = True) -> DataFrame:
    """Ridge penalty chosen by a caller metric ``(y, p) -> aggregate Column`` and its direction."""
    return _penalized(spark, data_dir, "ridge_custom", "ridge", [{"alpha": a} for a in lin.ALPHAS],
                      custom=(metric, greater_is_better))


def tuning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winners of the walk-forward searches on the wide design matrix, scored on the test rows.

    One row per family (ridge, lasso, elastic net, boosted trees): chosen
    settings as text, and test MAE, RMSE, R² and directional accuracy. All
    searches share one design matrix and run at the same time: that of the
    boosted trees is many short jobs, which leave room for the others.
    """
    built = wide_design(spark, data_dir)
    linear = [lambda fn=fn: fn(spark, data_dir, built=built) for fn in (ridge_cv, lasso_cv, elastic_net_cv)]
    search, *fitted = trees.run_concurrently([lambda: random_search(spark, data_dir, wide=True, built=built), *linear])
    parts = []
    for df in fitted:
        setting = F.concat(F.lit("alpha="), F.format_number("alpha", 6))
        if "l1_ratio" in df.columns:
            setting = F.concat(setting, F.lit(" l1_ratio="), F.col("l1_ratio").cast("string"))
        parts.append(df.groupBy("model").agg(F.first(setting).alias("setting"),
                                             *scorecard_columns(metrics=("mae", "rmse", "r2", "dir_up"), ts=None)))
    parts.append(search.filter(F.col("chosen")).select(
        F.lit("boosted").alias("model"),
        F.format_string("rounds=%d depth=%d step=%s subsample=%s feature_share=%s",
                        "rounds", "depth", F.col("step").cast("string"),
                        F.col("subsample").cast("string"), "feature_share").alias("setting"),
        F.col("test_mae").alias("mae"), F.col("test_rmse").alias("rmse"), F.col("test_r2").alias("r2"),
        F.col("test_dir_up").alias("dir_up"), F.col("test_rows").alias("n_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- seasonal models

def seasonal_return_forecast(spark: SparkSession, data_dir: str, frac: float = 0.8) -> DataFrame:
    """Per listing, seasonal ARIMA on monthly forward returns; the last 20% of months forecast from one origin."""
    mf = monthly.monthly_forward_returns(monthly.monthly_last(clean(spark, data_dir)))
    series = mf.select(KEY, "month_end", F.col("next_ret").alias("value"), F.col("next_ret").alias("actual"))
    return seasonal.forecast_from_one_origin(series, frac)


def seasonal_price_forecast(spark: SparkSession, data_dir: str, frac: float = 0.8) -> DataFrame:
    """Per listing, seasonal ARIMA on monthly closes; forecast closes become returns aligned to actuals.

    Status rows (month_end NULL) report listings too short to fit.
    """
    months = monthly.fill_forward(monthly.monthly_last(clean(spark, data_dir)))
    rets = monthly.monthly_returns(months.select(KEY, "month_end", "close"))
    series = (months.join(rets, [KEY, "month_end"], "left")
              .select(KEY, "month_end", F.col("filled").alias("value"), F.col("ret").alias("actual")))
    out = seasonal.forecast_from_one_origin(series, frac, as_returns=True)
    # Test months missing from the realised returns (a zero base) are not scored.
    return out.filter(F.col("month_end").isNull() | F.col("actual").isNotNull())


# ---------------------------------------------------------------- sequence models

def window_features(windows: DataFrame, out: str = trees.FEATURES) -> DataFrame:
    """Flattens each look-back window (oldest first) into one vector."""
    return windows.withColumn(out, array_to_vector(F.flatten("window")))


def sequence_regressor(rounds: int = 50, step: float = 0.1, depth: int = 4, seed: int = 42,
                       loss: str = "squared") -> GBTRegressor:
    """Boosted trees on flattened windows, stopping when the validation error stops improving.

    This stands in for a recurrent network: it reads the same 30 x 5 window
    and is trained with a held-out validation tail.
    """
    return GBTRegressor(featuresCol=trees.FEATURES, labelCol=TARGET, maxIter=rounds, stepSize=step,
                        maxDepth=depth, seed=seed, lossType=loss, validationIndicatorCol="_is_val",
                        validationTol=0.001)


def sequence_design(labelled_rows: DataFrame, length: int = 30, frac: float = 0.8, v: float = 0.1) -> DataFrame:
    """Windows with role (train/test, 80/20 per listing over window rows) and a validation tail flag.

    Rows are split before their windows are built: a window is about thirty
    times as large as its row, so it is neither sorted, joined nor shuffled.
    """
    rows = splits.with_position(labelled_rows.select(KEY, TS, *CORE_FEATURES, TARGET))
    rows = rows.withColumn("_whole", F.col("i") >= length)
    split = splits.chronological_split(rows, frac, key=[KEY, "_whole"]).withColumn("_part", F.col("role"))
    tail = splits.validation_tail(split, v, key=[KEY, "_whole", "_part"])
    flagged = tail.withColumn("_is_val", (F.col("_part") == "train") & (F.col("role") == "validation"))
    flagged = flagged.withColumn("role", F.col("_part"))
    return window_features(sequences.sequence_windows(flagged, length, keep=("role", "_is_val"))).drop("window")


def sequence_forecast(spark: SparkSession, data_dir: str, length: int = 30) -> DataFrame:
    """Forecast of the 21-row forward return from the 30-row window of core predictors."""
    rows = labelled(spark, data_dir).select(KEY, TS, *CORE_FEATURES, TARGET).persist(StorageLevel.MEMORY_AND_DISK)
    design = sequence_design(rows, length)
    model = sequence_regressor().fit(design.filter(F.col("role") == "train"))
    out = model.transform(design.filter(F.col("role") == "test"))
    return _as_predictions(out, "sequence")


def score_windows(windows: DataFrame, model=None, predict_batch=None, batch_size: int = 1024) -> DataFrame:
    """Applies a trained sequence model to every window and dates its output.

    ``model`` is a fitted Spark ML model reading the flattened window vector;
    ``predict_batch`` is a function from a NumPy array (rows x 30 x 5) to
    predictions, for a network trained elsewhere; it runs on Arrow batches
    through ``predict_batch_udf``.
    """
    if model is not None:
        return model.transform(window_features(windows)).select(KEY, TS, "prediction")
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql import types as T

    def make():
        def predict(flat):
            x = np.asarray(flat, dtype=float)
            return np.asarray(predict_batch(x.reshape(len(x), -1, len(CORE_FEATURES))), dtype=float).reshape(-1)
        return predict

    ship_package(windows.sparkSession)
    udf = predict_batch_udf(make, return_type=T.DoubleType(), batch_size=batch_size,
                            input_tensor_shapes=[[-1]])
    return windows.select(KEY, TS, udf(F.flatten("window")).alias("prediction"))


def sequence_scoring(spark: SparkSession, data_dir: str, length: int = 30) -> DataFrame:
    """Every 30-row window scored by a sequence model trained on the training windows.

    Here the model is a least-squares fit on the flattened windows (fast to
    train); any fitted Spark ML model or batch predict function can take
    its place through ``score_windows``.
    """
    rows = labelled(spark, data_dir).select(KEY, TS, *CORE_FEATURES, TARGET).persist(StorageLevel.MEMORY_AND_DISK)
    design = sequence_design(rows, length)
    est = LinearRegression(featuresCol=trees.FEATURES, labelCol=TARGET, solver="normal", regParam=1e-6)
    model = est.fit(design.filter(F.col("role") == "train"))
    windows = sequences.sequence_windows(rows, length)
    return score_windows(windows, model=model).withColumn("model", F.lit("sequence_linear"))


# ---------------------------------------------------------------- stacking

STACK_INPUTS = ("boosted", "sequence", "seasonal", "regime")


def fit_stack(rows: DataFrame, alpha: float = 1.0, inputs=STACK_INPUTS):
    """Ridge (SSE + alpha |b|^2, intercept free, no scaling) from one pass of moments.

    A constant input has no centred variation and gets coefficient 0.
    """
    m = lin.group_moments(rows, [*inputs, TARGET])[None]
    return fit_ridge(m, alpha)


def stacked_ensemble(spark: SparkSession, data_dir: str, cut: str = "2024-01-01", alpha: float = 1.0) -> DataFrame:
    """Ridge stack over boosted, sequence and seasonal forecasts and the regime flag.

    Fitted on stack rows dated before ``cut`` and scored on the rows from
    ``cut`` on, so the stack never sees the rows it is scored on.
    """
    stack = stack_inputs(labelled(spark, data_dir), tables.predictions(spark, data_dir),
                         tables.forecasts(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    coef, intercept = fit_stack(stack.filter(F.col(TS) < F.lit(cut).cast("date")), alpha)
    pred = lin.prediction_column(coef, intercept, STACK_INPUTS)
    scored = stack.filter(F.col(TS) >= F.lit(cut).cast("date"))
    return scored.select(KEY, TS, F.lit("stack").alias("model"), F.col(TARGET).alias("actual"),
                         pred.alias("prediction"))
