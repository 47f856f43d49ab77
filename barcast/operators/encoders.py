"""Design matrices: core predictor set, dummy encoders and the wide predictor set.

Dummy levels are learned from a (training) DataFrame with a distinct
aggregation; only the handful of level values reach the driver, never rows.
The lowest level is dropped, as a reference level, and a level unseen when
learning gives all zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.spec import CORE_FEATURES, KEY, TARGET, TS, WIDE_DROPPED


def learn_levels(df: DataFrame, cols) -> dict[str, list]:
    """Sorted distinct non-NULL values of each column, from one aggregation."""
    row = df.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in cols]).first()
    return {c: list(row[c] or []) for c in cols}


def dummies(df: DataFrame, levels: dict[str, list], drop_first: bool = True,
            replace: bool = True) -> DataFrame:
    """``<col>_<level>`` = 1 if the column equals the level else 0, for each kept level."""
    new = {}
    for c, lv in levels.items():
        kept = lv[1:] if drop_first else lv
        for level in kept:
            new[f"{c}_{level}"] = F.coalesce((F.col(c) == F.lit(level)).cast("int"), F.lit(0))
    out = df.withColumns(new) if new else df
    return out.drop(*levels.keys()) if replace else out


def one_hot_month(df: DataFrame, train: DataFrame | None = None, col: str = "month") -> tuple[DataFrame, list[str]]:
    """Month dummies with levels learned on ``train`` (default ``df``), lowest dropped.

    Returns the frame and the dummy column names in level order.
    """
    levels = learn_levels(train if train is not None else df, [col])
    out = dummies(df, levels, replace=False)
    return out, [f"{col}_{lv}" for lv in levels[col][1:]]


def one_hot_calendar(df: DataFrame, cols=("day_of_week", "month", "quarter"),
                     levels: dict[str, list] | None = None) -> tuple[DataFrame, list[str]]:
    """Dummies for the calendar columns, replacing them; levels from ``df`` unless given."""
    levels = levels or learn_levels(df, cols)
    names = [f"{c}_{lv}" for c in cols for lv in levels[c][1:]]
    return dummies(df, levels, replace=True), names


def core_feature_set(labelled: DataFrame) -> DataFrame:
    """The core predictors (month numeric) and the label."""
    return labelled.select(KEY, TS, *CORE_FEATURES, TARGET)


# Columns of the labelled table the wide set keeps as they are.
WIDE_KEPT = ("open", "high", "low", "volume", "return_1", "return_5", "return_21",
             "ma_20", "rsi", "vol_ratio_20")


def wide_design_matrix(labelled_with_flag: DataFrame,
                       levels: dict[str, list] | None = None) -> tuple[DataFrame, list[str]]:
    """The wide predictor set: prices, volume, returns, indicators, high_vol and calendar dummies.

    Expects a ``high_vol`` column. Returns the frame and its predictor names.
    """
    df = labelled_with_flag.drop(*WIDE_DROPPED)
    df, dummy_cols = one_hot_calendar(df, levels=levels)
    predictors = [*WIDE_KEPT, "high_vol", *dummy_cols]
    return df.select(KEY, TS, *predictors, TARGET, *[c for c in ("role", "i") if c in df.columns]), predictors
