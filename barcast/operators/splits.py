"""Time-aware splits: chronological, by date, walk-forward folds, validation tail.

Positions come from a row_number over each listing's series and the series
length from a count over the same partition, so a split adds no shuffle to
a table that is already partitioned by listing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.spec import KEY, TS


def with_position(df: DataFrame, key: str = KEY, ts: str = TS) -> DataFrame:
    """Adds ``i`` (0-based position by ts) and ``_n`` (rows of the listing)."""
    ordered = Window.partitionBy(key).orderBy(ts)
    whole = Window.partitionBy(key)
    return df.withColumns({
        "i": (F.row_number().over(ordered) - 1).cast("long"),
        "_n": F.count(F.lit(1)).over(whole),
    })


def _train_rows(n, frac: float):
    # Python computes floor(n * f) in double precision; so does this.
    return F.floor(n.cast("double") * F.lit(float(frac)).cast("double"))


def chronological_split(df: DataFrame, frac: float = 0.8, gap: int = 0,
                        key: str = KEY, ts: str = TS) -> DataFrame:
    """Adds ``i`` and ``role``: the first floor(n * frac) rows train, the rest test.

    With ``gap`` g > 0 the last g train rows are dropped, so no training
    label overlaps the test period when g is the label horizon.
    """
    df = with_position(df, key, ts)
    cut = _train_rows(F.col("_n"), frac)
    df = df.withColumn("role", F.when(F.col("i") < cut, F.lit("train")).otherwise(F.lit("test")))
    if gap:
        df = df.filter(~((F.col("i") < cut) & (F.col("i") >= cut - F.lit(gap))))
    return df.drop("_n")


def split_by_date(df: DataFrame, cut: str | dt.date = "2023-01-01", ts: str = TS) -> DataFrame:
    """Adds ``role``: 'train' before ``cut``, 'test' on or after it."""
    cut_col = F.lit(cut).cast("date")
    return df.withColumn("role", F.when(F.col(ts) < cut_col, F.lit("train")).otherwise(F.lit("test")))


def walk_forward_folds(df: DataFrame, k: int = 5, key: str = KEY, ts: str = TS) -> DataFrame:
    """One row per (row, fold) for each expanding walk-forward fold the row belongs to.

    With n rows and s = n div (k+1), fold j validates rows
    n-(k-j)*s <= i < n-(k-j-1)*s and trains on every earlier row. Listings
    with s = 0 are absent. A row joins at most k folds, so the fan-out is
    bounded by k.
    """
    df = with_position(df, key, ts)
    s = F.floor(F.col("_n") / F.lit(k + 1)).cast("long")
    df = df.withColumn("_s", s).filter(F.col("_s") > 0)
    # The first fold a row can be in: validation block index, or 0 for the shared train head.
    start = F.col("_n") - F.lit(k) * F.col("_s")
    block = F.when(F.col("i") < start, F.lit(-1)).otherwise(
        F.floor((F.col("i") - start) / F.col("_s")).cast("int"))
    df = df.withColumn("_block", block)
    # A row in validation block b validates fold b and trains folds b+1..k-1.
    first_fold = F.greatest(F.col("_block"), F.lit(0))
    folds = F.sequence(first_fold, F.lit(k - 1))
    df = df.withColumn("fold", F.explode(folds)).withColumn("fold", F.col("fold").cast("int"))
    role = F.when(F.col("fold") == F.col("_block"), F.lit("validation")).otherwise(F.lit("train"))
    return df.withColumn("role", role).drop("_n", "_s", "_block")


def validation_tail(train: DataFrame, v: float = 0.1, key: str = KEY, ts: str = TS) -> DataFrame:
    """Adds ``role``: the first floor(m*(1-v)) rows of each listing 'fit', the rest 'validation'."""
    df = with_position(train.drop("i", "role"), key, ts)
    cut = _train_rows(F.col("_n"), 1.0 - v)
    df = df.withColumn("role", F.when(F.col("i") < cut, F.lit("fit")).otherwise(F.lit("validation")))
    return df.drop("_n")
