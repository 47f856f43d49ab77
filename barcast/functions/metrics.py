"""Forecast accuracy as aggregate Columns, usable under any grouping.

Every metric only looks at rows where both the actual ``y`` and the
prediction ``p`` are present, so callers need not filter first. All of them
are algebraic (count, sums, a stable variance), so Spark computes them with
a partial aggregate before any shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _both(y: Column, p: Column) -> Column:
    return y.isNotNull() & p.isNotNull()


def mae(y: Column, p: Column) -> Column:
    """Mean absolute error."""
    return F.avg(F.when(_both(y, p), F.abs(y - p)))


def mse(y: Column, p: Column) -> Column:
    """Mean squared error."""
    return F.avg(F.when(_both(y, p), (y - p) * (y - p)))


def rmse(y: Column, p: Column) -> Column:
    """Root mean squared error."""
    return F.sqrt(mse(y, p))


def r2(y: Column, p: Column) -> Column:
    """1 - SSE/SST about the scored rows' mean; 1 if SST = 0 = SSE, 0 if only SST = 0."""
    both = _both(y, p)
    sse = F.sum(F.when(both, (y - p) * (y - p)))
    sst = F.count(F.when(both, y)) * F.var_pop(F.when(both, y))
    return (F.when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
            .otherwise(F.lit(1.0) - F.try_divide(sse, sst)))


def mape(y: Column, p: Column) -> Column:
    """Mean absolute relative error as a fraction, skipping rows where y = 0."""
    return F.avg(F.when(_both(y, p) & (y != 0), F.abs((y - p) / y)))


def dir_up(y: Column, p: Column) -> Column:
    """Share of rows where (y > 0) equals (p > 0); zero counts as "not up"."""
    return F.avg(F.when(_both(y, p), ((y > 0) == (p > 0)).cast("double")))


def dir_sign(y: Column, p: Column) -> Column:
    """Share of rows where sign(y) equals sign(p); zero only matches zero."""
    return F.avg(F.when(_both(y, p), (F.signum(y) == F.signum(p)).cast("double")))


def n_scored(y: Column, p: Column) -> Column:
    return F.count(F.when(_both(y, p), F.lit(1)))


METRICS: dict[str, Callable[[Column, Column], Column]] = {
    "mae": mae, "rmse": rmse, "r2": r2, "mape": mape,
    "dir_up": dir_up, "dir_sign": dir_sign, "mse": mse,
}

# Whether a larger value is better, per metric.
GREATER_IS_BETTER = {"mae": False, "rmse": False, "mse": False, "mape": False,
                     "r2": True, "dir_up": True, "dir_sign": True}


def scorecard_columns(y: str = "actual", p: str = "prediction", ts: str | None = "ts",
                      metrics=("mae", "rmse", "r2", "mape", "dir_up", "dir_sign")) -> list[Column]:
    """The aggregate columns of one scorecard row, plus n_rows and the scored span."""
    yc, pc = F.col(y), F.col(p)
    cols = [METRICS[m](yc, pc).alias(m) for m in metrics]
    cols.append(n_scored(yc, pc).alias("n_rows"))
    if ts is not None:
        scored = _both(yc, pc)
        cols.append(F.min(F.when(scored, F.col(ts))).alias("first_ts"))
        cols.append(F.max(F.when(scored, F.col(ts))).alias("last_ts"))
    return cols
