"""Linear quantile regression fitted on distributed rows, with a proof of how close to the optimum it is.

The quantile loss has a kink at zero error. It is replaced by a parabola for
errors within +-h, which Newton steps minimise in a few passes over the data;
each pass sums the loss, slope and curvature that the tasks compute on whole
Arrow batches. The slopes of the single errors are a feasible point of the
dual problem, so the same pass gives a lower bound on the best possible loss.
While the gap to it is too wide, h shrinks and the search goes on from where
it stands.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.session import ship_package
from barcast.spec import TARGET


@dataclass
class QuantileFit:
    coef: np.ndarray
    intercept: float
    loss: float
    gap: float  # loss exceeds the least possible one by at most this share of it


def _sums(x: np.ndarray, y: np.ndarray, b: np.ndarray, q: float, h: float) -> np.ndarray:
    """Loss, smoothed loss, dual value, slope and upper triangle of the curvature, summed over rows."""
    u = y - x @ b
    near = np.abs(u) < h
    loss = np.maximum(q * u, (q - 1) * u)
    slope = np.where(near, u / (2 * h) + q - 0.5, np.where(u > 0, q, q - 1))
    smooth = np.where(near, u * u / (4 * h) + (q - 0.5) * u + h / 4, loss)
    close = x[near]
    curve = close.T @ close / (2 * h)
    return np.concatenate([[loss.sum(), smooth.sum(), slope @ u], -(slope @ x), curve[np.triu_indices(len(b))]])


def _pass(rows: DataFrame, points: list, predictors, label: str, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """``_sums`` of all rows for each of ``points`` (q, coefficients, h), in one pass."""
    def run(batches):
        total = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in (*predictors, label)])
            x = np.column_stack([(table[:, :-1] - mean) / scale, np.ones(len(table))])
            sums = np.stack([_sums(x, table[:, -1], b, q, h) for q, b, h in points])
            total = sums if total is None else total + sums
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["i", "v"])

    found = rows.mapInArrow(run, "i int, v double").groupBy("i").agg(F.sum("v")).collect()
    sums = np.zeros(len(found))
    for i, v in found:
        sums[i] = v
    return sums.reshape(len(points), -1)


#: Extra curvature of the steps that one pass tries; more makes a shorter step that is nearer the steepest descent.
DAMPING = (1e-3, 3e-2, 0.3, 3.0)


class _Search:
    """The Newton search for one quantile; ``tries`` and ``h`` are what the next pass evaluates."""

    def __init__(self, q: float, start: np.ndarray, h: float, n: int, tolerance: float, zero: float) -> None:
        self.q, self.h, self.n, self.tolerance, self.zero = q, h, n, tolerance, zero
        self.point, self.tries, self.value, self.done = start, [start], np.inf, None

    def take(self, sums: np.ndarray) -> None:
        best = int(np.argmin(sums[:, 1]))
        value = sums[best, 1] / self.n
        if value > self.value + 1e-12 * abs(self.value):
            self.damping *= 1000
            self.tries = self.steps()
            return
        self.point, self.value, p = self.tries[best], value, len(self.point)
        loss, dual, self.slope = sums[best, 0] / self.n, sums[best, 2] / self.n, sums[best, 3:3 + p] / self.n
        curve = np.zeros((p, p))
        curve[np.triu_indices(p)] = sums[best, 3 + p:] / self.n
        self.curve = curve + np.triu(curve, 1).T
        self.damping = 1 / max(loss, self.zero)
        steps = self.steps()
        ahead = abs(self.slope @ (steps[0] - self.point))
        gap = max(loss - dual, 0.0) + ahead
        if gap <= self.tolerance * loss or loss <= self.zero:
            self.done = self.point, loss, gap / max(loss, self.zero)
        elif ahead <= 0.1 * self.tolerance * loss:
            self.h, self.tries, self.value = self.h / 4, [self.point], np.inf
        else:
            self.tries = steps

    def steps(self) -> list[np.ndarray]:
        eye = np.eye(len(self.point))
        return [self.point - np.linalg.solve(self.curve + d * self.damping * eye, self.slope) for d in DAMPING]


def fit_quantiles(train: DataFrame, predictors, qs=(0.1, 0.5, 0.9), label: str = TARGET,
                  tolerance: float = 5e-5, max_passes: int = 300) -> dict[float, QuantileFit]:
    """For each of ``qs`` the linear function with intercept of least mean quantile loss over ``train``.

    ``train`` is read once per pass, so it should be persisted. Rows with a
    NULL are left out; a constant predictor gets coefficient 0. A fit whose
    gap stays above ``tolerance`` is an error, unless its errors all but vanish.
    """
    ship_package(train.sparkSession)
    predictors = list(predictors)
    columns = [*predictors, label]
    rows = train.select(*[F.col(c).cast("double").alias(c) for c in columns]).na.drop()
    stats = rows.agg(F.count(F.lit(1)), *[F.avg(c) for c in columns], *[F.stddev_pop(c) for c in columns]).first()
    n, p = stats[0], len(predictors)
    if not n:
        raise ValueError("no rows to fit quantiles on")
    mean, scale = np.array(stats[1:1 + p], float), np.array(stats[2 + p:2 + 2 * p], float)
    scale[scale <= 1e-12 * np.abs(mean)] = np.inf
    spread = float(stats[-1]) or 1.0
    start = np.append(np.zeros(p), float(stats[1 + p]))
    searches = {float(q): _Search(float(q), start, spread, n, tolerance, 1e-9 * spread) for q in qs}
    for _ in range(max_passes):
        searching = [s for s in searches.values() if s.done is None]
        if not searching:
            break
        sums = _pass(rows, [(s.q, b, s.h) for s in searching for b in s.tries], predictors, label, mean, scale)
        for search, part in zip(searching, np.split(sums, np.cumsum([len(s.tries) for s in searching])[:-1])):
            search.take(part)
    fits = {}
    for q, search in searches.items():
        if search.done is None:
            raise RuntimeError(f"quantile {q} is not fitted to within {tolerance} after {max_passes} passes")
        b, loss, gap = search.done
        coef = b[:-1] / scale
        fits[q] = QuantileFit(coef, float(b[-1] - coef @ mean), float(loss), float(gap))
    return fits
