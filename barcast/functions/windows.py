"""Row-counted windows over one listing's series."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from barcast.spec import KEY, TS


def series_window(key: str = KEY, ts: str = TS) -> WindowSpec:
    """Rows of one series in time order."""
    return Window.partitionBy(key).orderBy(ts)


def trailing(k: int, key: str = KEY, ts: str = TS) -> WindowSpec:
    """The current row and the k-1 rows before it."""
    return series_window(key, ts).rowsBetween(-(k - 1), 0)


def guarded(agg, c: Column | str, k: int, key: str = KEY, ts: str = TS) -> Column:
    """``agg`` over the trailing k rows, NULL until the frame holds k non-NULL values."""
    c = F.col(c) if isinstance(c, str) else c
    frame = trailing(k, key, ts)
    return F.when(F.count(c).over(frame) == F.lit(k), agg(c).over(frame))


def guarded_mean(c, k: int, key: str = KEY, ts: str = TS) -> Column:
    return guarded(F.avg, c, k, key, ts)


def guarded_stddev(c, k: int, key: str = KEY, ts: str = TS) -> Column:
    return guarded(F.stddev_samp, c, k, key, ts)
