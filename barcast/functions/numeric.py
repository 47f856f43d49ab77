"""Null handling for floating-point columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so that comparisons and null filters treat it as missing.

    Spark orders NaN above every number (``NaN > 0`` is true), so vendor NaNs
    must not reach a metric or a filter.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def ratio_minus_one(num: Column, den: Column) -> Column:
    """num / den - 1, NULL when den is 0 or either side is NULL."""
    return F.try_divide(num, den) - F.lit(1.0)
