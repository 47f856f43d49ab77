"""Row-set comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("raw_bars", "listings", "forecasts", "predictions", "scorecards")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.date() if v.hour == 0 and v.minute == 0 and v.second == 0 else v.to_pydatetime()
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) == 10 or len(str(b)) == 10 else a == b
    return a == b


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def compare(spark_rows: list, duck_df: pd.DataFrame, columns, rel: float = 1e-9,
            abs_: float = 1e-12) -> list[str]:
    """Differences between the two row sets (empty when they match)."""
    mine = [tuple(_norm(r[c]) for c in columns) for r in spark_rows]
    ref = [tuple(_norm(v) for v in row) for row in duck_df[list(columns)].itertuples(index=False)]
    problems = []
    if len(mine) != len(ref):
        problems.append(f"row count {len(mine)} != {len(ref)}")
    mine.sort(key=_sort_key)
    ref.sort(key=_sort_key)
    for a, b in zip(mine, ref):
        if not all(_close(x, y, rel, abs_) for x, y in zip(a, b)):
            problems.append(f"{a} != {b}")
            if len(problems) > 5:
                break
    return problems
