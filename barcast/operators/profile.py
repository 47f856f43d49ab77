"""Profiles of the feature table: spans, column statistics, correlations, histograms, densities.

Statistics that need several columns side by side are computed in one
grouped aggregation per listing and then unpivoted, never by pairing rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.session import ship_package
from barcast.spec import KEY, TS


def numeric_columns(df: DataFrame, exclude=(KEY,)) -> list[str]:
    """Numeric columns of ``df`` in order, without ``exclude``."""
    numeric = ("DoubleType", "LongType", "IntegerType", "FloatType", "ShortType", "DecimalType")
    return [f.name for f in df.schema.fields
            if f.name not in exclude and type(f.dataType).__name__ in numeric]


def dataset_span(df: DataFrame, key: str = KEY, ts: str = TS) -> DataFrame:
    """Row count, column count and first and last date per listing."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"))


def describe_columns(df: DataFrame, cols=None, key: str = KEY) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per (listing, column).

    Each listing's rows are described together, one column after the other. A
    table that is already partitioned by listing is not shuffled again.
    """
    cols = list(cols or numeric_columns(df, (key,)))
    ship_package(df.sparkSession)

    def quantile(values: np.ndarray, q: float) -> float:
        at = q * (len(values) - 1)
        low, part = values[int(at)], at - int(at)
        high = values[min(int(at) + 1, len(values) - 1)]
        return float(low if part == 0 or low == high else (1 - part) * low + part * high)

    def describe(table: pa.Table) -> pa.Table:
        rows = []
        for c in cols:
            v = np.sort(table[c].drop_null().to_numpy())
            n = len(v)
            rows.append((c, n, float(v.mean()), float(v.std(ddof=1)) if n > 1 else None, float(v[0]),
                         *[quantile(v, q) for q in (0.25, 0.5, 0.75)], float(v[-1])) if n else (c, 0, *[None] * 7))
        column, count, *stats = zip(*rows)
        keys = pa.array([table[key][0].as_py()] * len(cols), table[key].type)
        return pa.Table.from_arrays([keys, pa.array(column, pa.string()), pa.array(count, pa.int64()),
                                     *[pa.array(s, pa.float64()) for s in stats]], [key, "column", "count", *names])

    names = ["mean", "std", "min", "p25", "p50", "p75", "max"]
    schema = f"`{key}` {df.schema[key].dataType.simpleString()}, column string, count bigint, " + ", ".join(f"{s} double" for s in names)
    return df.select(key, *[F.col(c).cast("double").alias(c) for c in cols]).groupBy(key).applyInArrow(describe, schema)


def correlation_matrix(df: DataFrame, cols=None, key: str = KEY) -> DataFrame:
    """Pearson correlation of every ordered column pair per listing, diagonal included.

    Columns are centred on their listing mean with a window over the
    listing partition (the feature table is already partitioned that way),
    then one grouped aggregation sums each unordered pair's products. Both
    orders of a pair read the same sum, so the matrix is exactly symmetric.
    A column that is constant for the listing (min = max) gives NULL.
    """
    cols = cols or numeric_columns(df, (key,))
    n = len(cols)
    whole = Window.partitionBy(key)
    centred = df.select(key, *[(F.col(c).cast("double") - F.avg(F.col(c).cast("double")).over(whole))
                               .alias(f"z{i}") for i, c in enumerate(cols)],
                        *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(cols)])
    aggs = [F.sum(F.col(f"z{a}") * F.col(f"z{b}")).alias(f"s{a}_{b}")
            for a in range(n) for b in range(a, n)]
    aggs += [(F.max(f"x{a}") > F.min(f"x{a}")).alias(f"nc{a}") for a in range(n)]
    stats = centred.groupBy(key).agg(*aggs)

    def cell(a: int, b: int) -> str:
        return f"s{min(a, b)}_{max(a, b)}"

    # Row-major n x n cells and the n diagonal sums as arrays; one posexplode
    # yields every ordered pair without a per-pair output expression.
    wide = stats.select(
        key,
        F.array(*[F.col(cell(a, b)) for a in range(n) for b in range(n)]).alias("_cov"),
        F.array(*[F.col(cell(a, a)) for a in range(n)]).alias("_var"),
        F.array(*[F.col(f"nc{a}") for a in range(n)]).alias("_nc"))
    names = F.array(*[F.lit(c) for c in cols])
    cells = wide.select(key, "_var", "_nc", F.posexplode("_cov").alias("_pos", "_c"))
    a = (F.col("_pos") / F.lit(n)).cast("int") + 1
    b = F.pmod(F.col("_pos"), F.lit(n)) + 1
    ok = F.element_at(F.col("_nc"), a) & F.element_at(F.col("_nc"), b)
    va, vb = F.element_at(F.col("_var"), a), F.element_at(F.col("_var"), b)
    value = F.when(ok, F.when(a == b, F.lit(1.0)).otherwise(F.col("_c") / F.sqrt(va * vb)))
    return cells.select(key, F.element_at(names, a).alias("col_a"),
                        F.element_at(names, b).alias("col_b"), value.alias("corr"))


def _stats(df: DataFrame, value: str, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.min(value).alias("_lo"), F.max(value).alias("_hi"),
        F.count(value).alias("_n"), F.stddev_samp(value).alias("_s"))


def return_histogram(df: DataFrame, value: str = "return_1", bins: int = 50,
                     key: str = KEY) -> DataFrame:
    """Equal-width bins from min to max per listing, the last bin closed; empty bins included.

    Bin b covers [lo + b*w, lo + (b+1)*w). The bin of a value is computed
    by division and then corrected against those exact edges, so a value on
    an edge always lands where the edge formula puts it.
    """
    stats = _stats(df, value, key).select(key, "_lo", "_hi")
    w = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    rows = df.select(key, F.col(value).alias("_v")).filter(F.col("_v").isNotNull()).join(stats, key)
    guess = F.floor((F.col("_v") - F.col("_lo")) / w).cast("int")
    rows = rows.withColumn("_g", F.when(w > 0, F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1)))
                           .otherwise(F.lit(0)))
    lo_edge = F.col("_lo") + F.col("_g") * w
    hi_edge = F.col("_lo") + (F.col("_g") + 1) * w
    fixed = (F.when(w <= 0, F.lit(0))
             .when((F.col("_v") < lo_edge) & (F.col("_g") > 0), F.col("_g") - 1)
             .when((F.col("_v") >= hi_edge) & (F.col("_g") < bins - 1), F.col("_g") + 1)
             .otherwise(F.col("_g")))
    counts = rows.groupBy(key, fixed.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select(key, "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    gw = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    return (grid.join(counts, [key, "bin"], "left")
            .select(key, F.col("bin").cast("int").alias("bin"),
                    (F.col("_lo") + F.col("bin") * gw).alias("lo_edge"),
                    (F.col("_lo") + (F.col("bin") + 1) * gw).alias("hi_edge"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def return_density(df: DataFrame, value: str = "return_1", points: int = 200, bins: int = 50,
                   key: str = KEY) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from min to max, Scott's bandwidth.

    density_j = mean over rows of phi((x_j - r)/h)/h with h = s * n^(-1/5);
    scaled_j = density_j * n * (hi - lo) / bins puts it on the histogram's
    count scale. Each row contributes to every grid point: a fixed fan-out
    of ``points`` per row, summed by a partial aggregate before the shuffle.
    Listings with a constant value are absent.
    """
    stats = _stats(df, value, key).filter(F.col("_hi") > F.col("_lo")).withColumn(
        "_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    rows = df.select(key, F.col(value).alias("_r")).filter(F.col("_r").isNotNull()).join(stats, key)
    rows = rows.select(key, "_r", "_lo", "_hi", "_h",
                       F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j"))
    x = F.col("_lo") + F.col("j") * (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1))
    z = (x - F.col("_r")) / F.col("_h")
    kernel = F.exp(F.lit(-0.5) * z * z) / F.lit((2.0 * 3.141592653589793) ** 0.5)
    sums = rows.groupBy(key, "j").agg(F.sum(kernel).alias("_k"))
    out = sums.join(stats, key)
    xj = F.col("_lo") + F.col("j") * (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1))
    density = F.col("_k") / F.col("_n") / F.col("_h")
    return out.select(key, F.col("j").cast("int").alias("j"), xj.alias("x"), density.alias("density"),
                      (density * F.col("_n") * (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))).alias("scaled"))


def exact_quantile(df: DataFrame, value: str, q: float = 0.9, key: str = KEY,
                   out: str = "q90") -> DataFrame:
    """Exact interpolated quantile of non-NULL values per listing."""
    return df.groupBy(key).agg(F.percentile(F.col(value), F.lit(q)).alias(out))


def approx_quantiles(df: DataFrame, cols, qs=(0.1, 0.25, 0.5, 0.75, 0.9),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of each column pooled over all rows, as (column, q, value).

    ``percentile_approx`` keeps a mergeable sketch per partition, so one
    column's whole table never meets in one task; the rank error is at most
    n / accuracy.
    """
    longs = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], list(cols), "column", "value")
    arr = F.array(*[F.lit(float(q)) for q in qs])
    agg = longs.groupBy("column").agg(F.percentile_approx("value", arr, accuracy).alias("_v"))
    pairs = F.arrays_zip(arr.alias("q"), F.col("_v").alias("value"))
    return agg.select("column", F.explode(pairs).alias("_p")).select(
        "column", F.col("_p.q").alias("q"), F.col("_p.value").alias("value"))
