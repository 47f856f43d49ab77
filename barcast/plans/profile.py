"""Profiling jobs over the feature table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators import monthly, profile
from barcast.plans.common import FEATURE_CTES, features
from barcast.spec import DERIVED_COLUMNS, KEY, TS


def dataset_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and date span of the feature table per listing."""
    return profile.dataset_span(features(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every numeric feature column per listing."""
    return profile.describe_columns(features(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric feature columns per listing."""
    return profile.correlation_matrix(features(spark, data_dir))


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of daily returns per listing."""
    return profile.return_histogram(features(spark, data_dir))


def return_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of daily returns on 200 points per listing."""
    return profile.return_density(features(spark, data_dir))


def exact_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 0.9 quantile of 10-row volatility per listing."""
    return profile.exact_quantile(features(spark, data_dir), "vol_10")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles and quartiles of the derived feature columns over all listings."""
    return profile.approx_quantiles(features(spark, data_dir), DERIVED_COLUMNS)


def eda_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole profile of the feature table as one long table.

    Columns: section, listing_id, item, stat, value. Sections are span,
    describe, corr, histogram, density and decompose. The feature table is
    persisted once and feeds every section.
    """
    feats = features(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)

    def rows(df: DataFrame, section: str, item, stats) -> DataFrame:
        # One row of statistics becomes several rows, so that each section is computed once.
        pairs = F.array(*[F.struct(F.lit(s).alias("stat"), F.col(s).cast("double").alias("value")) for s in stats])
        return df.select(F.lit(section).alias("section"), F.col(KEY), item.cast("string").alias("item"), F.inline(pairs))

    span = profile.dataset_span(feats).withColumns({
        "first_day": F.unix_date("first_ts"), "last_day": F.unix_date("last_ts")})
    sections = [
        rows(span, "span", F.lit("table"), ["n_rows", "n_columns", "first_day", "last_day"]),
        rows(profile.describe_columns(feats), "describe", F.col("column"),
             ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]),
        rows(profile.correlation_matrix(feats), "corr", F.concat_ws("|", "col_a", "col_b"), ["corr"]),
        rows(profile.return_histogram(feats), "histogram", F.col("bin"), ["lo_edge", "hi_edge", "count"]),
        rows(profile.return_density(feats), "density", F.col("j"), ["x", "density", "scaled"]),
        rows(monthly.seasonal_decompose(monthly.monthly_last(feats)), "decompose",
             F.col("month_end"), ["close", "trend", "seasonal", "resid"]),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out


# Reference SQL (DuckDB) of the jobs above, over a view named raw_bars.
DATASET_SPAN_SQL = f"""WITH {FEATURE_CTES}
SELECT listing_id, CAST(count(*) AS BIGINT) AS n_rows, 20 AS n_columns, min(ts) AS first_ts, max(ts) AS last_ts
FROM features GROUP BY listing_id"""

EXACT_QUANTILE_SQL = f"""WITH {FEATURE_CTES}
SELECT listing_id, quantile_cont(vol_10, 0.9) AS q90 FROM features GROUP BY listing_id"""

RETURN_HISTOGRAM_SQL = f"""WITH {FEATURE_CTES},
st AS (SELECT listing_id, min(return_1) AS lo, max(return_1) AS hi FROM features GROUP BY listing_id),
bins AS (SELECT listing_id, lo, hi, b FROM st, range(50) AS t(b)),
counted AS (
  SELECT b.listing_id, b.b, count(f.return_1) AS c FROM bins b
  LEFT JOIN features f ON f.listing_id = b.listing_id AND (
    CASE WHEN b.hi = b.lo THEN b.b = 0
         ELSE f.return_1 >= b.lo + b.b * (b.hi - b.lo) / 50
          AND (f.return_1 < b.lo + (b.b + 1) * (b.hi - b.lo) / 50 OR b.b = 49) END)
  GROUP BY b.listing_id, b.b)
SELECT c.listing_id, CAST(c.b AS INTEGER) AS bin, st.lo + c.b * (st.hi - st.lo) / 50 AS lo_edge,
  st.lo + (c.b + 1) * (st.hi - st.lo) / 50 AS hi_edge, CAST(c.c AS BIGINT) AS count
FROM counted c JOIN st USING (listing_id)"""
