"""Exact quantiles of groups of any size.

``percentile`` keeps every distinct value of a group in one task. Here each
pass narrows the range of values that a wanted order statistic can lie in,
with counts that Spark combines on the map side, until the range holds few
enough rows to sort.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.session import ensure_checkpoint_dir

#: A range with this many rows or fewer is sorted in one task.
SORTED_ROWS = 100_000
#: Parts that a pass splits a range into.
PARTS = 100


def exact_quantiles(df: DataFrame, value: str, qs, keys=(), sorted_rows: int = SORTED_ROWS) -> DataFrame:
    """(keys..., q, value): quantiles ``qs`` of the non-NULL, non-NaN values of each group.

    Quantile q lies at position q * (n - 1) of the n sorted values from 0,
    interpolated linearly between neighbours. NULL keys form their own group;
    a group without values is absent.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.select(F.struct(F.lit(0).alias("_"), *keys).alias("k"), F.col(value).cast("double").alias("v"))
    rows = rows.filter(F.col("v").isNotNull() & ~F.isnan("v")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
        places = sizes.withColumn("q", F.explode(F.array(*[F.lit(float(q)) for q in qs])))
        at = F.col("q") * (F.col("n") - 1)
        places = places.select("k", "n", "lo", "hi", "q", F.floor(at).alias("rank"), (at - F.floor(at)).alias("part")).checkpoint()
        found = _order_statistics(rows, places, sorted_rows)
        upper = found.select("k", (F.col("rank") - 1).alias("rank"), F.col("v").alias("next"))
        out = places.join(found, ["k", "rank"]).join(upper, ["k", "rank"], "left")
        exact = F.when((F.col("part") == 0) | (F.col("next") == F.col("v")), F.col("v")).otherwise(
            F.col("v") + F.col("part") * (F.col("next") - F.col("v")))
        return out.select(*[F.col(f"k.{c}") for c in keys], "q", exact.alias("value")).checkpoint()
    finally:
        rows.unpersist()


def _order_statistics(rows: DataFrame, places: DataFrame, sorted_rows: int) -> DataFrame:
    """(k, rank, v) for each wanted rank and the one after it."""
    ranks = F.explode(F.array(F.col("rank"), F.least(F.col("rank") + 1, F.col("n") - 1)))
    ranges = places.select("k", "lo", "hi", F.col("n").alias("inside"), ranks.alias("rank")).groupBy(
        "k", "lo", "hi", "inside").agg(F.collect_set("rank").alias("ranks")).withColumn("below", F.lit(0).cast("long")).checkpoint()
    done = []
    while True:
        wide = (F.col("inside") > sorted_rows) & (F.col("lo") < F.col("hi"))
        done.append(ranges.filter(~wide))
        ranges = ranges.filter(wide)
        if ranges.isEmpty():
            break
        ranges = _narrow(rows, ranges).checkpoint()
    settled = reduce(DataFrame.union, done)
    known = settled.filter("lo = hi").select("k", F.explode("ranks").alias("rank"), F.col("lo").alias("v"))
    few = _within(rows, settled.filter("lo < hi")).groupBy("k", "below").agg(
        F.first("ranks").alias("ranks"), F.sort_array(F.collect_list("v")).alias("values"))
    few = few.select("k", "below", "values", F.explode("ranks").alias("rank"))
    return known.union(few.select("k", "rank", F.get("values", (F.col("rank") - F.col("below")).cast("int"))))


def _within(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    return rows.join(ranges, "k").filter(F.col("v").between(F.col("lo"), F.col("hi")))


def _narrow(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Splits each range at approximate quantiles, counts its parts exactly and keeps those with a wanted rank.

    Values equal to a cut are a part of their own, so frequent values are settled at once.
    """
    inside = _within(rows, ranges)
    steps = F.array(*[F.lit(i / PARTS) for i in range(1, PARTS)])
    cuts = inside.groupBy("k", "below").agg(F.array_distinct(F.percentile_approx("v", steps, 10 * PARTS)).alias("cuts"))
    cut = inside.join(cuts, ["k", "below"])
    part = F.size(F.filter("cuts", lambda c: c < F.col("v"))) * 2 + F.array_contains("cuts", F.col("v")).cast("int")
    parts = cut.groupBy("k", "below", part.alias("part")).agg(
        F.first("ranks").alias("ranks"), F.count(F.lit(1)).alias("inside"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    before = Window.partitionBy("k", "below").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("first", F.col("below") + F.coalesce(F.sum("inside").over(before), F.lit(0)))
    held = F.filter("ranks", lambda r: (r >= F.col("first")) & (r < F.col("first") + F.col("inside")))
    return parts.select("k", "lo", "hi", "inside", held.alias("ranks"), F.col("first").alias("below")).filter(F.size("ranks") > 0)
