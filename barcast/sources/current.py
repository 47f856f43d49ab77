"""Tables of current rows: one row per key, kept up to date by merging delivered batches.

A table is partitioned by month. A merge reads and rewrites only the months
that its batch touches, however long the history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.operators.align import latest_per_key
from barcast.session import ensure_checkpoint_dir


def upsert_latest(batch: DataFrame, path: str, keys, order, values, date: str) -> DataFrame:
    """Merges ``batch`` into the table at ``path``, made if missing, and returns the whole table.

    Of all rows of a key, merged now or earlier, the one with the largest
    ``order`` stays. Batches may therefore come late, twice or in any order.
    ``date`` is the key column that gives the month.
    """
    spark = batch.sparkSession
    ensure_checkpoint_dir(spark)
    month = F.coalesce(F.date_format(date, "yyyy-MM"), F.lit("none"))
    batch = batch.select(*keys, *order, *values, month.alias("month"))
    batch.limit(0).write.mode("ignore").partitionBy("month").parquet(path)
    table = spark.read.schema(batch.schema).parquet(path)
    months = [r["month"] for r in batch.select("month").distinct().collect()]
    rows = table.filter(F.col("month").isin(months)).unionByName(batch)
    # Written to the checkpoint folder first, since a table can't be read while its months are replaced.
    merged = latest_per_key(rows, (*keys, "month"), order, values).checkpoint()
    (merged.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(path))
    return spark.read.schema(batch.schema).parquet(path).drop("month")
