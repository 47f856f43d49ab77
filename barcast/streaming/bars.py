"""Keeps clean bars, the cleaning audit, monthly closes and features current as bar files arrive.

Delivered files are read with Structured Streaming in delivery order (the
file source's modification-time order), whole files per micro-batch. Each
micro-batch is merged by ``foreachBatch`` into state tables under one state
folder; Spark's checkpoint records which files were processed.

State layout::

    firsts/batch=N/month=M     kept first rows whose (listing_id, ts) was new in batch N, by month of ts
    audit/batch=N              per-listing counts of batch N, and the span of its new clean bars
    monthly/batch=N            last close of each month among the new clean bars of batch N, with its date
    features/batch=N           feature rows recomputed (or deleted) in batch N
    snapshots/upto=N/<table>   each table folded over all batches up to N

A batch writes only its own partition, in overwrite mode, and reads only
partitions of earlier batches. A batch replayed after a failure therefore
rewrites exactly what it wrote before: restarts neither lose nor double
count. Readers merge the partitions ("merge on read"): a feature row is the one
of its latest batch, a month's close the one with the latest date. So each
table behaves as an upsert table keyed by its natural key.

A batch reads the kept rows of the months that it delivers and of a few months
around them, however long the history is. ``compact`` folds all batches so far
into a snapshot; readers then start from it and open only the batches after
it. The folded batches are never removed, so a replay still finds the state
that it began with; delete them once the stream has moved on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barcast.operators import clean as cleaning
from barcast.operators import features as feats
from barcast.operators import monthly as months
from barcast.sources.csv import CLEAN_BARS_CSV
from barcast.sources.tables import RAW_BARS, conform
from barcast.spec import CLEAN_BAR_COLUMNS, DELIVERY_ORDER, FEATURE_COLUMNS, HORIZON, KEY, OHLCV, TS

_FIRST_COLUMNS = (KEY, TS, "file_ts", "file_name", "row_no", "open", "high", "low", "close",
                  "adj_close", "volume")
_PRICES = "open double, high double, low double, close double"
#: Columns of the state tables. Stated here, they need not be looked up in the files, of which a batch may write hundreds.
_SCHEMAS = {
    "firsts": f"{KEY} bigint, {TS} date, file_ts timestamp_ntz, file_name string, row_no bigint, {_PRICES}, adj_close double, "
              "volume bigint, month int",
    "audit": f"{KEY} bigint, rows_in bigint, bad_dates bigint, duplicates bigint, rows_out bigint, first_ts date, last_ts date",
    "monthly": f"{KEY} bigint, month_end date, last_ts date, close double",
    "features": f"{KEY} bigint, {TS} date, {_PRICES}, volume bigint, "
                + ", ".join(f"{c} {'int' if c in ('day_of_week', 'month', 'quarter') else 'double'}" for c in FEATURE_COLUMNS[7:])
                + ", deleted boolean",
}
# Rows of history a feature row depends on: the 21-row return reaches furthest back.
_LOOKBACK = HORIZON
#: Months read on each side of a batch's months at first; more are read where these hold too few rows.
MARGIN = 3


def _files(spark: SparkSession, pattern: str) -> list[str]:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return [str(f.getPath()) for f in found or []]


def _month(ts: str = TS) -> Column:
    """Months since year 0, so that neighbouring months are neighbouring numbers."""
    return (F.year(ts) * 12 + F.month(ts) - 1).cast("int")


def _snapshot(spark: SparkSession, state: str, before: int | None) -> int | None:
    """The last batch of the newest finished snapshot that holds no batch from ``before`` on."""
    done = [int(path.split("upto=")[1].split("/")[0]) for path in _files(spark, f"{state}/snapshots/upto=*/done/_SUCCESS")]
    return max((n for n in done if before is None or n < before), default=None)


def _table(spark: SparkSession, state: str, name: str, before: int | None = None,
           months: list[int] | None = None) -> DataFrame | None:
    """A state table as of ``before``: the newest snapshot and the batches after it."""
    parts = []
    upto = _snapshot(spark, state, before)
    if upto is not None and _files(spark, f"{state}/snapshots/upto={upto}/{name}"):
        folded = spark.read.schema(_SCHEMAS[name]).parquet(f"{state}/snapshots/upto={upto}/{name}")
        parts.append(folded.withColumn("batch", F.lit(upto)))
    if _files(spark, f"{state}/{name}"):
        log = spark.read.schema(f"{_SCHEMAS[name]}, batch int").parquet(f"{state}/{name}")
        parts.append(log.filter((F.col("batch") > (-1 if upto is None else upto))
                                & (F.lit(True) if before is None else F.col("batch") < before)))
    if not parts:
        return None
    # Batches and months are partition columns, so these filters prune folders before any file is opened.
    df = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return df.filter(F.col("month").isin(months)) if months is not None else df


def _latest(df: DataFrame, keys) -> DataFrame:
    """The row of the latest batch per key."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def _last_closes(dated: DataFrame) -> DataFrame:
    """The latest of the dated closes of each listing and month. A kept bar never changes, so no other bar is needed."""
    return dated.groupBy(KEY, "month_end").agg(F.max("last_ts").alias("last_ts"), F.max_by("close", "last_ts").alias("close"))


def kept_firsts(spark: SparkSession, state: str, before: int | None = None,
                months: list[int] | None = None) -> DataFrame | None:
    """Every kept first row so far (complete or not); one row per (listing_id, ts)."""
    return _table(spark, state, "firsts", before, months)


def clean_bar_table(spark: SparkSession, state: str, upto: int | None = None,
                    months: list[int] | None = None) -> DataFrame:
    """The current clean bar table: kept first rows with all five values present."""
    firsts = kept_firsts(spark, state, None if upto is None else upto + 1, months)
    if firsts is None:
        return spark.createDataFrame([], CLEAN_BARS_CSV).select(*CLEAN_BAR_COLUMNS)
    return firsts.filter(cleaning.complete(firsts)).select(*CLEAN_BAR_COLUMNS)


def audit_table(spark: SparkSession, state: str) -> DataFrame:
    """Running cleaning audit: the per-batch counts summed per listing."""
    counts = _table(spark, state, "audit")
    return counts.groupBy(KEY).agg(*[F.sum(c).cast("long").alias(c) for c in
                                     ("rows_in", "bad_dates", "duplicates", "rows_out")])


def monthly_table(spark: SparkSession, state: str) -> DataFrame:
    """Current monthly last closes; months without a bar inside a listing's span are NULL."""
    closes = _last_closes(_table(spark, state, "monthly"))
    return months.fill_empty_months(closes.select(KEY, "month_end", "close"), "close")


def feature_table(spark: SparkSession, state: str) -> DataFrame:
    """Current feature table: the latest version of each row, deleted rows left out."""
    latest = _latest(_table(spark, state, "features"), (KEY, TS))
    return latest.filter(~F.col("deleted")).select(*FEATURE_COLUMNS)


def _write(df: DataFrame, state: str, name: str, batch_id: int, monthly: bool = False) -> None:
    """Writes (or rewrites, on replay) the batch's own folder of a state table."""
    out = f"{state}/{name}/batch={batch_id}"
    if monthly:
        df.withColumn("month", _month()).hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(out)
    else:
        df.write.mode("overwrite").parquet(out)


def merge_batch(batch: DataFrame, batch_id: int, state: str, monthly: bool = True,
                features: bool = True) -> None:
    """Merges one micro-batch of raw bar rows into the state tables."""
    spark = batch.sparkSession
    # The delivered files are read and parsed once; everything else comes from their first rows and counts.
    counted = cleaning.counted_first_rows(conform(batch, RAW_BARS), order=DELIVERY_ORDER).persist()
    dated = F.col(TS).isNotNull()
    touched = sorted(r[0] for r in counted.filter(dated).select(_month()).distinct().collect())
    known = kept_firsts(spark, state, batch_id, touched)
    if known is None:
        marked = counted.withColumn("new", dated)
    else:
        # The first delivered row wins: a key kept by an earlier batch is never replaced.
        marked = counted.join(known.select(KEY, TS, F.lit(True).alias("_known")), [KEY, TS], "left")
        marked = marked.withColumn("new", dated & F.col("_known").isNull()).drop("_known").persist()
    _write(marked.filter("new").select(*_FIRST_COLUMNS), state, "firsts", batch_id, monthly=True)

    clean = F.col("new") & cleaning.complete(marked)
    _write(marked.groupBy(KEY).agg(
        F.sum("n_delivered").alias("rows_in"),
        F.sum(F.when(dated, 0).otherwise(F.col("n_delivered"))).alias("bad_dates"),
        (F.sum(F.when(dated, F.col("n_delivered")).otherwise(0)) - F.count_if("new")).alias("duplicates"),
        F.count_if(clean).alias("rows_out"),
        F.min(F.when(clean, F.col(TS))).alias("first_ts"), F.max(F.when(clean, F.col(TS))).alias("last_ts")), state, "audit", batch_id)

    new_bars = marked.filter(clean)
    if monthly:
        closes = new_bars.select(KEY, F.last_day(TS).alias("month_end"), F.col(TS).alias("last_ts"), "close")
        _write(_last_closes(closes), state, "monthly", batch_id)
    if features:
        around = _surroundings(spark, state, batch_id, new_bars.select(KEY, TS), touched)
        _write(_refresh_features(around), state, "features", batch_id)
        around.unpersist()
    marked.unpersist()
    counted.unpersist()


def _stretches(months: list[int], margin: int) -> list[tuple[int, int]]:
    """Runs (first, last) of neighbouring months among ``months`` and those within ``margin`` of them."""
    runs: list[tuple[int, int]] = []
    for m in months:
        if runs and m - margin <= runs[-1][1] + 1:
            runs[-1] = runs[-1][0], m + margin
        else:
            runs.append((m - margin, m + margin))
    return runs


def _surroundings(spark: SparkSession, state: str, batch_id: int, new_bars: DataFrame, touched: list[int]) -> DataFrame:
    """Clean bars of the batch's months and of as many around them as its features need.

    Adds ``new`` (1 for the batch's own bars) and ``series``, a listing's run
    of neighbouring months: within it no bar is missing. Every new bar has
    ``_LOOKBACK`` rows on either side there, or all that its listing has.
    """
    spans = _table(spark, state, "audit", batch_id + 1).groupBy(KEY).agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    earliest, latest = spans.agg(F.min(_month("first_ts")), F.max(_month("last_ts"))).first()
    margin = MARGIN
    while True:
        runs = _stretches(touched, margin)
        bars = clean_bar_table(spark, state, batch_id, [m for first, last in runs for m in range(first, last + 1)])
        ends = F.coalesce(*[F.when(_month().between(*run), F.struct(*map(F.lit, run))) for run in runs],
                          F.struct(F.lit(0), F.lit(0)))
        bars = bars.withColumn("series", F.struct(F.col(KEY), ends.alias("run"))).join(
            new_bars.withColumn("new", F.lit(1)), [KEY, TS], "left")
        if earliest is None or any(first <= earliest and latest <= last for first, last in runs):
            return bars  # no listing has a bar elsewhere
        bars = bars.persist()
        order = Window.partitionBy("series").orderBy(TS)
        placed = bars.select(KEY, "series", "new", F.row_number().over(order).alias("i"),
                             F.count(F.lit(1)).over(Window.partitionBy("series")).alias("n")).filter("new = 1")
        edges = placed.groupBy(KEY, "series").agg(F.min("i").alias("i"), F.min(F.col("n") - F.col("i")).alias("after")).join(spans, KEY)
        run = F.col("series.run")
        short = edges.filter(((F.col("i") <= _LOOKBACK) & (_month("first_ts") < run["col1"]))
                             | ((F.col("after") < _LOOKBACK) & (_month("last_ts") > run["col2"])))
        if short.isEmpty():
            return bars
        bars.unpersist()
        margin *= 4


def _refresh_features(bars: DataFrame) -> DataFrame:
    """Feature rows that the new bars change, recomputed; rows that now fail the NULL drop are deleted.

    A bar changes its own features and those of the next ``_LOOKBACK`` rows
    of its listing; nothing else.
    """
    w = Window.partitionBy("series").orderBy(TS).rowsBetween(-_LOOKBACK, 0)
    marked = bars.withColumn("_affected", F.max(F.coalesce("new", F.lit(0))).over(w) == 1)
    out = feats.add_indicators(marked, key="series").filter(F.col("_affected")).select(*FEATURE_COLUMNS)
    return out.withColumn("deleted", ~cleaning.complete(out, FEATURE_COLUMNS))


def start_ingest(source: DataFrame, state: str, checkpoint: str, files_per_batch: int | None = None,
                 available_now: bool = True, monthly: bool = True, features: bool = True) -> StreamingQuery:
    """Starts the merge of a streaming raw-bar DataFrame into the state folder.

    ``source`` is ``spark.readStream...`` over the landing folder of
    delivered files. With ``available_now`` the query processes what has
    arrived, in batches, and stops; started again with the same
    checkpoint, it resumes after the last committed batch.
    """
    writer = (source.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: merge_batch(df, batch_id, state, monthly, features)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def compact(spark: SparkSession, state: str) -> int | None:
    """Folds all batches merged so far into a snapshot and returns the last of them.

    Run it between two runs of the stream. Only finished snapshots are read.
    """
    batches = [int(path.split("batch=")[1]) for path in _files(spark, f"{state}/audit/batch=*")]
    upto = max(batches, default=None)
    if upto is None or upto == _snapshot(spark, state, None):
        return upto
    out = f"{state}/snapshots/upto={upto}"
    firsts = kept_firsts(spark, state)
    if firsts is not None:
        firsts.drop("batch").hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(f"{out}/firsts")
    counts = ("rows_in", "bad_dates", "duplicates", "rows_out")
    _table(spark, state, "audit").groupBy(KEY).agg(
        *[F.sum(c).alias(c) for c in counts], F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    ).write.mode("overwrite").parquet(f"{out}/audit")
    for name, merged in (("monthly", _last_closes), ("features", lambda rows: _latest(rows, (KEY, TS)).drop("batch"))):
        table = _table(spark, state, name)
        if table is not None:
            merged(table).write.mode("overwrite").parquet(f"{out}/{name}")
    spark.createDataFrame([(upto,)], "upto int").write.mode("overwrite").parquet(f"{out}/done")
    return upto
