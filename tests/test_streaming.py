"""Streaming ingest over a few made-up delivered files, with a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from barcast.operators import clean, features
from barcast.sources.tables import RAW_BARS
from barcast.streaming import bars

# Made-up deliveries: a late file re-sends a date with other values, adds an
# earlier date, and one first copy is incomplete.
FILES = [
    ("a.csv", dt.datetime(2024, 3, 1), [("2024-01-02", 10.0), ("2024-01-03", 11.0), ("2024-01-04", None)]),
    ("b.csv", dt.datetime(2024, 3, 2), [("2024-01-03", 99.0), ("2024-01-04", 12.0), ("2024-01-08", 13.0)]),
    ("c.csv", dt.datetime(2024, 4, 1), [("2024-01-05", 11.5), ("bad", 1.0), ("2024-02-01", 14.0)]),
]


def _file_rows(name, ts, lines):
    return [(7, name, i, ts, "X", d, c, c, c, c, None, 100 if c is not None else None)
            for i, (d, c) in enumerate(lines)]


def test_restart_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="barcast-stream-")
    landing, state, ckpt = f"{root}/landing", f"{root}/state", f"{root}/ckpt"
    for n, (name, ts, lines) in enumerate(FILES):
        path = f"{landing}/{n}"
        spark.createDataFrame(_file_rows(name, ts, lines), RAW_BARS).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(f"{path}/{f}", (1_600_000_000 + n, 1_600_000_000 + n))
    source = lambda: spark.readStream.schema(RAW_BARS).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
    bars.start_ingest(source(), state, ckpt).awaitTermination()
    first = bars.clean_bar_table(spark, state).count()
    bars.start_ingest(source(), state, ckpt).awaitTermination()
    assert bars.clean_bar_table(spark, state).count() == first

    everything = spark.createDataFrame([r for name, ts, lines in FILES for r in _file_rows(name, ts, lines)],
                                       RAW_BARS)
    expect = sorted(tuple(r) for r in clean.clean_bars(everything).collect())
    got = sorted(tuple(r) for r in bars.clean_bar_table(spark, state).collect())
    assert got == expect
    closes = {r["ts"].isoformat(): r["close"] for r in bars.clean_bar_table(spark, state).collect()}
    assert closes == {"2024-01-02": 10.0, "2024-01-03": 11.0, "2024-01-05": 11.5,
                      "2024-01-08": 13.0, "2024-02-01": 14.0}
    audit = bars.audit_table(spark, state).first()
    full = clean.cleaning_audit(everything).first()
    assert (audit["rows_in"], audit["bad_dates"], audit["duplicates"], audit["rows_out"]) == \
        (full["rows_in"], full["bad_dates"], full["duplicates"], full["rows_out"])
    assert sorted(tuple(r) for r in bars.feature_table(spark, state).collect()) == \
        sorted(tuple(r) for r in features.build_features(clean.clean_bars(everything)).collect())


def test_first_batch_without_a_valid_date(spark):
    # Made-up deliveries: the first holds junk dates only.
    state = f"{tempfile.mkdtemp(prefix='barcast-stream-')}/state"
    junk = _file_rows("a.csv", dt.datetime(2024, 3, 1), [("N/A", 1.0), (None, 2.0)])
    bars.merge_batch(spark.createDataFrame(junk, RAW_BARS), 0, state)
    assert bars.clean_bar_table(spark, state).count() == 0
    good = _file_rows("b.csv", dt.datetime(2024, 3, 2), [("2024-01-03", 11.0)])
    bars.merge_batch(spark.createDataFrame(good, RAW_BARS), 1, state)
    assert [r["close"] for r in bars.clean_bar_table(spark, state).collect()] == [11.0]


def _delivery(days, name, ts):
    """A made-up file of (listing, date, close) bars."""
    return [(key, name, i, ts, "X", day.isoformat(), c, c, c, c, None, 100) for i, (key, day, c) in enumerate(days)]


def test_a_batch_reads_its_months_only(spark):
    state = f"{tempfile.mkdtemp(prefix='barcast-stream-')}/state"
    days = [(1, dt.date(2022, 1, 1) + dt.timedelta(days=9 * i), 10.0) for i in range(20)]
    for i, part in enumerate((days[:15], days[15:])):
        rows = _delivery(part, f"{i}.csv", dt.datetime(2024, 3, 1 + i))
        bars.merge_batch(spark.createDataFrame(rows, RAW_BARS), i, state, features=False)
        bars.compact(spark, state) if i == 0 else None
    # Month filters on the snapshot and on the batches prune folders.
    plan = bars.kept_firsts(spark, state, 2, [12 * 2022 + 5])._jdf.queryExecution().executedPlan().toString()
    filters = [part.split("]")[0] for part in plan.split("PartitionFilters: [")[1:]]
    assert len(filters) == 2 and all("month" in f for f in filters)


def test_a_batch_is_parsed_once(spark):
    # Made-up lines, counted each time they are read.
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [row for name, ts, lines in FILES for row in _file_rows(name, ts, lines)]
    batch = spark.createDataFrame(rows, RAW_BARS)
    bars.merge_batch(batch.mapInArrow(counted, batch.schema), 0, tempfile.mkdtemp(prefix="barcast-stream-"))
    assert read.value == len(rows)


def test_a_batch_writes_closes_of_its_own_bars(spark):
    # Made-up bars: the second file brings an earlier day of one month and a later day of another.
    state = f"{tempfile.mkdtemp(prefix='barcast-stream-')}/state"
    first = [(1, dt.date(2024, 1, 20), 5.0), (1, dt.date(2024, 2, 10), 6.0)]
    second = [(1, dt.date(2024, 1, 8), 7.0), (1, dt.date(2024, 2, 11), 8.0)]
    for i, days in enumerate((first, second)):
        rows = _delivery(days, f"{i}.csv", dt.datetime(2024, 3, 1 + i))
        bars.merge_batch(spark.createDataFrame(rows, RAW_BARS), i, state, features=False)
    written = spark.read.parquet(f"{state}/monthly/batch=1").select("last_ts", "close")
    assert sorted(tuple(r) for r in written.collect()) == [(day, close) for _, day, close in second]
    assert [r["close"] for r in bars.monthly_table(spark, state).orderBy("month_end").collect()] == [5.0, 8.0]


def test_a_batch_leaves_nothing_in_memory(spark):
    # Made-up bars; the second file brings days far from those of the first, so rows around them are looked for.
    state = f"{tempfile.mkdtemp(prefix='barcast-stream-')}/state"
    kept = lambda: set(spark.sparkContext._jsc.getPersistentRDDs().keySet().toArray())
    before = kept()
    for i, year in enumerate((2020, 2024)):
        days = [(1, dt.date(year, 1, 1) + dt.timedelta(days=d), 10.0 + d % 7) for d in range(30)]
        bars.merge_batch(spark.createDataFrame(_delivery(days, f"{i}.csv", dt.datetime(2024, 3, 1 + i)), RAW_BARS), i, state)
        assert kept() == before
