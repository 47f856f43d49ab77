"""Delivered bar files in CSV: read as text, conformed to the declared types, cleaned like Parquet."""

from __future__ import annotations

import os
import tempfile

import pytest

from barcast.operators import clean
from barcast.sources import tables


def _bar_key(row):
    return row["listing_id"], row["ts"]


def test_raw_csv_round_trip_cleans_like_parquet(spark, tiny_dir):
    raw = tables.raw_bars(spark, tiny_dir)
    path = os.path.join(tempfile.mkdtemp(prefix="barcast-csv-"), "raw")
    raw.write.option("header", True).csv(path)
    back = tables.raw_bars_csv(spark, path)
    assert back.schema == raw.schema
    assert back.count() == raw.count()
    got = clean.clean_bars(back).collect()
    want = clean.clean_bars(raw).collect()
    assert sorted(got, key=_bar_key) == sorted(want, key=_bar_key)


def test_raw_csv_stray_tokens_become_null(spark):
    # Made-up vendor file: a padded id, an N/A price, a blank volume and a junk date.
    text = (
        "listing_id,file_name,row_no,file_ts,symbol,date_text,open,high,low,close,adj_close,volume\n"
        " 7 ,f.csv,0,2024-02-01 00:00:00,x,2024-01-03,1.0,2.0,0.5,N/A,1.5,100\n"
        "7,f.csv,1,2024-02-01 00:00:00,x,#VALUE!,1.0,2.0,0.5,1.5,1.5,\n"
        "7,f.csv,2,2024-02-01 00:00:00,x,01/04/2024,1.0,2.0,0.5,1.5,,200\n"
    )
    folder = tempfile.mkdtemp(prefix="barcast-csv-")
    with open(os.path.join(folder, "bars.csv"), "w") as fh:
        fh.write(text)
    rows = {r["row_no"]: r for r in tables.raw_bars_csv(spark, folder).collect()}
    assert rows[0]["listing_id"] == 7 and rows[0]["close"] is None and rows[0]["open"] == 1.0
    assert rows[1]["volume"] is None
    assert rows[2]["adj_close"] is None and rows[2]["volume"] == 200
    bars = clean.clean_bars(tables.raw_bars_csv(spark, folder)).collect()
    assert [(b["ts"].isoformat(), b["close"]) for b in bars] == [("2024-01-04", 1.5)]


def test_columns_are_found_by_header_name(spark, tiny_dir):
    raw = tables.raw_bars(spark, tiny_dir).limit(500)
    path = os.path.join(tempfile.mkdtemp(prefix="barcast-csv-"), "shuffled")
    raw.select(*sorted(raw.columns, reverse=True)).write.option("header", True).csv(path)
    back = tables.raw_bars_csv(spark, path)
    assert back.schema == raw.schema
    assert sorted(clean.clean_bars(back).collect(), key=_bar_key) == sorted(clean.clean_bars(raw).collect(), key=_bar_key)


def _write(folder, **files):
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", newline="") as fh:
            fh.write(text)


def test_fields_with_commas_quotes_and_line_breaks_arrive_whole(spark):
    # Made-up vendor files: other headings, a byte order mark, odd text, numbers that aren't any.
    folder = tempfile.mkdtemp(prefix="barcast-csv-")
    _write(folder,
           a='﻿Date,Open,High,Low,Close,Volume,listing_id,symbol\n'
             '2024-01-02,1,2,0.5,1.5,100.0,7,"a, ""b""\nc"\n2024-01-03,1d,2,0.5,1.5,100,7,x\n',
           b='symbol,VOLUME,close,low,high,open,date,extra,listing_id\n y ,1e3,1.25,1,2,1,01/04/2024,zz,7\n',
           c='Date,Open,High,Low,Close,Volume\n')
    rows = sorted(tables.raw_bars_csv(spark, folder).collect(), key=lambda r: r.date_text[-1] + r.date_text)
    assert [(r.symbol, r.open, r.close, r.volume, r.row_no) for r in rows] == [
        ('a, "b"\nc', 1.0, 1.5, 100, 0), ("x", None, 1.5, 100, 1), (" y ", 1.0, 1.25, 1000, 0)]
    assert all(r.listing_id == 7 and r.file_name.endswith(".csv") and r.file_ts for r in rows)


def test_a_missing_column_is_named(spark):
    folder = tempfile.mkdtemp(prefix="barcast-csv-")
    _write(folder, good="Date,Open,High,Low,Close,Volume\n2024-01-02,1,2,1,2,5\n", bad="Date,Open,High,Close,Volume\n2024-01-02,1,2,2,5\n")
    with pytest.raises(Exception, match="column Low is missing in .*bad.csv"):
        tables.raw_bars_csv(spark, folder).collect()
