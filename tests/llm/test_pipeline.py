"""Each pipeline stage on rows with nulls, repeats, empty tables and columns named like its own."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

TEXT = " ".join(f"word{i} made{i} up{i}." for i in range(30))
JUNK = "#### $$$$ " * 60
ROWS = [(1, TEXT, "en"), (1, JUNK, "en"), (1, TEXT, "en"), (2, TEXT + " More.", "en"), (3, None, None), (None, TEXT, "en"),
        (4, "12 34 " * 60, "en"), (5, "", "de"), (6, TEXT.replace("word", "mot"), None)]


@pytest.fixture(scope="module")
def tables(spark):
    """A folder of labels and the rows as documents with further columns that stages use inside."""
    folder = tempfile.mkdtemp(prefix="barcast-pipeline-")
    spark.createDataFrame([(1, 1, 0), (2, None, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string")
    extra = {c: F.lit(7) for c in ("score", "mark", "row", "passed", "n_words", "source")}
    return folder, docs.withColumns(extra)


def ids(df):
    return sorted((r.doc_id for r in df.collect()), key=lambda x: (x is None, x))


def test_quality_judges_rows_not_ids(spark, tables):
    folder, docs = tables
    kept = pipeline.keep_quality(spark, docs, folder)
    assert kept.columns == docs.columns and ids(kept) == [1, 1, 2, 6]
    assert kept.filter(F.col("text") == JUNK).count() == 0


def test_language_needs_a_letter(spark, tables):
    folder, docs = tables
    kept = pipeline.keep_identified(spark, docs, folder)
    assert kept.columns == docs.columns and ids(kept) == [1, 1, 2, 6, None]
    assert {r.lang for r in kept.collect()} == {"en"}


def test_near_duplicates_and_packing(spark, tables):
    folder, docs = tables
    kept = pipeline.keep_one_of_each_group(spark, docs.filter("doc_id is not null"), folder)
    assert kept.columns == docs.columns and set(ids(kept)) >= {3, 4, 5, 6} and len(ids(kept)) == len(set(ids(kept)))
    packed = pipeline.pack_sequences(spark, kept, folder)
    assert set(ids(packed)) == set(ids(kept))


def test_empty_tables(spark, tables):
    folder, docs = tables
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).collect() == []
