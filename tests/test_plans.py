"""Physical plans keep the properties that matter at scale.

Each test reads the formatted plan Spark would run: the raw scan reads only
the columns a job needs, duplicate deliveries are combined before the
shuffle, the monthly closes read the bars once, and filters on stored
columns reach the Parquet scan.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from barcast.plans import common, inputs, models, monthly
from barcast.sources import tables


@pytest.fixture(autouse=True)
def nothing_cached(spark):
    """A table that another job left in the cache would take the place of its plan."""
    spark.catalog.clearCache()


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def scans(plan: str) -> list[str]:
    """The formatted blocks of every Parquet scan in the plan."""
    return [b for b in re.split(r"\n(?=\(\d+\) )", plan) if b.startswith("(") and "Scan parquet" in b]


def test_feature_scan_reads_only_needed_columns(spark, tiny_dir):
    plan = plan_of(common.features(spark, tiny_dir))
    (scan,) = scans(plan)
    read = re.search(r"ReadSchema: struct<(.*)>", scan).group(1)
    assert "symbol" not in read and "adj_close" not in read
    assert "close:double" in read and "date_text:string" in read


def test_dedup_combines_copies_before_the_shuffle(spark, tiny_dir):
    from barcast.operators import clean as ops

    plan = plan_of(ops.first_rows_with_ts(tables.raw_bars(spark, tiny_dir)))
    tree = plan.split("\n\n")[0]
    # The partial aggregate sits below (after, in the printed tree) the exchange on the bar key.
    assert re.search(r"Exchange[\s\S]*Aggregate", tree)
    assert "partial_min" in plan


def test_monthly_closes_read_the_bars_once_without_a_join(spark, tiny_dir):
    plan = plan_of(monthly.monthly_last(spark, tiny_dir))
    assert len(scans(plan)) == 1
    assert "Join" not in plan.split("\n\n")[0]


def test_feature_table_shuffles_once_per_key(spark, tiny_dir):
    tree = plan_of(common.features(spark, tiny_dir)).split("\n\n")[0]
    # One exchange on (listing_id, ts) for the dedup, one on listing_id for every window.
    assert tree.count("Exchange") == 2


def test_forecast_model_filter_reaches_the_scan(spark, tiny_dir):
    plan = plan_of(monthly.align_forecast(spark, tiny_dir))
    forecast_scans = [s for s in scans(plan) if "forecasts.parquet" in s]
    assert forecast_scans
    assert all("EqualTo(model,seasonal_return)" in s for s in forecast_scans)


def test_look_back_windows_collect_nothing(spark, tiny_dir):
    plan = plan_of(inputs.sequence_windows(spark, tiny_dir))
    assert "collect_list" not in plan and "lag(" in plan


def test_sequence_rows_are_split_before_their_windows_are_built(spark, tiny_dir):
    tree = plan_of(models.sequence_design(common.labelled(spark, tiny_dir))).split("\n\n")[0]
    # A join would shuffle and sort the windows, each thirty times as large as its row.
    assert "Join" not in tree


def test_sequence_scoring_builds_its_rows_once(spark, tiny_dir):
    assert "InMemoryTableScan" in plan_of(models.sequence_scoring(spark, tiny_dir)).split("\n\n")[0]


def test_month_dummies_build_the_labelled_rows_once(spark, tiny_dir):
    tree = plan_of(inputs.one_hot_month(spark, tiny_dir)).split("\n\n")[0]
    assert "InMemoryTableScan" in tree
