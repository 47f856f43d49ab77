"""Tables of current rows: merging in batches gives the same table as one merge."""

from __future__ import annotations

from pyspark.sql import functions as F

from barcast.plans import monthly, scoring
from barcast.sources import tables


def _rows(df):
    return sorted(df.collect(), key=repr)


def test_predictions_merged_in_batches_equal_one_merge(spark, tiny_dir, tmp_path):
    runs = tables.predictions(spark, tiny_dir)
    cuts = runs.selectExpr("percentile_approx(cast(made_at as timestamp), array(0.3, 0.7)) c").first()["c"]
    made = F.col("made_at").cast("timestamp")
    batches = [runs.filter(made < cuts[0]), runs.filter((made >= cuts[0]) & (made < cuts[1])), runs.filter(made >= cuts[1])]
    whole = _rows(scoring.merge_predictions(runs, str(tmp_path / "whole")))
    assert len(whole) == runs.select("model", "listing_id", "ts", "fold").distinct().count()
    for name, order in (("in order", (0, 1, 2)), ("late and twice", (2, 0, 1, 0))):
        for i in order:
            table = scoring.merge_predictions(batches[i], str(tmp_path / name))
        assert _rows(table) == whole


def test_a_batch_replaces_only_its_keys(spark, tmp_path):
    schema = "listing_id long, model string, month_end date, forecast_id long, value double, made_at timestamp_ntz"

    def merge(*rows):
        batch = spark.createDataFrame(rows, "listing_id long, model string, m string, forecast_id long, value double, t string")
        batch = batch.selectExpr("listing_id", "model", "cast(m as date) month_end", "forecast_id", "value",
                                 "cast(t as timestamp_ntz) made_at").to(spark.createDataFrame([], schema).schema)
        out = monthly.merge_forecasts(batch, str(tmp_path / "t"))
        return {(r["listing_id"], str(r["month_end"])): (r["forecast_id"], r["value"]) for r in out.collect()}

    merge((1, "a", "2024-01-31", 1, 0.1, "2024-01-01"), (2, "a", "2024-01-31", 2, 0.2, "2024-01-01"),
          (1, "a", "2024-02-29", 3, 0.3, "2024-01-01"))
    # A NULL that is the latest revision wins; an older revision that comes late doesn't.
    now = merge((1, "a", "2024-01-31", 4, None, "2024-01-02"), (2, "a", "2024-01-31", 5, 9.0, "2023-12-01"))
    assert now == {(1, "2024-01-31"): (4, None), (2, "2024-01-31"): (2, 0.2), (1, "2024-02-29"): (3, 0.3)}
    assert merge() == now
