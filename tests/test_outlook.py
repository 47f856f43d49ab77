"""Return ranges and the outlook against direct computations on the same rows."""

from __future__ import annotations

import numpy as np
import pytest

from barcast.operators.features import forward_target
from barcast.plans import common, outlook
from barcast.plans.models import core_design
from barcast.sources import tables


def _design(pdf, months):
    return np.column_stack([np.ones(len(pdf)), pdf[list(outlook.PREDICTORS)].to_numpy(float),
                            *[(pdf.month == m).to_numpy(float) for m in months]])


def test_outlook_covers_the_newest_rows_of_traded_listings(spark, tiny_dir):
    rows = common.features(spark, tiny_dir).persist()
    known, every = forward_target(rows).toPandas(), rows.toPandas()
    months = sorted(known.month.unique())[1:]
    coef = np.linalg.lstsq(_design(known, months), known.target.to_numpy(float), rcond=None)[0]
    active = {r.listing_id for r in tables.listings(spark, tiny_dir).collect() if r.last_date is None}
    newest = every.sort_values("ts").groupby("listing_id").tail(21)
    newest = newest[newest.listing_id.isin(active)]
    want = dict(zip(zip(newest.listing_id, newest.ts), _design(newest, months) @ coef))
    got = {(r.listing_id, r.ts): r.prediction for r in outlook.current_return_outlook(spark, tiny_dir).collect()}
    assert got.keys() == want.keys() and not got.keys() & set(zip(known.listing_id, known.ts))
    assert [got[k] for k in want] == pytest.approx(list(want.values()), rel=1e-6, abs=1e-9)


def test_ranges_hold_their_share_of_train_returns(spark, tiny_dir):
    ranges = outlook.quantile_forecast(spark, tiny_dir)
    design, _ = core_design(spark, tiny_dir)
    assert ranges.columns == ["listing_id", "ts", "actual", "q10", "q50", "q90"]
    assert ranges.count() == design.filter("role = 'test'").count()
    rows = ranges.toPandas()
    inside = ((rows.actual >= rows.q10) & (rows.actual <= rows.q90)).mean()
    assert (rows.q10 < rows.q90).mean() > 0.95 and 0.6 < inside < 0.95
