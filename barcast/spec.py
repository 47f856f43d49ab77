"""Names and defaults shared by every step.

Bars are keyed by (listing_id, ts). Windows count rows in ts order per
listing, never calendar days.
"""

from __future__ import annotations

KEY = "listing_id"
TS = "ts"
BAR_KEYS = (KEY, TS)

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV = ("open", "high", "low", "close", "volume")

# Order in which delivered rows count as "first": delivery time, then file, then line.
DELIVERY_ORDER = ("file_ts", "file_name", "row_no")

# Default indicator windows (rows).
RETURN_WINDOWS = (1, 5, 21)
MA_WINDOWS = (5, 10, 20)
VOLATILITY_WINDOW = 10
RSI_WINDOW = 14
VOLUME_WINDOW = 20
HORIZON = 21

# Column order of the feature table.
FEATURE_COLUMNS = (
    "listing_id", "ts", "open", "high", "low", "close", "volume",
    "return_1", "return_5", "return_21", "ma_5", "ma_10", "ma_20",
    "vol_10", "rsi", "vol_ma_20", "vol_ratio_20",
    "day_of_week", "month", "quarter",
)

# The thirteen derived feature columns.
DERIVED_COLUMNS = (
    "return_1", "return_5", "return_21", "ma_5", "ma_10", "ma_20",
    "vol_10", "rsi", "vol_ma_20", "vol_ratio_20",
    "day_of_week", "month", "quarter",
)

# The core predictor set and the label.
CORE_FEATURES = ("return_1", "return_5", "rsi", "vol_ratio_20", "month")
TARGET = "target"

# Columns the wide design matrix drops from the labelled table.
WIDE_DROPPED = ("ma_5", "ma_10", "vol_10", "vol_ma_20", "close")

CLEAN_BAR_COLUMNS = ("listing_id", "ts", "open", "high", "low", "close", "adj_close", "volume")

# Model names used in the prediction table.
PREDICTION_MODELS = ("linear", "forest", "boosted", "sequence", "boosted_wf")
