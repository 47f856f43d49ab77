"""Cleaning delivered bars: parse dates, keep the first delivered row, drop incomplete bars.

The order of the steps matters and follows the delivered data's contract:
dates are parsed, then the first delivered row of each (listing, date)
wins, and only then are incomplete rows dropped. A date whose first copy
is incomplete is therefore lost even when a later copy is complete.

Skew: the raw table repeats some (listing, date) keys in many files (index
bars are re-sent), so one key can hold a large share of all rows. The
"first row" is taken with a grouped ``min`` over a struct led by the
delivery order, which Spark evaluates partially on each map task before the
shuffle; no task ever holds all copies of a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.dates import parse_date_text
from barcast.functions.numeric import nan_to_null, ratio_minus_one
from barcast.spec import CLEAN_BAR_COLUMNS, DELIVERY_ORDER, KEY, OHLCV, TS

_VALUES = ("open", "high", "low", "close", "adj_close", "volume")
_DOUBLES = ("open", "high", "low", "close", "adj_close")


def parse_bar_dates(raw: DataFrame, text_col: str = "date_text") -> DataFrame:
    """Adds ``ts``: the parsed date, or NULL when the text does not parse. Drops nothing."""
    return raw.withColumn(TS, parse_date_text(text_col))


def nan_prices_to_null(df: DataFrame, cols=_DOUBLES) -> DataFrame:
    """Vendor NaN prices become NULL."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: nan_to_null(c) for c in present})


def drop_invalid_dates(raw: DataFrame) -> DataFrame:
    """Rows whose date parses, with ``ts`` added and NaN prices as NULL."""
    parsed = nan_prices_to_null(parse_bar_dates(raw))
    return parsed.filter(F.col(TS).isNotNull())


def dedup_by_time(parsed: DataFrame, keys=(KEY, TS), order=DELIVERY_ORDER,
                  values=_VALUES) -> DataFrame:
    """The first delivered row per key, in ``order``; rows with a NULL key part are dropped.

    Ties on the whole order are copies of one line, so the value columns
    that follow the order in the struct never decide the winner.
    """
    values = [c for c in values if c in parsed.columns]
    payload = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])
    firsts = (parsed.filter(F.col(TS).isNotNull())
              .groupBy(*keys).agg(F.min(payload).alias("_first")))
    return firsts.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in (*order, *values)])


def complete(df: DataFrame, cols=OHLCV) -> Column:
    """Column: none of ``cols`` is NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_incomplete_bars(df: DataFrame, cols=OHLCV) -> DataFrame:
    """Rows with every one of ``cols`` present (NaN counts as missing). No range checks."""
    df = nan_prices_to_null(df)
    return df.filter(complete(df, cols))


def first_rows_with_ts(raw: DataFrame, values=_VALUES) -> DataFrame:
    """The kept first row of each (listing, date), complete or not, with ``values`` carried."""
    return dedup_by_time(nan_prices_to_null(parse_bar_dates(raw)), values=values)


def clean_from_firsts(firsts: DataFrame) -> DataFrame:
    """Clean bars from the kept first rows: incomplete ones are dropped."""
    return firsts.filter(complete(firsts)).select(*[c for c in CLEAN_BAR_COLUMNS if c in firsts.columns])


def clean_bars(raw: DataFrame, values=_VALUES) -> DataFrame:
    """One clean bar per (listing_id, ts): parse, first delivered row wins, then drop incomplete.

    ``values`` are the bar columns carried through the dedup shuffle; the
    winner does not depend on them, so callers that need fewer columns
    (open, high, low, close and volume for features) shuffle less.
    """
    return clean_from_firsts(first_rows_with_ts(raw, values))


def counted_first_rows(raw: DataFrame, values=_VALUES, order=()) -> DataFrame:
    """The kept first row of each (listing, date), with ``n_delivered``: how many rows came for that date.

    ``order`` names the columns of the delivery order that are returned too.

    A listing's rows without a valid date are counted in one row with a NULL ``ts`` and NULL values.
    """
    parsed = nan_prices_to_null(parse_bar_dates(raw))
    payload = F.when(F.col(TS).isNotNull(), F.struct(*DELIVERY_ORDER, *values))
    firsts = parsed.groupBy(KEY, TS).agg(F.min(payload).alias("_first"), F.count(F.lit(1)).alias("n_delivered"))
    return firsts.select(KEY, TS, *[F.col(f"_first.{c}").alias(c) for c in (*order, *values)], "n_delivered")


def audit_of(counted: DataFrame) -> DataFrame:
    """The cleaning audit from ``counted_first_rows``."""
    dated = F.col(TS).isNotNull()
    return counted.groupBy(KEY).agg(
        F.sum("n_delivered").alias("rows_in"),
        F.coalesce(F.sum(F.when(~dated, F.col("n_delivered"))), F.lit(0)).alias("bad_dates"),
        F.coalesce(F.sum(F.when(dated, F.col("n_delivered") - 1)), F.lit(0)).alias("duplicates"),
        *[F.count_if(dated & F.col(c).isNull()).alias(f"null_{c}") for c in OHLCV],
        F.count_if(dated & complete(counted)).alias("rows_out"))


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Per listing: rows in, bad dates, duplicates, missing values of the kept rows, rows out.

    Law: rows_in = bad_dates + duplicates + rows_out + (kept rows with a missing value).
    The rows are counted while they are deduplicated, so the raw table is read once.
    """
    return audit_of(counted_first_rows(raw, OHLCV))


def delivery_revisions(raw: DataFrame) -> DataFrame:
    """Bars delivered with differing values: how many versions, the first and last close, and whether the date is lost.

    Rows are first reduced to one per distinct version of a bar, with its
    first and last delivery; a file sent again changes none of them. The few
    versions of each bar are then combined, again on the map side first.
    """
    parsed = drop_invalid_dates(raw)
    order = F.struct(*DELIVERY_ORDER)
    versions = parsed.groupBy(KEY, TS, *OHLCV).agg(F.min(order).alias("first"), F.max(order).alias("last"))
    whole = complete(versions)
    bars = versions.groupBy(KEY, TS).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min(F.struct("first", F.col("close").alias("close"), whole.alias("whole"))).alias("first"),
        F.max(F.struct("last", F.col("close").alias("close"))).alias("last"),
        F.bool_or(whole).alias("any_whole")).filter("n_versions > 1")
    change = ratio_minus_one(F.col("last.close"), F.col("first.close"))
    return bars.select(KEY, TS, "n_versions", F.col("first.close").alias("first_close"),
                       F.col("last.close").alias("last_close"), change.alias("close_change"),
                       (F.col("any_whole") & ~F.col("first.whole")).alias("lost"))


def time_index(bars: DataFrame, key: str = KEY, ts: str = TS) -> DataFrame:
    """Adds ``i``: the number of earlier-dated rows of the same listing, from 0."""
    w = Window.partitionBy(key).orderBy(ts)
    return bars.withColumn("i", (F.row_number().over(w) - 1).cast("long"))


def first_rows(bars: DataFrame, n: int = 5, key: str = KEY, ts: str = TS) -> DataFrame:
    """Each listing's first ``n`` rows by time, with ``i`` = 0..n-1.

    Spark plans this as a per-partition top-k (window group limit), so only
    n rows per listing and map task reach the shuffle.
    """
    return time_index(bars, key, ts).filter(F.col("i") < n)


# Fixed-date days on which no listing trades, as (month, day): 1 January and 25 December.
FIXED_HOLIDAYS = ((1, 1), (12, 25))


def bar_gaps(bars: DataFrame, holidays=FIXED_HOLIDAYS, key: str = KEY, ts: str = TS) -> DataFrame:
    """Stretches of trading days with no bar between two consecutive bars of a listing.

    A trading day is a weekday that is not one of ``holidays``. Each pair of
    neighbouring bars (found with ``lead`` over the listing's bars, one row
    per day) yields at most one row: the first and last missing trading day
    and how many there are. The days between two bars are generated per
    row, so the work grows with the length of the gap, never with the
    listing.
    """
    w = Window.partitionBy(key).orderBy(ts)
    pairs = (bars.select(key, ts).withColumn("next_ts", F.lead(ts).over(w))
             .filter(F.col("next_ts").isNotNull() & (F.datediff("next_ts", ts) > 1)))

    def trading(d: Column) -> Column:
        ok = F.weekday(d) < 5
        for month, day in holidays:
            ok = ok & ~((F.month(d) == month) & (F.dayofmonth(d) == day))
        return ok

    days = F.filter(F.sequence(F.date_add(ts, 1), F.date_sub("next_ts", 1)), trading)
    gaps = pairs.select(key, F.col(ts).alias("prev_ts"), "next_ts", days.alias("_days"))
    return gaps.filter(F.size("_days") > 0).select(
        key, "prev_ts", "next_ts", F.array_min("_days").alias("gap_start"),
        F.array_max("_days").alias("gap_end"), F.size("_days").cast("int").alias("missing_days"))
