"""Declared schemas of the input tables and tolerant readers.

Every reader declares its schema. A column whose stored type differs (for
example prices delivered as text) is converted with ``try_cast``, so a bad
token becomes NULL instead of turning a whole price column into strings.
Readers only ``select``; Spark prunes columns and pushes filters into the
Parquet scan of whatever the caller keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barcast.sources.csv import read_by_header

RAW_BARS = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("file_ts", T.TimestampNTZType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

LISTINGS = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("asset_type", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("first_date", T.DateType()),
    T.StructField("last_date", T.DateType()),
])

FORECASTS = T.StructType([
    T.StructField("forecast_id", T.LongType()),
    T.StructField("listing_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("month_end", T.DateType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("made_at", T.TimestampNTZType()),
])

PREDICTIONS = T.StructType([
    T.StructField("prediction_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("listing_id", T.LongType()),
    T.StructField("ts", T.DateType()),
    T.StructField("horizon", T.IntegerType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("made_at", T.TimestampNTZType()),
])

SCORECARDS = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("listing_id", T.LongType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("first_ts", T.DateType()),
    T.StructField("last_ts", T.DateType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("dir_acc", T.DoubleType()),
    T.StructField("r2", T.DoubleType()),
    T.StructField("mape", T.DoubleType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "raw_bars": RAW_BARS,
    "listings": LISTINGS,
    "forecasts": FORECASTS,
    "predictions": PREDICTIONS,
    "scorecards": SCORECARDS,
}


_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$|^(?i)[+-]?(nan|inf|infinity)$"


def from_text(col: str, kind: T.DataType) -> Column:
    """A text column read as ``kind``; NULL where it isn't one. Whole numbers may be written as ``100.0``."""
    text = F.regexp_replace(F.col(col), r"^\s+|\s+$", "")
    if isinstance(kind, (T.DoubleType, T.LongType)):
        text = F.when(text.rlike(_NUMBER), text)
    if isinstance(kind, T.LongType):
        number = text.try_cast(T.DecimalType(38, 6))
        return F.coalesce(text.try_cast(kind), F.when(number == F.floor(number), number).try_cast(kind))
    return text.try_cast(kind)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Projects ``df`` onto ``schema``: same types kept, others ``try_cast``, missing ones NULL."""
    have = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        src = have.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif src.dataType == field.dataType:
            cols.append(F.col(src.name).alias(field.name))
        elif isinstance(src.dataType, T.StringType):
            cols.append(from_text(src.name, field.dataType).alias(field.name))
        else:
            cols.append(F.col(src.name).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the known tables, stored as Parquet under ``data_dir``, with its declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    return conform(df, SCHEMAS[name])


def raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_bars")


def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecasts")


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")


def scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scorecards")


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def raw_bars_csv(spark: SparkSession, path: str) -> DataFrame:
    """Delivered bar files in headed CSV: every field read as text, then conformed.

    Reading as text first means one stray token (``N/A``) in a price column
    makes that value NULL rather than the column a string. Each file's columns
    are found by the names in its own header, so files may differ in their
    column order. A file without a date, price or volume column is an error.
    Files that name no file, row or timestamp get their own path, row number
    and modification time.
    """
    return conform(read_by_header(spark, path, RAW_BARS.names, aliases={"date": "date_text"},
                                  required=("Date", "Open", "High", "Low", "Close", "Volume"),
                                  defaults={"file_name": "_path", "row_no": "_row", "file_ts": "_modified"}), RAW_BARS)
