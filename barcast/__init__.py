"""barcast: forecasting daily price bars of many listings on Spark.

The library cleans delivered bar files, derives technical indicators and
forward-return labels, profiles series, fits and scores forecasters with
time-aware validation and ranks them, all as DataFrame operations that
Spark partitions by listing.

Layout:
    sources/    reading the bar, forecast, prediction and scorecard tables;
                CSV export and reload
    functions/  column expressions: date parsing, guarded windows, metrics
    operators/  DataFrame -> DataFrame steps (cleaning, features, splits,
                encoders, monthly resampling, alignment, profiling, scoring)
    models/     forecasters and searches (MLlib, sufficient statistics,
                grouped seasonal fits)
    plans/      end-to-end jobs: (spark, data_dir) -> DataFrame
    streaming/  incremental ingest of bar files with restartable state
"""

__version__ = "0.1.0"
