"""End-to-end jobs. Each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the input tables as Parquet (``raw_bars.parquet`` and
friends). Jobs that write a table write it under the session's shared
folder (``spark.checkpoint.dir``) unless given an output path.
"""
