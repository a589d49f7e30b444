"""Analyses: each public function takes ``(spark, data_dir, ...)`` and returns
a DataFrame. ``data_dir`` holds the event tables as ``<name>.parquet``."""
