"""Sinks: headered CSV or Parquet datasets, per-file partitioned outputs and JSON reports."""
