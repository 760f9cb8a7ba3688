"""Readers and writers: export tables, uploaded CSV files, Parquet and CSV sinks."""
