"""Parquet and SQL database sinks with schema validation."""
