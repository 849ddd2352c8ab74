"""Measurement data sources: Parquet folders, CSV exports, SQL databases and visit records."""
