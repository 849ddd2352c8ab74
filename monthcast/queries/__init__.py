"""Predefined queries that run the library on a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. The input directory is never modified: queries that
write use copies in the cluster's shared directory. Each module has a matching ``*_sql.py`` with a DuckDB reference
implementation, written independently of the Spark plans; the tests compare their results.
"""
