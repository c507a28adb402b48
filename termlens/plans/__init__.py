"""Predefined queries over a directory of review tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Where a query can be
expressed in plain SQL, the corresponding ``*_sql`` module provides the DuckDB equivalent.
"""
