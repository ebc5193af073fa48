"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the Parquet tables of :mod:`adtally.sources.tables`. Queries that publish or
store data write it to a new folder in the shared workspace and return what they wrote.

Each module has a companion ``*_sql`` module with reference implementations in DuckDB SQL, written
for readability rather than scale. The tests compare the two.
"""
