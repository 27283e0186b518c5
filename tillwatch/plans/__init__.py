"""Predefined queries over a data directory.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write output use a new
scratch directory. Each module has a companion `_sql` module with the equivalent DuckDB SQL.
"""
