"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

Each query runs operators or jobs on the tables in a data directory, using the default settings.
Queries that write output use a new directory under ``spark.checkpoint.dir`` and return the written
data. Each module has a matching ``*_sql`` module with DuckDB reference queries for the tests.
"""
