"""Predefined queries over a folder of Parquet tables, each a function of ``(spark, folder)``.

Queries that write output use a new folder under ``spark.checkpoint.dir``. Where a query can be
expressed in SQL, a constant next to it holds the equivalent DuckDB query; the tests compare
their results.
"""
