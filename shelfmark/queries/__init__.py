"""Predefined queries. Each takes a SparkSession and a folder containing the input tables as ``<table>.parquet``.

Each query runs a library job with a specific taxonomy and its default settings, and doubles as a usage example.
Queries that write output use a new folder under ``spark.checkpoint.dir`` and return the data read back from it.

The ``*_sql`` modules contain reference implementations in DuckDB SQL, written for clarity rather than scale. The
tests compare each query with its reference SQL.
"""
