"""Predefined reports and job runs over a directory of input tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. A query that runs a job
gives it a new output directory under ``spark.checkpoint.dir``. The ``*_sql`` modules contain
equivalent DuckDB SQL, which the tests use as a reference for the query results.
"""
