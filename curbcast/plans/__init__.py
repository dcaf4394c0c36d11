"""Batch jobs.

In each package, the transformation modules take and return DataFrames. `queries` binds them to the input tables as
functions of `(spark, data_dir)`; those that publish files also take an `output_dir`, which defaults to a new
directory under `spark.checkpoint.dir`. `duckdb_sql` provides independent reference implementations for the tests.
"""
