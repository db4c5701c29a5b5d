"""Predefined jobs that run on a directory of input tables.

Every public function takes `(spark, data_dir)` and returns a DataFrame. `data_dir` contains the tables
defined in `schemas` as `<name>.parquet`. Jobs that write take the output path as a keyword argument,
defaulting to a new directory under `spark.checkpoint.dir`. Input tables are never modified.

The `sql` directory contains DuckDB reference queries for most jobs, which the tests compare against.
"""
