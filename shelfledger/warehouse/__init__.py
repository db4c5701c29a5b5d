"""The Parquet-backed star schema and the jobs that load and validate it."""
