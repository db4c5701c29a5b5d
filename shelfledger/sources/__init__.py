"""Readers and writers for Parquet tables, raw files, saved workbooks and relational databases."""
