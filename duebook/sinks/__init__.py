"""Sinks for atomically published Parquet tables, CSV files and relational databases."""
