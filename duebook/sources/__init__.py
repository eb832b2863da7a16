"""Data sources: Parquet input tables, JSON feed files and the shared scratch directory."""
