"""Validate, split, profile and load raw JSON feed files."""
