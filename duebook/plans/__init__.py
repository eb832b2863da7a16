"""Accounts receivable jobs.

Each job has two forms: a transformation from DataFrames to a DataFrame, and a query that takes
`(spark, data_dir)` and applies that transformation to the input tables in a directory.
"""
