"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer `doc_id` and a `text` column. Each operator provides a report
with one row per input row. Operators that decide which rows to keep also provide a filter that
returns those rows with all their columns. Reports read only the columns they need, and filters
isolate the others during processing, so extra columns cannot cause name collisions.
"""
