"""Structured Streaming jobs that incrementally update tables as feeds arrive.

Each job takes streaming DataFrames and a directory for its checkpoint and tables, and returns a
writer for the caller to start with any trigger. No job uses a watermark, because corrections arrive
months late and must still be applied. Every job can be stopped and restarted at any point, and
results are independent of arrival order and micro-batch boundaries.
"""
