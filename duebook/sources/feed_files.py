"""Read records from feed files, choosing a strategy by file size.

Files up to `range_bytes` are parsed whole, and larger files are split across tasks. Both paths use
the same parser and produce the same output: one row per record, with the file's columns, `status`,
`record_pos` and a variant `record`. A file with no records, valid or not, yields one row with null
`record_pos` and `record`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.union import union_all
from duebook.sources import byte_ranges
from duebook.sources.envelopes import explode_records
from duebook.sources.landing import (
    FILE_COLUMNS,
    Listing,
    list_feed_files,
    unpack_archive,
)
from duebook.sources.scratch import materialize_observing, create_work_folder
from duebook.sources.splitter import RANGE_BYTES, split_files


def read_records(listing: Listing, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read the records from all files in `listing`."""
    is_large = F.col("size") > range_bytes
    small_df = listing.files.where(~is_large).select(*FILE_COLUMNS, "path")
    schema = small_df.select(
        *FILE_COLUMNS, F.lit(None).cast("binary").alias("body")
    ).schema
    bodies_df = small_df.repartition(listing.tasks, "file_id").mapInArrow(
        byte_ranges.read_files, schema
    )
    record_dfs = [
        explode_records(bodies_df.withColumn("body", F.col("body").cast("string")))
    ]
    if listing.largest > range_bytes:
        record_dfs.append(split_files(listing.where(is_large), range_bytes))
    return union_all(record_dfs).select(*FILE_COLUMNS, "status", "record_pos", "record")


def summarize_archive(
    archive_df: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Apply `summarize` to archived files' records. It must process each file independently."""
    return summarize_by_size(
        archive_df,
        lambda small_df: summarize(explode_records(small_df)),
        lambda large_listing: summarize(split_files(large_listing, range_bytes)),
        range_bytes,
    )


def summarize_by_size(
    archive_df: DataFrame,
    summarize_small: Callable[[DataFrame], DataFrame],
    summarize_large: Callable[[Listing], DataFrame],
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Summarize small bodies directly, and large ones after extracting them to scratch files.

    The first pass observes the maximum body size, so extraction is skipped if all bodies are small.
    """
    size = F.octet_length("body")
    summary_df, metrics = materialize_observing(
        archive_df,
        lambda df: summarize_small(df.where(size <= range_bytes)),
        largest=F.max(size),
    )
    if metrics["largest"] <= range_bytes:
        return summary_df
    spark = archive_df.sparkSession
    locations = unpack_archive(
        archive_df.where(size > range_bytes), create_work_folder(spark, "large")
    )
    return union_all([summary_df, summarize_large(list_feed_files(spark, locations))])
