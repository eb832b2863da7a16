"""Trace ledger rows back to their source delivery, files and raw records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.plans.intake.deliveries import staged_deliveries
from duebook.schema import DELIVERY_KEY
from duebook.sinks.staging import StagingTable
from duebook.sources.landing import Listing, list_feed_files, unpack_archive
from duebook.sources.scratch import create_work_folder, write_and_read
from duebook.sources.tables import read_balanced

_LINEAGE_COLUMNS = (
    *DELIVERY_KEY,
    "file_id AS base_file_id",
    "record_pos AS base_record_pos",
    "entry_pos AS base_entry_pos",
    "pay_source.file_id AS pay_file_id",
    "pay_source.record_pos AS pay_record_pos",
    "ext_source.file_id AS ext_file_id",
    "ext_source.record_pos AS ext_record_pos",
    "ext_source.entry_pos AS ext_entry_pos",
)


def trace_lineage(listing: Listing, path: str) -> DataFrame:
    """Write the lineage of each ledger row produced by the listed files to a new table.

    Lineage points to the last delivery that inserted or updated the row. A delivery that resends
    it unchanged advances `seen_run_no` and `seen_delivery_id`, but not `write_count`. Each window
    partition holds one row per delivery.
    """
    spark = listing.files.sparkSession
    folder = create_work_folder(spark, "lineage")
    history_window = Window.partitionBy("row_key").orderBy(*DELIVERY_KEY)
    delivery_key = F.struct(*DELIVERY_KEY)
    sources = F.struct("row_hash", *map(F.expr, _LINEAGE_COLUMNS))
    with staged_deliveries(
        listing, StagingTable(spark, f"{folder}/staging"), folder
    ) as staged:
        lineage = (
            staged.batches(("pay_source", "ext_source"))
            .withColumn(
                "writes",
                ~F.equal_null("row_hash", F.lag("row_hash").over(history_window)),
            )
            .groupBy("row_key")
            .agg(
                F.max_by(sources, F.when(F.col("writes"), delivery_key)).alias(
                    "sources"
                ),
                F.count_if("writes").alias("write_count"),
                *(
                    F.max(delivery_key)[name].alias(f"seen_{name}")
                    for name in DELIVERY_KEY
                ),
            )
            .select(
                "row_key", "sources.*", "write_count", "seen_run_no", "seen_delivery_id"
            )
        )
        return write_and_read(lineage, path)


def ledger_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source delivery, files and records of each ledger row built from the archive."""
    folder = create_work_folder(spark, "trace")
    locations = unpack_archive(read_balanced(spark, data_dir, "feed_files"), folder)
    return trace_lineage(list_feed_files(spark, locations), f"{folder}/lineage")
