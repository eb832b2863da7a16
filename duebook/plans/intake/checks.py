"""Validate feed files and deliveries before loading.

These checks run on archived files (rows with a `body` column). Files in folders get the same
validation results at load time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.columns import any_of
from duebook.operators.joins import skew_join
from duebook.schema import DELIVERY_KEY, FEEDS
from duebook.sources.envelopes import OK
from duebook.sources.feed_files import summarize_archive
from duebook.sources.landing import FILE_COLUMNS
from duebook.sources.records import decode_records, fault_names
from duebook.sources.scratch import materialize, create_work_folder, write_and_read
from duebook.sources.tables import read_balanced, read_table

ACCEPTED = "accepted"


def quarantine(files: DataFrame, path: str) -> DataFrame:
    """Write invalid records to a new table at `path`, one row per record and fault.

    `record_json` holds the record as it was read, so its numbers appear as quoted strings.
    """

    def select_invalid_records(records: DataFrame) -> DataFrame:
        decoded = decode_records(records.withColumn("original", F.col("record")))
        return decoded.where(F.col("faults") != 0).select(
            "file_id",
            "record_pos",
            F.explode(fault_names(F.col("faults"))).alias("fault"),
            "feed",
            F.to_json("original").alias("record_json"),
        )

    return write_and_read(summarize_archive(files, select_invalid_records), path)


def check_files(files: DataFrame) -> DataFrame:
    """Return each file's metadata, `status` and `record_count` (null for a malformed file)."""
    record_count = F.when(F.col("status") == OK, F.count("record_pos")).alias(
        "record_count"
    )
    return summarize_archive(
        files,
        lambda records: records.groupBy(*FILE_COLUMNS, "status").agg(record_count),
    )


def assess_files(decoded: DataFrame) -> DataFrame:
    """Return each file's status, record count, invalid record count and fault types."""
    return decoded.groupBy(*FILE_COLUMNS, "status").agg(
        F.count("record_pos").alias("record_count"),
        F.count_if(F.col("faults") != 0).alias("bad_records"),
        fault_names(F.bit_or("faults")).alias("faults"),
    )


def assess_deliveries(file_results: DataFrame) -> DataFrame:
    """Aggregate file results per delivery, accepting it only if it has all three feeds, all valid."""
    outcome = (
        F.when(
            any_of(~F.bool_or(F.col("feed") == feed) for feed in FEEDS), "incomplete"
        )
        .when(F.bool_or(F.col("status") != OK), "broken_file")
        .when(F.sum("bad_records") > 0, "bad_record")
        .otherwise(ACCEPTED)
    )
    return file_results.groupBy(*DELIVERY_KEY).agg(
        outcome.alias("outcome"),
        F.count("*").alias("file_count"),
        F.sum("record_count").alias("record_count"),
        F.sum("bad_records").alias("bad_records"),
        F.max("received_at").alias("received_at"),
    )


def find_resent_files(files: DataFrame) -> DataFrame:
    """Find files that duplicate an earlier file of the same feed, along with the original's id.

    A duplicate within one delivery is harmless. In a later delivery it is usually a stale export,
    which would revert the ledger to an earlier state. Bodies are hashed to avoid shuffling them.
    """
    content_key = ["feed", "digest"]
    hashed_files = materialize(
        files.select(*FILE_COLUMNS, F.sha2("body", 256).alias("digest"))
    )
    first_file = F.min(
        F.struct("received_at", "file_id", F.struct(*DELIVERY_KEY).alias("delivery"))
    )
    return (
        skew_join(
            hashed_files,
            hashed_files.groupBy(*content_key).agg(first_file.alias("first")),
            content_key,
        )
        .where(F.col("file_id") != F.col("first.file_id"))
        .select(
            "file_id",
            *DELIVERY_KEY,
            "feed",
            F.col("first.file_id").alias("first_file_id"),
            (F.struct(*DELIVERY_KEY) == F.col("first.delivery")).alias("same_delivery"),
        )
    )


def resent_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived files that duplicate an earlier file's content."""
    return find_resent_files(read_table(spark, data_dir, "feed_files"))


def check_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived file's status ('ok', 'bad_json' or 'bad_data') and record count."""
    file_results = check_files(read_balanced(spark, data_dir, "feed_files"))
    return file_results.select("file_id", "feed", "status", "record_count")


def validate_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that violate the staging schema and read back their faults."""
    path = f"{create_work_folder(spark, 'quarantine')}/records"
    return quarantine(read_balanced(spark, data_dir, "feed_files"), path).drop(
        "record_json"
    )


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's validation outcome: accepted, or the rejection reason."""
    archive = read_balanced(spark, data_dir, "feed_files")
    file_results = summarize_archive(
        archive, lambda records: assess_files(decode_records(records))
    )
    return assess_deliveries(file_results).drop("received_at")
