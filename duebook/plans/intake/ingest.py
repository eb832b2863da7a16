"""Load one feed's JSON files into staging, accepting or rejecting each file as a whole."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.operators.joins import skew_join, broadcast_if_small
from duebook.operators.union import union_all
from duebook.plans.intake.checks import assess_files
from duebook.plans.load.rows import (
    RecordOrigin,
    flatten_installments,
    flatten_payments,
    flatten_statements,
)
from duebook.plans.load.staging import from_staged, to_staged
from duebook.schema import FEEDS, RECORD_TYPES
from duebook.sinks.staging import StagingTable
from duebook.sources.envelopes import OK
from duebook.sources.feed_files import read_records
from duebook.sources.landing import Listing, list_feed_files, unpack_archive
from duebook.sources.records import decode_records, feed_records
from duebook.sources.scratch import materialize, create_work_folder, write_and_read
from duebook.sources.tables import read_balanced

log = logging.getLogger(__name__)

# Raw receipt dates may include a time of day, so order by the date string to find the latest.
FEED_FILE_ORIGIN = RecordOrigin(
    ("file_id", "record_pos"), ("run_no",), receipt_order="payment_date_text"
)

_FLATTENERS_BY_FEED = dict(
    zip(FEEDS, (flatten_installments, flatten_payments, flatten_statements))
)


def ingest_feed(
    spark: SparkSession, feed: str, location: str, staging_path: str, rejects_path: str
) -> DataFrame:
    """Stage the rows of a feed's valid files and read them back.

    A file that is malformed or has any invalid record is skipped and reported, with the reason,
    in a new table at `rejects_path`. All feeds and deliveries of a run share the run id
    `run-<run_no>`. Only rows previously staged from the same files are replaced.
    """
    listing = list_feed_files(spark, {feed: location})
    decoded = materialize(decode_records(read_records(listing), [feed]))
    is_invalid = (F.col("status") != OK) | (F.col("bad_records") > 0)
    rejected_files = write_and_read(
        assess_files(decoded).where(is_invalid), rejects_path
    )
    if rejected_count := rejected_files.count():
        log.warning(
            "%d %s files were rejected, see %s", rejected_count, feed, rejects_path
        )

    files = listing.files.select("file_id", "file_key")
    valid_files = broadcast_if_small(
        files.join(rejected_files, "file_id", "left_anti"), listing.count
    )
    origin = FEED_FILE_ORIGIN._replace(record=("file_key", *FEED_FILE_ORIGIN.record))
    valid_records = skew_join(decoded, valid_files, ["file_id"], "inner")
    rows = _FLATTENERS_BY_FEED[feed](
        feed_records(valid_records, feed, keep=(*origin.record, *origin.load)), origin
    )

    feed_index = FEEDS.index(feed)
    staged = _replace_staged_rows(
        StagingTable(spark, staging_path), RECORD_TYPES[feed_index], rows, listing
    )
    return from_staged(staged)[feed_index].select(*rows.drop("file_key").columns)


def _replace_staged_rows(
    staging: StagingTable, record_type: str, new_rows: DataFrame, listing: Listing
) -> DataFrame:
    """Replace the listed files' staged rows with `new_rows` and read them back."""
    run_id = F.concat(F.lit("run-"), "run_no")
    run_ids = [row[0] for row in listing.files.select(run_id).distinct().collect()]
    file_keys = broadcast_if_small(listing.files.select("file_key"), listing.count)

    def read_staged_rows(join_type: str) -> DataFrame:
        run_rows = staging.read(record_type=record_type).where(
            F.col("run_id").isin(run_ids)
        )
        return skew_join(run_rows, file_keys, ["file_key"], join_type)

    new_rows = to_staged({record_type: new_rows}).withColumn("run_id", run_id)
    retained_dfs = [read_staged_rows("left_anti")] if staging.exists() else []
    staging.stage(union_all([new_rows, *retained_dfs]), run_ids, [record_type])
    return read_staged_rows("left_semi")


def _ingest_archived(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    folder = create_work_folder(spark, "ingest")
    archive = read_balanced(spark, data_dir, "feed_files").where(F.col("feed") == feed)
    location = unpack_archive(archive, folder)[feed]
    return ingest_feed(spark, feed, location, f"{folder}/staging", f"{folder}/rejects")


def ingest_installment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the archived installment files and return their BASE rows."""
    return _ingest_archived(spark, data_dir, "installments")


def ingest_payment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the archived payment files and return their PAY rows."""
    return _ingest_archived(spark, data_dir, "payments")


def ingest_statement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the archived statement files and return their EXT rows."""
    return _ingest_archived(spark, data_dir, "statements")
