"""Upsert runs of the decoded feeds into a Parquet ledger."""

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.digests import DIGEST_COLUMNS, with_digests
from duebook.plans.load.combine import build_batches, build_initial_ledger
from duebook.plans.load.rows import RecordOrigin, flatten_feeds
from duebook.plans.load.staging import checked, from_staged, to_staged, under_run_ids
from duebook.schema import LEDGER_COLUMNS
from duebook.sinks.ledger import LedgerTable
from duebook.sinks.staging import StagingTable
from duebook.sources.scratch import materialize, create_work_folder
from duebook.sources.tables import (
    Feeds,
    Run,
    read_feeds,
    read_ledger,
    read_runs,
    read_balanced,
)

log = logging.getLogger(__name__)

_SINGLE_RUN_ORIGIN = RecordOrigin(record=("record_id",), load=())
_STAGED_RUNS_ORIGIN = _SINGLE_RUN_ORIGIN._replace(load=("run_id",))


def open_staging(spark: SparkSession, ledger_path: str) -> StagingTable:
    """Return the staging table for the ledger at `ledger_path`."""
    return StagingTable(spark, f"{ledger_path}/staging")


def apply_run(
    spark: SparkSession, feeds: Feeds, run: Run, ledger_path: str
) -> LedgerTable:
    """Upsert one run of the feeds into the ledger at `ledger_path`, creating it if absent."""
    ledger = LedgerTable(spark, ledger_path)
    upsert_run(feeds, run, ledger, open_staging(spark, ledger_path))
    return ledger


def upsert_run(
    feeds: Feeds, run: Run, ledger: LedgerTable, staging: StagingTable
) -> None:
    """Stage the run's rows, then atomically commit those that are new or changed.

    Any error, such as a value that does not fit its column, leaves the ledger unchanged. The
    upsert is idempotent: an interrupted run can be retried, and replaying a finished run is a no-op.
    """
    staging_rows = to_staged(flatten_feeds(feeds.of_runs([run]), _SINGLE_RUN_ORIGIN))
    staging_rows = checked(staging_rows.withColumn("run_id", F.lit(run.run_id)))
    with staging.holding(staging_rows, run.run_id) as staged:
        flattened = from_staged(staged)
        batch = build_batches(flattened, _SINGLE_RUN_ORIGIN).withColumn(
            "updated_at", F.lit(run.started_at)
        )
        ledger.upsert(batch, flattened.row_keys())
    log.info("run %s is ledger version %d", run.run_id, ledger.version)


def apply_all_runs(spark: SparkSession, data_dir: str, ledger_path: str) -> LedgerTable:
    """Seed a ledger from the stored one and apply every run in the run calendar in order.

    The feeds are staged and joined once for all runs while a background thread seeds the ledger.
    Each run is a separate commit. A value that does not fit its column raises before any run commits.
    """
    ledger = LedgerTable(spark, ledger_path)
    runs = read_runs(spark, data_dir)
    initial_ledger = build_initial_ledger(
        read_balanced(spark, data_dir, "stored_ledger")
    )
    with ThreadPoolExecutor(1) as pool:
        seed_future = pool.submit(ledger.seed, initial_ledger)
        staging_rows = checked(
            under_run_ids(to_staged(flatten_feeds(read_feeds(spark, data_dir))), runs)
        )
        with open_staging(spark, ledger_path).holding(
            staging_rows, *(r.run_id for r in runs)
        ) as staged:
            # Recompute the digests after materializing, since they are larger than the rest of the row.
            without_digests = build_batches(
                from_staged(staged), _STAGED_RUNS_ORIGIN
            ).drop(*DIGEST_COLUMNS)
            batches = with_digests(materialize(without_digests, ["run_id"]))
            seed_future.result()
            for run in runs:
                batch = batches.where(F.col("run_id") == run.run_id)
                ledger.upsert(
                    batch.withColumn("updated_at", F.lit(run.started_at)), batch
                )
                log.info("run %s is ledger version %d", run.run_id, ledger.version)
    return ledger


def refresh_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger after all runs. `stored_id` is `ledger_id` for pre-existing rows, else null."""
    ledger = apply_all_runs(spark, data_dir, create_work_folder(spark, "ledger"))
    max_stored_id = read_ledger(spark, data_dir).select(F.max("ledger_id")).scalar()
    stored_id = F.when(F.col("ledger_id") <= max_stored_id, F.col("ledger_id"))
    row_key, row_hash, ledger_id, *other_columns = LEDGER_COLUMNS
    return ledger.read().select(
        row_key, row_hash, ledger_id, stored_id.alias("stored_id"), *other_columns
    )
