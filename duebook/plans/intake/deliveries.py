"""End-to-end load: validate deliveries of JSON feed files and upsert them into the ledger."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.columns import all_not_null
from duebook.functions.money import try_to_money, weighted
from duebook.operators.joins import broadcast_if_small
from duebook.operators.union import union_all
from duebook.plans.intake.checks import ACCEPTED, assess_deliveries, assess_files
from duebook.plans.intake.ingest import FEED_FILE_ORIGIN
from duebook.plans.intake.journal import DeliveryJournal
from duebook.plans.load.combine import build_batches, build_ledger
from duebook.plans.load.refresh import open_staging
from duebook.plans.load.rows import RecordOrigin, FlattenedFeeds, flatten_feeds
from duebook.plans.load.staging import from_staged, to_staged
from duebook.schema import BUSINESS_COLUMNS, DELIVERY_KEY, FEEDS
from duebook.sinks.database import Database
from duebook.sinks.database_ledger import DatabaseLedger
from duebook.sinks.ledger import LedgerTable
from duebook.sinks.staging import StagingTable
from duebook.sources.envelopes import OK
from duebook.sources.feed_files import read_records
from duebook.sources.landing import Listing, list_feed_files, unpack_archive
from duebook.sources.records import Fault, decode_records, fault_names, feed_records
from duebook.sources.scratch import (
    materialize,
    materialize_observing,
    create_work_folder,
    write_and_read,
)
from duebook.sources.tables import Feeds, read_balanced

log = logging.getLogger(__name__)

# A sum or prorated amount that overflows becomes null here, so only its own delivery fails.
_MULTI_DELIVERY_ORIGIN = FEED_FILE_ORIGIN._replace(
    load=DELIVERY_KEY, money=try_to_money
)
# A single delivery's batch is grouped by row key only, so the upsert reuses that shuffle.
_SINGLE_DELIVERY_ORIGIN = _MULTI_DELIVERY_ORIGIN._replace(
    record=(*DELIVERY_KEY, *FEED_FILE_ORIGIN.record), load=()
)


class LoadReport(NamedTuple):
    accepted: int
    rejected: int
    folder: str
    """Holds the Parquet table `outcomes`. A rejected delivery's `report` folder has `faults`."""


class StagedDeliveries(NamedTuple):
    outcomes: DataFrame
    accepted: DataFrame
    rows: FlattenedFeeds
    origin: RecordOrigin

    def batches(self, columns: tuple[str, ...]) -> DataFrame:
        """Build every accepted delivery's batch, with its `updated_at`, in one set of joins."""
        return build_batches(self.rows, self.origin, columns).join(
            self.accepted, [*DELIVERY_KEY]
        )


def load_deliveries(
    listing: Listing,
    ledger: LedgerTable | DatabaseLedger,
    staging: StagingTable,
    journal: DeliveryJournal,
    report_folder: str,
) -> LoadReport:
    """Upsert all valid deliveries into the ledger, in order, in a single commit.

    A delivery with a missing feed, a malformed file, an invalid record, or an overflowing sum or
    prorated amount is rejected without blocking the others. Deliveries the journal reports as
    unchanged are skipped but still appear in the report. The load is idempotent, even after an
    interrupted run.
    """
    pending, outcomes = listing, []
    if journal.exists() and ledger.highest_id():
        pending, *outcomes = journal.split(listing)
    if pending:
        with staged_deliveries(pending, staging, report_folder) as staged:
            batches = staged.batches(tuple(BUSINESS_COLUMNS))
            ledger.upsert_many(batches, staged.rows.row_keys(), DELIVERY_KEY)
        outcomes.append(staged.outcomes.withColumn("report", F.lit(report_folder)))
        journal.record(outcomes[-1], pending)
    saved_outcomes = write_and_read(union_all(outcomes), f"{report_folder}/outcomes")
    report = LoadReport(
        *saved_outcomes.agg(*_outcome_counts().values()).first(), report_folder
    )
    if report.rejected:
        log.error(
            "%d deliveries failed and are not loaded, see %s",
            report.rejected,
            report_folder,
        )
    return report


def _outcome_counts() -> dict[str, Column]:
    is_accepted = F.col("outcome") == ACCEPTED
    return {"accepted": F.count_if(is_accepted), "rejected": F.count_if(~is_accepted)}


@contextmanager
def staged_deliveries(
    listing: Listing, staging: StagingTable, report: str
) -> Iterator[StagedDeliveries]:
    """Stage valid deliveries for the duration of the context and report the rejected ones."""
    key = list(DELIVERY_KEY)
    decoded = materialize(decode_records(read_records(listing)), partition_by=["feed"])
    delivery_results = assess_deliveries(assess_files(decoded))
    outcomes, counts = materialize_observing(
        delivery_results, lambda df: df, **_outcome_counts()
    )
    if counts["rejected"]:
        _locate_faults(decoded, listing).write.parquet(f"{report}/faults")

    accepted = outcomes.where(F.col("outcome") == ACCEPTED)
    accepted = accepted.select(*key, F.col("received_at").alias("updated_at"))
    valid_records = decoded.join(
        broadcast_if_small(accepted, counts["accepted"]), key, "left_semi"
    )
    origin = (
        _MULTI_DELIVERY_ORIGIN if counts["accepted"] > 1 else _SINGLE_DELIVERY_ORIGIN
    )
    feeds = Feeds(
        *(
            feed_records(valid_records, feed, (*origin.record, *origin.load))
            for feed in FEEDS
        )
    )
    staging_rows = to_staged(flatten_feeds(feeds, origin)).withColumn(
        "run_id", F.lit(listing.fingerprint)
    )
    with staging.holding(staging_rows, listing.fingerprint) as staged:
        rows = from_staged(staged)
        if _may_overflow(staged):
            overflow_records = _find_overflowing_records(rows, origin)
            _locate_faults(overflow_records, listing).write.mode("append").parquet(
                f"{report}/faults"
            )
            accepted = accepted.join(overflow_records, key, "left_anti")
            failed = outcomes.join(overflow_records, key, "left_semi").withColumn(
                "outcome", F.lit("overflow")
            )
            outcomes = outcomes.join(overflow_records, key, "left_anti").unionByName(
                failed
            )
        yield StagedDeliveries(
            outcomes, broadcast_if_small(accepted, counts["accepted"]), rows, origin
        )


def _may_overflow(staged: DataFrame) -> bool:
    """Check whether a sum overflowed, or the largest amount prorated at the largest rate would."""
    amount = F.greatest(
        *map(F.abs, ("original_amount", "balance_amount", "statement_net"))
    )
    max_prorated = try_to_money(weighted(F.max(amount), F.max(F.abs("rate"))))
    return bool(
        staged.agg(F.bool_or(_has_null_sum()) | max_prorated.isNull()).first()[0]
    )


def _has_null_sum() -> Column:
    has_payment_sums = all_not_null(
        ["net_amount", "addition_amount", "discount_amount"]
    )
    record_type = F.col("record_type")
    return ((record_type == "PAY") & ~has_payment_sums) | (
        (record_type == "EXT") & F.isnull("statement_net")
    )


def _find_overflowing_records(rows: FlattenedFeeds, origin: RecordOrigin) -> DataFrame:
    """Return records whose sum or prorated amount overflows, flagged with `Fault.OVERFLOW`."""
    has_prorated_amounts = all_not_null(
        ["original_allocated", "balance_allocated", "settled_amount"]
    )
    overflow_dfs = [df.where(_has_null_sum()) for df in (rows.pay, rows.ext)]
    overflow_dfs.append(build_ledger(rows, origin).where(~has_prorated_amounts))
    records = union_all(
        [df.select(*DELIVERY_KEY, *FEED_FILE_ORIGIN.record) for df in overflow_dfs]
    )
    fault_columns = {"status": F.lit(OK), "faults": F.lit(Fault.OVERFLOW.value)}
    return materialize(records.distinct().withColumns(fault_columns))


def _locate_faults(decoded: DataFrame, listing: Listing) -> DataFrame:
    """Return one row per malformed file and per invalid record, for the sender to fix."""
    invalid_rows = decoded.where((F.col("status") != OK) | (F.col("faults") != 0))
    return invalid_rows.join(listing.files.select("file_id", "path"), "file_id").select(
        *DELIVERY_KEY,
        "path",
        "status",
        "record_pos",
        fault_names(F.col("faults")).alias("faults"),
    )


def refresh_from_files(
    spark: SparkSession,
    installments: str,
    payments: str,
    statements: str,
    ledger_path: str,
    attachments: Mapping[str, str] | None = None,
    database: Database | None = None,
) -> LoadReport:
    """Load the three feeds, each a JSON file or a directory tree of JSON files, into the ledger.

    The ledger is a table in `database` if given, otherwise a Parquet table at `ledger_path`.
    Staged rows, reports and the journal are stored under `ledger_path` either way. `attachments`
    names additional feeds included in the deliveries: they are not loaded, but a malformed one
    fails its delivery like any other file.
    """
    locations = {
        **(attachments or {}),
        **dict(zip(FEEDS, (installments, payments, statements))),
    }
    if not (ledger_path and all(locations.values())):
        raise ValueError(
            "the three feed locations and the ledger location are required"
        )
    target_id = uuid5(NAMESPACE_URL, database.url) if database else "parquet"
    return load_deliveries(
        list_feed_files(spark, locations),
        (
            DatabaseLedger(database, repeatable_ids=True)
            if database
            else LedgerTable(spark, ledger_path)
        ),
        open_staging(spark, ledger_path),
        DeliveryJournal(spark, f"{ledger_path}/deliveries/{target_id}"),
        f"{ledger_path}/reports/{uuid4()}",
    )


def refresh_ledger_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new ledger from all archived deliveries and read it back."""
    folder = create_work_folder(spark, "load")
    locations = unpack_archive(read_balanced(spark, data_dir, "feed_files"), folder)
    feed_paths = [locations.pop(feed) for feed in FEEDS]
    refresh_from_files(spark, *feed_paths, f"{folder}/ledger", attachments=locations)
    return LedgerTable(spark, f"{folder}/ledger").read()
