"""Ledger change tracking. All runs are traced in one pass, without writing a ledger."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.columns import all_not_null
from duebook.functions.digests import key_text, row_key
from duebook.functions.money import null_as_zero, round_to_cents
from duebook.operators.joins import skew_join
from duebook.operators.lanes import get_bucket_columns
from duebook.operators.upsert import with_row_before
from duebook.plans.load.combine import (
    deduplicate_batch_rows,
    apply_partitioned_by_bill,
    get_latest_stored_rows,
)
from duebook.plans.load.rows import FlattenedFeeds, flatten_feeds
from duebook.schema import BUSINESS_COLUMNS, CATEGORY_KEY, INSTALLMENT_KEY
from duebook.sources.tables import Feeds, read_feeds, read_runs, read_balanced


def trace_runs(
    stored: DataFrame,
    feeds: Feeds,
    tracked_columns: tuple[str, ...],
    extra_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Return stored (null `run_no`) and batch rows, with prior `tracked_columns` values in `old`."""

    def add_previous_values(
        flattened: FlattenedFeeds, stored_rows: DataFrame
    ) -> DataFrame:
        batches = deduplicate_batch_rows(flattened, columns=extra_columns)
        key = ["key_text", *get_bucket_columns(stored_rows)]
        return with_row_before(
            get_latest_stored_rows(stored_rows), batches, "run_no", tracked_columns, key
        )

    return apply_partitioned_by_bill(
        add_previous_values, flatten_feeds(feeds), stored
    ).select(
        "row_key",
        "run_no",
        "record_id",
        "entry_pos",
        "row_hash",
        *tracked_columns,
        *extra_columns,
        "old",
    )


def classify_actions(stored: DataFrame, feeds: Feeds) -> DataFrame:
    """Classify each batch row as insert, update or unchanged, with balance and settled deltas."""
    action = (
        F.when(F.isnull("old"), "insert")
        .when(F.col("old.row_hash") == F.col("row_hash"), "unchanged")
        .otherwise("update")
    )
    delta_columns = {
        "balance_allocated": "balance_change",
        "settled_amount": "settled_change",
    }
    return (
        trace_runs(stored, feeds, tuple(delta_columns))
        .where(F.isnotnull("run_no"))
        .select(
            "run_no",
            "row_key",
            action.alias("action"),
            F.col("old.row_hash").alias("old_hash"),
            F.col("row_hash").alias("new_hash"),
            *(
                round_to_cents(null_as_zero(name) - null_as_zero(f"old.{name}")).alias(
                    alias
                )
                for name, alias in delta_columns.items()
            ),
        )
    )


def column_differences() -> Column:
    """Build an array of a `trace_runs` row's changed business columns, with values as strings."""
    changes = (
        f"IF({name} <=> old.{name}, NULL, struct('{name}' AS column_name, "
        f"string(old.{name}) AS old_value, string({name}) AS new_value))"
        for name in BUSINESS_COLUMNS
    )
    return F.array_compact(F.array(*map(F.expr, changes)))


def list_column_changes(stored: DataFrame, feeds: Feeds) -> DataFrame:
    """Return one row per update and changed business column, with old and new values as strings."""
    return (
        trace_runs(stored, feeds, tuple(BUSINESS_COLUMNS))
        .where(F.col("old.row_hash") != F.col("row_hash"))
        .withColumn("changes", column_differences())
        .select("run_no", "row_key", F.inline("changes"))
    )


def find_settlement_resets(stored: DataFrame, feeds: Feeds) -> DataFrame:
    """Find updates that reduce a positive settled amount, classified by the new amount's source.

    Runs overwrite amounts rather than accumulating them, so an installment resent without its
    payments reverts to the statement amount or to unpaid.
    """
    old_settled = F.col("old.settled_amount")
    cause = (
        F.when(F.col("settled_from") == "payment", "payment_lower")
        .when(F.col("settled_from") == "statement", "statement_only")
        .otherwise("no_match")
    )
    tracked_columns = ("settled_amount", "settled_date")
    extra_columns = (*INSTALLMENT_KEY, "settled_from")
    return (
        trace_runs(stored, feeds, tracked_columns, extra_columns)
        .where(F.col("old.row_hash") != F.col("row_hash"))
        .where((old_settled > 0) & (F.col("settled_amount") < old_settled))
        .select(
            "run_no",
            "row_key",
            *INSTALLMENT_KEY,
            old_settled.alias("old_settled"),
            F.col("settled_amount").alias("new_settled"),
            F.col("old.settled_date").alias("old_date"),
            F.col("settled_date").alias("new_date"),
            cause.alias("cause"),
        )
    )


def find_stale_rows(stored: DataFrame, feeds: Feeds) -> DataFrame:
    """Find final ledger rows missing from the latest run that included their installment.

    Loads never delete, so after a reclassification these rows double-count the amount. Hashes do
    not compress, so rows are grouped by the unhashed key and only stale rows are hashed.
    """
    columns = (*CATEGORY_KEY, "original_allocated", "balance_allocated")
    write_order = F.when(~F.equal_null("row_hash", "old.row_hash"), F.struct("run_no"))
    final_rows = (
        trace_runs(stored, feeds, columns)
        .groupBy(key_text())
        .agg(
            F.max_by(F.struct(*columns), write_order).alias("row"),
            F.max("run_no").alias("carried"),
        )
        .select("row.*", "carried")
    )
    latest_runs = (
        feeds.installments.where(all_not_null(INSTALLMENT_KEY))
        .groupBy(*INSTALLMENT_KEY)
        .agg(F.max("run_no").alias("last_run_no"))
    )
    return (
        skew_join(final_rows, latest_runs, INSTALLMENT_KEY, "inner")
        .where(~F.equal_null("carried", "last_run_no"))
        .select(row_key().alias("row_key"), *columns, "last_run_no")
    )


def read_stored_and_feeds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Feeds]:
    """Read the stored ledger and the feed records for the runs in the run calendar."""
    feeds = read_feeds(spark, data_dir).of_runs(read_runs(spark, data_dir))
    return read_balanced(spark, data_dir, "stored_ledger"), feeds


def upsert_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the upsert action for each ledger row in each run."""
    return classify_actions(*read_stored_and_feeds(spark, data_dir))


def ledger_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column-level audit trail of changes per row and run."""
    return list_column_changes(*read_stored_and_feeds(spark, data_dir))


def settlement_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ledger rows whose settled amount decreased in a run."""
    return find_settlement_resets(*read_stored_and_feeds(spark, data_dir))


def stale_category_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ledger rows that became stale when their installment was reclassified."""
    return find_stale_rows(*read_stored_and_feeds(spark, data_dir))
