"""Combine BASE, PAY and EXT rows into ledger rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.columns import all_not_null, any_of
from duebook.functions.digests import key_text, row_hash, row_key, with_digests
from duebook.functions.money import prorate, round_to_cents, to_money
from duebook.functions.text import fold
from duebook.operators.joins import skew_join
from duebook.operators.lanes import apply_bucketed, get_bucket_columns
from duebook.operators.latest import keep_last_per_key
from duebook.plans.load.rows import (
    FEED_TABLE_ORIGIN,
    RecordOrigin,
    FlattenedFeeds,
    flatten_feeds,
)
from duebook.schema import BILL_KEY, BUSINESS_COLUMNS, INSTALLMENT_KEY
from duebook.sources.tables import read_feeds, read_ledger

# `bill_id` comes first so that most sort comparisons are resolved by the leading column alone.
_INSTALLMENT_JOIN_KEY = ("bill_id", "installment_id", "company_id")
CATEGORY_JOIN_KEY = ("match_cost_center", "match_category")

# Each column independently falls back to the statement when it is null in the installment record.
FALLBACK_COLUMNS = (
    "customer_id",
    "customer_name",
    "customer_tax_id",
    "document_number",
    "issue_date",
    "due_date",
)

_PAYMENT_COLUMNS = (
    "net_amount",
    "addition_amount",
    "discount_amount",
    "settled_date",
    "account_number",
)
_STATEMENT_COLUMNS = (*FALLBACK_COLUMNS, "statement_net", "statement_date")
_PROVENANCE_COLUMNS = ("settled_from", "filled", "pay_source", "ext_source")


def bill_partition_key() -> Column:
    """Return the company and bill prefix of the key text, so equal row keys share a partition."""
    return F.substring_index(key_text(), "|", len(BILL_KEY))


def apply_partitioned_by_bill(
    transform: Callable[..., DataFrame], rows: FlattenedFeeds, *other_dfs: DataFrame
) -> DataFrame:
    """Apply `transform(rows, *other_dfs)` with a single shuffle, partitioned by bill.

    `transform` must only combine rows within an installment or row key. `other_dfs` must include
    the category key, as BASE rows do. PAY and EXT rows with an incomplete installment key can
    never match, so they are filtered out first.
    """
    bill_key = F.concat_ws("|", *BILL_KEY)
    has_complete_key = all_not_null(INSTALLMENT_KEY)
    return apply_bucketed(
        lambda base, pay, ext, *rest: transform(FlattenedFeeds(base, pay, ext), *rest),
        (rows.base, bill_partition_key()),
        (rows.pay.where(has_complete_key), bill_key),
        (rows.ext.where(has_complete_key), bill_key),
        *((df, bill_partition_key()) for df in other_dfs),
    )


def with_category_join_key(rows: DataFrame) -> DataFrame:
    """Add normalized cost center and category columns for joining the two feeds.

    The feeds use null interchangeably with -1 and empty strings, and differ in case, accents and
    whitespace.
    """
    return rows.withColumns(
        {
            "match_cost_center": F.coalesce("cost_center_id", F.lit(-1)),
            "match_category": F.coalesce(fold("category_id"), F.lit("")),
        }
    )


def join_payments(
    base: DataFrame, pay: DataFrame, origin: RecordOrigin = FEED_TABLE_ORIGIN
) -> DataFrame:
    """Add a `pay` struct with the latest PAY row for the same load, installment and category."""
    join_key = [
        *_INSTALLMENT_JOIN_KEY,
        *origin.load,
        *get_bucket_columns(base),
        *CATEGORY_JOIN_KEY,
    ]
    order_by = [*origin.record, "group_pos"]
    candidates = with_category_join_key(pay.where(all_not_null(INSTALLMENT_KEY)))
    latest = keep_last_per_key(
        candidates.select(*join_key, *order_by, *_PAYMENT_COLUMNS), join_key, order_by
    )
    payment_structs = latest.select(
        *join_key, _struct_with_source(_PAYMENT_COLUMNS, order_by).alias("pay")
    )
    return skew_join(with_category_join_key(base), payment_structs, join_key).drop(
        *CATEGORY_JOIN_KEY
    )


def join_statements(
    base: DataFrame, ext: DataFrame, origin: RecordOrigin = FEED_TABLE_ORIGIN
) -> DataFrame:
    """Add an `ext` struct with the latest EXT row for the same load and installment."""
    join_key = [*_INSTALLMENT_JOIN_KEY, *origin.load, *get_bucket_columns(base)]
    order_by = [*origin.record, "entry_pos"]
    candidates = ext.where(all_not_null(INSTALLMENT_KEY))
    latest = keep_last_per_key(
        candidates.select(*join_key, *order_by, *_STATEMENT_COLUMNS), join_key, order_by
    )
    return skew_join(
        base,
        latest.select(
            *join_key, _struct_with_source(_STATEMENT_COLUMNS, order_by).alias("ext")
        ),
        join_key,
    )


def _struct_with_source(
    value_columns: Sequence[str], source_columns: Sequence[str]
) -> Column:
    return F.struct(*value_columns, F.struct(*source_columns).alias("source"))


def build_ledger(
    rows: FlattenedFeeds, origin: RecordOrigin = FEED_TABLE_ORIGIN
) -> DataFrame:
    """Build one ledger row per BASE row, whether paid or unpaid.

    Settlements come from the payment feed; without a PAY row, the statement total is prorated to
    the category. PAY and EXT rows are deduplicated by join key first to prevent fan-out.
    `settled_from` records which source was used, `filled` whether the statement supplied a missing
    attribute, and `pay_source` and `ext_source` which rows were joined.
    """
    joined = join_statements(
        join_payments(rows.base, rows.pay, origin), rows.ext, origin
    )
    settled_amount = F.coalesce(
        "pay.net_amount", prorate("ext.statement_net", "rate", origin.money)
    )
    derived_columns = {
        **{name: F.coalesce(name, f"ext.{name}") for name in FALLBACK_COLUMNS},
        "original_allocated": prorate("original_amount", "rate", origin.money),
        "balance_allocated": prorate("balance_amount", "rate", origin.money),
        "settled_amount": settled_amount,
        "settled_date": F.coalesce("pay.settled_date", "ext.statement_date"),
        "addition_amount": to_money("pay.addition_amount"),
        "discount_amount": to_money("pay.discount_amount"),
        "net_amount": settled_amount,
        "account_number": F.col("pay.account_number"),
        "settled_from": F.when(F.isnotnull("pay"), "payment").when(
            F.isnotnull("ext"), "statement"
        ),
        "filled": any_of(
            F.isnull(name) & F.isnotnull(f"ext.{name}") for name in FALLBACK_COLUMNS
        ),
        "pay_source": F.col("pay.source"),
        "ext_source": F.col("ext.source"),
    }
    bucket_columns = get_bucket_columns(rows.base)
    return joined.withColumns(derived_columns).select(
        *origin.record,
        "entry_pos",
        *origin.load,
        *bucket_columns,
        *BUSINESS_COLUMNS,
        *_PROVENANCE_COLUMNS,
    )


def last_per_row_key(
    ledger: DataFrame,
    order_by: Sequence[str],
    columns: Sequence[str] = (),
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Keep the latest row per row key and `extra_keys`.

    The result includes `key_text`, `row_key`, `row_hash`, the business columns and `columns`.
    """
    key = ["key_text", *get_bucket_columns(ledger), *extra_keys]
    selected_columns = dict.fromkeys([*key, *order_by, *BUSINESS_COLUMNS, *columns])
    rows = ledger.withColumn("key_text", key_text()).select(*selected_columns)
    # Hash first: hashing all the fields `keep_last_per_key` unpacks takes exponential time to plan.
    latest = keep_last_per_key(rows.withColumn("row_hash", row_hash()), key, order_by)
    return latest.withColumn("row_key", row_key())


def deduplicate_batch_rows(
    rows: FlattenedFeeds,
    origin: RecordOrigin = FEED_TABLE_ORIGIN,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Build ledger rows and keep the latest per load and row key, using `last_per_row_key`."""
    order_by = [*origin.record, "entry_pos"]
    return last_per_row_key(build_ledger(rows, origin), order_by, columns, origin.load)


def build_batches(
    rows: FlattenedFeeds,
    origin: RecordOrigin = FEED_TABLE_ORIGIN,
    columns: tuple[str, ...] = tuple(BUSINESS_COLUMNS),
) -> DataFrame:
    """Build each load's batch: the latest row per `row_key`, with `row_hash` and `columns`."""
    latest = apply_partitioned_by_bill(
        lambda bucketed_rows: deduplicate_batch_rows(bucketed_rows, origin, columns),
        rows,
    )
    return latest.select(
        "row_key", *origin.load, *origin.record, "entry_pos", "row_hash", *columns
    )


def describe_collisions(ledger: DataFrame) -> DataFrame:
    """Report the retained row, candidate count and dropped amount per run and row key."""
    key = ["row_key", "run_no", *get_bucket_columns(ledger)]
    order_by = ["record_id", "entry_pos"]
    rows = with_digests(ledger).select(
        "run_no",
        "row_key",
        "row_hash",
        *order_by,
        "original_allocated",
        *get_bucket_columns(ledger),
    )
    versions = keep_last_per_key(
        rows,
        [*key, "row_hash"],
        order_by,
        copies=F.count("*"),
        billed=F.sum("original_allocated"),
    )
    latest = keep_last_per_key(
        versions,
        key,
        order_by,
        candidates=F.sum("copies"),
        versions=F.count("*"),
        all_billed=F.sum("billed"),
    )
    dropped_amount = round_to_cents(F.col("all_billed") - F.col("original_allocated"))
    return latest.select(
        *rows.columns,
        "candidates",
        "versions",
        dropped_amount.alias("dropped_original"),
    )


def get_latest_stored_rows(
    stored_ledger: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the stored row with the highest `ledger_id` per row key, using `last_per_row_key`."""
    return last_per_row_key(stored_ledger, ["ledger_id"], columns)


def build_initial_ledger(
    stored_ledger: DataFrame,
    columns: tuple[str, ...] = (*BUSINESS_COLUMNS, "updated_at", "inserted_at"),
) -> DataFrame:
    """Add `row_key` and `row_hash` to the stored rows, keeping the latest row per `row_key`."""
    latest = apply_bucketed(
        lambda rows: get_latest_stored_rows(rows, columns),
        (stored_ledger, bill_partition_key()),
    )
    return latest.select("row_key", "row_hash", "ledger_id", *columns)


def flat_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed, open and settled amounts per installment record and category for all runs."""
    return apply_partitioned_by_bill(
        build_ledger, flatten_feeds(read_feeds(spark, data_dir))
    ).drop(*_PROVENANCE_COLUMNS)


def ledger_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's batch, deduplicated by row key, with key collision statistics."""
    flattened = flatten_feeds(read_feeds(spark, data_dir))
    return apply_partitioned_by_bill(
        lambda rows: describe_collisions(build_ledger(rows)), flattened
    )


def ledger_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key hash and content hash of every stored ledger row."""
    return with_digests(read_ledger(spark, data_dir)).select(
        "ledger_id", "row_key", "row_hash"
    )
