"""Incrementally maintain a ledger from the three streaming feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from duebook.functions.digests import row_hash
from duebook.operators.joins import skew_join
from duebook.operators.lanes import get_bucket_columns
from duebook.plans.load.combine import (
    apply_partitioned_by_bill,
    build_ledger,
    last_per_row_key,
)
from duebook.plans.load.rows import FlattenedFeeds, flatten_feeds
from duebook.plans.load.staging import from_staged, to_staged
from duebook.schema import BUSINESS_COLUMNS, RUN_KEY
from duebook.sinks.ledger import RowKeyTable
from duebook.sinks.published import AppendTable
from duebook.sources.tables import FEED_TABLE_NAMES, Feeds
from duebook.streaming.inbox import build_batch_writer, replay_tables

_ORDER_COLUMNS = ("run_no", "record_id", "entry_pos")
_COLUMNS = {
    "row_key": "string",
    "run_no": "bigint",
    "record_id": "bigint",
    "entry_pos": "int",
    **BUSINESS_COLUMNS,
}


def maintain_ledger(
    installments: DataFrame, payments: DataFrame, statements: DataFrame, folder: str
) -> DataStreamWriter:
    """Build the stream writer that upserts into the ledger read by `read_streamed_ledger`.

    A payment may arrive before or long after its installment, so all flattened rows are retained.
    Each micro-batch rebuilds only the affected installments. A rebuilt row replaces the existing
    ledger row unless the existing row comes from a later run or record.
    """
    staged_df = to_staged(flatten_feeds(Feeds(installments, payments, statements)))
    return build_batch_writer(
        staged_df, folder, lambda df, batch_id: _upsert(df, batch_id, folder)
    )


def read_streamed_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ledger and compute `row_hash`, which is not stored because upserts use arrival order."""
    ledger_df = _open_ledger_table(spark, folder).read()
    return ledger_df.select(
        "row_key", "run_no", row_hash().alias("row_hash"), *BUSINESS_COLUMNS
    )


def _open_ledger_table(spark: SparkSession, folder: str) -> RowKeyTable:
    return RowKeyTable(spark, f"{folder}/ledger", _COLUMNS)


def _upsert(batch_df: DataFrame, batch_id: int, folder: str) -> None:
    spark = batch_df.sparkSession
    staging_table = AppendTable(
        spark, f"{folder}/arrived", cluster_by=[*RUN_KEY, "record_id"]
    )
    staging_table.write(batch_df, batch_id)

    new_df = staging_table.last_write()
    candidates = from_staged(staging_table.read_for(new_df.select(*RUN_KEY)))
    rebuilt_df = apply_partitioned_by_bill(
        _rebuild_affected_rows, candidates, new_df
    ).select(*_COLUMNS)

    ledger_table = _open_ledger_table(spark, folder)
    ledger_table.make_room(new_df.count())
    existing_df = ledger_table.read_for(candidates.row_keys()).select(
        "row_key", F.struct(*_ORDER_COLUMNS).alias("held")
    )
    upserts_df = (
        ledger_table.aligned(rebuilt_df)
        .join(existing_df, "row_key", "left")
        .where(F.isnull("held") | (F.struct(*_ORDER_COLUMNS) >= F.col("held")))
    )
    ledger_table.write(upserts_df.drop("held"), batch_id)


def _rebuild_affected_rows(candidates: FlattenedFeeds, fresh: DataFrame) -> DataFrame:
    """Return the latest ledger row per row key for the installments that appear in `fresh`."""
    join_keys = [*RUN_KEY, *get_bucket_columns(fresh)]
    keys_df = fresh.select(*join_keys).distinct()
    # Use an inner join: Spark would push a semi-join below the bucketing step, adding a shuffle.
    affected_feeds = FlattenedFeeds(
        *(
            skew_join(df, keys_df, join_keys, "inner", nulls_match=True)
            for df in candidates
        )
    )
    return last_per_row_key(build_ledger(affected_feeds), _ORDER_COLUMNS)


def stream_ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three feeds into a new ledger and return it."""
    folder = replay_tables(spark, data_dir, maintain_ledger, *FEED_TABLE_NAMES)
    return read_streamed_ledger(spark, folder)
