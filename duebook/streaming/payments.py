"""Streaming jobs that deduplicate receipts and match payments to installments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from duebook.functions.arrays import group_elements
from duebook.functions.columns import all_not_null
from duebook.functions.money import sum_decimal_array, null_as_zero
from duebook.operators.joins import skew_join
from duebook.operators.union import union_all
from duebook.plans.latest import select_receipt_fields
from duebook.schema import CASH, CASH_TOTAL, INSTALLMENT_KEY, RUN_KEY
from duebook.sinks.published import KeyedTable
from duebook.streaming.inbox import build_batch_writer, replay_tables

_KEY_SCHEMA = "company_id bigint, bill_id bigint, installment_id bigint"
_RECEIPT_SCHEMA = f"{_KEY_SCHEMA}, payment_date date, account_number string, net_amount {CASH}, occurrence int"
_COUNTERPART_SCHEMA = f"""run_no bigint, {_KEY_SCHEMA}, partner_count bigint,
    partner struct<installment_record_id: bigint, customer_id: bigint, due_date: date>"""
_PAYMENT_COLUMNS = ("record_id", *RUN_KEY, "received")


def emit_new_receipts(payments: DataFrame, folder: str) -> DataStreamWriter:
    """Build the stream writer that appends each receipt once, even if its history is resent.

    Receipts have no ID, so the deduplication key is the installment, date, account, amount and
    `occurrence`. The occurrence numbers identical receipts within a record, which preserves two
    identical payments. Seen receipts are tracked in streaming state, so start the job with
    `inbox.start`. Read the output with `read_receipts`.
    """
    receipts = select_receipt_fields("payment_date", "account_number", "net_amount")
    return (
        payments.where(all_not_null(INSTALLMENT_KEY))
        .select(
            *INSTALLMENT_KEY,
            F.explode(group_elements(receipts, lambda r: r)).alias("equal"),
        )
        .select(*INSTALLMENT_KEY, F.posexplode("equal").alias("pos", "receipt"))
        .select(*INSTALLMENT_KEY, "receipt.*", (F.col("pos") + 1).alias("occurrence"))
        .dropDuplicates()
        .writeStream.format("parquet")
        .options(path=f"{folder}/receipts", checkpointLocation=f"{folder}/progress")
    )


def read_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_RECEIPT_SCHEMA).parquet(f"{folder}/receipts")


def match_payments(
    payments: DataFrame, installments: DataFrame, folder: str
) -> DataStreamWriter:
    """Build the stream writer that matches payments to installments, whichever arrives first.

    Installment records are aggregated to one row per run and key before the join, so duplicate
    keys on both sides cannot cause fan-out. Read the output with `read_matches`.
    """
    received = sum_decimal_array("receipts.net_amount").cast(CASH_TOTAL)
    installment_expr = (
        "struct(record_id AS installment_record_id, client_id AS customer_id, due_date)"
    )
    combined_df = union_all(
        [
            payments.withColumn("received", received).select(*_PAYMENT_COLUMNS),
            installments.where(all_not_null(RUN_KEY)).selectExpr(
                *RUN_KEY, f"{installment_expr} AS partner"
            ),
        ]
    )
    return build_batch_writer(
        combined_df, folder, lambda df, batch_id: _match_batch(df, batch_id, folder)
    )


def read_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return all payment records, each 'matched' to its latest installment record or in 'suspense'."""
    return (
        _open_matches_table(spark, folder)
        .read()
        .select(
            "record_id",
            "run_no",
            F.when(F.isnull("partner"), "suspense")
            .otherwise("matched")
            .alias("status"),
            null_as_zero("partner_count").alias("partner_count"),
            "partner.*",
            "received",
        )
    )


def _open_matches_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = f"record_id bigint, received {CASH_TOTAL}, {_COUNTERPART_SCHEMA}"
    return KeyedTable(
        spark, f"{folder}/matches", ["record_id"], schema, cluster_by=RUN_KEY
    )


def _match_batch(batch_df: DataFrame, batch_id: int, folder: str) -> None:
    spark = batch_df.sparkSession
    installments_table = KeyedTable(
        spark, f"{folder}/partners", RUN_KEY, _COUNTERPART_SCHEMA
    )
    new_installments_df = (
        batch_df.where(F.isnotnull("partner"))
        .groupBy(*RUN_KEY)
        .agg(F.count("*").alias("new_count"), F.max("partner").alias("new_partner"))
    )
    keys_df = batch_df.select(*RUN_KEY)
    updated_df = new_installments_df.join(
        installments_table.read_for(keys_df), list(RUN_KEY), "left"
    ).select(
        *RUN_KEY,
        (F.col("new_count") + null_as_zero("partner_count")).alias("partner_count"),
        F.greatest("partner", "new_partner").alias("partner"),
    )
    installments_table.write(updated_df, batch_id)

    matches_table = _open_matches_table(spark, folder)
    affected_df = skew_join(
        matches_table.read_for(keys_df),
        installments_table.last_write(),
        RUN_KEY,
        "left_semi",
    )
    payments_df = union_all([affected_df, batch_df.where(F.isnull("partner"))]).select(
        *_PAYMENT_COLUMNS
    )
    matches_table.write(
        skew_join(payments_df, installments_table.read_for(keys_df), RUN_KEY), batch_id
    )


def stream_new_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payment feed and return the deduplicated receipts."""
    return read_receipts(
        spark, replay_tables(spark, data_dir, emit_new_receipts, "payment_feed")
    )


def stream_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payment and installment feeds and return each payment record's match result."""
    folder = replay_tables(
        spark, data_dir, match_payments, "payment_feed", "installment_feed"
    )
    return read_matches(spark, folder)
