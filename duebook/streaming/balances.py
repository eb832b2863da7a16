"""Streaming jobs that maintain monthly cash and customer exposure totals from the feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from duebook.plans.latest import ARRIVAL_ORDER, select_receipt_fields
from duebook.plans.reports.measures import FEED_DATE
from duebook.schema import CASH_TOTAL, INSTALLMENT_KEY, MONEY_TOTAL
from duebook.streaming.inbox import replay_tables
from duebook.streaming.restated import RestatedTotals

_CASH = {
    "received": "net_amount",
    "additions": "addition_amount",
    "discounts": "discount_amount",
}


def _explode_receipts(payments: DataFrame) -> DataFrame:
    return payments.select("*", F.inline("receipts")).withColumns(
        {
            "month_start": F.trunc("payment_date", "month"),
            "receipt_count": F.lit(1),
            **{name: F.col(field) for name, field in _CASH.items()},
        }
    )


def _filter_open_installments(installments: DataFrame) -> DataFrame:
    return installments.where(F.col("balance") > 0).withColumn("open_count", F.lit(1))


_MONTHLY_CASH = RestatedTotals(
    {"company_id": "bigint", "month_start": "date"},
    {"receipt_count": "bigint", **dict.fromkeys(_CASH, CASH_TOTAL)},
    _explode_receipts,
)
_EXPOSURE = RestatedTotals(
    {"customer_id": "bigint"},
    {"open_count": "bigint", "balance": MONEY_TOTAL, "overdue": MONEY_TOTAL},
    _filter_open_installments,
)


def track_monthly_cash(payments: DataFrame, folder: str) -> DataStreamWriter:
    """Return a writer that maintains the table read by `read_monthly_cash`.

    A resent record restates the totals of every month it affects.
    """
    receipts = select_receipt_fields("payment_date", *_CASH.values())
    records = payments.select(*INSTALLMENT_KEY, *ARRIVAL_ORDER, receipts)
    return _MONTHLY_CASH.maintain(records, folder)


def read_monthly_cash(spark: SparkSession, folder: str) -> DataFrame:
    """Return cash totals per company and month with receipts. Undated receipts get a null month."""
    return _MONTHLY_CASH.table(spark, folder).read().where(F.col("receipt_count") > 0)


def track_exposure(
    installments: DataFrame, folder: str, as_of: date = FEED_DATE
) -> DataStreamWriter:
    """Return a writer that maintains the table read by `read_exposure`.

    Each installment is attributed to the customer on its latest record.
    """
    records = installments.select(
        *INSTALLMENT_KEY,
        *ARRIVAL_ORDER,
        F.col("client_id").alias("customer_id"),
        F.col("balance_amount").alias("balance"),
        F.when(F.col("due_date") < as_of, F.col("balance_amount")).alias("overdue"),
    )
    return _EXPOSURE.maintain(records, folder)


def read_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the open and overdue balances of each customer with open installments."""
    return _EXPOSURE.table(spark, folder).read().where(F.col("open_count") > 0)


def stream_monthly_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the payment feed as a stream and return cash received per company and month."""
    folder = replay_tables(spark, data_dir, track_monthly_cash, "payment_feed")
    return read_monthly_cash(spark, folder)


def stream_customer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the installment feed as a stream and return open and overdue balances per customer."""
    return read_exposure(
        spark, replay_tables(spark, data_dir, track_exposure, "installment_feed")
    )
