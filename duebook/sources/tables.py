"""Schemas and readers for the Parquet input tables, stored in one directory as `<name>.parquet`."""

from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.operators.conform import to_spark_schema
from duebook.schema import BUSINESS_COLUMNS, CASH, FINE_RATE, MONEY, RATE
from duebook.sources.filesystem import Location

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_ROW_GROUP_BYTES = 128 << 20

# Below this size, repartitioning a table is cheaper than checking it for skew first.
_SMALL_BYTES = 4 << 20

_CATEGORY = """cost_center_id: bigint, cost_center_name: string,
    financial_category_id: string, financial_category_name: string"""

FEED_TABLE_NAMES = ("installment_feed", "payment_feed", "statement_feed")

SCHEMAS = {
    "feed_runs": "run_no bigint, run_id string, started_at timestamp",
    "feed_files": """
        file_id bigint, run_no bigint, delivery_id bigint, feed string, received_at timestamp,
        body string""",
    "installment_feed": f"""
        record_id bigint, run_no bigint, company_id bigint, company_name string, bill_id bigint,
        installment_id bigint, client_id bigint, client_name string, client_document_number string,
        document_number string, document_identification_name string, condition_type_name string,
        issue_date date, due_date date, original_amount {MONEY}, balance_amount {MONEY},
        receipts_categories array<struct<{_CATEGORY}, financial_category_rate: {RATE}>>""",
    "payment_feed": f"""
        record_id bigint, run_no bigint, company_id bigint, bill_id bigint, installment_id bigint,
        receipts array<struct<
            payment_date: date, account_number: string,
            net_amount: {CASH}, addition_amount: {CASH}, discount_amount: {CASH},
            bank_movements: array<struct<financial_categories: array<struct<
                {_CATEGORY}, financial_category_rate: {FINE_RATE}>>>>>>""",
    "statement_feed": f"""
        record_id bigint, run_no bigint, company_id bigint, company_name string,
        bill_receivable_id bigint, customer_id bigint, customer_name string,
        customer_document string, document_number string, emission_date date,
        cost_center struct<id: bigint, name: string>,
        installments array<struct<
            id: bigint, due_date: date,
            receipts: array<struct<receipt_date: date, net_receipt: {CASH}>>>>""",
    "stored_ledger": f"""
        ledger_id bigint, {to_spark_schema(BUSINESS_COLUMNS)},
        updated_at timestamp, inserted_at timestamp""",
    "lookup_requests": """
        request_id bigint, kind string, company_id bigint, bill_id bigint, installment_id bigint,
        document_number string, customer_id bigint, date_from date, date_to date""",
}
SCHEMAS["manual_installment_feed"] = SCHEMAS["installment_feed"]


class Run(NamedTuple):
    """One load of the three feeds."""

    run_no: int
    run_id: str
    started_at: datetime


class Feeds(NamedTuple):
    """The decoded records of the three feeds."""

    installments: DataFrame
    payments: DataFrame
    statements: DataFrame

    def of_runs(self, runs: list[Run]) -> "Feeds":
        run_filter = F.col("run_no").isin([run.run_no for run in runs])
        return Feeds(*(feed.where(run_filter) for feed in self))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_balanced(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose rows are expensive to process, distributing them across all cores.

    Parquet splits only at row group boundaries. A table with too few row groups to use half the
    cores is repartitioned by its first column (its ID). Otherwise it is read without a shuffle.
    """
    df = read_table(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    size = Location(spark, f"{data_dir}/{name}.parquet").size()
    if size >= cores * _ROW_GROUP_BYTES or (
        size >= _SMALL_BYTES and _is_scan_balanced(df, cores)
    ):
        return df
    return df.repartition(cores, df.columns[0])


def _is_scan_balanced(df: DataFrame, cores: int) -> bool:
    """Check that no partition exceeds twice the average rows per core, without reading columns."""
    partition_counts = (
        df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    return bool(
        partition_counts.agg(F.max("count") * cores <= F.sum("count") * 2).first()[0]
    )


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_ledger")


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    return Feeds(*(read_balanced(spark, data_dir, name) for name in FEED_TABLE_NAMES))


def read_runs(spark: SparkSession, data_dir: str) -> list[Run]:
    """Collect the runs in order. The table has one row per load, regardless of data volume."""
    runs_df = read_table(spark, data_dir, "feed_runs")
    rows = runs_df.select("run_no", "run_id", F.unix_micros("started_at")).collect()
    return sorted(
        Run(run_no, run_id, from_micros(micros)) for run_no, run_id, micros in rows
    )


def from_micros(micros: int) -> datetime:
    return _EPOCH + timedelta(microseconds=micros)
