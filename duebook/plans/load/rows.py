"""Flatten feed records into the three staging row types. No step requires a shuffle.

BASE rows, one per installment and category entry, define the ledger's grain. PAY rows hold the
amounts received per installment and category. EXT rows hold customer statement data per
installment.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.arrays import flatten_null_safe, group_elements
from duebook.functions.digests import row_key
from duebook.functions.money import sum_decimal_array, null_as_zero, to_money, weighted
from duebook.schema import CATEGORY_KEY, INSTALLMENT_KEY, RATE
from duebook.sources.tables import Feeds, read_balanced, read_table


class RecordOrigin(NamedTuple):
    """Source-specific settings for loading records."""

    record: tuple[str, ...]
    """Columns that identify a record and define arrival order."""
    load: tuple[str, ...]
    """Columns that identify a load. Only records from the same load are combined."""
    receipt_order: str = "payment_date"
    """Receipt field used as the sort key to select the latest receipt."""
    money: Callable[[Column], Column] = to_money
    """Rounding function for totals and allocated amounts. Also determines overflow behavior."""


FEED_TABLE_ORIGIN = RecordOrigin(record=("record_id",), load=("run_no",))


class FlattenedFeeds(NamedTuple):
    base: DataFrame
    pay: DataFrame
    ext: DataFrame

    def row_keys(self) -> DataFrame:
        """Return the `row_key` and category key of each ledger row these feeds will produce."""
        return self.base.select(row_key().alias("row_key"), *CATEGORY_KEY)


def flatten_feeds(
    feeds: Feeds, origin: RecordOrigin = FEED_TABLE_ORIGIN
) -> FlattenedFeeds:
    return FlattenedFeeds(
        flatten_installments(feeds.installments, origin),
        flatten_payments(feeds.payments, origin),
        flatten_statements(feeds.statements, origin),
    )


def flatten_installments(
    records: DataFrame, origin: RecordOrigin = FEED_TABLE_ORIGIN
) -> DataFrame:
    """Build BASE rows with unallocated amounts. Installments without categories are dropped."""
    entries = records.select(
        "*", F.posexplode("receipts_categories").alias("entry_pos", "entry")
    )
    return entries.selectExpr(
        *origin.record,
        "entry_pos",
        *origin.load,
        *INSTALLMENT_KEY,
        "company_name",
        "entry.cost_center_id",
        "entry.cost_center_name",
        "entry.financial_category_id AS category_id",
        "entry.financial_category_name AS category_name",
        "entry.financial_category_rate AS rate",
        "client_id AS customer_id",
        "client_name AS customer_name",
        "client_document_number AS customer_tax_id",
        "document_number",
        "document_identification_name AS document_name",
        "condition_type_name AS condition_type",
        "issue_date",
        "due_date",
        "original_amount",
        "balance_amount",
    )


def group_payment_lines(
    records: DataFrame, origin: RecordOrigin = FEED_TABLE_ORIGIN
) -> DataFrame:
    """Return one row per payment record, cost center and category, with `lines` in input order.

    A line is one (receipt, bank movement, category) entry with the receipt's full amounts, so a
    receipt with two movements counts twice and one with none is dropped. Null and empty categories
    are treated as equal. Groups never span records, so grouping is done within each row's array.
    """

    def build_receipt_lines(receipt: Column, position: Column) -> Column:
        recency = F.struct(
            receipt[origin.receipt_order].alias("order"),
            (-position).alias("earlier_wins"),
            receipt["payment_date"].alias("payment_date"),
            receipt["account_number"].alias("account_number"),
        )
        receipt_fields = [
            F.when(receipt["payment_date"].isNotNull(), recency).alias("recency"),
            *(
                receipt[n].alias(n)
                for n in ("net_amount", "addition_amount", "discount_amount")
            ),
        ]
        categories = flatten_null_safe(
            receipt["bank_movements"]["financial_categories"]
        )
        return F.transform(
            categories, lambda entry: F.struct(entry.alias("entry"), *receipt_fields)
        )

    def get_category_key(line: Column) -> Column:
        category = F.coalesce(line["entry"]["financial_category_id"], F.lit(""))
        return F.struct(line["entry"]["cost_center_id"], category)

    groups = group_elements(
        flatten_null_safe(F.transform("receipts", build_receipt_lines)),
        get_category_key,
    )
    return records.select(
        *origin.record,
        F.posexplode(groups).alias("group_pos", "lines"),
        *origin.load,
        *INSTALLMENT_KEY,
    )


def weighted_total(amount_field: str) -> Column:
    """Return the exact sum of `amount_field` over `lines`, weighted by each line's rate."""
    weighted_amounts = F.transform(
        "lines",
        lambda line: weighted(
            line[amount_field], line["entry"]["financial_category_rate"]
        ),
    )
    return sum_decimal_array(weighted_amounts)


def flatten_payments(
    records: DataFrame, origin: RecordOrigin = FEED_TABLE_ORIGIN
) -> DataFrame:
    """Build PAY rows with weighted totals, the first line's labels and the latest dated receipt's account."""
    totals = group_payment_lines(records, origin).withColumns(
        {
            "first": F.col("lines")[0]["entry"],
            "latest": F.array_max("lines.recency"),
            "net_amount": origin.money(weighted_total("net_amount")),
            "addition_amount": origin.money(weighted_total("addition_amount")),
            "discount_amount": origin.money(weighted_total("discount_amount")),
        }
    )
    return totals.select(
        *origin.record,
        "group_pos",
        *origin.load,
        *INSTALLMENT_KEY,
        "first.cost_center_id",
        "first.cost_center_name",
        F.col("first.financial_category_id").alias("category_id"),
        F.col("first.financial_category_name").alias("category_name"),
        null_as_zero("first.financial_category_rate").cast(RATE).alias("rate"),
        F.col("net_amount").alias("settled_amount"),
        F.col("latest.payment_date").alias("settled_date"),
        "addition_amount",
        "discount_amount",
        "net_amount",
        "latest.account_number",
    )


def explode_statement_entries(records: DataFrame) -> DataFrame:
    """Explode statements into one row per listed installment, with its key and `receipts`."""
    entries = records.select(
        "*", F.posexplode("installments").alias("entry_pos", "entry")
    )
    return entries.selectExpr(
        "*",
        "bill_receivable_id AS bill_id",
        "entry.id AS installment_id",
        "entry.due_date",
        "entry.receipts",
    )


def flatten_statements(
    records: DataFrame, origin: RecordOrigin = FEED_TABLE_ORIGIN
) -> DataFrame:
    """Build EXT rows with each listed installment's receipt total and latest receipt date."""
    return explode_statement_entries(records).select(
        *origin.record,
        "entry_pos",
        *origin.load,
        *INSTALLMENT_KEY,
        "company_name",
        F.col("cost_center.id").alias("cost_center_id"),
        F.col("cost_center.name").alias("cost_center_name"),
        "customer_id",
        "customer_name",
        F.col("customer_document").alias("customer_tax_id"),
        "document_number",
        F.col("emission_date").alias("issue_date"),
        "due_date",
        origin.money(sum_decimal_array("receipts.net_receipt")).alias("statement_net"),
        F.array_max("receipts.receipt_date").alias("statement_date"),
    )


def explode_payment_lines(records: DataFrame) -> DataFrame:
    """Explode to one row per receipt, movement and category, with each level's position and fields."""
    position_columns = {
        "receipts": "receipt_pos",
        "bank_movements": "movement_pos",
        "financial_categories": "category_pos",
    }
    for array_column, pos_column in position_columns.items():
        parent_columns = [name for name in records.columns if name != array_column]
        exploded = records.select(
            *parent_columns, F.posexplode(array_column).alias(pos_column, "element")
        )
        records = exploded.select(*parent_columns, pos_column, "element.*")
    return records


def list_payment_lines(records: DataFrame) -> DataFrame:
    """Return the detail lines of the PAY rows, with each receipt share to six decimal places."""
    return explode_payment_lines(records).select(
        "record_id",
        "receipt_pos",
        "movement_pos",
        "category_pos",
        "run_no",
        *INSTALLMENT_KEY,
        "payment_date",
        "account_number",
        "cost_center_id",
        F.col("financial_category_id").alias("category_id"),
        F.col("financial_category_rate").alias("rate"),
        weighted("net_amount", "financial_category_rate")
        .cast("decimal(21,6)")
        .alias("net_share"),
    )


def base_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per installment record and category entry."""
    return flatten_installments(read_table(spark, data_dir, "installment_feed"))


def pay_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return allocated totals, latest payment date and account per payment record and category."""
    return flatten_payments(read_balanced(spark, data_dir, "payment_feed"))


def ext_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipt total and latest receipt date per installment listed in a statement."""
    return flatten_statements(read_table(spark, data_dir, "statement_feed"))


def payment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one auditable line per receipt, bank movement and category."""
    return list_payment_lines(read_table(spark, data_dir, "payment_feed"))
