"""Customer account reports. Accounts can be heavily skewed, so no step collects one in a single task."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.money import null_as_zero, round_to_cents
from duebook.operators.running import (
    running_count,
    running_min,
    running_sum,
    with_running_aggregates,
)
from duebook.plans.latest import get_latest_with_receipts
from duebook.schema import INSTALLMENT_KEY
from duebook.sources.tables import read_tables

_RECEIPT_FIELDS = ["payment_date", "net_amount", "addition_amount", "discount_amount"]


def build_account_lines(installments: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each customer's charges and receipts, numbered in date order, with a running balance.

    A receipt reduces the balance by the principal it pays: cash plus discount minus additions.
    """

    def build_line(
        line_type: str, line_date: Column, amount: Column, position: Column
    ) -> Column:
        return F.struct(
            F.lit(line_type).alias("line_type"),
            line_date.alias("line_date"),
            round_to_cents(amount).alias("amount"),
            position.alias("pos"),
        )

    def build_receipt_line(receipt: Column, position: Column) -> Column:
        net, addition, discount = (
            null_as_zero(receipt[name]) for name in _RECEIPT_FIELDS[1:]
        )
        return build_line(
            "receipt", receipt["payment_date"], addition - net - discount, position
        )

    charge = build_line("charge", F.col("due_date"), F.col("original_amount"), F.lit(0))
    receipts = F.coalesce(F.transform("receipts", build_receipt_line), F.array())
    columns = ["client_id", "due_date", "original_amount"]
    lines = (
        get_latest_with_receipts(installments, payments, columns, _RECEIPT_FIELDS)
        .withColumnRenamed("client_id", "customer_id")
        .where(F.isnotnull("customer_id"))
        .select(
            "customer_id",
            *INSTALLMENT_KEY,
            F.inline(F.concat(F.array(charge), receipts)),
        )
    )
    order_by = [F.asc_nulls_last("line_date"), "line_type", *INSTALLMENT_KEY, "pos"]
    return with_running_aggregates(
        lines,
        ["customer_id"],
        order_by,
        line_no=running_count(),
        balance=running_sum("amount"),
    ).select(
        "customer_id",
        "line_no",
        "line_type",
        "line_date",
        *INSTALLMENT_KEY,
        "amount",
        round_to_cents("balance").alias("running_balance"),
    )


def allocate_receipts_fifo(lines: DataFrame) -> DataFrame:
    """Allocate receipts to the oldest open charges first and return the amount applied per pair.

    Separate running totals map an account's debits and credits to consecutive intervals. Splitting
    at every interval boundary gives segments that each overlap at most one debit and one credit:
    the next of each to end. This avoids a range join between debits and credits.
    """
    account_key = ["customer_id", "company_id"]
    is_debit = (F.col("line_type") == "charge") & (F.col("amount") > 0)
    is_credit = (F.col("line_type") == "receipt") & (F.col("amount") < 0)
    entries = lines.where(is_debit | is_credit).select(
        *account_key,
        "line_no",
        is_debit.alias("is_debt"),
        F.abs("amount").alias("size"),
        F.when(is_debit, F.struct("line_no", "bill_id", "installment_id")).alias(
            "debt"
        ),
        F.when(is_credit, F.col("line_no")).alias("credit"),
    )
    intervals = with_running_aggregates(
        entries, [*account_key, "is_debt"], ["line_no"], end=running_sum("size")
    )
    end = F.col("end")
    end_boundary = F.struct(end.alias("cut"), "debt", "credit")
    zero_boundary = F.when(
        end == F.col("size"), F.expr("struct(0 AS cut, NULL AS debt, NULL AS credit)")
    )
    boundaries = intervals.select(
        *account_key,
        "is_debt",
        F.inline(F.array_compact(F.array(end_boundary, zero_boundary))),
    )
    next_value_aggs = {
        f"next_{n}": running_min(n, include_own=False)
        for n in ("cut", "debt", "credit")
    }
    return (
        with_running_aggregates(
            boundaries, account_key, [F.desc("cut"), "is_debt"], **next_value_aggs
        )
        .where(F.col("next_cut") > F.col("cut"))
        .select(
            "customer_id",
            F.col("next_debt.line_no").alias("charge_line"),
            F.col("next_credit").alias("receipt_line"),
            "company_id",
            "next_debt.bill_id",
            "next_debt.installment_id",
            round_to_cents(F.col("next_cut") - F.col("cut")).alias("applied"),
        )
    )


def customer_account_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's charges and receipts, numbered in date order, with a running balance."""
    return build_account_lines(
        *read_tables(spark, data_dir, "installment_feed", "payment_feed")
    )


def oldest_first_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate each customer's receipts to their oldest charges first (FIFO), per company."""
    return allocate_receipts_fifo(customer_account_lines(spark, data_dir))
