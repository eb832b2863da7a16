"""Anomaly detection for the ledger and the payment feed."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.columns import all_not_null
from duebook.functions.money import null_as_zero, round_to_cents, total
from duebook.functions.text import fold, is_blank
from duebook.operators.joins import skew_join
from duebook.operators.quantiles import compute_lower_medians
from duebook.operators.running import running_max, with_running_aggregates
from duebook.plans.latest import get_latest_records
from duebook.schema import BILL_KEY, CASH, INSTALLMENT_KEY
from duebook.sources.scratch import materialize
from duebook.sources.tables import read_ledger, read_table


def find_balance_breaks(
    ledger: DataFrame, tolerance: Decimal = Decimal("0.05")
) -> DataFrame:
    """Find installments where abs(billed - balance - principal paid) exceeds `tolerance` per row."""
    principal = (
        null_as_zero("settled_amount")
        - null_as_zero("addition_amount")
        + null_as_zero("discount_amount")
    )
    problem = (
        F.when(F.col("gap") < 0, "over_settled")
        .when(
            (F.col("balance") == 0) & (F.col("principal_paid") == 0),
            "closed_without_cash",
        )
        .otherwise("under_settled")
    )
    return (
        ledger.where(all_not_null(INSTALLMENT_KEY))
        .groupBy(*INSTALLMENT_KEY)
        .agg(
            F.count("*").alias("row_count"),
            total("original_allocated").alias("billed"),
            total("balance_allocated").alias("balance"),
            total(principal).alias("principal_paid"),
        )
        .withColumn("gap", round_to_cents(F.expr("billed - balance - principal_paid")))
        .where(F.abs("gap") > F.col("row_count") * tolerance)
        .withColumn("problem", problem)
    )


def find_receipt_outliers(
    payments: DataFrame,
    min_receipts: int = 5,
    mad_factor: int = 10,
    median_factor: int = 5,
) -> DataFrame:
    """Find receipts whose amounts are outliers within their bill.

    An outlier's distance from the bill's median exceeds both `mad_factor` times the median
    absolute deviation (MAD) and `median_factor` times the median.
    """
    if median_factor < 1:
        raise ValueError("an outlier must lie at least one median away")
    amount = F.col("net_amount")
    receipts = (
        get_latest_records(payments, F.col("receipts.net_amount").alias("amounts"))
        .select(
            "record_id",
            F.posexplode("amounts").alias("receipt_pos", "net_amount"),
            *INSTALLMENT_KEY,
        )
        .where(amount > 0)
    )
    # The minimum is a lower bound on the median, so most bills can be pruned without sorting.
    candidate_bills = (
        receipts.groupBy(*BILL_KEY)
        .agg(
            F.count("*").alias("n"),
            (F.max(amount) > F.min(amount) * (median_factor + 1)).alias("wide"),
        )
        .where((F.col("n") >= min_receipts) & F.col("wide"))
    )
    receipts = materialize(skew_join(receipts, candidate_bills, BILL_KEY, "inner"))

    def with_median(df: DataFrame, value_column: str, output_column: str) -> DataFrame:
        return skew_join(
            df,
            compute_lower_medians(df, BILL_KEY, value_column, "n", output_column),
            BILL_KEY,
            "inner",
        )

    deviations = with_median(receipts, "net_amount", "median_amount").withColumn(
        "distance", F.abs(amount - F.col("median_amount")).cast(CASH)
    )
    threshold = F.greatest(
        F.col("median_deviation") * mad_factor, F.col("median_amount") * median_factor
    )
    return (
        with_median(deviations, "distance", "median_deviation")
        .where(F.col("distance") > threshold)
        .select(
            "record_id",
            "receipt_pos",
            *INSTALLMENT_KEY,
            "net_amount",
            "median_amount",
            "median_deviation",
        )
    )


def find_duplicate_bills(ledger: DataFrame) -> DataFrame:
    """Find bills with the same company, customer, issue date, amount and document number."""
    header = F.min_by(
        F.struct("customer_id", "document_number", "issue_date"), "ledger_id"
    )
    bills = (
        ledger.where(all_not_null(BILL_KEY))
        .groupBy(*BILL_KEY)
        .agg(header.alias("heading"), total("original_allocated").alias("billed"))
        .select(*BILL_KEY, "heading.*", "billed")
        .where(
            all_not_null(["customer_id", "issue_date"]) & ~is_blank("document_number")
        )
        .withColumn("document_number", fold("document_number"))
    )
    match_key = ["company_id", "customer_id", "issue_date", "billed", "document_number"]
    duplicate_groups = (
        bills.groupBy(*match_key)
        .agg(F.count("*").alias("group_size"), F.min("bill_id").alias("first_bill_id"))
        .where(F.col("group_size") > 1)
    )
    return skew_join(bills, duplicate_groups, match_key, "inner").drop(
        "document_number"
    )


def find_installment_gaps(ledger: DataFrame) -> DataFrame:
    """Find each bill's ranges of missing installment numbers, between 1 and its highest one."""
    installments = (
        ledger.where(all_not_null(BILL_KEY) & (F.col("installment_id") >= 1))
        .groupBy(*INSTALLMENT_KEY)
        .agg(F.min("due_date").alias("next_due_date"))
    )
    previous_id = running_max("installment_id", include_own=False)
    gap_from = null_as_zero("previous") + 1
    gap_to = F.col("installment_id") - 1
    return (
        with_running_aggregates(
            installments, BILL_KEY, ["installment_id"], previous=previous_id
        )
        .where(gap_from <= gap_to)
        .select(
            *BILL_KEY,
            gap_from.alias("gap_from"),
            gap_to.alias("gap_to"),
            (gap_to - gap_from + 1).alias("missing_count"),
            "next_due_date",
        )
    )


def balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report installments whose balance does not reconcile with the billed and received amounts."""
    return find_balance_breaks(read_ledger(spark, data_dir))


def receipt_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outlier receipts within each bill, such as cents entered as whole currency units."""
    return find_receipt_outliers(read_table(spark, data_dir, "payment_feed"))


def duplicate_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bills entered more than once under different ids."""
    return find_duplicate_bills(read_ledger(spark, data_dir))


def installment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report installment numbers missing from each bill in the ledger."""
    return find_installment_gaps(read_ledger(spark, data_dir))
