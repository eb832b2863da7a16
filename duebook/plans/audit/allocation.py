"""Audits of rate and rounding errors in allocations. Each check is scoped to a single record."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.arrays import flatten_null_safe
from duebook.functions.columns import evaluate_once
from duebook.functions.money import (
    CENT,
    sum_decimal_array,
    binary_to_money,
    null_as_zero,
    integer_divide,
    round_to_cents,
    to_money,
    weighted,
)
from duebook.plans.load.rows import group_payment_lines, weighted_total
from duebook.schema import INSTALLMENT_KEY
from duebook.sources.tables import read_balanced

# Allowed deviation of a rate total from 100, since the rates themselves are rounded.
RATE_TOLERANCE = CENT


def audit_allocations(installments: DataFrame) -> DataFrame:
    """Find records whose rates do not sum to 100, or rounded shares to the billed amount."""
    rates = F.col("rates")
    shares = F.transform(
        rates, lambda rate: round_to_cents(weighted("original_amount", rate))
    )
    totals = F.struct(
        sum_decimal_array(rates).cast("decimal(19,4)").alias("rate_total"),
        round_to_cents(sum_decimal_array(shares)).alias("allocated_total"),
    )
    has_invalid_rates = F.abs(F.col("rate_total") - 100) > RATE_TOLERANCE
    return (
        installments.withColumn(
            "rates", F.col("receipts_categories.financial_category_rate")
        )
        .select(
            "record_id",
            "run_no",
            *INSTALLMENT_KEY,
            F.array_size(rates).alias("entry_count"),
            F.inline(F.array(totals)),
            "original_amount",
        )
        .withColumn(
            "residue",
            round_to_cents(F.col("allocated_total") - null_as_zero("original_amount")),
        )
        .where("entry_count > 0 AND (rate_total != 100 OR residue != 0)")
        .withColumn("problem", F.when(has_invalid_rates, "rates").otherwise("rounding"))
        .drop("original_amount")
    )


def allocate_exactly(installments: DataFrame) -> DataFrame:
    """Allocate each billed amount by the largest remainder method, preserving the exact total.

    Null and negative rates get zero weight. If all weights are zero, the amount is split evenly.
    """

    def rate_to_weight(rate: Column) -> Column:
        return F.greatest((rate * 10_000).cast("bigint"), F.lit(0))

    def compute_quota(rate: Column, position: Column) -> Column:
        is_even_split = F.col("weights") == 0
        numerator = F.col("cents").cast("decimal(13,0)") * F.when(
            is_even_split, 1
        ).otherwise(rate_to_weight(rate))
        denominator = F.when(is_even_split, F.size("rates")).otherwise(F.col("weights"))
        return F.struct(
            (-(numerator % denominator)).cast("bigint").alias("priority"),
            position.alias("entry_pos"),
            integer_divide(numerator, denominator).alias("whole_cents"),
            rate.alias("rate"),
        )

    def distribute_remainder(quotas: Column) -> Column:
        remaining_cents = F.aggregate(
            quotas["whole_cents"], "cents", lambda acc, cents: acc - cents
        )
        return evaluate_once(
            remaining_cents,
            lambda n: F.transform(
                quotas, lambda q, rank: q.withField("extra", rank < n)
            ),
        )

    records = installments.select(
        "record_id",
        "original_amount",
        F.col("receipts_categories.financial_category_rate").alias("rates"),
        (F.abs(null_as_zero("original_amount")) * 100).cast("bigint").alias("cents"),
    ).withColumn(
        "weights",
        F.aggregate(
            "rates",
            F.lit(0).cast("bigint"),
            lambda acc, rate: acc + rate_to_weight(rate),
        ),
    )
    sorted_quotas = F.sort_array(F.transform("rates", compute_quota))
    entries = records.select(
        "*", F.inline(evaluate_once(sorted_quotas, distribute_remainder))
    )
    sign = F.when(F.col("original_amount") < 0, -1).otherwise(1)
    allocated = to_money(
        sign * (F.col("whole_cents") + F.col("extra").cast("int")) * F.lit(CENT)
    )
    rounded_share = round_to_cents(weighted("original_amount", "rate"))
    return entries.select(
        "record_id",
        "entry_pos",
        allocated.alias("allocated"),
        rounded_share.alias("plain_share"),
        round_to_cents(allocated - rounded_share).alias("adjustment"),
    )


def audit_receipt_weights(payments: DataFrame) -> DataFrame:
    """Find receipts whose rates do not sum to 100 across all their bank movements."""
    categories = F.col("receipt.bank_movements.financial_categories")
    weight = sum_decimal_array(flatten_null_safe(categories)["financial_category_rate"])
    movement_count = null_as_zero(
        F.array_size(F.filter(categories, lambda entries: F.array_size(entries) > 0))
    )
    problem = (
        F.when(F.col("movement_count") == 0, "unallocated")
        .when(F.col("movement_count") == 1, "rates")
        .otherwise("repeated")
    )
    excess_rate = (F.col("weight") - 100).cast("decimal(20,8)")
    # Multiply by CENT last so the product fits in 38 digits and stays exact.
    excess_amount = (F.col("receipt.net_amount") * excess_rate).cast(
        "decimal(35,14)"
    ) * F.lit(CENT)
    return (
        payments.select("*", F.posexplode("receipts").alias("receipt_pos", "receipt"))
        .withColumns(
            {"movement_count": movement_count, "weight": weight.cast("decimal(23,8)")}
        )
        .where(F.abs(excess_rate) > RATE_TOLERANCE)
        .select(
            "record_id",
            "receipt_pos",
            "run_no",
            *INSTALLMENT_KEY,
            "movement_count",
            "weight",
            problem.alias("problem"),
            round_to_cents(excess_amount).alias("excess"),
        )
    )


def find_cent_drift(payments: DataFrame) -> DataFrame:
    """Find PAY rows whose exact decimal total differs from a line-by-line floating-point sum."""

    def add_line(acc: Column, line: Column) -> Column:
        amount = null_as_zero(line["net_amount"]).cast("double")
        rate = null_as_zero(line["entry"]["financial_category_rate"]).cast("double")
        return acc + amount * rate / 100.0

    totals = F.struct(
        to_money(weighted_total("net_amount")).alias("exact_net"),
        evaluate_once(
            F.aggregate("lines", F.lit(0.0), add_line), binary_to_money
        ).alias("float_net"),
    )
    return (
        group_payment_lines(payments)
        .select(
            "record_id",
            "group_pos",
            "run_no",
            *INSTALLMENT_KEY,
            F.inline(F.array(totals)),
        )
        .where(F.col("exact_net") != F.col("float_net"))
        .withColumn("drift", to_money(F.col("exact_net") - F.col("float_net")))
    )


def allocation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report installments whose category shares do not sum to the billed amount."""
    return audit_allocations(read_balanced(spark, data_dir, "installment_feed"))


def cent_exact_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category shares that sum exactly, with adjustments from the ledger's rounded shares."""
    return allocate_exactly(read_balanced(spark, data_dir, "installment_feed"))


def receipt_weight_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report receipts that the ledger double-counts, weights incorrectly or omits."""
    return audit_receipt_weights(read_balanced(spark, data_dir, "payment_feed"))


def cent_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment totals that differ between floating-point and exact decimal arithmetic."""
    return find_cent_drift(read_balanced(spark, data_dir, "payment_feed"))
