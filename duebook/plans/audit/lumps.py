"""Lump-sum and fee reconciliation for receipts left unmatched by one-to-one matching."""

from decimal import Decimal

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.money import round_to_cents
from duebook.plans.audit import lump_search
from duebook.plans.audit.reconciliation import pair_receipts, join_receipt_sources
from duebook.schema import RUN_KEY
from duebook.sources.tables import read_tables

cloudpickle.register_pickle_by_value(lump_search)


def group_unmatched_receipts(
    pairs: DataFrame, max_fee: Decimal = Decimal("20.00"), max_delay_days: int = 10
) -> DataFrame:
    """Return one row per receipt left unmatched by `pair_receipts`, with its match group, if any.

    A group is one statement receipt, at `statement_pos`, and `payment_count` payments. The
    statement receipt equals their sum minus `fee`, and is booked `day_gap` days after the last
    dated payment. `status` is 'lumped' for several payments, 'fee' for one, and 'unexplained' for
    receipts in no group. Each array collected per installment is bounded by one record's receipts.

    A group cannot be booked before its first payment or more than `max_delay_days` after its last.
    Payments in an exact match may continue long after the booking and need not be contiguous. A
    match with a fee is weaker evidence, so its payments must be contiguous and `day_gap` is bounded
    in both directions. `runs_only` flags installments with so many unmatched payments that the
    search for groups of more than three may have been limited to contiguous ranges.
    """

    def collect_unmatched(side: str) -> Column:
        date = F.col(f"{side}_date")
        receipt = F.struct(
            date.isNull().alias("undated"),
            date.alias("receipt_date"),
            F.col(f"{side}_pos").alias("receipt_pos"),
            "amount",
        )
        unmatched_receipt = F.when(F.col("status") == f"{side}_only", receipt)
        return F.sort_array(F.collect_list(unmatched_receipt)).alias(side)

    def tag_receipt(side: str, receipt: Column, statement: Column) -> Column:
        grouped = receipt.withField("statement_pos", statement["receipt_pos"])
        return grouped.withField("side", F.lit(side))

    def get_assigned_statement(index: Column) -> Column:
        return F.get("statement", F.get("assigned", index))

    tagged_receipts = F.concat(
        F.transform(
            "payment",
            lambda receipt, index: tag_receipt(
                "payment", receipt, get_assigned_statement(index)
            ),
        ),
        F.transform(
            "statement", lambda receipt: tag_receipt("statement", receipt, receipt)
        ),
    )
    return _describe_groups(
        pairs.where(F.col("status") != "paired")
        .groupBy(*RUN_KEY)
        .agg(collect_unmatched("payment"), collect_unmatched("statement"))
        .withColumn(
            "assigned", _assign_payments_column(int(max_fee * 100), max_delay_days)
        )
        .withColumn("runs_only", F.size("payment") > lump_search.MAX_SUBSET_CANDIDATES)
        .select(*RUN_KEY, "runs_only", F.inline(tagged_receipts))
    )


def _assign_payments_column(max_fee_cents: int, max_delay_days: int) -> Column:
    @F.arrow_udf("array<int>")
    def assign_payments_udf(payments: pa.Array, statements: pa.Array) -> pa.Array:
        sides = (
            [
                [(r["cents"], r["day"]) for r in receipts]
                for receipts in side.to_pylist()
            ]
            for side in (payments, statements)
        )
        assignments = [
            lump_search.assign_payments(
                payment_receipts, statement_receipts, max_fee_cents, max_delay_days
            )
            for payment_receipts, statement_receipts in zip(*sides)
        ]
        return pa.array(assignments, pa.list_(pa.int32()))

    def encode_receipt(receipt: Column) -> Column:
        cents = (receipt["amount"] * 100).cast("bigint")
        return F.struct(
            cents.alias("cents"), F.unix_date(receipt["receipt_date"]).alias("day")
        )

    return assign_payments_udf(
        F.transform("payment", encode_receipt), F.transform("statement", encode_receipt)
    )


def _describe_groups(receipts: DataFrame) -> DataFrame:
    group_window = Window.partitionBy(*RUN_KEY, "statement_pos")
    is_payment = F.col("side") == "payment"
    amount = F.col("amount")
    date = F.col("receipt_date")
    payment_count = F.count_if(is_payment).over(group_window).cast("int")
    group_columns = {
        "statement_pos": F.col("statement_pos"),
        "payment_count": payment_count,
        "fee": round_to_cents(
            F.sum(F.when(is_payment, amount).otherwise(-amount)).over(group_window)
        ),
        "day_gap": F.datediff(
            F.max(F.when(~is_payment, date)).over(group_window),
            F.max(F.when(is_payment, date)).over(group_window),
        ),
    }
    is_matched = F.isnotnull("statement_pos") & (payment_count > 0)
    status = (
        F.when(~is_matched, "unexplained")
        .when(payment_count > 1, "lumped")
        .otherwise("fee")
    )
    return receipts.select(
        *RUN_KEY,
        "side",
        "receipt_pos",
        amount,
        date,
        status.alias("status"),
        *(
            F.when(is_matched, value).alias(name)
            for name, value in group_columns.items()
        ),
        "runs_only",
    )


def lumped_receipt_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unmatched receipts where possible, allowing for lump sums, fees and booking delays."""
    feeds = read_tables(spark, data_dir, "payment_feed", "statement_feed")
    return group_unmatched_receipts(pair_receipts(join_receipt_sources(*feeds)))
