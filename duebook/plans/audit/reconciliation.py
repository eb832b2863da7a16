"""Reconcile receipts between the payment feed and customer statements."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.columns import all_not_null
from duebook.functions.money import (
    sum_decimal_array,
    null_as_zero,
    round_to_cents,
    to_money,
)
from duebook.operators.union import union_all
from duebook.plans.load.rows import explode_statement_entries
from duebook.schema import RUN_KEY
from duebook.sources.tables import read_tables


def join_receipt_sources(payments: DataFrame, statements: DataFrame) -> DataFrame:
    """Return the latest `payment` and `statement` structs per run and installment.

    Each struct has the parallel arrays `amounts` and `dates`, and is null if its source lacks the
    installment. A single aggregation deduplicates and combines both feeds.
    """

    def select_candidates(
        df: DataFrame, side: str, amount_field: str, date_field: str, position_expr: str
    ) -> DataFrame:
        return df.selectExpr(
            *RUN_KEY,
            f"struct(record_id, {position_expr} AS pos, receipts.{amount_field} AS amounts, "
            f"receipts.{date_field} AS dates) AS {side}",
        )

    entries = explode_statement_entries(statements)
    payment_candidates = select_candidates(
        payments, "payment", "net_amount", "payment_date", "0"
    )
    statement_candidates = select_candidates(
        entries, "statement", "net_receipt", "receipt_date", "entry_pos"
    )
    return (
        union_all([payment_candidates, statement_candidates])
        .where(all_not_null(RUN_KEY))
        .groupBy(*RUN_KEY)
        .agg(F.max("payment").alias("payment"), F.max("statement").alias("statement"))
    )


def compare_totals(receipt_sources: DataFrame) -> DataFrame:
    """Compare the receipt totals and latest receipt dates of the two sources."""
    metrics = {
        "paid_total": F.when(
            F.isnotnull("payment"), round_to_cents(sum_decimal_array("payment.amounts"))
        ),
        "paid_date": F.array_max("payment.dates"),
        "statement_net": F.when(
            F.isnotnull("statement"), to_money(sum_decimal_array("statement.amounts"))
        ),
        "statement_date": F.array_max("statement.dates"),
    }
    status = (
        F.when(F.isnull("statement_net"), "payment_only")
        .when(F.isnull("paid_total"), "statement_only")
        .when(F.col("difference") != 0, "amount_differs")
        .when(~F.equal_null("paid_date", "statement_date"), "date_differs")
        .otherwise("agrees")
    )
    return (
        receipt_sources.withColumns(metrics)
        .withColumn(
            "difference",
            round_to_cents(null_as_zero("paid_total") - null_as_zero("statement_net")),
        )
        .select(*RUN_KEY, *metrics, "difference", status.alias("status"))
    )


def pair_receipts(receipt_sources: DataFrame) -> DataFrame:
    """Match receipts of equal amount one-to-one across the two sources, in date order.

    Returns `amount`, `nth`, `status`, and each source's array position and date. A window
    partition holds receipts from at most one record per source, and every step can reuse the
    same partitioning by installment.
    """

    def build_receipt_array(side: str) -> Column:
        def build_receipt_struct(amount: Column, position: Column) -> Column:
            return F.struct(
                F.lit(side).alias("side"),
                position.alias("pos"),
                round_to_cents(amount).alias("amount"),
                F.get(f"{side}.dates", position).alias("date"),
            )

        return F.coalesce(
            F.transform(f"{side}.amounts", build_receipt_struct), F.array()
        )

    amount_window = Window.partitionBy(*RUN_KEY, "amount").orderBy(
        F.asc_nulls_last("date"), "pos"
    )
    running_window = amount_window.rowsBetween(Window.unboundedPreceding, 0)
    is_payment = F.col("side") == "payment"
    receipt_rank = F.when(
        is_payment, F.count_if(is_payment).over(running_window)
    ).otherwise(F.count_if(~is_payment).over(running_window))
    status = (
        F.when(F.isnull("statement_pos"), "payment_only")
        .when(F.isnull("payment_pos"), "statement_only")
        .otherwise("paired")
    )
    return (
        receipt_sources.select(
            *RUN_KEY,
            F.inline(
                F.concat(
                    build_receipt_array("payment"), build_receipt_array("statement")
                )
            ),
        )
        .withColumn("nth", receipt_rank.cast("int"))
        .groupBy(*RUN_KEY, "amount", "nth")
        .agg(
            *(
                F.max(F.when(F.col("side") == side, F.col(name))).alias(
                    f"{side}_{name}"
                )
                for name in ("pos", "date")
                for side in ("payment", "statement")
            )
        )
        .withColumn("status", status)
    )


def payments_vs_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payment totals against statement totals per run and installment."""
    feeds = read_tables(spark, data_dir, "payment_feed", "statement_feed")
    return compare_totals(join_receipt_sources(*feeds))


def receipt_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-to-one receipt matches across the two sources, plus unmatched receipts."""
    day_gap = F.datediff("statement_date", "payment_date").alias("day_gap")
    feeds = read_tables(spark, data_dir, "payment_feed", "statement_feed")
    return pair_receipts(join_receipt_sources(*feeds)).select(
        *RUN_KEY, "amount", "nth", "status", "payment_pos", "statement_pos", day_gap
    )
