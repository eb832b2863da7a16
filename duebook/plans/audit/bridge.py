"""Exact reconciliation of cash in the payment feed to the settled amount in the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.money import sum_decimal_array, round_to_cents, total
from duebook.operators.union import union_all
from duebook.plans.audit.controls import find_dropped_records
from duebook.plans.load.combine import build_batches
from duebook.plans.load.rows import flatten_feeds
from duebook.sources.tables import Feeds, read_feeds

_GROUP = ("run_no", "company_id")


def build_settlement_bridge(feeds: Feeds) -> DataFrame:
    """Compute the adjustments that reconcile `received` to `settled`, per run and company.

    `weighting` is the amount added by category rates and repeated bank movements. `unmatched`
    payments have no installment row, and `superseded` payments are replaced by a later record.
    `reused` payments match several spellings of a category, and `from_statements` is the fallback
    amount for rows without a payment.
    """
    flattened = flatten_feeds(feeds)
    batches = build_batches(
        flattened, columns=("company_id", "settled_amount", "pay_source")
    )
    amount = F.col("settled_amount")
    has_payment = F.isnotnull("pay_source")
    received = round_to_cents(sum_decimal_array("receipts.net_amount"))
    dropped_payments = find_dropped_records(feeds).where(F.col("record_type") == "PAY")
    components = [
        feeds.installments.select(*_GROUP),
        feeds.statements.select(*_GROUP),
        feeds.payments.select(*_GROUP, received.alias("received")),
        flattened.pay.select(*_GROUP, F.col("net_amount").alias("weighted")),
        dropped_payments.select(*_GROUP, F.col("amount").alias("unmatched")),
        batches.groupBy(*_GROUP, "pay_source").agg(
            F.max(F.when(has_payment, amount)).alias("taken"),
            F.sum(F.when(~has_payment, amount)).alias("from_statements"),
            F.sum(amount).alias("settled"),
        ),
    ]
    metrics = {
        "received": total("received"),
        "weighting": total("weighted") - total("received"),
        "unmatched": total("unmatched"),
        "superseded": total("weighted") - total("unmatched") - total("taken"),
        "reused": total("settled") - total("from_statements") - total("taken"),
        "from_statements": total("from_statements"),
        "settled": total("settled"),
    }
    return (
        union_all(components)
        .groupBy(*_GROUP)
        .agg(*(round_to_cents(expr).alias(name) for name, expr in metrics.items()))
    )


def settlement_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between payment feed cash and settled amount per run and company."""
    return build_settlement_bridge(read_feeds(spark, data_dir))
