"""Load completeness checks: control totals, dropped records and fallback usage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.columns import all_not_null
from duebook.functions.money import null_as_zero, total
from duebook.operators.joins import skew_join
from duebook.operators.union import tagged_union, union_all
from duebook.plans.load.combine import (
    CATEGORY_JOIN_KEY,
    apply_partitioned_by_bill,
    build_batches,
    build_ledger,
    with_category_join_key,
)
from duebook.plans.load.rows import flatten_feeds
from duebook.schema import INSTALLMENT_KEY
from duebook.sources.tables import Feeds, read_feeds

_RUN_AND_COMPANY = ("run_no", "company_id")
_COUNTS = (
    "installment_records",
    "payment_records",
    "statement_records",
    "base_count",
    "pay_count",
    "ext_count",
    "batch_count",
)
_AMOUNTS = ("billed_in", "paid_in", "billed_out", "settled_out")


def compute_control_totals(feeds: Feeds) -> DataFrame:
    """Compute counts and amounts per run and company at each stage from the feeds to the upsert."""
    flattened = flatten_feeds(feeds)
    batches = build_batches(
        flattened, columns=("company_id", "original_allocated", "settled_amount")
    )

    def aggregate_metrics(df: DataFrame, **metrics: Column) -> DataFrame:
        return df.groupBy(*_RUN_AND_COMPANY).agg(
            *(expr.alias(name) for name, expr in metrics.items())
        )

    count = F.count("*")
    stage_totals = [
        aggregate_metrics(
            feeds.installments,
            installment_records=count,
            base_count=F.sum(F.array_size("receipts_categories.cost_center_id")),
            billed_in=F.sum("original_amount"),
        ),
        aggregate_metrics(feeds.payments, payment_records=count),
        aggregate_metrics(
            feeds.statements,
            statement_records=count,
            ext_count=F.sum(F.array_size("installments.id")),
        ),
        aggregate_metrics(flattened.pay, pay_count=count, paid_in=F.sum("net_amount")),
        aggregate_metrics(
            batches,
            batch_count=count,
            billed_out=F.sum("original_allocated"),
            settled_out=F.sum("settled_amount"),
        ),
    ]
    return aggregate_metrics(
        union_all(stage_totals),
        **{name: null_as_zero(F.sum(name)) for name in _COUNTS},
        **{name: total(name) for name in _AMOUNTS},
    )


def find_dropped_records(feeds: Feeds) -> DataFrame:
    """Find feed records that are not loaded into the ledger, with the reason for each."""
    flattened = flatten_feeds(feeds)
    join_key = ["run_no", *INSTALLMENT_KEY]
    categories = (
        with_category_join_key(flattened.base)
        .select(*join_key, *CATEGORY_JOIN_KEY)
        .distinct()
    )
    has_categories = (
        null_as_zero(F.array_size("receipts_categories.cost_center_id")) > 0
    )
    installments = feeds.installments.where(has_categories).select(*join_key).distinct()

    def select_items(df: DataFrame, position_expr: str, amount_expr: str) -> DataFrame:
        return df.selectExpr(
            "record_id",
            f"{position_expr} AS item_pos",
            *join_key,
            f"{amount_expr} AS amount",
        )

    unmatched_payments = skew_join(
        with_category_join_key(flattened.pay),
        categories,
        categories.columns,
        "left_anti",
    )
    candidates = tagged_union(
        {
            "PAY": select_items(unmatched_payments, "group_pos", "net_amount"),
            "EXT": select_items(flattened.ext, "entry_pos", "statement_net"),
        },
        "record_type",
    )
    reason = (
        F.when(~all_not_null(INSTALLMENT_KEY), "null_key")
        .when(F.isnull("known"), "no_installment")
        .when(F.col("record_type") == "PAY", "no_category")
    )
    joined = skew_join(
        candidates, installments.withColumn("known", F.lit(True)), join_key
    )
    uncategorized = select_items(
        feeds.installments.where(~has_categories), "0", "original_amount"
    ).withColumns({"record_type": F.lit("BASE"), "reason": F.lit("no_categories")})
    return (
        union_all([joined.withColumn("reason", reason), uncategorized])
        .where(F.isnotnull("reason"))
        .select("record_type", "record_id", "item_pos", *join_key, "amount", "reason")
    )


def measure_fallback(ledger: DataFrame) -> DataFrame:
    """Count `build_ledger` rows settled from payments and from statements, per run and company.

    A row is *mixed* if it is allocated a share of the statement total while another category of
    the same record was paid through the payment feed, which may double-count the cash.
    """
    is_from_statement = F.col("settled_from") == "statement"
    per_record = ledger.groupBy(*_RUN_AND_COMPANY, "record_id").agg(
        F.count_if(F.col("settled_from") == "payment").alias("from_payment"),
        F.count_if(is_from_statement).alias("from_statement"),
        F.count_if(F.isnull("settled_from")).alias("unmatched"),
        F.sum(F.when(is_from_statement, F.col("settled_amount"))).alias(
            "fallback_amount"
        ),
        F.count_if("filled").alias("filled_rows"),
    )
    has_payment = F.col("from_payment") > 0
    return per_record.groupBy(*_RUN_AND_COMPANY).agg(
        *(
            F.sum(name).alias(name)
            for name in ("from_payment", "from_statement", "unmatched")
        ),
        total("fallback_amount").alias("fallback_amount"),
        F.sum(F.when(has_payment, F.col("from_statement")).otherwise(0)).alias(
            "mixed_rows"
        ),
        total(F.when(has_payment, F.col("fallback_amount"))).alias("mixed_amount"),
        F.sum("filled_rows").alias("filled_rows"),
    )


def run_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feed's input totals with the upsert batch totals, per run and company."""
    return compute_control_totals(read_feeds(spark, data_dir))


def unmatched_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report installments without categories, and unmatched payments and statement entries."""
    return find_dropped_records(read_feeds(spark, data_dir))


def fallback_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sources of settlements and customer data, per run and company."""
    return measure_fallback(
        apply_partitioned_by_bill(
            build_ledger, flatten_feeds(read_feeds(spark, data_dir))
        )
    )
