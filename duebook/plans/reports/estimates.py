"""Approximate aggregations using sketches whose size is bounded regardless of data volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.columns import all_not_null
from duebook.functions.money import CENT, to_money
from duebook.sources.scratch import create_work_folder, write_and_read
from duebook.sources.tables import read_ledger, read_table

# 2**14 registers: up to about 8 KB per sketch, with a standard error below 1%.
_HLL_BITS = 14
# Maximum quantile rank error, as a fraction of the row count.
_RANK_ERROR = 1 / 2000
# Bounds the frequency error at 3.5 / 8192 of the row count.
_MAX_TRACKED_ITEMS = 5000


def sketch_payers(ledger: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of paying customers per company and month."""
    is_paid = all_not_null(["company_id", "customer_id", "settled_date"])
    is_paid &= F.col("settled_amount") > 0
    return (
        ledger.where(is_paid)
        .groupBy("company_id", F.trunc("settled_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("customer_id", _HLL_BITS).alias("sketch"),
        )
    )


def estimate_payers(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimate distinct payers per month and over the trailing `months`, using only sketches."""
    is_current_month = F.col("later") == 0
    return (
        sketches.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
        .groupBy(
            "company_id", F.add_months("month_start", "later").alias("month_start")
        )
        .agg(
            F.max(F.when(is_current_month, F.col("row_count"))).alias("row_count"),
            F.max(F.when(is_current_month, F.hll_sketch_estimate("sketch"))).alias(
                "customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                f"customers_{months}m"
            ),
        )
        .where(F.isnotnull("row_count"))
    )


def estimate_quantiles(
    ledger: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate open balance percentiles per company and overall (the row with a null company)."""
    balance = F.col("balance_allocated")
    quantile_cents = F.percentile_approx(
        (balance * 100).cast("bigint"),
        [p / 100 for p in percentiles],
        round(1 / _RANK_ERROR),
    )
    return (
        ledger.where(F.isnotnull("company_id") & (balance > 0))
        .rollup("company_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min(balance).alias("least_amount"),
            *(
                to_money(quantile_cents[i] * F.lit(CENT)).alias(f"p{p}")
                for i, p in enumerate(percentiles)
            ),
            F.max(balance).alias("greatest_amount"),
        )
    )


def find_frequent_customers(installments: DataFrame) -> DataFrame:
    """Find every customer with at least 0.2% of a run's records, and none with less than 0.1%.

    The frequent-items sketch has an error below 0.05% of the records regardless of input order,
    so a 0.15% threshold satisfies both guarantees. Fewer than 1,000 customers can reach it.
    """
    top_customers = F.expr(f"approx_top_k(client_id, 1000, {_MAX_TRACKED_ITEMS})")
    return (
        installments.where(F.isnotnull("client_id"))
        .groupBy("run_no")
        .agg(top_customers.alias("leaders"), F.count("*").alias("run_records"))
        .select(
            "run_no",
            F.inline("leaders").alias("customer_id", "estimate"),
            "run_records",
        )
        .where(F.col("estimate") * 10_000 >= F.col("run_records") * 15)
    )


def approx_paying_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each company's monthly and trailing-year distinct payers from stored sketches."""
    path = f"{create_work_folder(spark, 'payers')}/sketches"
    return estimate_payers(
        write_and_read(sketch_payers(read_ledger(spark, data_dir)), path)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate quantiles of open balances per company and overall."""
    return estimate_quantiles(read_ledger(spark, data_dir))


def frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent customers in each run of the installment feed."""
    return find_frequent_customers(read_table(spark, data_dir, "installment_feed"))
