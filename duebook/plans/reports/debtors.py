"""Debtor reports: top overdue customers, ABC classification and audit sampling."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.columns import all_not_null
from duebook.functions.money import integer_divide, round_to_cents, total
from duebook.operators.running import (
    running_count,
    running_sum,
    with_running_aggregates,
)
from duebook.plans.reports.measures import LEDGER_DATE
from duebook.sources.tables import read_ledger


def list_top_debtors(
    ledger: DataFrame, as_of: date = LEDGER_DATE, top_n: int = 10
) -> DataFrame:
    """Return each company's top customers by overdue balance, with their share of its overdue total.

    Spark applies the limit on `place` inside each task before the shuffle, so a company's window
    partition receives only the top rows from each task.
    """
    debtor_key = ["company_id", "customer_id"]
    overdue_rows = ledger.where(
        all_not_null(debtor_key)
        & (F.col("balance_allocated") > 0)
        & (F.col("due_date") < as_of)
    )
    debtors = overdue_rows.groupBy(*debtor_key).agg(
        F.max_by("customer_name", "ledger_id").alias("customer_name"),
        total("balance_allocated").alias("overdue"),
        F.count_distinct("bill_id").alias("bill_count"),
        F.min("due_date").alias("oldest_due_date"),
    )
    company_totals = overdue_rows.groupBy("company_id").agg(
        F.sum("balance_allocated").alias("whole")
    )
    rank_window = Window.partitionBy("company_id").orderBy(
        F.desc("overdue"), "customer_id"
    )
    share = F.col("overdue").cast("double") / F.col("whole").cast("double")
    return (
        debtors.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .join(company_totals, "company_id")
        .select("company_id", "place", *debtors.columns[1:], share.alias("share"))
    )


def classify_debtors(
    ledger: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank debtors by balance and assign ABC tiers by the cumulative share of those ranked higher."""
    debtors = (
        ledger.where(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(total("balance_allocated").alias("balance"))
        .where(F.col("balance") > 0)
    )
    order_by = [F.desc("balance"), "customer_id"]
    ranked = with_running_aggregates(
        debtors, [], order_by, place=running_count(), cumulative=running_sum("balance")
    )
    total_balance = debtors.select(total("balance")).scalar()
    scaled_prior_total = (F.col("cumulative") - F.col("balance")) * 100
    tier = (
        F.when(scaled_prior_total < F.col("whole") * a_percent, "A")
        .when(scaled_prior_total < F.col("whole") * b_percent, "B")
        .otherwise("C")
    )
    share = F.col("cumulative").cast("double") / F.col("whole").cast("double")
    return (
        ranked.withColumns(
            {"cumulative": round_to_cents("cumulative"), "whole": total_balance}
        )
        .withColumns({"cumulative_share": share, "tier": tier})
        .drop("whole")
    )


def sample_monetary_units(
    ledger: DataFrame, first_point: int = 25_000, interval: int = 50_000
) -> DataFrame:
    """Select the open rows where a company's running balance crosses a sampling point.

    Sampling points start at `first_point` and repeat every `interval`, so selection is
    deterministic and a row's probability of being selected is proportional to its balance.
    """
    columns = ["ledger_id", "company_id", "customer_id", "balance_allocated"]
    open_rows = ledger.where(F.col("balance_allocated") > 0).select(*columns)

    def count_points_up_to(amount: Column) -> Column:
        point_count = integer_divide(amount - first_point, F.lit(interval)) + 1
        return F.when(amount >= first_point, point_count).otherwise(0)

    cumulative = F.col("cumulative")
    hits = count_points_up_to(cumulative) - count_points_up_to(
        cumulative - F.col("balance_allocated")
    )
    return (
        with_running_aggregates(
            open_rows,
            ["company_id"],
            ["ledger_id"],
            cumulative=running_sum("balance_allocated"),
        )
        .select(
            *columns, round_to_cents(cumulative).alias("cumulative"), hits.alias("hits")
        )
        .where(F.col("hits") > 0)
    )


def top_debtors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each company's top ten customers by overdue balance, for collections."""
    return list_top_debtors(read_ledger(spark, data_dir))


def debtor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by open balance and classify them as A, B or C by cumulative share."""
    return classify_debtors(read_ledger(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic monetary-unit sample of open rows for balance confirmation."""
    return sample_monetary_units(read_ledger(spark, data_dir))
