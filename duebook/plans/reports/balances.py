"""Receivables reports: bill summary, aging, monthly roll-forward and due schedule."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.columns import all_not_null
from duebook.functions.dates import epoch_month_to_date, to_epoch_month
from duebook.functions.money import null_as_zero, round_to_cents, total
from duebook.plans.reports.measures import (
    AMOUNT_COLUMNS,
    LEDGER_DATE,
    aggregate_measures,
)
from duebook.schema import BILL_KEY, INSTALLMENT_KEY
from duebook.sources.tables import read_ledger


def summarize_bills(ledger: DataFrame, as_of: date = LEDGER_DATE) -> DataFrame:
    """Aggregate to one row per bill. An installment is open if its total balance is positive."""
    installments = (
        ledger.where(all_not_null(INSTALLMENT_KEY))
        .groupBy(*INSTALLMENT_KEY)
        .agg(
            *aggregate_measures(),
            F.min("due_date").alias("due"),
            F.max("settled_date").alias("last"),
        )
    )
    is_open = F.col("balance") > 0
    status = (
        F.when(F.col("open_count") == 0, "closed")
        .when(F.col("next_due_date") < as_of, "overdue")
        .otherwise("current")
    )
    return (
        installments.groupBy(*BILL_KEY)
        .agg(
            F.count("*").alias("installment_count"),
            F.count_if(is_open).alias("open_count"),
            F.min(F.when(is_open, F.col("due"))).alias("next_due_date"),
            *(total(name).alias(name) for name in AMOUNT_COLUMNS),
            F.max("last").alias("last_settled_date"),
        )
        .withColumn("status", status)
    )


def age_balances(ledger: DataFrame, as_of: date = LEDGER_DATE) -> DataFrame:
    """Sum balances into aging buckets per company and customer, reporting credits separately."""
    balance = F.col("balance_allocated")
    days_overdue = F.when(balance > 0, F.datediff(F.lit(as_of), "due_date"))
    aging_buckets = {
        "not_due": days_overdue <= 0,
        "days_1_30": days_overdue.between(1, 30),
        "days_31_60": days_overdue.between(31, 60),
        "days_61_90": days_overdue.between(61, 90),
        "over_90": days_overdue > 90,
        "undated": (balance > 0) & F.isnull("due_date"),
        "credits": balance < 0,
    }
    return (
        ledger.where(balance != 0)
        .groupBy("company_id", "customer_id")
        .agg(
            *(
                total(F.when(condition, balance)).alias(name)
                for name, condition in aging_buckets.items()
            ),
            total(balance).alias("total"),
            F.max(days_overdue).alias("oldest_days"),
        )
    )


def build_roll_forward(ledger: DataFrame, as_of: date = LEDGER_DATE) -> DataFrame:
    """Return opening, billed, cleared and closing amounts per company and month, even if inactive.

    A row clears in its settlement month, or else its due month, clamped between its issue month and
    `as_of`. The per-company `collect_list` and window run on monthly totals, so they stay small.
    """
    as_of_month = to_epoch_month(F.lit(as_of))
    issue_month = to_epoch_month("issue_date")
    cleared_month = F.greatest(
        to_epoch_month(F.coalesce("settled_date", "due_date")), issue_month
    )
    billed = round_to_cents("original_allocated")
    cleared = round_to_cents(billed - null_as_zero("balance_allocated"))
    zero = round_to_cents(F.lit(0))
    billing_event = (issue_month, billed, zero)
    clearing_event = (F.least(cleared_month, as_of_month), zero, cleared)
    events = F.stack(F.lit(2), *billing_event, *clearing_event)
    flow_columns = ("billed", "cleared")
    monthly = (
        ledger.where(F.isnotnull("company_id") & (F.col("issue_date") <= as_of))
        .select("company_id", events.alias("month", "billed", "cleared"))
        .groupBy("company_id", "month")
        .agg(
            F.struct(*(total(name).alias(name) for name in flow_columns)).alias("sums")
        )
    )
    gap_filled = (
        monthly.groupBy("company_id")
        .agg(
            F.min("month").alias("first_month"),
            F.map_from_entries(F.collect_list(F.struct("month", "sums"))).alias(
                "by_month"
            ),
        )
        .select("*", F.explode(F.sequence("first_month", as_of_month)).alias("month"))
        .withColumn("sums", F.try_element_at("by_month", "month"))
        .withColumns({name: round_to_cents(f"sums.{name}") for name in flow_columns})
    )
    company_window = Window.partitionBy("company_id").orderBy("month")
    net_change = F.col("billed") - F.col("cleared")
    closing = F.sum(net_change).over(company_window)
    trailing_3m_billed = (
        F.sum("billed").over(company_window.rowsBetween(-2, 0)).cast("double")
    )
    dso = F.when(
        trailing_3m_billed > 0, 90 * closing.cast("double") / trailing_3m_billed
    )
    return gap_filled.select(
        "company_id",
        epoch_month_to_date("month").alias("month_start"),
        round_to_cents(closing - net_change).alias("opening"),
        "billed",
        "cleared",
        round_to_cents(closing).alias("closing"),
        dso.alias("days_sales_outstanding"),
    )


def build_due_schedule(
    ledger: DataFrame, as_of: date = LEDGER_DATE, yearly_factor: float = 1.12
) -> DataFrame:
    """Sum open balances not yet overdue per company and month, with running total and present value."""
    balance = F.col("balance_allocated")
    compounding_factor = F.pow(
        yearly_factor, F.datediff("due_date", F.lit(as_of)) / 365
    )
    monthly = (
        ledger.where((balance > 0) & (F.col("due_date") >= as_of))
        .groupBy("company_id", F.trunc("due_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            total(balance).alias("amount_due"),
            F.sum(balance / compounding_factor).alias("present_value"),
        )
    )
    cumulative = F.sum("amount_due").over(
        Window.partitionBy("company_id").orderBy("month_start")
    )
    return monthly.select(
        *monthly.columns[:-1],
        round_to_cents(cumulative).alias("cumulative_due"),
        "present_value",
    )


def bill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per bill with its totals and status (closed, overdue or current)."""
    return summarize_bills(read_ledger(spark, data_dir))


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open balance per company and customer, split into aging buckets."""
    return age_balances(read_ledger(spark, data_dir))


def monthly_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's monthly receivables roll-forward, with days sales outstanding."""
    return build_roll_forward(read_ledger(spark, data_dir))


def due_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return future contractual cash flows per company and month, discounted at 12% a year."""
    return build_due_schedule(read_ledger(spark, data_dir))
