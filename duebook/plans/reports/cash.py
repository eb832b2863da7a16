"""Cash reports: daily receipts per account, collections by billing cohort, and effective yield."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.columns import evaluate_once
from duebook.functions.dates import to_epoch_month
from duebook.functions.money import sum_receipts, null_as_zero, total
from duebook.plans.latest import (
    get_latest_records,
    get_latest_with_receipts,
    select_receipt_fields,
)
from duebook.plans.reports.measures import FEED_DATE
from duebook.schema import BILL_KEY, CASH_TOTAL
from duebook.sources.tables import read_table, read_tables

_MAX_NEWTON_STEPS = 100
# Floating-point rounding can keep changing a converged yield by less than this per step.
_CONVERGENCE_TOLERANCE = 1e-13


def aggregate_daily_cash(payments: DataFrame) -> DataFrame:
    """Sum receipts per company, account and day, then add running and rolling 30-day totals."""
    account_key = ["company_id", "account_number"]
    daily = (
        get_latest_records(
            payments,
            select_receipt_fields("account_number", "payment_date", "net_amount"),
        )
        .select("company_id", F.inline("receipts"))
        .where(F.isnotnull("payment_date"))
        .groupBy(*account_key, "payment_date")
        .agg(
            F.count("*").alias("receipt_count"),
            sum_receipts("net_amount").alias("received"),
        )
    )
    account_window = Window.partitionBy(*account_key).orderBy(
        F.unix_date("payment_date")
    )
    return daily.withColumns(
        {
            "running_total": F.sum("received").over(account_window).cast(CASH_TOTAL),
            "last_30_days": F.sum("received")
            .over(account_window.rangeBetween(-29, 0))
            .cast(CASH_TOTAL),
        }
    )


def build_vintages(
    installments: DataFrame, payments: DataFrame, as_of: date = FEED_DATE
) -> DataFrame:
    """Return cash collected and cumulative collection rate per issue quarter and age in months."""
    billed = get_latest_with_receipts(
        installments,
        payments,
        ["issue_date", "original_amount"],
        ["payment_date", "net_amount"],
    ).where((F.col("original_amount") > 0) & (F.col("issue_date") <= as_of))
    eligible_receipts = F.filter(
        "receipts", lambda receipt: receipt["payment_date"] <= as_of
    )
    age_months = F.greatest(
        to_epoch_month("receipt.payment_date") - to_epoch_month("cohort"), F.lit(0)
    )
    totals_by_age = (
        billed.withColumn("cohort", F.trunc("issue_date", "quarter"))
        .select("*", F.posexplode_outer(eligible_receipts).alias("pos", "receipt"))
        .groupBy("cohort", age_months.alias("age_months"))
        .agg(
            total(F.when(null_as_zero("pos") == 0, F.col("original_amount"))).alias(
                "billed"
            ),
            sum_receipts("receipt.net_amount").alias("collected"),
        )
    )
    # The map has one entry per month of age, so its size is bounded by the date range.
    cohorts = totals_by_age.groupBy("cohort").agg(
        total("billed").alias("billed"),
        F.map_from_entries(F.collect_list(F.struct("age_months", "collected"))).alias(
            "by_age"
        ),
    )
    age_range = F.sequence(
        F.lit(0), to_epoch_month(F.lit(as_of)) - to_epoch_month("cohort")
    )
    collected = null_as_zero(F.try_element_at("by_age", "age_months"))
    cumulative = F.sum("collected").over(
        Window.partitionBy("cohort").orderBy("age_months")
    )
    return (
        cohorts.withColumn("age_months", F.explode(age_range))
        .select("cohort", "age_months", "billed", collected.alias("collected"))
        .withColumn("cumulative", cumulative.cast(CASH_TOTAL))
        .withColumn("collected_share", F.expr("double(cumulative) / double(billed)"))
    )


def solve_yields(installments: DataFrame, payments: DataFrame) -> DataFrame:
    """Find each bill's daily factor that discounts paid installments' receipts to the billed amount.

    Receipts are pre-aggregated by days since issue, so a bill's cash flow array is bounded by the
    date range regardless of how many installments it has.
    """
    columns = ["issue_date", "original_amount", "balance_amount"]
    paid_installments = get_latest_with_receipts(
        installments, payments, columns, ["payment_date", "net_amount"]
    ).where((F.col("balance_amount") == 0) & (F.col("original_amount") > 0))
    eligible_receipts = F.filter(
        "receipts",
        lambda r: (r["net_amount"] > 0) & (r["payment_date"] > F.col("issue_date")),
    )
    cash_flows = (
        paid_installments.select(
            "*", F.posexplode(eligible_receipts).alias("pos", "receipt")
        )
        .groupBy(
            *BILL_KEY, F.datediff("receipt.payment_date", "issue_date").alias("days")
        )
        .agg(
            total(F.when(F.col("pos") == 0, F.col("original_amount"))).alias("billed"),
            F.count("*").alias("receipt_count"),
            F.sum("receipt.net_amount").cast("double").alias("cash"),
        )
    )
    bills = cash_flows.groupBy(*BILL_KEY).agg(
        total("billed").alias("billed"),
        F.sum("receipt_count").alias("receipt_count"),
        F.sort_array(F.collect_list(F.struct("days", "cash"))).alias("flows"),
    )
    daily_factor = F.exp(
        _solve_log_yield(F.col("flows"), F.col("billed").cast("double"))
    )
    return bills.withColumn("daily_factor", daily_factor).drop("flows")


def _solve_log_yield(cash_flows: Column, billed: Column) -> Column:
    """Solve sum(cash * exp(-days * x)) = `billed` for x using Newton's method.

    The log of the sum is convex and decreasing in x, so the iteration converges from below without
    overshooting. The initial guess is the largest x at which a single discounted cash flow equals
    `billed`. This is at or below the root, and no term can overflow from there on.
    """

    def solve(log_flows: Column) -> Column:
        def apply_newton_step(x: Column) -> Column:
            def accumulate(acc: Column, flow: Column) -> Column:
                term = F.exp(flow["share"] - flow["days"] * x)
                return F.array(acc[0] + term, acc[1] + term * flow["days"])

            initial_sums = F.array(F.lit(0.0), F.lit(0.0))
            return F.aggregate(
                log_flows,
                initial_sums,
                accumulate,
                lambda s: x + F.log(s[0]) * s[0] / s[1],
            )

        def iterate(estimates: Column, _: Column) -> Column:
            x = estimates[1]
            return F.when(x > estimates[0], F.array(x, apply_newton_step(x))).otherwise(
                estimates
            )

        initial_guess = F.array_max(
            F.transform(log_flows, lambda flow: flow["share"] / flow["days"])
        )
        steps = F.sequence(F.lit(1), F.lit(_MAX_NEWTON_STEPS))
        return F.aggregate(
            steps,
            F.array(F.lit(float("-inf")), initial_guess),
            iterate,
            check_convergence,
        )

    def check_convergence(estimates: Column) -> Column:
        error = F.raise_error(
            F.lit(f"a yield still moved after {_MAX_NEWTON_STEPS} steps")
        )
        return F.when(
            estimates[1] - estimates[0] > _CONVERGENCE_TOLERANCE, error
        ).otherwise(estimates[1])

    def to_log_share(flow: Column) -> Column:
        return F.struct(
            flow["days"].alias("days"), F.log(flow["cash"] / billed).alias("share")
        )

    return evaluate_once(F.transform(cash_flows, to_log_share), solve)


def daily_cash_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cash per company and bank account, with running and rolling 30-day totals."""
    return aggregate_daily_cash(read_table(spark, data_dir, "payment_feed"))


def collection_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return collections against each issue quarter's billed amount, by age in months."""
    return build_vintages(
        *read_tables(spark, data_dir, "installment_feed", "payment_feed")
    )


def bill_effective_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the internal rate of return of each bill's paid installments, as a daily factor."""
    return solve_yields(
        *read_tables(spark, data_dir, "installment_feed", "payment_feed")
    )
