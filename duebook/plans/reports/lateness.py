"""Late payment reports: delay statistics and streaks of late installments."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.columns import all_not_null
from duebook.functions.money import total
from duebook.operators.running import running_sum, with_running_aggregates
from duebook.plans.reports.measures import LEDGER_DATE, is_late
from duebook.schema import BILL_KEY, INSTALLMENT_KEY
from duebook.sources.tables import read_ledger


def measure_delays(ledger: DataFrame) -> DataFrame:
    """Compute delay statistics for settled rows per company and payment terms.

    Exact percentiles are computed from a histogram of delays in days, so each window partition
    is bounded by the number of distinct delays.
    """
    group_keys = ["company_id", "condition_type"]
    delay = F.col("delay")
    histogram = (
        ledger.withColumn("delay", F.datediff("settled_date", "due_date"))
        .where(
            all_not_null(["settled_date", "due_date"]) & (F.col("settled_amount") > 0)
        )
        .groupBy(*group_keys, delay)
        .agg(
            F.count("*").alias("rows"),
            total("settled_amount").alias("settled"),
            total("addition_amount").alias("additions"),
            total("discount_amount").alias("discounts"),
        )
    )
    window = Window.partitionBy(*group_keys)
    cumulative_histogram = histogram.withColumns(
        {
            "through": F.sum("rows").over(window.orderBy(delay)),
            "n": F.sum("rows").over(window),
        }
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(F.when(F.col("through") * 100 >= F.col("n") * percent, delay))

    weighted_mean = F.sum(delay * F.col("settled")).cast("double") / F.sum(
        "settled"
    ).cast("double")
    return cumulative_histogram.groupBy(*group_keys).agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(delay > 0, F.col("rows")).otherwise(0)).alias("late_count"),
        compute_percentile(50).alias("median_delay"),
        compute_percentile(90).alias("p90_delay"),
        weighted_mean.alias("weighted_delay"),
        total("additions").alias("additions"),
        total("discounts").alias("discounts"),
    )


def find_late_streaks(
    ledger: DataFrame, as_of: date = LEDGER_DATE, min_length: int = 3
) -> DataFrame:
    """Find streaks of at least `min_length` consecutive late installments due before `as_of`.

    Uses gaps-and-islands grouping: a running count of on-time installments, starting from the
    bill's last installment, is constant within a streak and 0 for an ongoing streak.
    """
    installments = (
        ledger.where(all_not_null(INSTALLMENT_KEY) & (F.col("due_date") < as_of))
        .groupBy(*INSTALLMENT_KEY)
        .agg(
            F.bool_or(is_late()).alias("late"),
            total("balance_allocated").alias("balance"),
        )
    )
    on_time_count = running_sum((~F.col("late")).cast("int"))
    return (
        with_running_aggregates(
            installments,
            BILL_KEY,
            [F.desc("installment_id")],
            punctual_since=on_time_count,
        )
        .where("late")
        .groupBy(*BILL_KEY, "punctual_since")
        .agg(
            F.min("installment_id").alias("first_installment"),
            F.max("installment_id").alias("last_installment"),
            F.count("*").alias("streak_length"),
            total("balance").alias("open_balance"),
        )
        .where(F.col("streak_length") >= min_length)
        .withColumn("ongoing", F.col("punctual_since") == 0)
        .drop("punctual_since")
    )


def payment_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment delays, additions and discounts by company and payment terms."""
    return measure_delays(read_ledger(spark, data_dir))


def late_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bills with three or more consecutive late installments."""
    return find_late_streaks(read_ledger(spark, data_dir))
