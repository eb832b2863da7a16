"""Cash collection forecasts for existing bills."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.dates import epoch_month_to_date, to_epoch_month
from duebook.functions.money import null_as_zero, total
from duebook.sources.tables import read_ledger

CUT_OFF = date(2024, 9, 30)

# Age is the number of months since the due month. Ages outside this range are clamped to it.
AGES = range(-3, 13)
# Cash above this multiple of the billed amount is treated as a data entry error and capped in training.
_MAX_PLAUSIBLE_RECOVERY = 2


def forecast_collections(
    ledger: DataFrame, cut_off: date = CUT_OFF, horizon_months: int = 3
) -> DataFrame:
    """Return forecast and actual collections per company and month after the month end `cut_off`.

    A life table fitted on all companies gives two rates for a row still unsettled at a given age:
    the probability that it settles that month (hazard rate) and the expected fraction of its
    amount collected that month (recovery rate). Each unsettled row is projected forward with these
    rates. The forecast uses no data from after the cut-off.
    """
    cut_off_month = to_epoch_month(F.lit(cut_off))
    df = ledger.where(
        F.isnotnull("company_id") & (F.col("issue_date") <= cut_off)
    ).select(
        "company_id",
        to_epoch_month("issue_date").alias("issued"),
        to_epoch_month("due_date").alias("due"),
        to_epoch_month("settled_date").alias("settled"),
        F.col("original_allocated").cast("double").alias("billed"),
        "settled_amount",
    )
    hazard_rates, recovery_rates = _build_life_table(df, cut_off_month)

    def get_rate(rates: list[float], months_ahead: int) -> Column:
        return F.lit(rates)[
            _clamp_age(cut_off_month + months_ahead - F.col("due")) - AGES.start
        ]

    outstanding = F.when(
        F.coalesce(F.col("settled") > cut_off_month, F.lit(True)), F.col("billed")
    )
    forecasts = []
    for months_ahead in range(1, horizon_months + 1):
        collected = F.when(
            F.col("settled") == cut_off_month + months_ahead, F.col("settled_amount")
        )
        expected = F.sum(outstanding * get_rate(recovery_rates, months_ahead))
        forecasts.append(
            F.struct(
                epoch_month_to_date(cut_off_month + months_ahead).alias("month_start"),
                total(collected).alias("actual"),
                F.greatest(expected, F.lit(0.0)).alias("forecast"),
            )
        )
        outstanding = outstanding * (1 - get_rate(hazard_rates, months_ahead))
    company_forecasts = df.groupBy("company_id").agg(
        F.array(*forecasts).alias("outlook")
    )
    return company_forecasts.select("company_id", F.inline("outlook"))


def _clamp_age(age: Column) -> Column:
    """Clamp an age to AGES. A null age (no due date) maps to the minimum, i.e. far from due."""
    return F.least(F.greatest(age, F.lit(AGES[0])), F.lit(AGES[-1]))


def _build_life_table(
    df: DataFrame, cut_off_month: Column
) -> tuple[list[float], list[float]]:
    """Return the fractions of the outstanding amount settled and collected at each age."""
    is_settled = F.col("settled") <= cut_off_month
    capped_cash = F.least(
        F.greatest("settled_amount", F.lit(0)),
        F.col("billed") * _MAX_PLAUSIBLE_RECOVERY,
    )
    last_age = F.least("settled", cut_off_month) - F.col("due")
    first_age = F.least(F.col("issued") - F.col("due"), last_age)
    age_ranges = (
        df.where(F.isnotnull("due") & (F.col("billed") > 0))
        .groupBy(first_age.alias("first_age"), last_age.alias("last_age"))
        .agg(
            F.sum("billed").alias("billed"),
            F.sum(F.when(is_settled, F.col("billed"))).alias("cleared"),
            F.sum(F.when(is_settled, capped_cash)).alias("cash"),
        )
    )

    def compute_rate(col_name: str) -> Column:
        amount_at_last_age = F.when(F.col("age") == F.col("last_age"), F.col(col_name))
        return null_as_zero(F.sum(amount_at_last_age)) / F.sum("billed")

    life_table = (
        age_ranges.withColumn("age", F.explode(F.sequence("first_age", "last_age")))
        .groupBy(_clamp_age(F.col("age")))
        .agg(compute_rate("cleared"), compute_rate("cash"))
    )
    rates_by_age = {age: rates for age, *rates in life_table.collect()}
    hazard_rates, recovery_rates = zip(
        *(rates_by_age.get(age, (0.0, 0.0)) for age in AGES)
    )
    return list(hazard_rates), list(recovery_rates)


def collections_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's Q4 2024 collections: the forecast as of September and the actuals."""
    return forecast_collections(read_ledger(spark, data_dir))
