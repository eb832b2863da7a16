"""Column profiling for the ledger."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.money import null_as_zero
from duebook.operators.union import union_all
from duebook.schema import BUSINESS_COLUMNS
from duebook.sources.tables import read_balanced


def profile_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Compute exact null, empty and distinct counts, the mode and the max length in one scan."""
    column_names = list(columns)
    value_counts = (
        df.selectExpr(*(f"string({name}) AS {name}" for name in column_names))
        .unpivot([], column_names, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # A placeholder row per column keeps every column in the report even when the input is empty.
    placeholders = df.sparkSession.range(1).select(
        F.explode(F.lit(column_names)).alias("column_name")
    )
    value, count = F.col("value"), F.col("count")

    def count_where(condition: Column) -> Column:
        return null_as_zero(F.sum(F.when(condition, count)))

    frequency_order = F.when(value.isNotNull(), F.struct(-count, value))
    return (
        union_all([value_counts, placeholders])
        .groupBy("column_name")
        .agg(
            count_where(value.isNull()).alias("null_count"),
            count_where(value == "").alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.min_by(value, frequency_order).alias("top_value"),
            null_as_zero(F.max(F.when(value.isNotNull(), count))).alias("top_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every business column of the stored ledger."""
    return profile_columns(
        read_balanced(spark, data_dir, "stored_ledger"), BUSINESS_COLUMNS
    )
