"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.running import running_sum, with_running_aggregates


def compute_lower_medians(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    size_col: str,
    output_col: str,
) -> DataFrame:
    """Return each group's `value_col` at ascending position ceil(n/2), where `size_col` holds n.

    Unlike Spark's exact percentile, this never collects a group's distinct values in one task.
    """
    counts = df.groupBy(*group_cols, size_col, value_col).count()
    cumulative = with_running_aggregates(
        counts, group_cols, [value_col], _through=running_sum("count")
    )
    reaches_half = F.col("_through") * 2 >= F.col(size_col)
    prev_reaches_half = (F.col("_through") - F.col("count")) * 2 >= F.col(size_col)
    return cumulative.where(reaches_half & ~prev_reaches_half).select(
        *group_cols, F.col(value_col).alias(output_col)
    )
