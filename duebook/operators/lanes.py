"""Hash bucketing to run a chain of joins, aggregations and windows with a single shuffle.

Spark reshuffles whenever a step's key differs from the previous one. If every key is nested within
a larger group, such as a bill, it is enough to partition the groups into buckets once and add the
bucket ID to every key. A group's rows also stay adjacent, so the shuffle compresses well.
"""

from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.operators.union import union_all

BUCKET_COLUMN = "_lane"

# At about 0.5 KB per row, this lets a task run a few sorts at once without spilling.
ROWS_PER_TASK = 400_000


def estimate_fractional_tasks(row_count: int) -> float:
    return row_count / ROWS_PER_TASK


def choose_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count for `row_count` rows, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, ceil(estimate_fractional_tasks(row_count) / cores))


def get_bucket_columns(df: DataFrame) -> list[str]:
    """Return the columns to add to a key to preserve bucketing; empty if `df` is not bucketed."""
    return [BUCKET_COLUMN] if BUCKET_COLUMN in df.columns else []


def apply_bucketed(
    transform: Callable[..., DataFrame], *inputs: tuple[DataFrame, Column]
) -> DataFrame:
    """Bucket each (DataFrame, group key) input and apply `transform` to the bucketed DataFrames.

    `transform` must never combine rows from different groups. Groups are counted first so that the
    bucket count scales with the input. Hot keys, whose groups exceed a quarter of a bucket's target
    size, are not bucketed. They go through `transform` separately, where partial aggregation
    reduces them before each shuffle and joins can split them across tasks.
    """
    hashed = [(df, F.xxhash64(group_key)) for df, group_key in inputs]
    groups = union_all(df.select(key_hash.alias("group")) for df, key_hash in hashed)
    hot_key = F.when(F.col("count") > ROWS_PER_TASK // 4, F.col("group"))
    group_sizes = groups.groupBy("group").count()
    row_count, hot_keys = group_sizes.agg(
        F.sum("count"), F.collect_list(hot_key)
    ).first()
    num_buckets = choose_task_count(groups.sparkSession, row_count or 0)

    def assign_buckets(df: DataFrame, key_hash: Column) -> DataFrame:
        bucket_id = F.pmod(key_hash, F.lit(num_buckets)).cast("int")
        return (
            df.where(~key_hash.isin(hot_keys))
            .withColumn(BUCKET_COLUMN, bucket_id)
            .repartitionById(num_buckets, BUCKET_COLUMN)
        )

    results = [
        transform(*(assign_buckets(df, key_hash) for df, key_hash in hashed)).drop(
            BUCKET_COLUMN
        )
    ]
    if hot_keys:
        results.append(
            transform(*(df.where(key_hash.isin(hot_keys)) for df, key_hash in hashed))
        )
    return union_all(results)
