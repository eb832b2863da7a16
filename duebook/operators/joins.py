"""Join helpers for skewed keys and inputs of very different sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.operators.lanes import BUCKET_COLUMN

# Limits for forced broadcasts, sized for rows of about 200 bytes and 8-byte key hashes.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_KEYS = 5_000_000


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join `df`, which may have hot keys, to `lookup` on columns with the same names.

    Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly
    from a shuffle and nothing downstream reuses the join's partitioning. A lookup that was just
    aggregated by the join key breaks the first condition, and a second join on the same key
    breaks the other. Prefixing the join key with its hash gives the join a distinct partitioning,
    so both conditions hold. The hash also resolves most sort comparisons in one step.

    No broadcast is forced, but Spark still broadcasts `lookup` if it is small enough.

    Buckets contain no hot keys, so if `on` includes the bucket column, this uses a sort-merge join
    on the existing partitions without a shuffle.
    """
    lookup_aliases = {name: f"_lookup_{name}" for name in on}
    predicates = [
        f"{name} {'<=>' if nulls_match and name != BUCKET_COLUMN else '='} {alias}"
        for name, alias in lookup_aliases.items()
    ]
    if BUCKET_COLUMN in on:
        lookup = lookup.hint("merge")
    else:
        predicates.insert(
            0,
            f"xxhash64({', '.join(on)}) = xxhash64({', '.join(lookup_aliases.values())})",
        )
    condition = F.expr(" AND ".join(predicates))
    return df.join(lookup.withColumnsRenamed(lookup_aliases), condition, how).drop(
        *lookup_aliases.values()
    )


def broadcast_if_small(df: DataFrame, at_most: int) -> DataFrame:
    """Hint a broadcast join if `at_most` rows fit the limit, else sort-merge. Assumes narrow rows."""
    return df.hint("broadcast" if at_most <= MAX_BROADCAST_ROWS else "merge")


def build_range_predicate(keys: DataFrame) -> Column:
    """Build a min/max predicate covering all of `keys`, for data skipping on Parquet statistics."""
    bounds = (
        F.struct(F.min(c), F.max(c), F.bool_or(F.isnull(c))).alias(c)
        for c in keys.columns
    )
    condition = F.lit(True)
    for name, stats in keys.agg(*bounds).toArrow().to_pylist()[0].items():
        low, high, has_null = stats.values()
        condition &= F.col(name).between(low, high) | (F.isnull(name) & bool(has_null))
    return condition


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter `df` without a shuffle, using a broadcast semi-join on the hashes of `keys`.

    All matching rows are kept, but false positives are possible. `keys` is counted first. If it is
    too large to broadcast, `df` is returned unchanged and filtering is left to the downstream join.
    """
    if keys.count() > MAX_BROADCAST_KEYS:
        return df
    key_hash = F.xxhash64(*keys.columns)
    broadcast_keys = F.broadcast(keys.select(key_hash.alias("_wanted")))
    return df.join(broadcast_keys, key_hash == F.col("_wanted"), "left_semi")
