"""Deduplication to one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_last_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Keep each key's last row by `order_cols`, with optional aggregates over all the key's rows.

    This uses an aggregation rather than a window, so each task shuffles only one row per key
    regardless of how many duplicates it reads.
    """
    value_cols = ", ".join(f"`{name}`" for name in df.columns if name not in key_cols)
    last_row = F.max_by(F.expr(f"struct({value_cols})"), F.struct(*order_cols)).alias(
        "_last"
    )
    return (
        df.groupBy(*key_cols)
        .agg(last_row, *(expr.alias(name) for name, expr in aggregates.items()))
        .select(*key_cols, "_last.*", *aggregates)
    )
