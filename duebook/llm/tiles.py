"""Partition a group's pairwise comparisons into tiles that fit in a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def replicate_to_tiles(
    df: DataFrame, is_resolved: Column, row_hash: Column
) -> DataFrame:
    """Replicate each row to every (`left`, `right`) tile that includes its block, `own`.

    A group has `open_blocks` blocks of unresolved rows and `settled_blocks` blocks of resolved
    rows, whose matches with each other are already known. Resolved blocks are only paired with
    unresolved ones, so their cost is linear rather than quadratic.
    """
    n_unresolved = F.col("open_blocks")
    n_resolved = F.col("settled_blocks")
    block_id = F.when(
        is_resolved, n_unresolved + F.pmod(row_hash, n_resolved)
    ).otherwise(F.pmod(row_hash, n_unresolved))
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_resolved, n_unresolved).otherwise(n_unresolved + n_resolved) - 1,
    )
    return (
        df.where(n_unresolved > 0)
        .select("*", block_id.alias("own"), F.explode(paired_blocks).alias("partner"))
        .withColumns(
            {"left": F.least("own", "partner"), "right": F.greatest("own", "partner")}
        )
        .drop("open_blocks", "settled_blocks", "partner")
    )
