"""Union helpers for DataFrames with different schemas."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def tagged_union(dfs: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Union DataFrames with `union_all`, storing each row's mapping key in `tag_column`."""
    return union_all(df.withColumn(tag_column, F.lit(name)) for name, df in dfs.items())
