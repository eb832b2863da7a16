"""Read and write bucketed Parquet, so joins and aggregations on the bucket key avoid a shuffle.

Spark only reads bucketing metadata from its catalog, so the directory is temporarily registered as
an external table. Dropping an external table does not delete its files.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duebook.sinks.partitioned import COMPRESSION


def write_bucketed(
    df: DataFrame, uri: str, key: str, count: int, sort_columns: Sequence[str]
) -> None:
    """Write one file per non-empty bucket to an empty directory, sorted by `sort_columns`."""
    writer = df.repartition(count, key).write.bucketBy(count, key).sortBy(*sort_columns)
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, format="parquet", path=uri, compression=COMPRESSION
        )


def read_bucketed(
    spark: SparkSession, uri: str, key: str, count: int, schema: StructType
) -> DataFrame:
    """Read the directories matching the glob `uri` as one table, co-locating matching buckets."""
    with bucketed_table(
        spark, uri, key, count, schema.toNullable().toDDL()
    ) as table_name:
        return spark.table(table_name)


@contextmanager
def bucketed_table(
    spark: SparkSession,
    uri: str,
    key: str,
    count: int,
    columns: str,
    sorted_by_key: bool = False,
) -> Iterator[str]:
    """Yield a temporary table name for `uri`. DataFrames read from it remain valid after exit."""
    location = uri.replace("\\", "\\\\").replace("'", "\\'")
    sort_clause = f"SORTED BY ({key})" if sorted_by_key else ""
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"""
            CREATE TABLE {table_name} ({columns}) USING parquet
            CLUSTERED BY ({key}) {sort_clause} INTO {count} BUCKETS LOCATION '{location}'"""
        )
        yield table_name


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"duebook_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
