"""Corpus table readers and helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.sources.filesystem import Location
from duebook.sources.scratch import materialize

_SMALL_BYTES_PER_CORE = 4 << 20


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if it is too small for one row group per core."""
    docs_df = read_corpus(spark, data_dir)
    num_cores = spark.sparkContext.defaultParallelism
    if (
        Location(spark, f"{data_dir}/documents.parquet").size()
        >= num_cores * _SMALL_BYTES_PER_CORE
    ):
        return docs_df
    return docs_df.repartition(num_cores, "doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's columns."""
    return F.struct("*").alias("row")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether `doc_id` hashes to `fold`. Folds are deterministic; null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labels(labels_df: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Return a deterministic sample of `doc_id` and `label`, broadcast since its size is bounded.

    Labels other than 0 and 1, and ids with conflicting labels, are treated as unlabelled.
    """
    consistent_df = (
        labels_df.select(doc_id(), F.col(label_col).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where(F.col("label") == F.col("highest"))
        .drop("highest")
    )
    return F.broadcast(
        materialize(consistent_df.orderBy(F.xxhash64("doc_id")).limit(max_rows))
    )
