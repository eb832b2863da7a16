"""Audits of `row_key` and `row_hash` collisions in the upsert, caused by ambiguous hash inputs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.digests import row_key
from duebook.operators.union import tagged_union
from duebook.plans.audit.changes import (
    column_differences,
    read_stored_and_feeds,
    trace_runs,
)
from duebook.plans.load.rows import flatten_installments
from duebook.schema import BUSINESS_COLUMNS, CATEGORY_KEY
from duebook.sources.tables import Feeds, read_tables


def find_key_collisions(
    stored: DataFrame, installment_feed: DataFrame, manual_feed: DataFrame
) -> DataFrame:
    """Find category keys that collide on `row_key`, with their occurrence counts per table.

    A hash input maps to at most eight keys, one per combination of null installment key columns,
    which bounds the size of each window partition.
    """
    sources = {"stored": stored, "feed": flatten_installments(installment_feed)}
    sources["manual"] = flatten_installments(manual_feed)
    keys = (
        tagged_union(sources, "table")
        .withColumn("category_id", F.coalesce("category_id", F.lit("")))
        .groupBy(*CATEGORY_KEY)
        .agg(
            *(
                F.count_if(F.col("table") == name).alias(f"{name}_uses")
                for name in sources
            ),
            F.max("run_no").alias("last_run_no"),
        )
    )
    key_window = Window.partitionBy("row_key")
    return (
        keys.withColumn("row_key", row_key())
        .select(
            "row_key",
            F.row_number().over(key_window.orderBy(*CATEGORY_KEY)).alias("key_no"),
            *CATEGORY_KEY,
            F.count("*").over(key_window).cast("int").alias("key_count"),
            *keys.drop(*CATEGORY_KEY).columns,
        )
        .where(F.col("key_count") > 1)
    )


def find_undetected_changes(stored: DataFrame, feeds: Feeds) -> DataFrame:
    """Find column differences between the ledger and batch rows that were skipped as unchanged."""
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    change_kind = (
        F.when(old_value.isNull() & (new_value == ""), "null_to_empty")
        .when((old_value == "") & new_value.isNull(), "empty_to_null")
        .otherwise("other")
    )
    return (
        trace_runs(stored, feeds, tuple(BUSINESS_COLUMNS))
        .where(F.col("old.row_hash") == F.col("row_hash"))
        .withColumn("differences", column_differences())
        .select("run_no", "row_key", "record_id", "entry_pos", F.inline("differences"))
        .select(
            "run_no",
            "row_key",
            "column_name",
            change_kind.alias("change_kind"),
            old_value.alias("held_value"),
            new_value.alias("sent_value"),
            "record_id",
            "entry_pos",
        )
    )


def row_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distinct category keys that share a row key and would overwrite each other."""
    table_names = ("stored_ledger", "installment_feed", "manual_installment_feed")
    return find_key_collisions(*read_tables(spark, data_dir, *table_names))


def unnoticed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes the upsert's hash comparison misses, such as null becoming an empty string."""
    return find_undetected_changes(*read_stored_and_feeds(spark, data_dir))
