"""Monitor feed file arrivals. All state is stored in the result tables, so none grows in memory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from duebook.functions.dates import more_than_hours_apart, truncate_to_utc_hour
from duebook.functions.money import null_as_zero
from duebook.operators.union import union_all
from duebook.plans.intake.checks import check_files
from duebook.schema import DELIVERY_KEY, FEEDS
from duebook.sinks.published import KeyedTable
from duebook.sources.envelopes import OK
from duebook.sources.scratch import materialize
from duebook.streaming.inbox import build_batch_writer, replay_tables


def open_intake_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = """feed string, hour_start timestamp, file_count bigint, broken_count bigint,
        record_count bigint, byte_count bigint"""
    return KeyedTable(spark, f"{folder}/intake", ["feed", "hour_start"], schema)


def monitor_intake(files: DataFrame, folder: str) -> DataStreamWriter:
    """Return a writer that maintains the table returned by `open_intake_table`.

    The table counts files, malformed files, records and bytes per feed and hour.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        key_cols = ["feed", truncate_to_utc_hour("received_at").alias("hour_start")]
        sizes = batch_df.select(
            *key_cols, F.octet_length("body").cast("bigint").alias("byte_count")
        )
        counts = check_files(batch_df).select(
            *key_cols,
            F.lit(1).alias("file_count"),
            (F.col("status") != OK).cast("int").alias("broken_count"),
            null_as_zero("record_count").alias("record_count"),
        )
        metric_names = ("file_count", "broken_count", "record_count", "byte_count")
        agg_exprs = [F.sum(name).alias(name) for name in metric_names]
        table = open_intake_table(batch_df.sparkSession, folder)
        _merge_totals(
            table,
            union_all([sizes, counts]),
            ["feed", "hour_start"],
            agg_exprs,
            batch_id,
        )

    return build_batch_writer(files, folder, process_batch)


def _open_arrivals_table(spark: SparkSession, folder: str) -> KeyedTable:
    first_arrival_ddl = "".join(f"{feed} timestamp, " for feed in FEEDS)
    schema = f"run_no bigint, delivery_id bigint, {first_arrival_ddl} files bigint"
    return KeyedTable(spark, f"{folder}/arrivals", DELIVERY_KEY, schema)


def track_deliveries(files: DataFrame, folder: str) -> DataStreamWriter:
    """Return a writer that records each feed's first arrival per delivery for `read_readiness`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        agg_exprs = [
            *(F.min(feed).alias(feed) for feed in FEEDS),
            F.sum("files").alias("files"),
        ]
        table = _open_arrivals_table(batch_df.sparkSession, folder)
        _merge_totals(table, batch_df, list(DELIVERY_KEY), agg_exprs, batch_id)

    arrival_times = (
        F.when(F.col("feed") == feed, F.col("received_at")).alias(feed)
        for feed in FEEDS
    )
    known_feed_files = files.where(F.col("feed").isin(*FEEDS))
    arrivals = known_feed_files.select(
        *DELIVERY_KEY, *arrival_times, F.lit(1).alias("files")
    )
    return build_batch_writer(arrivals, folder, process_batch)


def read_readiness(spark: SparkSession, folder: str, slow_hours: int = 12) -> DataFrame:
    """Return each delivery's status, with its missing feeds or the time it became complete."""
    missing = F.array_compact(
        F.array(*(F.when(F.isnull(feed), feed) for feed in sorted(FEEDS)))
    )
    status = (
        F.when(F.isnull("ready_at"), "incomplete")
        .when(more_than_hours_apart("first_at", "ready_at", slow_hours), "slow")
        .otherwise("ready")
    )
    deliveries = (
        _open_arrivals_table(spark, folder)
        .read()
        .select(
            *DELIVERY_KEY,
            F.least(*FEEDS).alias("first_at"),
            F.when(F.size(missing) == 0, F.greatest(*FEEDS)).alias("ready_at"),
            F.array_join(missing, ",").alias("missing_feeds"),
            (F.col("files") - len(FEEDS) + F.size(missing)).alias("extra_files"),
        )
    )
    return deliveries.withColumn("status", status)


def _merge_totals(
    table: KeyedTable,
    df: DataFrame,
    key_cols: list[str],
    agg_exprs: list[Column],
    batch_id: int,
) -> None:
    """Merge `df` into the table's aggregates. `agg_exprs` must accept their own output as input."""
    batch_totals = materialize(df.groupBy(*key_cols).agg(*agg_exprs))
    existing_totals = table.read_for(batch_totals.select(*key_cols)).join(
        batch_totals, key_cols, "left_semi"
    )
    table.write(
        union_all([batch_totals, existing_totals]).groupBy(*key_cols).agg(*agg_exprs),
        batch_id,
    )


def stream_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all archived files as a stream and return hourly intake metrics per feed."""
    return open_intake_table(
        spark, replay_tables(spark, data_dir, monitor_intake, "feed_files")
    ).read()


def stream_delivery_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all archived files as a stream and return each delivery's readiness."""
    folder = replay_tables(spark, data_dir, track_deliveries, "feed_files")
    return read_readiness(spark, folder)
