"""Stream incoming Parquet files from inbox directories and replay whole tables through them."""

from collections.abc import Callable, Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from duebook.sinks.partitioned import write_partitioned
from duebook.sources.filesystem import Location
from duebook.sources.scratch import short_lived_folders, create_work_folder
from duebook.sources.tables import SCHEMAS, read_balanced

Job = Callable[..., DataStreamWriter]

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_query_start_lock = Lock()


def read_inbox(
    spark: SparkSession, folder: str, table_name: str, max_files: int = 10_000
) -> DataFrame:
    """Stream Parquet files from `folder` recursively, using the named table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=max_files
    ).parquet(folder)


def build_batch_writer(
    stream: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that calls `process_batch` per micro-batch and checkpoints under `folder`."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_folders():
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.foreachBatch(process_with_cleanup)
    return writer.option("checkpointLocation", f"{folder}/progress")


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with RocksDB instead of on-heap state, unless a state store is configured.

    The query copies the session configuration at startup, so the setting is restored immediately.
    """
    with _query_start_lock:
        if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
            return writer.start()
        spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        try:
            return writer.start()
        finally:
            spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    start(spark, writer.trigger(availableNow=True)).awaitTermination()


def replay(
    tables: Mapping[str, DataFrame], job: Job, folder: str, num_batches: int = 3
) -> None:
    """Backfill by streaming every row of `tables` through `job` in several input batches.

    Rows are assigned to batches by a hash of their ID, so they arrive out of order. The job stops
    after each batch and resumes for the next using only its checkpoint.
    """
    spark = next(iter(tables.values())).sparkSession
    root = Location(spark, folder)
    for name, df in tables.items():
        batched_df = df.withColumn(
            "wave", F.pmod(F.xxhash64(df.columns[0]), F.lit(num_batches))
        )
        write_partitioned(batched_df, f"{folder}/waiting/{name}", ["wave"])
        (root / f"inbox/{name}").make_folder()
    writer = job(
        *(read_inbox(spark, f"{folder}/inbox/{name}", name) for name in tables), folder
    )
    for batch_index in range(num_batches):
        for name in tables:
            staging_dir = root / f"waiting/{name}/wave={batch_index}"
            if staging_dir.exists():
                staging_dir.move_to(root / f"inbox/{name}/wave-{batch_index}")
        run_available_now(spark, writer)


def replay_tables(spark: SparkSession, data_dir: str, job: Job, *names: str) -> str:
    """Replay the named input tables in a new work directory and return its path."""
    folder = create_work_folder(spark, "stream")
    replay({name: read_balanced(spark, data_dir, name) for name in names}, job, folder)
    return folder
