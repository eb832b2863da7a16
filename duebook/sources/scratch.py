"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from duebook.session import is_single_process
from duebook.sinks.partitioned import write_partitioned
from duebook.sources.filesystem import Location, ManagedFolder

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def create_work_folder(spark: SparkSession, label: str, lasting: bool = False) -> str:
    """A new empty folder under `spark.checkpoint.dir`, removed when the application ends.

    Within `short_lived_folders` it goes sooner, unless it is `lasting`.
    """
    folder = ManagedFolder(Location(spark, _get_checkpoint_root(spark)), label)
    if not lasting and (cleanup := _cleanup.get()):
        cleanup.callback(folder.remove)
    else:
        folder.remove_at_exit()
    return folder.uri


@contextmanager
def short_lived_folders() -> Iterator[None]:
    """Delete the block's work directories on exit. Required for jobs that run indefinitely."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to a work directory and read them back, truncating their lineage."""
    return write_and_read(
        rows, f"{create_work_folder(rows.sparkSession, 'step')}/rows", partition_by
    )


def materialize_observing(
    rows: DataFrame, transform: Callable[[DataFrame], DataFrame], **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize `transform(rows)` and compute `metrics` over the input rows in the same pass.

    Metrics default to 0 for empty input. `transform` must scan its entire input exactly once.
    """
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
    result = materialize(transform(rows.observe(observation, *metric_exprs)))
    try:
        metric_values = observation.get
    except Py4JJavaError:
        # Adaptive query execution prunes empty stages from the plan, along with their metrics.
        metric_values = rows.agg(*metric_exprs).first()
    return result, {name: metric_values[name] or 0 for name in metrics}


def write_and_read(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fail if `path` already exists."""
    if partition_by:
        write_partitioned(rows, path, partition_by)
    else:
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not is_single_process(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="duebook-"))
    return sc.getCheckpointDir()
