"""Write Parquet datasets partitioned by low-cardinality columns."""

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

# Unlike Spark's default codec, zstd compresses hex digests to half their size.
COMPRESSION = "zstd"

# Each task buffers at most one row group per open file.
_MAX_OPEN_FILES = 16
_ROW_GROUP_BYTES = 32 << 20

_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_active_writes: Counter[SparkSession] = Counter()
_active_writes_lock = Lock()


def write_partitioned(
    df: DataFrame, path: str, partition_by: Sequence[str], mode: str = "errorifexists"
) -> None:
    """Write partitioned Parquet using concurrent output file writers.

    By default, each task sorts its rows by the partition columns before writing. With concurrent
    writers, it falls back to sorting only if its partition count exceeds the open file limit.
    """
    writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    with _enable_concurrent_writers(df.sparkSession):
        writer.parquet(path, mode, list(partition_by), COMPRESSION)


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent writers until the session's last active partitioned write finishes.

    A user-configured value is left unchanged.
    """
    with _active_writes_lock:
        if (
            owns_conf := spark in _active_writes
            or spark.conf.get(_CONCURRENT_WRITERS_KEY, None) is None
        ):
            spark.conf.set(_CONCURRENT_WRITERS_KEY, _MAX_OPEN_FILES)
            _active_writes[spark] += 1
    try:
        yield
    finally:
        if owns_conf:
            with _active_writes_lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(_CONCURRENT_WRITERS_KEY)
