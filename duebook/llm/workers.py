"""Helpers for running this package's Python code on executors."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable
from itertools import islice
from pathlib import Path
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import duebook
from duebook.llm.corpus import text_or_empty
from duebook.sources.filesystem import Location
from duebook.sources.scratch import create_work_folder

_ROW_BATCH_SIZE = 128

_supplied_applications: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on all executors, including those added later."""
    package_dir = Path(duebook.__file__).parent
    # If the package is not a directory, it came from an archive that spark-submit already shipped.
    if (
        spark.sparkContext.applicationId in _supplied_applications
        or not package_dir.is_dir()
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = Location(spark, create_work_folder(spark, "code", lasting=True))
    archive_name = f"duebook-{uuid4().hex}.zip"
    folder.create_file(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile((folder / archive_name).uri)
    _supplied_applications.add(spark.sparkContext.applicationId)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size. Each worker reuses its copy, including any cache in it."""
    ship_package(spark)
    return spark.sparkContext.broadcast(model)


def release_memory() -> None:
    """Release unused memory to the OS, as reused workers would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def valid_utf8_text() -> Column:
    """Return the full text with invalid UTF-8 bytes replaced so that Python can decode it."""
    return F.make_valid_utf8(text_or_empty())


def apply_text_udf(
    spark: SparkSession, function: Callable[[str], Any], returns: str
) -> Column:
    """Return a column that applies `function` to each row's full text using an Arrow UDF."""
    broadcast_fn = share(spark, function)
    spark_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        # Results take far more memory as Python objects, so convert them to Arrow in small batches.
        results = (broadcast_fn.value(text.as_py()) for text in texts)
        batches = iter(lambda: list(islice(results, _ROW_BATCH_SIZE)), [])
        chunks = (pa.array(batch, arrow_type) for batch in batches)
        column = pa.chunked_array(chunks, arrow_type).combine_chunks()
        release_memory()
        return column

    return text_udf(valid_utf8_text())
