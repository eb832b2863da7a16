"""Read and write spreadsheet-compatible CSV files that round-trip losslessly."""

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from duebook.sources.filesystem import Location

# Just under the worksheet limit of 1,048,576 rows.
ROWS_PER_FILE = 1_000_000

_PART_FILE_PATTERN = re.compile(r"part-(?P<task>\d+)(?P<job>-.+-c)(?P<file>\d+)\.csv")

# Nulls are written as empty fields and empty strings as "".
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# The reader maps empty fields to this sentinel, then the sentinel to null. The default `nullValue`
# would also turn empty strings into null. These Unicode noncharacters do not occur in real text.
_NULL_MARKER = "\ufdd0\ufdd1"


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write CSV files to a new directory, preserving sort order across files in filename order."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)
    _zero_pad_part_names(Location(df.sparkSession, path))


def _zero_pad_part_names(folder: Location) -> None:
    """Zero-pad task and file numbers to a uniform width so that filenames sort numerically.

    Numbers that exceed Spark's default padding would otherwise sort incorrectly: c1000 < c101.
    """
    matches = list(filter(None, map(_PART_FILE_PATTERN.fullmatch, folder.names())))
    task_width, file_width = (
        max((len(m[g]) for m in matches), default=0) for g in ("task", "file")
    )
    for match in matches:
        task_num = match["task"].zfill(task_width)
        file_num = match["file"].zfill(file_width)
        if (padded_name := f"part-{task_num}{match['job']}{file_num}.csv") != match[0]:
            (folder / match[0]).move_to(folder / padded_name)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_csv` output, adding a 1-based `line_no` across all files in filename order."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=_NULL_MARKER, mode="FAILFAST"
    )
    df = reader.csv(path, schema).withColumn("_file", F.col("_metadata.file_name"))
    # The unpartitioned window and the broadcast handle only one row per file.
    row_offset = F.sum("count").over(Window.orderBy("_file")) - F.col("count")
    offsets_df = (
        df.groupBy("_file").count().select("_file", row_offset.alias("_before"))
    )
    return (
        _add_file_row_numbers(df)
        .join(F.broadcast(offsets_df), "_file")
        .select(*schema.names, (F.col("_before") + F.col("_within")).alias("line_no"))
    )


def _add_file_row_numbers(df: DataFrame) -> DataFrame:
    """Add `_within`, the 1-based row number within each `_file`, in scan order.

    In `multiLine` mode, one task reads each file sequentially, so no shuffle or sort is needed.
    """

    def add_row_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_counts = Counter()
        for batch in batches:
            row_numbers = []
            for filename in batch["_file"].to_pylist():
                row_counts[filename] += 1
                row_numbers.append(row_counts[filename])
            yield batch.append_column("_within", pa.array(row_numbers, pa.int64()))

    return df.mapInArrow(
        add_row_numbers, StructType([*df.schema, StructField("_within", LongType())])
    )
