"""Profile the fields and JSON types in the feeds to detect schema drift."""

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.sources.feed_files import summarize_by_size
from duebook.sources.landing import Listing
from duebook.sources.outsized_json import Number, loads
from duebook.sources.splitter import RANGE_BYTES, split_files
from duebook.sources.tables import read_balanced

_FILE_KEY = ["feed", "run_no", "file_id"]
_COUNTS_SCHEMA = (
    "feed string, run_no long, file_id long, path string, json_type string, times long"
)
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    Number: "number",
    bool: "boolean",
    type(None): "null",
}


def profile_json_types(archive: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Count record values in well-formed files by feed, run, path and JSON type, at every depth.

    Spark expressions cannot recurse, and exploding each level would create a row per value.
    Instead, the raw text is parsed once in Python and only the counts are returned. Large files
    are split into records first.
    """

    def parse_body(body: str) -> list:
        try:
            document = loads(body)
        except ValueError:
            return []
        data = document.get("data") if isinstance(document, dict) else None
        return data if isinstance(data, list) else []

    def profile_large_files(listing: Listing) -> DataFrame:
        records = split_files(listing, range_bytes, record="text").where(
            F.isnotnull("record_pos")
        )
        return _count_values(records, "record", lambda text: [loads(text)])

    counts = summarize_by_size(
        archive,
        lambda files: _count_values(files, "body", parse_body),
        profile_large_files,
        range_bytes,
    )
    return counts.groupBy("feed", "run_no", "path", "json_type").agg(
        F.sum("times").alias("value_count"),
        F.count_distinct("file_id").alias("file_count"),
    )


def _count_values(
    df: DataFrame, column: str, parse_records: Callable[[str], list]
) -> DataFrame:
    def count_json_types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = (
                pa.table(batch)
                .group_by(_FILE_KEY, use_threads=False)
                .aggregate([(column, "list")])
            )
            for file in files.to_pylist():
                texts = file.pop(f"{column}_list")
                stack = [
                    ("$", [record for text in texts for record in parse_records(text)])
                ]
                counts = []
                while stack:
                    path, values = stack.pop()
                    counts += [
                        file
                        | {
                            "path": path,
                            "json_type": _JSON_TYPES[value_type],
                            "times": occurrences,
                        }
                        for value_type, occurrences in Counter(
                            map(type, values)
                        ).items()
                    ]
                    stack += [
                        (path + segment, child_values)
                        for segment, child_values in group_children_by_path(
                            values
                        ).items()
                    ]
                if counts:
                    yield pa.RecordBatch.from_pylist(counts)

    def group_children_by_path(values: list) -> dict[str, list]:
        values_by_field, elements = {}, []
        for value in values:
            if isinstance(value, list):
                elements += value
            elif isinstance(value, dict):
                for name, child in value.items():
                    values_by_field.setdefault(name, []).append(child)
        # A JSON escape can produce an unpaired surrogate, which UTF-8 cannot encode.
        members = {
            f".{field.encode(errors='replace').decode()}": child_values
            for field, child_values in values_by_field.items()
        }
        return members | ({"[]": elements} if elements else {})

    return df.select(*_FILE_KEY, column).mapInArrow(count_json_types, _COUNTS_SCHEMA)


def feed_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values and files in the archive by feed, run, JSON path and JSON type."""
    return profile_json_types(read_balanced(spark, data_dir, "feed_files"))
