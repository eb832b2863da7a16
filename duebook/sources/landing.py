"""List feed files in landing directories and populate those directories from the archive table.

A file name of the form `run<n>_delivery<n>_file<n>_at<epoch microseconds>.json` encodes the file's
delivery, order and arrival time; an optional `_of<URL-encoded feed>` before the extension encodes
its feed. All other files are grouped into one separate delivery, ordered by path, with their
modification time as the arrival time.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial
from uuid import NAMESPACE_URL, uuid5

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.operators.running import running_count, with_running_aggregates
from duebook.schema import FEEDS
from duebook.sources import byte_ranges, outsized_json
from duebook.sources.filesystem import Location, ManagedFolder
from duebook.sources.scratch import materialize, materialize_observing

cloudpickle.register_pickle_by_value(byte_ranges)
cloudpickle.register_pickle_by_value(outsized_json)

FILE_COLUMNS = ("file_id", "run_no", "delivery_id", "feed", "received_at")

_OTHER_FEEDS = "other"
_NAME_FORMAT = "run%d_delivery%d_file%d_at%d%s.json"
_NAME_PATTERN = (
    r"/run(-?\d+)_delivery(-?\d+)_file(-?\d+)_at(-?\d+)(_of([^/]*))?\.json\z"
)
_TASK_BYTES = 128 << 20
_TASK_FILES = 1000


@dataclass(frozen=True, eq=False)
class Listing:
    """A snapshot of the feed files, with upper bounds on their count and sizes.

    `files` contains `FILE_COLUMNS`, `path`, `size`, a `file_key` that is stable across listings,
    and a `state` hash that changes when the file is rewritten. `fingerprint` is a deterministic
    UUID: listing the same files always produces the same value.
    """

    files: DataFrame
    count: int
    total_bytes: int
    largest: int
    fingerprint: str

    @property
    def tasks(self) -> int:
        """The number of tasks to use when reading the files."""
        cores = self.files.sparkSession.sparkContext.defaultParallelism
        return max(cores, self.total_bytes // _TASK_BYTES, self.count // _TASK_FILES)

    def where(self, condition: Column) -> "Listing":
        return replace(self, files=self.files.where(condition))


def list_feed_files(spark: SparkSession, locations: Mapping[str, str]) -> Listing:
    """List each feed's location, either a file or a directory tree. Raise if one is missing.

    The listing runs on executors and is kept as a DataFrame. Names starting with `_` or `.` are
    skipped.
    """
    file_id = F.col("file_id")
    files_per_key = F.count("*").over(Window.partitionBy("file_key"))
    files, metrics = materialize_observing(
        _with_file_metadata(_list_locations(spark, locations)).withColumn(
            "namesakes", files_per_key
        ),
        lambda df: df.drop("namesakes"),
        count=F.count("*"),
        numbered=F.count(file_id),
        highest=F.max(file_id),
        namesakes=F.max("namesakes"),
        total_bytes=F.sum("size"),
        largest=F.max("size"),
        state=F.bit_xor("state"),
    )
    if metrics["namesakes"] > 1:
        raise ValueError("two feed files have the same file number in their names")
    if metrics["numbered"] < metrics["count"]:
        ranked = with_running_aggregates(
            files.where(file_id.isNull()), [], ["feed", "path"], place=running_count()
        )
        ranked = ranked.withColumn("file_id", F.col("place") + metrics["highest"]).drop(
            "place"
        )
        files = materialize(files.where(file_id.isNotNull()).unionByName(ranked))
    fingerprint = str(uuid5(NAMESPACE_URL, repr(sorted(metrics.items()))))
    return Listing(
        files, metrics["count"], metrics["total_bytes"], metrics["largest"], fingerprint
    )


def _list_locations(spark: SparkSession, locations: Mapping[str, str]) -> DataFrame:
    """List each location's top level in one task, then repartition to list its subdirectories."""
    roots = {feed: Location(spark, location) for feed, location in locations.items()}
    for root in roots.values():
        if not root.exists():
            raise FileNotFoundError(f"no feed at {root.uri}")
    uris = [root.uri for root in roots.values()]
    index = F.col("id").cast("int")
    entries = spark.range(len(roots), numPartitions=len(roots)).select(
        F.lit(list(roots))[index].alias("feed"), F.lit(uris)[index].alias("path")
    )
    return (
        entries.mapInArrow(
            partial(byte_ranges.expand, recursive=False), byte_ranges.ENTRY_SCHEMA
        )
        .repartition(spark.sparkContext.defaultParallelism, "path")
        .mapInArrow(
            partial(byte_ranges.expand, recursive=True), byte_ranges.ENTRY_SCHEMA
        )
    )


def _with_file_metadata(entries: DataFrame) -> DataFrame:
    run_no, delivery_id, file_id, received_micros, feed_suffix, encoded_feed = (
        F.regexp_extract("path", _NAME_PATTERN, group) for group in range(1, 7)
    )
    file_id = file_id.try_cast("long")
    return entries.select(
        file_id.alias("file_id"),
        F.zeroifnull(run_no.try_cast("long")).alias("run_no"),
        F.zeroifnull(delivery_id.try_cast("long")).alias("delivery_id"),
        F.when(feed_suffix != "", F.url_decode(encoded_feed))
        .otherwise(F.col("feed"))
        .alias("feed"),
        F.timestamp_micros(
            F.coalesce(received_micros.try_cast("long"), "modified")
        ).alias("received_at"),
        "path",
        "size",
        F.coalesce(file_id, F.xxhash64("feed", "path")).alias("file_key"),
        F.xxhash64("feed", "path", "size", "modified").alias("state"),
    )


def unpack_archive(archive: DataFrame, folder: str) -> dict[str, str]:
    """Extract archived feed files to new directories under `folder` and return the URIs by feed.

    Files from unknown feeds share one directory and have their feed encoded in the file name.
    """
    root = ManagedFolder(Location(archive.sparkSession, folder), "feeds")
    feed_dirs = {feed: root / feed for feed in (*FEEDS, _OTHER_FEEDS)}
    for location in feed_dirs.values():
        location.make_folder()

    is_known = F.col("feed").isin(*FEEDS)
    feed_suffix = F.when(is_known, "").otherwise(
        F.concat(F.lit("_of"), F.url_encode("feed"))
    )
    file_name = F.format_string(
        _NAME_FORMAT,
        "run_no",
        "delivery_id",
        "file_id",
        F.unix_micros("received_at"),
        feed_suffix,
    )
    subdir = F.when(is_known, F.col("feed")).otherwise(_OTHER_FEEDS)
    files = archive.select(
        F.concat_ws("/", F.lit(root.uri), subdir, file_name).alias("path"), "body"
    )
    written = files.mapInArrow(byte_ranges.write_files, "path string")
    written.write.format("noop").mode("append").save()
    return {feed: location.uri for feed, location in feed_dirs.items()}
