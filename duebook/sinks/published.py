"""Versioned Parquet tables with atomic commits.

Plain Parquet supports neither transactions nor MERGE. Each change is written to a new directory
under `parts/`, then committed by a small numbered manifest under `versions/` that lists the
table's parts. Readers use the latest manifest, so they never see a partial change or the output
of an interrupted job.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duebook.operators.joins import prefilter_by_keys, build_range_predicate
from duebook.operators.lanes import choose_task_count, estimate_fractional_tasks
from duebook.sinks.buckets import read_bucketed, write_bucketed
from duebook.sources.filesystem import Location, ManagedFolder

Schema = str | StructType

# Below this size, joining the full table is faster than prefiltering it.
NARROW_FROM_BYTES = 256 << 20

# Target compressed bucket size. Sorting a bucket takes about six times as much memory.
_BUCKET_BYTES = 64 << 20


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has committed since this one opened the table."""


def _format_version_filename(version: int) -> str:
    return f"{version:012d}.json"


class PublishedTable:
    """A snapshot of a table at the time it was opened, plus this instance's later commits.

    If `schema` is given, a table that has never been written reads as empty instead of raising.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema | None = None):
        self.spark = spark
        self._declared = schema
        self._parts = Location(spark, f"{path}/parts")
        self._versions = Location(spark, f"{path}/versions")
        self.reopen()

    def reopen(self) -> None:
        """Load the latest version. The version hint avoids a directory listing but may be stale."""
        version = (self._versions / "newest").read_hint()
        if not (
            version and (self._versions / _format_version_filename(version)).exists()
        ):
            names = (name for name in self._versions.names() if name.endswith(".json"))
            version = max(
                (int(name.removesuffix(".json")) for name in names), default=0
            )
        while (self._versions / _format_version_filename(version + 1)).exists():
            version += 1
        manifest = self._versions / _format_version_filename(version)
        self.version, self._state = version, (
            json.loads(manifest.read_text()) if version else {}
        )

    def exists(self) -> bool:
        return "schema" in self._state

    def unused_parts(self) -> list[str]:
        """Return the URIs of parts that the latest version does not reference.

        These were either superseded or orphaned by an interrupted job. They are safe to delete once
        all jobs that opened an earlier snapshot have finished.
        """
        unused = sorted(set(self._parts.names()) - set(self._live_parts))
        return [f"{self._parts.uri}/{name}" for name in unused]

    def publish(self, **changes) -> None:
        """Atomically commit the next version with the given metadata changes."""
        state = {**self._state, **changes}
        try:
            self._versions.create_text(
                _format_version_filename(self.version + 1), json.dumps(state)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self._versions.uri} has a newer version"
            ) from error
        self.version += 1
        self._state = state
        (self._versions / "newest").write_hint(self.version)

    @property
    def _live_parts(self) -> list[str]:
        return self._state.get("parts", [])

    @contextmanager
    def _new_part(self, write_part: Callable[[str], None]) -> Iterator[ManagedFolder]:
        """Write a new part and yield it for the caller to commit.

        The part is removed only if it is known to be uncommitted: after a failed write or a commit
        conflict.
        """
        part = ManagedFolder(self._parts, "part")
        try:
            write_part(part.uri)
        except Exception:
            part.remove()
            raise
        try:
            yield part
        except ConcurrentWriteError:
            part.remove()
            raise

    def _read_parts(self, names: Sequence[str]) -> DataFrame:
        schema = (
            StructType.fromJson(self._state["schema"])
            if self.exists()
            else self._declared
        )
        if schema is None:
            raise FileNotFoundError(
                f"no table has been published in {self._versions.uri}"
            )
        if not names:
            return self.spark.createDataFrame([], schema).where(F.lit(False))
        return self.spark.read.schema(schema).parquet(
            *(f"{self._parts.uri}/{n}" for n in names)
        )


class AppendTable(PublishedTable):
    """An append-only table whose write cost scales with the number of appended rows.

    At `max_parts` parts, all parts after the first are compacted. Once their total size reaches a
    quarter of the first part's, the whole table is compacted instead. Rows are sorted by
    `cluster_by` so that filters on those columns can skip data using Parquet statistics.

    If `bucket_by` names a non-null column, all parts share the same bucketing, so joins and
    aggregations on it do not shuffle the table. The bucket count scales with the table size at each
    full compaction, and with the expected row count passed to `make_room`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        cluster_by: Sequence[str],
        schema: Schema | None = None,
        max_parts: int = 16,
        bucket_by: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self._cluster_by = list(dict.fromkeys(cluster_by))
        self._max_parts = max_parts
        self._bucket_by = bucket_by
        self._wanted_buckets = 0

    @property
    def bucket_count(self) -> int:
        return (
            self._state.get("buckets")
            or self._wanted_buckets
            or choose_task_count(self.spark, 0)
        )

    def make_room(self, row_count: int) -> None:
        """Ensure there are enough buckets to write `row_count` rows with one task per bucket.

        A table with fewer than half the required buckets is rebucketed without changing its data.
        """
        self._wanted_buckets = choose_task_count(self.spark, row_count)
        if (
            self._live_parts
            and estimate_fractional_tasks(row_count) > 2 * self.bucket_count
        ):
            self.compact()

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition `df` to match the table's bucketing so that a join shuffles only `df`."""
        return df.repartition(self.bucket_count, self._bucket_by)

    def read(self) -> DataFrame:
        return self._rows_of(self._live_parts)

    def read_for(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows that match `keys_df`.

        Joining a batch to this instead of `read` makes scan and shuffle costs scale with the batch
        rather than the table. `keys_df` must contain only immutable columns and should be cheap to
        compute.
        """
        df = self._read_parts(self._live_parts)
        if self._live_parts and sum(self._part_sizes) >= NARROW_FROM_BYTES:
            df = self._narrowed(df, keys_df)
        return self._current(df, len(self._live_parts))

    def last_write(self) -> DataFrame:
        """Return the rows written by the latest commit."""
        return self._rows_of([] if self._state.get("empty") else self._live_parts[-1:])

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a streaming micro-batch has already been committed."""
        return batch_id <= self._state.get("batch_id", -1)

    def write(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows in a single commit, skipping replayed micro-batches.

        An empty write adds no part, and commits only to create the table or record a micro-batch.
        """
        metadata = {} if batch_id is None else {"batch_id": batch_id}
        if metadata and self.has_batch(batch_id):
            return
        if len(self._live_parts) >= self._max_parts:
            base_size, *delta_sizes = self._part_sizes
            self.compact(keep_first=4 * sum(delta_sizes) < base_size)
        self._add_part(df, self._live_parts, in_total_order=False, **metadata)

    def compact(self, keep_first: bool = False) -> None:
        """Merge the parts into one, optionally excluding the first. The data is unchanged."""
        kept = self._live_parts[:1] if keep_first else []
        self._add_part(
            self._rows_of(self._live_parts[len(kept) :]), kept, in_total_order=True
        )

    @property
    def _part_sizes(self) -> list[int]:
        return self._state.get("sizes", [])

    def _read_parts(self, names: Sequence[str]) -> DataFrame:
        if not (names and self._bucket_by and self._state.get("buckets")):
            return super()._read_parts(names)
        layout = (
            self._bucket_by,
            self.bucket_count,
            StructType.fromJson(self._state["schema"]),
        )
        return read_bucketed(
            self.spark, f"{self._parts.uri}/{{{','.join(names)}}}", *layout
        )

    def _rows_of(self, parts: Sequence[str]) -> DataFrame:
        return self._current(self._read_parts(parts), len(parts))

    def _narrowed(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        return prefilter_by_keys(df.where(build_range_predicate(keys_df)), keys_df)

    def _current(self, df: DataFrame, part_count: int) -> DataFrame:
        """Return the rows that have not been superseded, without internal columns."""
        return df.drop("_version")

    def _notes_on(self, part_uri: str) -> dict:
        """Return extra metadata to record in the commit that adds this part."""
        return {}

    def _add_part(
        self, df: DataFrame, kept: Sequence[str], in_total_order: bool, **metadata
    ) -> None:
        df = df.withColumn("_version", F.lit(self.version + 1))
        num_buckets = self._state.get("buckets") if self._bucket_by else None
        if self._bucket_by and not kept:
            buckets_for_size = sum(self._part_sizes) // _BUCKET_BYTES
            num_buckets = max(self.bucket_count, self._wanted_buckets, buckets_for_size)

        def write_part(uri: str) -> None:
            if num_buckets:
                write_bucketed(df, uri, self._bucket_by, num_buckets, self._cluster_by)
            else:
                sort_fn = df.orderBy if in_total_order else df.sortWithinPartitions
                sort_fn(*self._cluster_by).write.mode("append").parquet(uri)

        with self._new_part(write_part) as part:
            size = part.size()
            # Only the non-bucketed writer creates a file for empty input.
            if size and (
                num_buckets
                or self.spark.read.schema(df.schema).parquet(part.uri).head()
            ):
                metadata |= self._notes_on(part.uri) | {
                    "buckets": num_buckets,
                    "empty": False,
                }
                metadata["parts"] = [*kept, part.name]
                metadata["sizes"] = [*self._part_sizes[: len(kept)], size]
            else:
                part.remove()
                if self.exists() and not metadata:
                    return
                metadata["empty"] = True
            self.publish(schema=df.schema.jsonValue(), **metadata)


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key. Writes are upserts and must be unique per key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: Schema | None = None,
        cluster_by: Sequence[str] = (),
        max_parts: int = 16,
        bucket_by: str | None = None,
    ):
        super().__init__(spark, path, [*cluster_by, *key], schema, max_parts, bucket_by)
        self._key = key

    def read(self) -> DataFrame:
        """Read the base (first) part merged with the later delta parts.

        The base is usually by far the largest part. It is not shuffled while the deltas are small.
        """
        base_df = self._rows_of(self._live_parts[:1])
        delta_parts = self._live_parts[1:]
        if not delta_parts:
            return base_df
        delta_df = self._read_parts(delta_parts)
        join_cond = [
            (
                base_df[c] == delta_df[c]
                if c == self._bucket_by
                else base_df[c].eqNullSafe(delta_df[c])
            )
            for c in self._key
        ]
        return base_df.join(delta_df, join_cond, "left_anti").unionByName(
            self._rows_of(delta_parts)
        )

    def _current(self, df: DataFrame, part_count: int) -> DataFrame:
        if part_count > 1:
            # Keys are unique within a part, so each window partition has at most `max_parts` rows.
            rank = F.row_number().over(
                Window.partitionBy(*self._key).orderBy(F.desc("_version"))
            )
            df = df.withColumn("_age", rank).where(F.col("_age") == 1)
        return df.drop("_version", "_age")
