"""Staging table that stores each run's flattened rows before the upsert."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.columns import any_of
from duebook.operators.union import union_all
from duebook.schema import RECORD_TYPES
from duebook.sinks.partitioned import write_partitioned
from duebook.sinks.published import ConcurrentWriteError, PublishedTable
from duebook.sources.filesystem import ManagedFolder


class StagingTable(PublishedTable):
    """A table partitioned by `run_id` and `record_type`, overwritten and purged per run.

    Purges are atomic for readers. Parts written by this instance are deleted once they have no live
    rows. Parts written by other jobs are left in place and reported by `unused_parts`.

    On a local disk or HDFS, jobs may concurrently stage different runs or different record types of
    the same run. Object stores lack exclusive file creation, so they require a single writer.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._written: dict[str, ManagedFolder] = {}

    def run_ids(self) -> list[str]:
        return sorted({run_id for run_id, _ in self._part_of})

    def read(
        self, run_id: str | None = None, record_type: str | None = None
    ) -> DataFrame:
        """Read staged rows, optionally pruning partitions by run ID and record type."""
        run_ids = [run_id] if run_id else set(self.run_ids())
        return self._read(run_ids, [record_type] if record_type else RECORD_TYPES)

    def _read(
        self, run_ids: Collection[str], record_types: Collection[str]
    ) -> DataFrame:
        partitions_by_part: dict[str, dict[str, list[str]]] = {}
        for (run_id, type_), part in self._part_of.items():
            if run_id in run_ids and type_ in record_types:
                partitions_by_part.setdefault(part, {}).setdefault(type_, []).append(
                    run_id
                )

        def read_part(part: str) -> DataFrame:
            run_col = F.col("run_id")
            partitions = partitions_by_part[part].items()
            predicate = any_of(
                run_col.isin(ids) & (F.col("record_type") == type_)
                for type_, ids in partitions
            )
            return self._read_parts([part]).where(predicate)

        df = union_all([*map(read_part, partitions_by_part)] or [self._read_parts([])])
        return df.selectExpr(
            *(field["name"] for field in self._state["schema"]["fields"])
        )

    def stage(
        self,
        df: DataFrame,
        run_ids: Collection[str],
        record_types: Collection[str] = RECORD_TYPES,
    ) -> None:
        """Overwrite the partitions for `run_ids` and `record_types`, leaving others unchanged."""
        if not all(run_ids):
            raise ValueError("a run id must not be empty")
        partition_by = ["run_id", "record_type"]
        with self._new_part(
            lambda uri: write_partitioned(df, uri, partition_by, "append")
        ) as part:
            self._written[part.name] = part
            self._assign(run_ids, record_types, part.name, schema=df.schema.jsonValue())

    def purge(self, run_ids: Collection[str]) -> None:
        """Remove the given runs, ignoring any that are not staged."""
        self.reopen()
        if not set(run_ids).isdisjoint(self.run_ids()):
            self._assign(run_ids, RECORD_TYPES, None)

    @contextmanager
    def holding(self, df: DataFrame, *run_ids: str) -> Iterator[DataFrame]:
        """Stage runs for the duration of a `with` block, purging them on entry and exit."""
        self.purge(run_ids)
        self.stage(df, run_ids)
        try:
            yield self._read(run_ids, RECORD_TYPES)
        finally:
            self.purge(run_ids)

    @property
    def _part_of(self) -> dict[tuple[str, str], str]:
        """Mapping from `(run_id, record_type)` to the part that stores that partition."""
        return {
            (run_id, type_): part for run_id, type_, part in self._state.get("held", [])
        }

    def _assign(
        self,
        run_ids: Collection[str],
        record_types: Collection[str],
        part: str | None,
        **metadata
    ) -> None:
        """Assign the given partitions to `part`, or unassign them if it is None.

        Runs are independent, so commit conflicts are safe to retry.
        """
        while True:
            assignments = self._part_of | dict.fromkeys(
                product(run_ids, record_types), part
            )
            entries = [
                [*partition, name] for partition, name in assignments.items() if name
            ]
            try:
                self.publish(
                    held=entries,
                    parts=sorted({name for *_, name in entries}),
                    **metadata
                )
                break
            except ConcurrentWriteError:
                self.reopen()
        for name in self._written.keys() - self._live_parts:
            self._written.pop(name).remove()
