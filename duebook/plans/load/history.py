"""Track every version of each ledger row (SCD Type 2) to support point-in-time queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.digests import DIGEST_COLUMNS
from duebook.operators.latest import keep_last_per_key
from duebook.plans.load.combine import build_batches, build_initial_ledger
from duebook.plans.load.rows import flatten_feeds
from duebook.sinks.published import AppendTable
from duebook.sources.scratch import materialize, create_work_folder
from duebook.sources.tables import Run, read_feeds, read_runs, read_balanced

TRACKED_COLUMNS = ("due_date", "balance_allocated", "settled_amount")


class _VersionTable(AppendTable):
    def aligned(self, rows: DataFrame) -> DataFrame:
        """Repartition by `row_key`. Digests dominate row size, so shuffle them as half-size binary."""
        hex_digests = {name: F.lower(F.hex(name)) for name in DIGEST_COLUMNS}
        packed = rows.withColumns({name: F.unhex(name) for name in DIGEST_COLUMNS})
        return packed.repartition(
            self.bucket_count, hex_digests["row_key"]
        ).withColumns(hex_digests)


class LedgerHistory:
    """An append-only table of row versions that stores the given business `columns`.

    `valid_to` is derived from the next version at read time, so a run never rewrites old rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: tuple[str, ...] = TRACKED_COLUMNS
    ):
        self._table = _VersionTable(
            spark, path, cluster_by=["row_key"], bucket_by="row_key"
        )
        self._stored = (
            "row_key",
            "version_no",
            "run_no",
            "row_hash",
            *columns,
            "valid_from",
        )

    def seed(self, ledger: DataFrame) -> None:
        """Write the ledger's rows as version 1, unless the table already exists."""
        version_columns = {
            "version_no": F.lit(1),
            "run_no": F.lit(None).cast("bigint"),
            "valid_from": F.col("updated_at"),
        }
        if not self._table.exists():
            self._table.make_room(ledger.count())
            self._table.write(
                self._table.aligned(ledger)
                .withColumns(version_columns)
                .select(*self._stored)
            )

    def extend(self, batch: DataFrame, run: Run) -> None:
        """Append a version for each new or changed batch row. Replaying a run appends nothing."""
        self._table.make_room(batch.count())
        versions = self._table.read_for(batch.select("row_key")).selectExpr(
            "row_key", "version_no", "run_no AS held_run", "row_hash AS held_hash"
        )
        is_newer_run = F.isnull("held_run") | (F.col("held_run") < run.run_no)
        version_columns = {
            "version_no": F.coalesce("version_no", F.lit(0)) + 1,
            "run_no": F.lit(run.run_no).cast("bigint"),
            "valid_from": F.lit(run.started_at),
        }
        self._table.write(
            self._table.aligned(batch)
            .join(
                keep_last_per_key(versions, ["row_key"], ["version_no"]),
                "row_key",
                "left",
            )
            .where(is_newer_run & ~F.equal_null("row_hash", "held_hash"))
            .withColumns(version_columns)
            .select(*self._stored)
        )

    def read(self) -> DataFrame:
        """Return all versions with validity periods. A key's window has at most one row per run."""
        valid_to = F.lead("valid_from").over(
            Window.partitionBy("row_key").orderBy("version_no")
        )
        versions = self._table.read().withColumn("valid_to", valid_to)
        return versions.withColumn("is_current", F.isnull("valid_to"))

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the version of each row that was valid at `timestamp`."""
        versions = self._table.read().where(F.col("valid_from") <= timestamp)
        return keep_last_per_key(versions, ["row_key"], ["version_no"])


def ledger_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full version history by seeding from the stored ledger and applying all runs."""
    history = LedgerHistory(spark, create_work_folder(spark, "history"))
    stored_ledger = read_balanced(spark, data_dir, "stored_ledger")
    history.seed(build_initial_ledger(stored_ledger, (*TRACKED_COLUMNS, "updated_at")))
    runs = read_runs(spark, data_dir)
    flattened = flatten_feeds(read_feeds(spark, data_dir).of_runs(runs))
    batches = materialize(build_batches(flattened, columns=TRACKED_COLUMNS), ["run_no"])
    for run in runs:
        history.extend(batches.where(F.col("run_no") == run.run_no), run)
    return history.read()
