"""Tests for applying runs of the decoded feeds to a Parquet ledger and its history table."""

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from duebook.definitions import build_sql_definition
from duebook.plans.load.combine import build_batches, build_initial_ledger
from duebook.plans.load.history import LedgerHistory
from duebook.plans.load.refresh import apply_run, open_staging, refresh_ledger
from duebook.plans.load.rows import flatten_feeds
from duebook.sinks.ledger import LedgerTable
from duebook.sources.tables import read_feeds, read_ledger, read_runs
from tests.support import assert_same_rows, rows_of, run_sql


@pytest.fixture(scope="module")
def feeds(spark, awkward_dir):
    return read_feeds(spark, awkward_dir)


@pytest.fixture(scope="module")
def runs(spark, awkward_dir):
    return read_runs(spark, awkward_dir)


@pytest.mark.usefixtures("as_if_large")
def test_final_parquet_ledger(spark, data_dir):
    rows = rows_of(refresh_ledger(spark, data_dir))
    rows.sort(key=lambda row: row["ledger_id"])
    ids = [row.pop("ledger_id") for row in rows]
    assert_same_rows(rows, run_sql(build_sql_definition("final_ledger"), data_dir))
    assert len(set(ids)) == len(ids)
    insert_timestamps = [row["inserted_at"] for row in rows if row["stored_id"] is None]
    assert insert_timestamps == sorted(insert_timestamps)


@pytest.mark.parametrize(
    ("column", "value", "message"),
    [
        ("client_name", "x" * 256, "customer_name is longer than 255"),
        ("original_amount", Decimal("99999999999.99"), "does not fit"),
    ],
)
def test_schema_violation_fails_the_run(
    spark, feeds, runs, tmp_path, column, value, message
):
    path = str(tmp_path)
    before = rows_of(apply_run(spark, feeds, runs[0], path).read())
    invalid_feeds = feeds._replace(
        installments=feeds.installments.withColumn(column, F.lit(value))
    )
    with pytest.raises(Exception, match=message):
        apply_run(spark, invalid_feeds, runs[1], path)
    assert_same_rows(LedgerTable(spark, path).read(), before)
    assert not open_staging(spark, path).run_ids()


def test_run_interrupted_before_commit_can_be_retried(
    spark, feeds, runs, tmp_path, monkeypatch
):
    def interrupt_publish(self, **changes):
        raise KeyboardInterrupt

    interrupted_path = str(tmp_path / "stopped")
    baseline_path = str(tmp_path / "undisturbed")
    before = rows_of(apply_run(spark, feeds, runs[0], interrupted_path).read())
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(LedgerTable, "publish", interrupt_publish)
        apply_run(spark, feeds, runs[1], interrupted_path)
    assert LedgerTable(spark, interrupted_path).unused_parts()
    assert_same_rows(LedgerTable(spark, interrupted_path).read(), before)

    apply_run(spark, feeds, runs[0], baseline_path)
    expected = rows_of(apply_run(spark, feeds, runs[1], baseline_path).read())
    assert_same_rows(
        apply_run(spark, feeds, runs[1], interrupted_path).read(), expected
    )
    replayed_run = runs[1]._replace(started_at=runs[1].started_at + timedelta(hours=1))
    version = LedgerTable(spark, interrupted_path).version
    assert apply_run(spark, feeds, replayed_run, interrupted_path).version == version


def test_history_is_idempotent_and_supports_as_of_reads(
    spark, awkward_dir, feeds, runs, tmp_path
):
    def get_hashes(df) -> dict:
        return dict(df.select("row_key", "row_hash").collect())

    initial_df = build_initial_ledger(read_ledger(spark, awkward_dir))
    batches = {
        run: build_batches(flatten_feeds(feeds.of_runs([run]))) for run in runs[:2]
    }
    history = LedgerHistory(spark, str(tmp_path))
    history.seed(initial_df)
    for run, batch in batches.items():
        history.extend(batch, run)
    versions = rows_of(history.read())
    for run, batch in batches.items():
        history.extend(batch, run)

    assert_same_rows(history.read(), versions)
    assert get_hashes(history.as_of(runs[0].started_at)) == get_hashes(
        initial_df
    ) | get_hashes(batches[runs[0]])
