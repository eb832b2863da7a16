"""Check that streams recover from mid-batch failures without data loss or double counting."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from duebook.definitions import build_sql_definition
from duebook.sinks.published import PublishedTable
from duebook.sources.tables import read_table
from duebook.streaming.balances import (
    read_exposure,
    read_monthly_cash,
    track_exposure,
    track_monthly_cash,
)
from duebook.streaming.files import read_readiness, track_deliveries
from duebook.streaming.inbox import run_available_now, read_inbox
from duebook.streaming.ledger import maintain_ledger, read_streamed_ledger
from duebook.streaming.payments import (
    emit_new_receipts,
    match_payments,
    read_matches,
    read_receipts,
)
from tests.support import assert_same_rows, run_sql

INSTALLMENTS = "installment_feed"
PAYMENTS = "payment_feed"
STATEMENTS = "statement_feed"

JOBS = {
    "stream_monthly_cash": (track_monthly_cash, [PAYMENTS], read_monthly_cash),
    "stream_customer_exposure": (track_exposure, [INSTALLMENTS], read_exposure),
    "stream_payment_match": (match_payments, [PAYMENTS, INSTALLMENTS], read_matches),
    "stream_ledger_upsert": (
        maintain_ledger,
        [INSTALLMENTS, PAYMENTS, STATEMENTS],
        read_streamed_ledger,
    ),
    "stream_delivery_readiness": (track_deliveries, ["feed_files"], read_readiness),
}


class StreamHarness:
    """A streaming job whose input directories are populated by the test."""

    def __init__(self, spark, data_dir: str, folder: Path, job, tables: list[str]):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        for table in tables:
            (folder / table).mkdir()
        input_streams = (
            read_inbox(spark, str(folder / table), table) for table in tables
        )
        self.writer = job(*input_streams, str(folder))

    def send(self, table: str, condition: str = "true") -> None:
        df = read_table(self.spark, self.data_dir, table)
        df = df.withColumn("id", F.col(df.columns[0])).where(condition).drop("id")
        df.write.mode("append").parquet(str(self.folder / table))


@pytest.mark.parametrize("name", JOBS)
def test_recovers_from_failure_after_each_commit(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    job, tables, read_output = JOBS[name]
    stream = StreamHarness(spark, awkward_dir, tmp_path, job, tables)
    for table in tables:
        stream.send(table, "pmod(id, 2) = 0")
    run_available_now(spark, stream.writer)

    original_publish = PublishedTable.publish

    def publish_and_fail(self, **changes):
        original_publish(self, **changes)
        raise ConnectionError("a made-up failure")

    monkeypatch.setattr(PublishedTable, "publish", publish_and_fail)
    for table in tables:
        stream.send(table, "pmod(id, 2) = 1")
    for _ in range(1 if job is track_deliveries else 2):
        with pytest.raises(StreamingQueryException, match="a made-up failure"):
            run_available_now(spark, stream.writer)
    run_available_now(spark, stream.writer)
    assert_same_rows(
        read_output(spark, str(tmp_path)),
        run_sql(build_sql_definition(name), awkward_dir),
    )


def test_state_recovers_when_batch_is_written_but_not_checkpointed(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_publish = PublishedTable.publish

    def publish_and_fail(self, **changes):
        original_publish(self, **changes)
        raise ConnectionError("a made-up failure")

    stream = StreamHarness(
        spark, awkward_dir, tmp_path, track_deliveries, ["feed_files"]
    )
    stream.send("feed_files", "id < 100")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(PublishedTable, "publish", publish_and_fail)
        run_available_now(spark, stream.writer)
    stream.send("feed_files", "id >= 100")
    run_available_now(spark, stream.writer)
    expected = run_sql(build_sql_definition("stream_delivery_readiness"), awkward_dir)
    assert_same_rows(read_readiness(spark, str(tmp_path)), expected)


def test_payments_stay_in_suspense_until_installments_arrive(
    spark, awkward_dir, tmp_path
):
    stream = StreamHarness(
        spark, awkward_dir, tmp_path, match_payments, [PAYMENTS, INSTALLMENTS]
    )
    stream.send(PAYMENTS)
    run_available_now(spark, stream.writer)
    assert {row.status for row in read_matches(spark, str(tmp_path)).collect()} == {
        "suspense"
    }
    stream.send(INSTALLMENTS)
    run_available_now(spark, stream.writer)
    expected = run_sql(build_sql_definition("stream_payment_match"), awkward_dir)
    assert_same_rows(read_matches(spark, str(tmp_path)), expected)


def test_redelivered_receipts_are_deduplicated(spark, awkward_dir, tmp_path):
    stream = StreamHarness(spark, awkward_dir, tmp_path, emit_new_receipts, [PAYMENTS])
    for condition in ("run_no > 2", "true", "run_no = 1"):
        stream.send(PAYMENTS, condition)
        run_available_now(spark, stream.writer)
    expected = run_sql(build_sql_definition("stream_new_receipts"), awkward_dir)
    assert_same_rows(read_receipts(spark, str(tmp_path)), expected)
