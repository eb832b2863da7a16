"""Check that ledger plans minimize shuffles and sorts and keep task sizes bounded."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from duebook.plans.audit.bridge import settlement_bridge
from duebook.plans.audit.changes import (
    ledger_column_changes,
    settlement_resets,
    stale_category_rows,
    upsert_actions,
)
from duebook.plans.audit.controls import fallback_usage, run_control_totals
from duebook.plans.audit.digest_limits import unnoticed_changes
from duebook.plans.load import combine
from duebook.plans.load.history import TRACKED_COLUMNS, LedgerHistory
from duebook.plans.load.refresh import apply_all_runs
from duebook.plans.load.rows import flatten_feeds
from duebook.sinks.ledger import LedgerTable
from duebook.sinks.spreadsheet import read_csv, write_csv
from duebook.sinks.staging import StagingTable
from duebook.sources.tables import read_feeds, read_ledger, read_balanced
from duebook.streaming.inbox import replay
from duebook.streaming.ledger import _rebuild_affected_rows
from tests.support import executed_plan

pytestmark = pytest.mark.usefixtures("as_if_large")

CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def list_shuffles(df) -> list[str]:
    """Return each shuffle's partitioning, ignoring those that rebalance small tables by id."""
    exchanges = re.findall(r"- Exchange (\w+\(?\w*)", executed_plan(df))
    kinds = (
        "lane" if "passthrough" in exchange.lower() else exchange
        for exchange in exchanges
    )
    return [kind for kind in kinds if not kind.endswith(("(record_id", "(ledger_id"))]


@pytest.fixture(scope="module")
def rows(spark, awkward_dir):
    return flatten_feeds(read_feeds(spark, awkward_dir))


@pytest.fixture
def open_files(spark, monkeypatch) -> list[int]:
    """Record the per-task concurrent writer limit for each Parquet write; 0 forces a sort."""
    original_parquet = DataFrameWriter.parquet
    writer_limits = []

    def spy(*args, **kwargs):
        writer_limits.append(int(spark.conf.get(CONCURRENT_WRITERS_KEY)))
        original_parquet(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy)
    return writer_limits


def test_batch_shuffles_each_feed_once(rows):
    assert list_shuffles(combine.build_batches(rows)) == ["lane"] * 3


def test_skewed_bills_produce_same_batch(rows, monkeypatch):
    monkeypatch.setattr("duebook.operators.lanes.ROWS_PER_TASK", 80)
    batches_df = combine.build_batches(rows)
    assert {"lane", "hashpartitioning(xxhash64"} <= set(list_shuffles(batches_df))
    expected_df = combine.deduplicate_batch_rows(rows).select(*batches_df.columns)
    assert Counter(batches_df.collect()) == Counter(expected_df.collect())


def test_bucket_count_scales_with_rows_and_digests_are_not_shuffled(
    spark, awkward_dir, tmp_path, monkeypatch
):
    seed_df = combine.build_initial_ledger(
        read_ledger(spark, awkward_dir)
    ).localCheckpoint()
    row_count = seed_df.count()
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        "duebook.operators.lanes.ROWS_PER_TASK", row_count / cores / 1.5
    )
    ledger = LedgerTable(spark, str(tmp_path))
    ledger.seed(seed_df)
    assert ledger.bucket_count == 2 * cores
    ledger.make_room(3 * row_count)
    assert LedgerTable(spark, str(tmp_path)).bucket_count == 5 * cores
    assert Counter(ledger.read().select(*seed_df.columns).collect()) == Counter(
        seed_df.collect()
    )

    plan = executed_plan(
        ledger.aligned(seed_df).groupBy("row_key").agg(F.max("row_hash"))
    )
    (shuffle_input,) = re.findall(r"- Exchange .*\n(.*)", plan)
    assert "company_name" in shuffle_input and not re.search(
        "row_key|row_hash", shuffle_input
    )


def test_evenly_distributed_table_is_not_repartitioned(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("duebook.sources.tables._SMALL_BYTES", 0)
    ids_df = spark.range(0, 9000, 1, spark.sparkContext.defaultParallelism).toDF(
        "ledger_id"
    )
    ids_df.write.parquet(f"{tmp_path}/stored_ledger.parquet")
    assert "Exchange" not in executed_plan(
        read_balanced(spark, str(tmp_path), "stored_ledger")
    )


def test_affected_installments_are_rebuilt_within_bill_partitions(rows):
    rebuilt_df = combine.apply_partitioned_by_bill(
        _rebuild_affected_rows, rows, rows.pay
    )
    assert set(list_shuffles(rebuilt_df)) == {"lane"}


def test_replay_partitions_rows_into_batches_without_sorting(
    spark, tmp_path, open_files
):
    def interrupt(*_):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        replay(
            {"payment_feed": spark.range(30).toDF("record_id")},
            interrupt,
            str(tmp_path),
        )
    assert min(open_files) >= 3 and spark.conf.get(CONCURRENT_WRITERS_KEY, None) is None


def test_batches_are_materialized_without_digests(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def interrupt(batches_df, _):
        raise InterruptedError(batches_df.columns)

    monkeypatch.setattr("duebook.plans.load.refresh.materialize", interrupt)
    with pytest.raises(InterruptedError) as exc_info:
        apply_all_runs(spark, awkward_dir, str(tmp_path))
    assert {"row_key", "row_hash", "bill_id"} & set(*exc_info.value.args) == {"bill_id"}


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (ledger_column_changes, 4),
        (unnoticed_changes, 4),
        (upsert_actions, 4),
        (settlement_resets, 4),
        (combine.ledger_batch, 3),
        (combine.flat_ledger, 3),
    ],
)
def test_each_table_is_shuffled_once(spark, awkward_dir, query, tables):
    assert list_shuffles(query(spark, awkward_dir)) == ["lane"] * tables


def test_skewed_bills_produce_same_column_changes(spark, awkward_dir, monkeypatch):
    expected = Counter(ledger_column_changes(spark, awkward_dir).collect())
    monkeypatch.setattr("duebook.operators.lanes.ROWS_PER_TASK", 80)
    assert Counter(ledger_column_changes(spark, awkward_dir).collect()) == expected


def test_history_rows_are_shuffled_to_buckets_with_binary_digests(
    spark, awkward_dir, tmp_path
):
    seed_df = combine.build_initial_ledger(
        read_ledger(spark, awkward_dir), TRACKED_COLUMNS
    )
    seed_df = seed_df.localCheckpoint()
    aligned_df = LedgerHistory(spark, str(tmp_path))._table.aligned(seed_df)
    assert Counter(aligned_df.collect()) == Counter(seed_df.collect())
    plan = executed_plan(aligned_df.groupBy("row_key").agg(F.max("row_hash")))
    (shuffle_input,) = re.findall(r"- Exchange .*\n(.*)", plan)
    assert shuffle_input.count("unhex(") == 2


@pytest.mark.parametrize(
    "query",
    [
        stale_category_rows,
        run_control_totals,
        fallback_usage,
        settlement_bridge,
    ],
)
def test_feeds_use_copartitioned_joins_before_aggregation(spark, awkward_dir, query):
    plan = executed_plan(query(spark, awkward_dir))
    joins = re.findall(r"SortMergeJoin (.*bill_id.*), LeftOuter", plan)
    assert sum("_lane" in join_keys for join_keys in joins) == 2


def test_stale_rows_are_found_without_shuffling_digests(spark, awkward_dir):
    plan = executed_plan(stale_category_rows(spark, awkward_dir))
    exchanges = re.findall(r"- Exchange (.*\n.*)", plan)
    assert exchanges and not re.search("row_key", "".join(exchanges))


def test_staging_avoids_sort_and_preserves_session_config(
    spark, tmp_path, open_files, configure
):
    staged_df = spark.range(40).selectExpr(
        "string(id % 4) run_id", "'BASE' record_type", "id"
    )
    table = StagingTable(spark, str(tmp_path))
    table.stage(staged_df, list("0123"))
    assert (
        open_files.pop() >= 4 and spark.conf.get(CONCURRENT_WRITERS_KEY, None) is None
    )

    configure({CONCURRENT_WRITERS_KEY: "2"})
    table.stage(staged_df, list("0123"))
    assert open_files == [2] and spark.conf.get(CONCURRENT_WRITERS_KEY) == "2"
    assert sorted(table.read().collect()) == sorted(staged_df.collect())


def test_csv_lines_are_numbered_without_shuffling_rows(spark, tmp_path, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    ids_df = spark.range(1, 301, 1, 2)
    write_csv(ids_df, f"{tmp_path}/out", rows_per_file=10)
    result_df = read_csv(spark, f"{tmp_path}/out", ids_df.schema)
    assert sorted(result_df.collect()) == [(n, n) for n in range(1, 301)]
    assert not re.search(
        "Exchange|Sort", executed_plan(result_df).split("BroadcastQueryStage")[0]
    )
