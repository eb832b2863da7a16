"""Tests for the published table, staging table, CSV and JDBC sinks."""

import csv
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from duebook.definitions import build_sql_definition
from duebook.plans.load.export import export_ledger_csv
from duebook.sinks.database import Database, TableSpec
from duebook.sinks.published import ConcurrentWriteError, KeyedTable
from duebook.sinks.spreadsheet import read_csv, write_csv
from duebook.sinks.staging import StagingTable
from duebook.sources.filesystem import Location
from duebook.sources.scratch import create_work_folder
from tests.support import assert_same_rows, executed_plan, run_sql

NOTES_SPEC = TableSpec(
    "notes",
    {"run_id": "varchar(8)", "n": "bigint", "text": "varchar(3)"},
    required=["run_id"],
)


def make_key_value_df(spark, data: dict):
    return spark.createDataFrame(list(data.items()), "k int, v string")


def make_staged_df(spark, *rows):
    return spark.createDataFrame(rows, "run_id string, record_type string, n int")


@pytest.mark.parametrize("first_size", [3, 50_000])
def test_keyed_table_keeps_latest_values_across_compactions(
    spark, tmp_path, first_size
):
    expected = {k: str(k * 7919) for k in range(first_size)}
    table = KeyedTable(spark, str(tmp_path), ["k"], max_parts=3)
    table.write(make_key_value_df(spark, expected))
    for i in range(5):
        upserts = {None: f"null {i}", i: None, -i - 1: "new"}
        table.write(make_key_value_df(spark, upserts))
        expected |= upserts
        rows = KeyedTable(spark, str(tmp_path), ["k"]).read().collect()
        assert len(rows) == len(expected) and dict(rows) == expected
    assert table.unused_parts()


def test_open_reader_keeps_snapshot_and_stale_writer_fails(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["k"]).write(
        make_key_value_df(spark, {1: "first"})
    )
    stale, fresh = (KeyedTable(spark, str(tmp_path), ["k"]) for _ in range(2))
    fresh.write(make_key_value_df(spark, {1: "second"}))
    assert dict(stale.read().collect()) == {1: "first"}
    with pytest.raises(ConcurrentWriteError):
        stale.write(make_key_value_df(spark, {1: "lost"}))
    stale.reopen()
    assert dict(stale.read().collect()) == {1: "second"}
    assert not stale.unused_parts()


@pytest.mark.parametrize(("limit", "row_count"), [(3, 3), (2, 45)])
@pytest.mark.usefixtures("as_if_large")
def test_read_for_filters_by_keys_or_key_range(
    spark, tmp_path, monkeypatch, limit, row_count
):
    monkeypatch.setattr("duebook.operators.joins.MAX_BROADCAST_KEYS", limit)
    table = KeyedTable(spark, str(tmp_path), ["k"])
    table.write(make_key_value_df(spark, dict.fromkeys([None, *range(99)], "old")))
    table.write(make_key_value_df(spark, {7: "new", 8: "new"}))
    result_df = table.read_for(
        make_key_value_df(spark, {None: "", 7: "", 50: ""}).select("k")
    )
    pushed_filters = "PushedFilters: [Or(And(GreaterThanOrEqual(k,7),LessThanOrEqual(k,50)),IsNull(k))]"
    assert pushed_filters in executed_plan(result_df)
    rows = result_df.collect()
    assert len(rows) == row_count and {(None, "old"), (7, "new")} <= set(rows)


@pytest.mark.parametrize("pointer", ["9998", "", "123456"])
def test_open_lists_versions_only_if_pointer_is_invalid(spark, tmp_path, pointer):
    (tmp_path / "versions").mkdir()
    for version in (1, 9998, 9999, 10_000):
        (tmp_path / "versions" / f"{version:012}.json").write_text("{}")
    (tmp_path / "versions" / "newest").write_text(pointer)
    with patch.object(
        Location, "names", autospec=True, side_effect=Location.names
    ) as names_spy:
        assert KeyedTable(spark, str(tmp_path), ["k"]).version == 10_000
    assert names_spy.called == (pointer != "9998")


def test_only_one_concurrent_writer_creates_each_file(spark, tmp_path):
    folder = Location(spark, str(tmp_path))
    with ThreadPoolExecutor(8) as pool:
        futures = [
            pool.submit(folder.create_text, f"file{n // 8}", str(n)) for n in range(80)
        ]
    successful_writers = [
        n for n, future in enumerate(futures) if future.exception() is None
    ]
    assert [
        int((folder / f"file{n}").read_text()) for n in range(10)
    ] == successful_writers


def test_micro_batch_write_is_idempotent(spark, tmp_path):
    for value in ("first", "again"):
        table = KeyedTable(spark, str(tmp_path), ["k"])
        table.write(make_key_value_df(spark, {1: value}), batch_id=0)
    assert dict(table.read().collect()) == {1: "first"}


def test_staging_replaces_and_purges_runs_independently(spark, tmp_path):
    table = StagingTable(spark, str(tmp_path))
    other_writer = StagingTable(spark, str(tmp_path))
    initial_df = make_staged_df(
        spark, ("01", "BASE", 1), ("01", "PAY", 2), ("../b", "EXT", 3)
    )
    table.stage(initial_df, ["01", "../b"])
    other_writer.stage(make_staged_df(spark, ("c", "PAY", 4)), ["c"])
    table.stage(make_staged_df(spark, ("01", "BASE", 5)), ["01"])
    expected = [("../b", "EXT", 3), ("01", "BASE", 5), ("c", "PAY", 4)]
    assert sorted(table.read().collect()) == expected
    assert table.read("01", "PAY").isEmpty()
    assert "PartitionFilters: [isnotnull(run_id" in executed_plan(
        table.read("../b", "EXT")
    )

    table.purge(["../b", "c", "never staged"])
    assert table.read().collect() == [("01", "BASE", 5)]
    assert len(table.unused_parts()) == 1, "only the other job's files may be left"


def test_csv_round_trip_is_lossless(spark, tmp_path):
    # Synthetic edge cases, each of which breaks at least one CSV reader or writer.
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        "a,b",
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\r",
    ]
    texts += [
        "#c",
        " x ",
        "\t",
        "null",
        "\\N",
        "n",
        "商🏠",
        "\ufeff",
        "\x00",
        '"a"b',
        "a\u2028b",
    ]
    data = [(text, n, text) for n, text in enumerate(texts)]
    df = spark.createDataFrame(data, "a string, n int, z string")
    write_csv(df.orderBy("n"), f"{tmp_path}/out", rows_per_file=2)

    actual = read_csv(spark, f"{tmp_path}/out", df.schema).orderBy("line_no").collect()
    assert actual == [(text, n, text, n + 1) for n, text in enumerate(texts)]
    parsed_values = []
    for file in sorted((tmp_path / "out").glob("*.csv")):
        with file.open(encoding="utf-8", newline="") as stream:
            parsed_values += [row["z"] for row in csv.DictReader(stream)]
    assert parsed_values == [text or "" for text in texts]


def test_csv_file_order_is_preserved_beyond_1000_files(spark, tmp_path):
    write_csv(spark.range(1100, numPartitions=1), f"{tmp_path}/out", rows_per_file=1)
    files = sorted((tmp_path / "out").glob("*.csv"))
    assert [int(file.read_text().split()[1]) for file in files] == [*range(1100)]


@pytest.mark.usefixtures("as_if_large")
def test_export_contains_all_ledger_rows_in_order(spark, data_dir):
    expected_sql = f"""
        SELECT *, row_number() OVER (
            ORDER BY company_id NULLS FIRST, bill_id NULLS FIRST, installment_id NULLS FIRST,
                     cost_center_id NULLS FIRST,
                     upper(rtrim(strip_accents(category_id), ' ')) NULLS FIRST,
                     ledger_id) AS line_no
        FROM stored_ledger JOIN ({build_sql_definition("ledger_digests")}) USING (ledger_id)"""
    assert_same_rows(
        export_ledger_csv(spark, data_dir), run_sql(expected_sql, data_dir)
    )


@pytest.mark.parametrize("batch_size", [1, 5000])
def test_append_preserves_values_and_fills_missing_columns(spark, batch_size):
    database = replace(Database.embedded(spark), batch_size=batch_size)
    database.create_if_absent(NOTES_SPEC)
    rows = [
        ("r", -(2**63), None),
        ("r", 0, ""),
        ("r", 1, "é  "),
        ("r", 2**63 - 1, "🏠🏠🏠"),
    ]
    df = spark.createDataFrame(rows, "run_id string, n bigint, text string")
    database.append(df, NOTES_SPEC)
    database.create_if_absent(NOTES_SPEC)
    database.append(df.where("n = 5"), NOTES_SPEC)
    database.append(df.where("n = 1").selectExpr("run_id", "2L AS n"), NOTES_SPEC)
    actual = database.read_by_number(NOTES_SPEC, "n").orderBy("n").collect()
    assert actual == [*rows[:3], ("r", 2, None), rows[3]]


def test_rows_are_written_exactly_once_when_task_commits_twice(spark, monkeypatch):
    original_append = Database.append
    pending_retries = [True]

    def append_with_duplicate_commit(self, df, table):
        original_append(self, df, table)
        if pending_retries and pending_retries.pop():
            original_append(self, df.where("n < 3"), table)

    database = Database.embedded(spark)
    database.create_if_absent(NOTES_SPEC)
    database.append(spark.sql("SELECT 'other' AS run_id, 10L AS n"), NOTES_SPEC)
    monkeypatch.setattr(Database, "append", append_with_duplicate_commit)
    database.replace_runs(
        spark.range(10).toDF("n").withColumn("run_id", F.lit("r")), NOTES_SPEC, ["r"]
    )
    assert sorted(
        row.n for row in database.read_by_number(NOTES_SPEC, "n").collect()
    ) == [*range(11)]


def test_work_folder_is_created_under_checkpoint_dir(spark):
    folder = create_work_folder(spark, "probe")
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folder.removeprefix("file:").startswith(root.removeprefix("file:"))
