"""Tests for ingestion edge cases: extreme but valid feed files and repeated directory loads.

All input files are synthetic.
"""

import json
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.plans.intake import deliveries
from duebook.plans.intake.checks import check_feed_files
from duebook.plans.intake.deliveries import refresh_from_files
from duebook.plans.intake.ingest import ingest_feed
from duebook.plans.intake.shapes import profile_json_types
from duebook.plans.intake.split import split_to_table
from duebook.schema import FEEDS
from duebook.sinks.ledger import LedgerTable
from duebook.sinks.staging import StagingTable
from duebook.sources.feed_files import read_records
from duebook.sources.landing import list_feed_files
from duebook.sources.outsized_json import loads, read_value, tokenize
from duebook.sources.records import Fault, decode_records
from duebook.sources.tables import read_table
from duebook.streaming.files import stream_file_intake
from tests.support import rows_of
from tests.test_splitter import documents
from tests.test_worked_example import write_feed_documents, example

WHOLE, IN_RANGES = 1 << 22, 64
DEEPLY_NESTED_JSON = "[" * 50_000 + "]" * 50_000


def make_listing(spark, folder, bodies: list[str]):
    folder.mkdir()
    for index, body in enumerate(bodies):
        (folder / f"{index:02}.json").write_text(body)
    return list_feed_files(spark, {"installments": str(folder)})


def write_archive(folder, bodies: list[str]) -> str:
    metadata = {"run_no": 1, "delivery_id": 1, "feed": "installments"}
    metadata["received_at"] = datetime(2025, 1, 1, tzinfo=UTC)
    rows = [
        metadata | {"file_id": file_id, "body": body}
        for file_id, body in enumerate(bodies)
    ]
    pq.write_table(pa.Table.from_pylist(rows), folder / "feed_files.parquet")
    return str(folder)


def write_delivery(
    folder, delivery_id: int, documents: dict, day: int = 1
) -> list[str]:
    for index, feed in enumerate(FEEDS):
        file_name = f"run1_delivery{delivery_id}_file{3 * delivery_id + index}_at{delivery_id}.json"
        locations = write_feed_documents(
            folder, {feed: documents[feed]}, file_name, day
        )
    return locations


def make_example_documents(**overrides) -> dict:
    documents = example()
    documents["installments"]["data"][0] |= overrides
    return documents


def read_first_balance(spark, path: str) -> int:
    df = LedgerTable(spark, path).read().where("bill_id = 100 AND installment_id = 1")
    return sum(row["balance_allocated"] for row in rows_of(df))


@settings(max_examples=500, deadline=None, database=None)
@given(text=documents(), step=st.integers(1, 9))
def test_oversized_json_parser_matches_stdlib_parser(text, step):
    def try_parse(parse_fn):
        try:
            return [parse_fn()]
        except ValueError:
            return []

    def parse_chunks(chunks: list[str]):
        tokens = tokenize(chunks)
        value = read_value(next(tokens, ""), tokens, keep_items=True)
        return json.loads("") if next(tokens, None) else value

    expected = try_parse(lambda: loads(text))
    assert try_parse(lambda: parse_chunks([text])) == expected
    chunks = [text[offset : offset + step] for offset in range(0, len(text), step)]
    assert len(try_parse(lambda: parse_chunks(chunks))) == len(expected)


@pytest.mark.parametrize("range_bytes", [WHOLE, 20_000])
def test_accepts_deep_nesting_long_tokens_and_duplicate_keys(
    spark, tmp_path, range_bytes
):
    bodies = [
        '{"other": %s, "data": [{"billId": 1}]}' % DEEPLY_NESTED_JSON,
        '{"data": [{"other": %s, "billId": 2}]}' % DEEPLY_NESTED_JSON,
        '{"data": [{"%s": 0, "billId": 0, "billId": 3}]}' % ("name" * 20_000),
        '{"data": [{"other": %s, "billId": 4}]}' % ("7" * 30_000),
        '{"other": %s, "data": [{"billId": 5}]}'
        % DEEPLY_NESTED_JSON.replace("[]", "[,]"),
    ]
    records = decode_records(
        read_records(make_listing(spark, tmp_path / "in", bodies), range_bytes)
    )
    actual = records.select("file_id", "status", "installments.bill_id").collect()
    assert sorted(actual) == [
        *((n, "ok", n) for n in (1, 2, 3, 4)),
        (5, "bad_json", None),
    ]


def test_batch_and_streaming_record_counts_match_for_large_files(spark, tmp_path):
    many_records_json = json.dumps({"data": [{"note": "x" * 10_000}] * 14_000})
    long_strings_json = json.dumps(
        {"other": "x" * 21_000_000, "data": [{"note": "x" * 21_000_000}]}
    )
    data_dir = write_archive(tmp_path, [many_records_json, long_strings_json])
    batch_df = check_feed_files(spark, data_dir).select("status", "record_count")
    assert sorted(batch_df.collect()) == [("ok", 1), ("ok", 14_000)]
    streamed_df = stream_file_intake(spark, data_dir).select(
        "broken_count", "record_count"
    )
    assert streamed_df.collect() == [(0, 14_001)]


@pytest.mark.parametrize("range_bytes", [WHOLE, IN_RANGES])
def test_unquoted_numbers_preserve_precision(spark, tmp_path, range_bytes):
    body = """{"data": [
        {"billId": 9007199254740993e0, "clientName": "a \\" 1, b"},
        {"billId": 9.223372036854775807e18, "balanceAmount": 1e-99999},
        {"originalAmount": 1e400},
        {"documentNumber": 1e3, "receiptsCategories": [{"financialCategoryId": 1.10}]}]}"""
    listing = make_listing(spark, tmp_path / "in", [body])
    rows = (
        decode_records(read_records(listing, range_bytes))
        .orderBy("record_pos")
        .collect()
    )
    records = [row.installments for row in rows]
    bill_ids = [9007199254740993, 2**63 - 1, None, None]
    assert [record.bill_id for record in records] == bill_ids
    assert [row.faults for row in rows] == [0, 0, Fault.OVERFLOW, 0]
    assert (records[0].client_name, records[1].balance_amount) == ('a " 1, b', 0)
    assert records[3].document_number == "1e3"
    assert records[3].receipts_categories[0].financial_category_id == "1.10"

    split_df = split_to_table(listing, f"{tmp_path}/records", range_bytes).orderBy(
        "record_pos"
    )
    assert [row.bill_id for row in split_df.collect()] == bill_ids
    archive_df = read_table(spark, write_archive(tmp_path, [body]), "feed_files")
    string_fields_df = profile_json_types(archive_df, range_bytes).where(
        "json_type = 'string'"
    )
    assert [row.path for row in string_fields_df.collect()] == ["$.clientName"]


def test_listing_is_recursive_and_skips_hidden_directories(spark, tmp_path):
    names = ["2025-01-01/a/feed.json", "2025-01-02/feed.json", "top.json"]
    for name in [*names, "_drafts/feed.json", "2025-01-01/.old/feed.json"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("{}")
    files = list_feed_files(spark, {"payments": str(tmp_path)}).files.orderBy("file_id")
    assert [row.path for row in files.collect()] == [
        f"file:{tmp_path}/{name}" for name in names
    ]


def test_incremental_load_starts_at_first_changed_delivery(
    spark, tmp_path, monkeypatch
):
    def load() -> list[int]:
        parsed_delivery_ids.clear()
        assert refresh_from_files(spark, *locations, path).rejected == 1
        return sorted(parsed_delivery_ids)

    def spy_read_records(listing):
        parsed_delivery_ids.update(row.delivery_id for row in listing.files.collect())
        return read_records(listing)

    parsed_delivery_ids = set()
    path = str(tmp_path / "ledger")
    monkeypatch.setattr(deliveries, "read_records", spy_read_records)
    write_delivery(tmp_path, 0, make_example_documents(dueDate="soon"))
    locations = write_delivery(tmp_path, 1, example())
    assert (load(), load()) == ([0, 1], [])
    write_delivery(tmp_path, 2, make_example_documents(balanceAmount=20))
    assert (load(), read_first_balance(spark, path)) == ([2], 20)
    write_delivery(tmp_path, 1, make_example_documents(billId=999), day=2)
    assert (load(), read_first_balance(spark, path)) == ([1, 2], 20)
    assert LedgerTable(spark, path).read().where("bill_id = 999").count() == 2


def test_allocation_or_sum_overflow_rejects_only_the_affected_delivery(spark, tmp_path):
    double_rate = [{"financialCategoryRate": 200}]
    overflow_docs = make_example_documents(balanceAmount=30)
    overflow_docs["statements"]["data"][0]["installments"][0]["receipts"] = [
        {"netReceipt": 9e10}
    ] * 2
    write_delivery(tmp_path, 1, make_example_documents(balanceAmount=10))
    write_delivery(
        tmp_path,
        2,
        make_example_documents(originalAmount=9e10, receiptsCategories=double_rate),
    )
    report = refresh_from_files(
        spark, *write_delivery(tmp_path, 3, overflow_docs), f"{tmp_path}/ledger"
    )

    assert (report.accepted, report.rejected) == (1, 2)
    assert read_first_balance(spark, f"{tmp_path}/ledger") == 10
    faults = spark.read.parquet(f"{report.folder}/faults")
    actual = faults.select("delivery_id", "record_pos", "faults").collect()
    assert sorted(actual) == [(2, 0, ["overflow"]), (3, 0, ["overflow"])]


def test_feeds_and_deliveries_are_staged_under_the_same_run_id(spark, tmp_path):
    def ingest(delivery_id: int, feed: str) -> int:
        folder = f"{tmp_path}/{delivery_id}/{feed}"
        rejects_dir = f"{tmp_path}/rejects/{next(call_ids)}"
        return ingest_feed(
            spark, feed, folder, f"{tmp_path}/staging", rejects_dir
        ).count()

    call_ids = iter(range(9))
    for delivery_id in (1, 2):
        (tmp_path / str(delivery_id)).mkdir()
        write_delivery(tmp_path / str(delivery_id), delivery_id, example())
    assert [ingest(1, feed) for feed in FEEDS] == [9, 7, 4]
    assert [ingest(2, "installments") for _ in range(2)] == [9, 9]

    staging = StagingTable(spark, f"{tmp_path}/staging")
    staged_counts = staging.read("run-1").groupBy("record_type").count()
    assert dict(staged_counts.collect()) == {"BASE": 18, "PAY": 7, "EXT": 4}
    staging.purge(["run-1"])
    assert staging.read().isEmpty()
