"""Compare the raw JSON ingestion jobs with a pure Python reference implementation."""

from collections import Counter, defaultdict

import pytest

from duebook.plans.intake.checks import (
    check_feed_files,
    delivery_outcomes,
    validate_feed_records,
)
from duebook.plans.intake.deliveries import refresh_ledger_from_files
from duebook.plans.intake.ingest import (
    ingest_installment_files,
    ingest_payment_files,
    ingest_statement_files,
)
from duebook.plans.intake.lineage import ledger_lineage
from duebook.plans.intake.shapes import feed_shape_profile
from duebook.plans.intake.split import envelope_split
from duebook.streaming.files import stream_file_intake
from tests import plain_json, plain_load
from tests.support import assert_same_rows, run_concurrently


@pytest.fixture(scope="module")
def files(data_dir):
    return plain_json.read_files(data_dir)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    queries = [
        refresh_ledger_from_files,
        ledger_lineage,
        stream_file_intake,
        ingest_installment_files,
        ingest_payment_files,
        ingest_statement_files,
        envelope_split,
        validate_feed_records,
        delivery_outcomes,
        feed_shape_profile,
        check_feed_files,
    ]
    return run_concurrently(spark, data_dir, queries)


def test_file_statuses_and_counts(results, files):
    expected = [
        {name: file[name] for name in ("file_id", "feed", "status")}
        | {"record_count": len(file["records"]) if file["status"] == "ok" else None}
        for file in files
    ]
    assert {row["status"] for row in expected} == {"ok", "bad_json", "bad_data"}
    assert_same_rows(results[check_feed_files].result(), expected)


def test_split_records_match_source_array_elements(results, files):
    def extract_int64(record, path):
        value = plain_json.number(plain_json.member(record, path))
        is_int64 = value is not None and -(2**63) <= value < 2**63 and value % 1 == 0
        return int(value) if is_int64 else None

    expected, source_records = [], {}
    for file in files:
        is_statement = file["feed"] == "statements"
        for position, record in enumerate(file["records"]):
            source_records[file["file_id"], position] = record
            expected.append(
                {
                    "file_id": file["file_id"],
                    "record_pos": position,
                    "feed": file["feed"],
                    "company_id": extract_int64(
                        record, "company.id" if is_statement else "companyId"
                    ),
                    "bill_id": extract_int64(
                        record, "billReceivableId" if is_statement else "billId"
                    ),
                    "field_count": len(record) if isinstance(record, dict) else None,
                }
            )
    actual = results[envelope_split].result()
    json_by_key = {
        (row["file_id"], row["record_pos"]): row.pop("record_json") for row in actual
    }
    assert_same_rows(actual, expected)
    assert {
        key: plain_json.parse(text) for key, text in json_by_key.items()
    } == source_records


def test_record_validation_errors(results, files):
    expected = [
        {
            "file_id": file["file_id"],
            "record_pos": position,
            "fault": fault,
            "feed": file["feed"],
        }
        for file in files
        for position, faults in enumerate(file["faults"])
        for fault in faults
    ]
    assert expected
    assert_same_rows(results[validate_feed_records].result(), expected)


def test_delivery_outcomes(results, files):
    expected = [
        {
            "run_no": run_no,
            "delivery_id": delivery_id,
            "outcome": outcome,
            "file_count": len(delivery_files),
            "record_count": sum(len(file["records"]) for file in delivery_files),
            "bad_records": sum(
                bool(faults) for file in delivery_files for faults in file["faults"]
            ),
        }
        for (run_no, delivery_id), outcome, delivery_files in plain_json.deliveries(
            files
        )
    ]
    assert_same_rows(results[delivery_outcomes].result(), expected)


def test_json_type_profile(results, files):
    per_file_counts = defaultdict(list)
    for file in files:
        counts = Counter()
        for record in file["records"]:
            plain_json.count_shapes(record, "$", counts)
        for (path, json_type), count in counts.items():
            per_file_counts[file["feed"], file["run_no"], path, json_type].append(count)
    expected = [
        dict(zip(("feed", "run_no", "path", "json_type"), key))
        | {"value_count": sum(counts), "file_count": len(counts)}
        for key, counts in per_file_counts.items()
    ]
    assert_same_rows(results[feed_shape_profile].result(), expected)


@pytest.mark.parametrize(
    ("feed", "query"),
    [
        ("installments", ingest_installment_files),
        ("payments", ingest_payment_files),
        ("statements", ingest_statement_files),
    ],
)
def test_staged_rows(results, files, feed, query):
    assert_same_rows(results[query].result(), plain_load.build_staged_rows(files, feed))


def test_bulk_load_matches_sequential_delivery_loads(results, files):
    ledger = results[refresh_ledger_from_files].result()
    ids = [row.pop("ledger_id") for row in ledger]
    assert_same_rows(ledger, plain_load.load_ledger(files))
    assert min(ids) > 0 and len(set(ids)) == len(ids)


def test_lineage(results, files):
    assert_same_rows(results[ledger_lineage].result(), plain_load.lineage(files))


def test_hourly_ingestion_metrics(results, files):
    files_by_feed_hour = defaultdict(list)
    for file in files:
        hour = file["received_at"].replace(minute=0, second=0, microsecond=0)
        files_by_feed_hour[file["feed"], hour].append(file)
    expected = [
        {
            "feed": feed,
            "hour_start": hour,
            "file_count": len(window_files),
            "broken_count": sum(file["status"] != "ok" for file in window_files),
            "record_count": sum(len(file["records"]) for file in window_files),
            "byte_count": sum(len(file["body"].encode()) for file in window_files),
        }
        for (feed, hour), window_files in files_by_feed_hour.items()
    ]
    assert_same_rows(results[stream_file_intake].result(), expected)
