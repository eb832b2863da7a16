"""Check a small delivery and later incremental loads against hand-computed ledger rows.

The companies, people and tax ids in `worked_example/` and the faults injected below are synthetic.
"""

import hashlib
import json
import os
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from duebook.cli import main
from duebook.plans.intake.deliveries import refresh_from_files
from duebook.plans.load.export import sort_for_export
from duebook.plans.load.refresh import open_staging
from duebook.schema import FEEDS
from duebook.sinks.ledger import LedgerTable
from tests.support import rows_of

EXAMPLE_PATHS = {
    feed: Path(__file__).parent / "worked_example" / f"{feed}.json" for feed in FEEDS
}

EXPECTED_CSV = """
company_id,bill_id,installment_id,cost_center_id,category_id,customer_name,due_date,\
original_allocated,balance_allocated,settled_amount,settled_date,addition_amount,discount_amount,\
account_number
-,500,1,10,1.01,-,-,0.00,0.00,0.00,-,0.00,0.00,-
1,100,1,10,1.01,Ana,2024-02-05,600.00,240.00,360.00,2024-03-05,6.00,3.00,B
1,100,1,20,1.02,Ana,2024-02-05,400.00,160.00,240.00,2024-03-05,4.00,2.00,B
1,100,2,10,1.01,Ana S.,2024-03-06,300.00,120.00,100.00,2024-03-07,0.00,0.00,A
1,100,2,20,1.02,Ana S.,2024-03-06,200.00,80.00,120.00,2024-03-20,0.00,0.00,-
1,200,1,-,-,-,-,80.00,0.00,130.00,2024-04-01,0.00,0.00,C
1,300,1,10,1.01,-,-,1.01,-1.01,0.00,-,0.00,0.00,-
1,300,1,20,1.02,-,-,1.01,-1.01,0.00,-,0.00,0.00,-
1,600,1,10,REV,,-,90.00,0.00,30.00,2024-07-01,0.00,0.00,-
"""


def example() -> dict[str, dict]:
    return {feed: json.loads(path.read_text()) for feed, path in EXAMPLE_PATHS.items()}


def write_feed_documents(
    folder: Path, documents: dict, filename: str = "feed.json", day: int = 1
) -> list[str]:
    """Write each document to its feed's directory, overwriting any file with the same name."""
    for feed, document in documents.items():
        (folder / feed).mkdir(exist_ok=True)
        file = folder / feed / filename
        file.write_text(document if isinstance(document, str) else json.dumps(document))
        os.utime(file, (86_400 * day, 86_400 * day))
    return [str(folder / feed) for feed in FEEDS]


def read(spark, path) -> list[dict]:
    return rows_of(sort_for_export(LedgerTable(spark, str(path)).read()))


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("example") / "the ledger"
    options = [f"--{feed}={file}" for feed, file in EXAMPLE_PATHS.items()]
    assert main(["load", *options, f"--ledger={path}"]) == 0
    return path


def test_ledger_rows(spark, loaded):
    header, *lines = EXPECTED_CSV.strip().splitlines()
    rows = read(spark, loaded)
    columns = header.split(",")
    assert [
        ",".join("-" if r[c] is None else str(r[c]) for c in columns) for r in rows
    ] == lines
    assert all(row["net_amount"] == row["settled_amount"] for row in rows)


def test_digest_input_format(spark, loaded):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    null_company_row, complete_row, *_ = read(spark, loaded)
    assert null_company_row["row_key"] == sha256_hex("500|1|10|1.01")
    assert complete_row["row_key"] == sha256_hex("1|100|1|10|1.01")
    assert complete_row["row_hash"] == sha256_hex(
        "1|Acme|10|North|1.01|Sales|7|Ana|TAX-8|D-100|Contract|100|1|Monthly|2024-01-05|"
        "2024-02-05|600.00|240.00|360.00|2024-03-05|6.00|3.00|360.00|B"
    )


def test_staging_is_cleared(spark, loaded):
    staging = open_staging(spark, str(loaded))
    assert staging.exists() and not staging.run_ids() and not staging.unused_parts()


def test_export_with_portuguese_headers(spark, loaded, tmp_path):
    assert (
        main(["export", f"--ledger={loaded}", f"--to={tmp_path}/csv", "--portuguese"])
        == 0
    )
    (file,) = (tmp_path / "csv").glob("*.csv")
    header, *lines = file.read_text().splitlines()
    assert header.startswith("id,row_key,row_hash,Codigoempresa,NomeDaEmpresa,")
    assert len(lines) == 9 and ",600.00,240.00,360.00,2024-03-05," in lines[1]


def test_incremental_load_upserts_only_changed_rows(spark, tmp_path):
    path = str(tmp_path / "ledger")
    refresh_from_files(spark, *write_feed_documents(tmp_path, example()), path)
    before = {row["row_key"]: row for row in read(spark, path)}

    documents = example()
    installments, payments = (documents[feed]["data"] for feed in FEEDS[:2])
    installments[0]["balanceAmount"] = 0
    installments[4]["receiptsCategories"] = [{"financialCategoryRate": 100}]
    installments.append(installments[2] | {"originalAmount": 81})
    del installments[3]
    payments.append(
        payments[1] | {"receipts": [payments[1]["receipts"][0] | {"netAmount": 40}]}
    )
    refresh_from_files(spark, *write_feed_documents(tmp_path, documents, day=2), path)

    after = read(spark, path)
    changed = [row for row in after if row != before.get(row["row_key"])]
    assert len(after) == 10
    assert LedgerTable(spark, path).last_write().count() == len(changed) == 5
    columns = ("bill_id", "original_allocated", "balance_allocated", "settled_amount")
    assert [tuple(row[name] for name in columns) for row in changed] == [
        (100, 600, 0, 360),
        (100, 400, 0, 240),
        (100, 300, 120, 40),
        (200, 81, 0, 130),
        (400, 9, 0, 0),
    ]
    *updated, inserted = changed
    for row in updated:
        assert row["ledger_id"] == before[row["row_key"]]["ledger_id"]
        assert (row["inserted_at"].day, row["updated_at"].day) == (2, 3)
    assert inserted["ledger_id"] > max(row["ledger_id"] for row in before.values())

    version = LedgerTable(spark, path).version
    refresh_from_files(spark, *write_feed_documents(tmp_path, documents, day=3), path)
    assert read(spark, path) == after
    assert LedgerTable(spark, path).version == version


def test_each_fault_fails_only_affected_delivery(spark, tmp_path):
    valid_bodies = {feed: path.read_text() for feed, path in EXAMPLE_PATHS.items()}
    faults = [
        ("installments", '"REV"', f'"{"x" * 33}"', "bad_record"),
        (
            "installments",
            '"originalAmount": 9,',
            '"originalAmount": 1e11,',
            "bad_record",
        ),
        ("statements", "2024-09-09", "soon", "bad_record"),
        ("payments", '"400"', '"abc"', "bad_record"),
        ("payments", '"bankMovements": []', '"bankMovements": [null]', "bad_record"),
        ("payments", "\n]}", "", "broken_file"),
        ("statements", valid_bodies["statements"], '{"data": {}}', "broken_file"),
        ("statements", valid_bodies["statements"], "", "broken_file"),
        ("installments", valid_bodies["installments"], "{}", "accepted"),
    ]
    for delivery_id, (faulty_feed, old, new, _) in enumerate(faults):
        for feed_index, (feed, text) in enumerate(valid_bodies.items()):
            filename = f"run1_delivery{delivery_id}_file{3 * delivery_id + feed_index}_at0.json"
            locations = write_feed_documents(
                tmp_path, {feed: text.replace(old, new, feed == faulty_feed)}, filename
            )

    options = [f"--{feed}={location}" for feed, location in zip(FEEDS, locations)]
    assert main(["load", *options, f"--ledger={tmp_path}/ledger"]) == 1
    (report_dir,) = tmp_path.glob("ledger/reports/*")
    outcomes_df = spark.read.parquet(f"{report_dir}/outcomes")
    assert [row.outcome for row in outcomes_df.orderBy("delivery_id").collect()] == [
        outcome for *_, outcome in faults
    ]
    assert read(spark, tmp_path / "ledger") == []

    fault_rows = (
        spark.read.parquet(f"{report_dir}/faults").orderBy("delivery_id").collect()
    )
    assert [
        (Path(r.path).parent.name, r.status, r.record_pos, *r.faults)
        for r in fault_rows
    ] == [
        ("installments", "ok", 7, "too_long"),
        ("installments", "ok", 4, "overflow"),
        ("statements", "ok", 0, "bad_date"),
        ("payments", "ok", 0, "bad_number"),
        ("payments", "ok", 0, "null_element"),
        ("payments", "bad_json", None),
        ("statements", "bad_data", None),
        ("statements", "bad_json", None),
    ]


def test_half_cent_rounds_away_from_zero(spark, tmp_path):
    documents = example()
    category = {
        "costCenterId": 10,
        "financialCategoryId": "1.01",
        "financialCategoryRate": 50,
    }
    receipt = {"paymentDate": "2024-08-01T10:00:00", "netAmount": 2.01}
    receipts = [receipt | {"bankMovements": [{"financialCategories": [category]}]}]
    record = {"companyId": 1, "billId": 300, "installmentId": 1, "receipts": receipts}
    documents["payments"]["data"] = [record]
    refresh_from_files(
        spark, *write_feed_documents(tmp_path, documents), f"{tmp_path}/ledger"
    )
    (settled_row,) = (
        r
        for r in read(spark, tmp_path / "ledger")
        if r["settled_date"] == date(2024, 8, 1)
    )
    assert settled_row["settled_amount"] == Decimal("1.01")


def test_all_locations_are_required(spark, tmp_path):
    installments, payments, statements = map(str, EXAMPLE_PATHS.values())
    with pytest.raises(ValueError):
        refresh_from_files(spark, installments, payments, statements, "")
    with pytest.raises(FileNotFoundError):
        refresh_from_files(
            spark, installments, payments, f"{tmp_path}/absent", str(tmp_path)
        )
