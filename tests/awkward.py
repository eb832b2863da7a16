"""Generate small edge-case input tables. All names, tax IDs and malformed files are synthetic.

Values are drawn from small pools to produce key collisions, duplicate rows, ties and nulls in
every column. The output is deterministic for a given seed.
"""

import json
import random
import re
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from duebook.schema import CATEGORY_KEY
from tests.plain_json import FEED_TABLES

_TEXTS = ["", "  ", "a|b", 'say "hi", \\ ok', "two\nlines", "tab\t"]
_TEXTS += [" Ação", "Ação", "商🏠"]
_NAMES = [
    *_TEXTS,
    "Marvela Quorindo",
    "MARVÉLA  QUORINDO",
    "Marvela Quorinda",
    "arvela Quorindos",
    "Marvelo Quorundu",
    "Short Name",
]
_CATEGORIES = [
    "",
    " ",
    "1",
    "1.02",
    "1.02 ",
    "1.02.03",
    "10",
    "1..",
    ".",
    "ágio",
    "AGIO",
    " AGIO",
]
_DOCUMENTS = ["", " ", "NF-1", "nf-1 ", " NF-1", "CESSÃO", "cessao"]
_TAX_IDS = ["", "000.000-00", "11.a", "11A", "22-b", "33", "é"]
_AMOUNTS = [
    "0",
    "0.01",
    "2.01",
    "-2.01",
    "100",
    "100",
    "100",
    "101.5",
    "10000",
    "25000",
    "75000",
]
_FINE_AMOUNTS = [*_AMOUNTS, "0.005", "-0.005", "99.994999"]
_RATES = ["0", "-10", "33.3333", "50", "50", "99.99", "100", "100", "100.0101"]
_DATES = [
    *(date(2023, month, 15) for month in (1, 6, 12)),
    *(
        date(2024, 12, 31) - timedelta(days)
        for days in (0, 1, 30, 31, 60, 61, 90, 91, 92, 306)
    ),
    date(2025, 4, 30),
    date(2025, 5, 1),
]
_VALUE_POOLS = {
    "company_id": [1, 2],
    "bill_id|bill_receivable_id": [1, 2, 3, 4, 5, 2**53 + 1],
    "installment_id|id": [-1, 1, 2, 3, 4, 7, 9],
    "client_id|customer_id": [1, 1, 1, 1, *range(2, 14)],
    "cost_center_id": [-1, 3],
    ".*category_id": _CATEGORIES,
    "client_name|customer_name": _NAMES,
    "client_document_number|customer_document|customer_tax_id": _TAX_IDS,
    "document_number": _DOCUMENTS,
    "account_number": ["", "A", "a"],
    ".*_rate": [*map(Decimal, _RATES)],
}

BODIES = [
    "",
    " \n",
    "not json",
    "[]",
    "17",
    "null",
    "{}",
    ' \r\n{"data" : [ ] }\t',
    '{"data": null}',
    '{"data": 5}',
    '{"data": "[]"}',
    '{"data": {}}',
    '{"data": {"data": [1]}}',
    '{"Data": [1], "x": {"data": [1, 2]}}',
    '{"d\\u0061ta": [{}, {"billId": "7"}]}',
    '{"data": [1, "two", [3], true]}',
    '{"data": [null]}',
    '{"data": [{}]} trailing',
    '{"data": [{}]}{"data": [{}]}',
    '{"data": [{}]}]',
    '{"data": [{}]}, 1',
    '{"data": [{},]}',
    '{"data": [,{}]}',
    '{"data": [{} {}]}',
    '{"data": [1, "a": 2}}',
    '{"data": [{}], "x": {"a": 1]}',
    '{"data": [{}], "x": {1}}',
    '{"data": [{}], "x": [tru]}',
    '{"data": [{}] "x": 1}',
    '{"data": [{}], }',
    '{"data": [{}, {"billId": 1',
    "{'data': []}",
    '{"data": [NaN]}',
    '{"data": [01]}',
    '{"data": ["raw\ttab"]}',
    '\ufeff{"data": []}',
    '{"data": [1], "data": [{"billId": 1, "billId": 2}]}',
    '{"data": [1], "data": null}',
    '{"data": 1, "": [], "data": [{"x": "\\\\\\"],[{\\\\"}]}',
    '{"data": [{"billId": 1.5, "companyId": 2e3}, {"billId": 9223372036854775807}]}',
    '{"data": [{"billId": 9223372036854775808, "x": 0.12345678901234567890123456789012345678901}]}',
    '{"data": [{"x": [[[[[[[[[[{"deep": [[[[[[[[false]]]]]]]]}]]]]]]]]]]}]}',
]
_INVALID_VALUES = {
    "Id$|^id$": ["one", "", 2**63, True, " 1", [1]],
    "Amount$|Receipt$": ["R$ 1", "1,5", "", "99999999999.995", 1e30, {}],
    "Rate$": ["half", "", "99999.99995", "-100000"],
    "[dD]ate$": [
        "2024-02-30",
        "31/12/2024",
        "",
        "2024-1-5",
        "2024-01-05T24:00:00",
        20240105,
    ],
    "[nN]ame$|Number$|^document$": ["x" * 33, "x" * 65, "🏠" * 255, "x" * 256],
}


class _DataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def struct(self, fields) -> dict:
        return {field.name: self._value(field) for field in fields}

    def _value(self, field: pa.Field):
        if self.chance(0.08):
            return None
        if pa.types.is_list(field.type):
            length = self.random.choice([0, 1, 1, 2, 2, 3])
            return [self.struct(field.type.value_type) for _ in range(length)]
        if pa.types.is_struct(field.type):
            return self.struct(field.type)
        for pattern, pool in _VALUE_POOLS.items():
            if re.fullmatch(pattern, field.name):
                return self.random.choice(pool)
        if pa.types.is_decimal(field.type):
            return Decimal(
                self.random.choice(_AMOUNTS if field.type.scale == 2 else _FINE_AMOUNTS)
            )
        return self.random.choice(_DATES if pa.types.is_date(field.type) else _TEXTS)

    def feed(self, schema: pa.Schema, count: int) -> list[dict]:
        """Generate records with many duplicates, some with null and empty strings swapped."""
        records = []
        for record_id in self.random.sample(range(10 * count), count):
            is_duplicate = records and self.chance(0.4)
            record = (
                dict(self.random.choice(records))
                if is_duplicate
                else self.struct(schema)
            )
            if is_duplicate and not record.get("company_name", True):
                record["company_name"] = self.random.choice([None, ""])
            run_no = self.random.choice([1, 2, 5, 6])
            records.append(record | {"record_id": record_id, "run_no": run_no})
        return records

    def as_json(self, value, name: str = "", error_rate: float = 0.0):
        """Convert a decoded value to one of the JSON representations a source system might send."""
        if isinstance(value, dict):
            members = {
                re.sub("_(.)", lambda m: m[1].upper(), k): v for k, v in value.items()
            }
            members = {
                "date" if k == "receiptDate" else k: v for k, v in members.items()
            }
            return {
                k: self.as_json(v, k, error_rate)
                for k, v in members.items()
                if v is not None or self.chance(0.5)
            }
        if isinstance(value, list):
            items = [
                None if self.chance(error_rate) else self.as_json(v, "", error_rate)
                for v in value
            ]
            return items or self.random.choice([[], "", 0, {"id": "one"}, [5]])
        for pattern, invalid_values in _INVALID_VALUES.items():
            if (
                name != "financialCategoryId"
                and re.search(pattern, name)
                and self.chance(error_rate)
            ):
                return self.random.choice(invalid_values)
        if value is None:
            allows_empty = name in ("paymentDate", "date", "netAmount", "netReceipt")
            return "" if allows_empty and self.chance(0.5) else None
        if isinstance(value, date):
            return value.isoformat() + self.random.choice(
                ["", "", "T08:00:00", "T23:59:59"]
            )
        if isinstance(value, Decimal):
            return self.random.choice(
                [str(value), float(value), f"{value:.6f}49", f"{value:e}"]
            )
        if isinstance(value, int):
            return self.random.choice([value, value, str(value), f"{value}.4"])
        return int(value) if value.isdigit() and self.chance(0.5) else value

    def body(self, feed: str, records: list[dict], error_rate: float) -> str:
        data = [
            self.as_json(
                _nest_statement(r) if feed == "statements" else r, "", error_rate
            )
            for r in records
        ]
        members = [("data", data), ("request", {"data": ["]", '"']})]
        return json.dumps(
            dict(self.random.sample(members, 2)),
            indent=self.random.choice([None, 1]),
            ensure_ascii=self.chance(0.5),
        )

    def files(self, feeds: dict[str, list[dict]]) -> list[dict]:
        files = []
        for delivery in range(16):
            feed_names = [
                *feeds,
                *self.random.sample([*feeds, "Payments", "a/b %41"], delivery % 2),
            ]
            for feed in feed_names[delivery == 3 :]:
                pool = feeds.get(feed, [{}])[:40]
                records = self.random.choices(
                    pool, k=self.random.choice([0, 10, 30, 30])
                )
                body = self.body(feed, records, 0.05 if delivery % 5 == 4 else 0.0)
                files.append((delivery % 3, delivery // 2, feed, body))
        files += [
            (9, n // 4, [*feeds, "notes"][n % 4], body) for n, body in enumerate(BODIES)
        ]
        self.random.shuffle(files)
        return [
            {
                **dict(zip(("run_no", "delivery_id", "feed", "body"), file)),
                "file_id": 3 * index - 5,
                "received_at": _make_timestamp(
                    self.random.choice([0, 0.5, 1, 12, 12.25, 900])
                ),
            }
            for index, file in enumerate(files)
        ]


def _nest_statement(statement: dict) -> dict:
    return statement | {
        "company": {n: statement[f"company_{n}"] for n in ("id", "name")},
        "customer": {n: statement[f"customer_{n}"] for n in ("id", "name", "document")},
        "document": statement["document_number"],
    }


def _make_timestamp(hours: float) -> datetime:
    return datetime(2025, 2, 1, tzinfo=UTC) + timedelta(hours=hours)


def write_edge_case_tables(output_dir: Path, reference_dir: Path, seed: int) -> str:
    """Write all input tables to `output_dir`, using the schemas of the tables in `reference_dir`."""
    generator = _DataGenerator(seed)

    def read_schema(table: str) -> pa.Schema:
        return pq.read_schema(reference_dir / f"{table}.parquet")

    feeds = {
        feed: generator.feed(read_schema(table), 400)
        for feed, table in FEED_TABLES.items()
    }
    ledger_rows = {}
    for ledger_id in generator.random.sample(range(-5, 9000), 500):
        row = generator.struct(read_schema("stored_ledger")) | {"ledger_id": ledger_id}
        if generator.chance(0.3):
            row["bill_id"] = generator.random.randrange(6, 99)
            row |= {"customer_id": 1, "issue_date": _DATES[0]}
        timestamps = {
            "inserted_at": _make_timestamp(-9000),
            "updated_at": _make_timestamp(-ledger_id / 7 - 800),
        }
        ledger_rows[tuple(row[name] for name in CATEGORY_KEY)] = row | timestamps
    kinds = ["key", "key", "customer", "document", "due", "settled", "Key"]
    requests = [
        generator.struct(read_schema("lookup_requests"))
        | {"request_id": n, "kind": kinds[n % len(kinds)]}
        for n in range(200)
    ]
    tables = {
        **{FEED_TABLES[feed]: records for feed, records in feeds.items()},
        "feed_runs": [
            {
                "run_no": n,
                "run_id": f"run/{n}=x",
                "started_at": _make_timestamp(700 * n),
            }
            for n in (5, 1, 3, 2)
        ],
        "feed_files": generator.files(feeds),
        "stored_ledger": list(ledger_rows.values()),
        "lookup_requests": requests + requests[:30],
        "manual_installment_feed": generator.feed(read_schema("installment_feed"), 400),
    }
    for table, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, read_schema(table)),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)
