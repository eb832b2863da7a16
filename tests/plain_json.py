"""Reference feed reader built on Python's JSON parser, used to validate the Spark jobs."""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

FEED_TABLES = {
    "installments": "installment_feed",
    "payments": "payment_feed",
    "statements": "statement_feed",
}
_TEXT_LENGTH_LIMITS = {
    "financial_category_id": 32,
    "client_document_number": 32,
    "customer_document": 32,
    "document_number": 64,
    "account_number": 64,
}
_STATEMENT_MEMBERS = {
    "company_id": "company.id",
    "company_name": "company.name",
    "customer_id": "customer.id",
    "customer_name": "customer.name",
    "customer_document": "customer.document",
    "document_number": "document",
    "receipt_date": "date",
}


def round_half_up(value: Decimal | int, scale: int) -> Decimal:
    return Decimal(value).quantize(
        Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=999)
    )


def parse(text: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    return json.loads(
        text, parse_float=Decimal, parse_int=Decimal, parse_constant=reject_constant
    )


def open_body(body: str) -> tuple[str, list]:
    """Parse a file body and return its status and records."""
    try:
        document = parse(body)
    except ValueError:
        return "bad_json", []
    if not isinstance(document, dict):
        return "bad_json", []
    data = document.get("data")
    return (
        ("ok", data or [])
        if data is None or isinstance(data, list)
        else ("bad_data", [])
    )


def member(value, path: str):
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    return value


def number(value) -> Decimal | None:
    decimal_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    if isinstance(value, str) and re.fullmatch(decimal_pattern, value):
        return Decimal(value)
    return value if isinstance(value, Decimal) else None


class Decoder:
    """Cast one record to its decoded table's schema and collect validation errors."""

    def __init__(self, feed: str):
        self.faults: set[str] = set()
        self._members = _STATEMENT_MEMBERS if feed == "statements" else {}

    def element(self, value, fields, in_receipt: bool = False) -> dict:
        if value is None:
            self.faults.add("null_element")
        return self._struct(value, fields, in_receipt)

    def _struct(self, value, fields, in_receipt: bool) -> dict:
        decoded = {"date_text": member(value, "paymentDate")}
        for field in fields:
            camel_name = re.sub("_(.)", lambda match: match[1].upper(), field.name)
            raw = member(value, self._members.get(field.name, camel_name))
            decoded[field.name] = (
                None if raw is None else self._value(raw, field, in_receipt)
            )
        return decoded

    def _value(self, raw, field: pa.Field, in_receipt: bool):
        if pa.types.is_list(field.type):
            items_in_receipt = in_receipt or field.name == "receipts"
            items = raw if isinstance(raw, list) else []
            return [
                self.element(item, field.type.value_type, items_in_receipt)
                for item in items
            ]
        if pa.types.is_struct(field.type):
            return self._struct(raw, field.type, in_receipt)
        if pa.types.is_string(field.type):
            if len(str(raw)) > _TEXT_LENGTH_LIMITS.get(field.name, 255):
                self.faults.add("too_long")
            return str(raw)
        if raw == "" and in_receipt and not pa.types.is_integer(field.type):
            return None
        return (
            self._date(raw)
            if pa.types.is_date(field.type)
            else self._number(raw, field)
        )

    def _date(self, raw):
        for date_format, length in (("%Y-%m-%d", 10), ("%Y-%m-%dT%H:%M:%S", 19)):
            if isinstance(raw, str) and len(raw) == length:
                try:
                    return datetime.strptime(raw, date_format).date()
                except ValueError:
                    break
        return self.faults.add("bad_date")

    def _number(self, raw, field: pa.Field):
        value = number(raw)
        if value is None:
            return self.faults.add("bad_number")
        if pa.types.is_integer(field.type):
            int_value = int(round_half_up(value, 0))
            return (
                int_value
                if -(2**63) <= int_value < 2**63
                else self.faults.add("overflow")
            )
        scale, limit = (4, 10**5) if field.name.endswith("rate") else (2, 10**11)
        if abs(round_half_up(value, scale)) >= limit:
            return self.faults.add("overflow")
        return round_half_up(value, field.type.scale)


def read_files(data_dir: str | Path) -> list[dict]:
    """Read all archived files, adding `status`, raw `records`, per-record `decoded` and `faults`."""
    files = pq.read_table(f"{data_dir}/feed_files.parquet").to_pylist()
    fields = {
        feed: list(pq.read_schema(f"{data_dir}/{table}.parquet"))[2:]
        for feed, table in FEED_TABLES.items()
    }
    for file in files:
        file["status"], file["records"] = open_body(file["body"])
        file["decoded"], file["faults"] = [], []
        for record in file["records"] if file["feed"] in fields else []:
            decoder = Decoder(file["feed"])
            file["decoded"].append(decoder.element(record, fields[file["feed"]]))
            file["faults"].append(decoder.faults)
    return sorted(files, key=lambda file: file["file_id"])


def deliveries(files: list[dict]) -> Iterator[tuple[tuple[int, int], str, list[dict]]]:
    """Yield each delivery's key, outcome and files, ordered by run number and delivery ID."""
    files_by_delivery = defaultdict(list)
    for file in files:
        files_by_delivery[file["run_no"], file["delivery_id"]].append(file)
    for key, delivery_files in sorted(files_by_delivery.items()):
        if FEED_TABLES.keys() - {file["feed"] for file in delivery_files}:
            yield key, "incomplete", delivery_files
        elif any(file["status"] != "ok" for file in delivery_files):
            yield key, "broken_file", delivery_files
        else:
            yield key, (
                "bad_record"
                if any(any(f["faults"]) for f in delivery_files)
                else "accepted"
            ), delivery_files


def count_shapes(value, path: str, counts: Counter) -> None:
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        Decimal: "number",
        bool: "boolean",
    }
    counts[path, type_names.get(type(value), "null")] += 1
    if isinstance(value, dict):
        for name, child in value.items():
            count_shapes(child, f"{path}.{name}", counts)
    elif isinstance(value, list):
        for child in value:
            count_shapes(child, f"{path}[]", counts)
