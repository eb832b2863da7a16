"""Reference implementation of the ledger load that processes deliveries in order, row by row."""

import hashlib
import unicodedata
from collections.abc import Iterator

from duebook.schema import BUSINESS_COLUMNS, CATEGORY_KEY, INSTALLMENT_KEY
from tests.plain_json import deliveries, round_half_up


def _extract_labels(entry: dict) -> dict:
    return {
        "cost_center_id": entry["cost_center_id"],
        "cost_center_name": entry["cost_center_name"],
        "category_id": entry["financial_category_id"],
        "category_name": entry["financial_category_name"],
    }


def _pick(source: dict, *columns: str, **aliases: str) -> dict:
    return {n: source[n] for n in columns} | {
        new: source[old] for new, old in aliases.items()
    }


def _base_rows(record: dict) -> Iterator[dict]:
    for position, entry in enumerate(record["receipts_categories"] or []):
        entry_fields = {
            "entry_pos": position,
            "rate": entry["financial_category_rate"],
            **_extract_labels(entry),
        }
        yield entry_fields | _pick(
            record,
            *INSTALLMENT_KEY,
            *("company_name", "document_number", "issue_date", "due_date"),
            *("original_amount", "balance_amount"),
            customer_id="client_id",
            customer_name="client_name",
            customer_tax_id="client_document_number",
            document_name="document_identification_name",
            condition_type="condition_type_name",
        )


def _pay_rows(record: dict) -> Iterator[dict]:
    groups = {}
    for receipt in record["receipts"] or []:
        for movement in receipt["bank_movements"] or []:
            for entry in movement["financial_categories"] or []:
                key = entry["cost_center_id"], entry["financial_category_id"] or ""
                groups.setdefault(key, []).append((receipt, entry))
    for position, lines in enumerate(groups.values()):
        row = {
            "group_pos": position,
            **_pick(record, *INSTALLMENT_KEY),
            **_extract_labels(lines[0][1]),
        }
        for name in ("net_amount", "addition_amount", "discount_amount"):
            weighted_amounts = (
                (r[name] or 0) * (e["financial_category_rate"] or 0) for r, e in lines
            )
            row[name] = round_half_up(round_half_up(sum(weighted_amounts), 14) / 100, 2)
        dated_receipts = [receipt for receipt, _ in lines if receipt["date_text"]]
        latest = max(
            dated_receipts, key=lambda receipt: receipt["date_text"], default={}
        )
        yield row | {
            "rate": round_half_up(lines[0][1]["financial_category_rate"] or 0, 4),
            "settled_amount": row["net_amount"],
            "settled_date": latest.get("payment_date"),
            "account_number": latest.get("account_number"),
        }


def _ext_rows(record: dict) -> Iterator[dict]:
    for position, entry in enumerate(record["installments"] or []):
        receipts = entry["receipts"] or []
        yield _pick(
            record,
            *(
                "company_id",
                "company_name",
                "customer_id",
                "customer_name",
                "document_number",
            ),
            bill_id="bill_receivable_id",
            customer_tax_id="customer_document",
            issue_date="emission_date",
        ) | {
            "entry_pos": position,
            "installment_id": entry["id"],
            "due_date": entry["due_date"],
            "cost_center_id": (record["cost_center"] or {}).get("id"),
            "cost_center_name": (record["cost_center"] or {}).get("name"),
            "statement_net": round_half_up(
                sum(r["net_receipt"] or 0 for r in receipts), 2
            ),
            "statement_date": max(
                filter(None, (r["receipt_date"] for r in receipts)), default=None
            ),
        }


def build_staged_rows(files: list[dict], feed: str) -> list[dict]:
    """Flatten a feed's valid files into rows, preserving input order."""
    flatten = {
        "installments": _base_rows,
        "payments": _pay_rows,
        "statements": _ext_rows,
    }[feed]
    return [
        {**_pick(file, "file_id", "run_no"), "record_pos": position, **row}
        for file in files
        if file["feed"] == feed and not any(file["faults"])
        for position, record in enumerate(file["decoded"])
        for row in flatten(record)
    ]


def _digest(row: dict, columns, skip_if_null) -> str:
    def serialize(value) -> str:
        return "" if value is None else str(abs(value) if value == 0 else value)

    parts = [
        serialize(row[name])
        for name in columns
        if not (name in skip_if_null and row[name] is None)
    ]
    return hashlib.sha256("|".join(parts).encode()).hexdigest()


def _get_installment_key(row: dict) -> tuple:
    return tuple(
        object() if row[name] is None else row[name] for name in INSTALLMENT_KEY
    )


def _get_category_key(row: dict) -> tuple:
    decomposed = unicodedata.normalize("NFD", row["category_id"] or "")
    code = (
        "".join(c for c in decomposed if not unicodedata.combining(c))
        .upper()
        .rstrip(" ")
    )
    return (
        _get_installment_key(row),
        -1 if row["cost_center_id"] is None else row["cost_center_id"],
        code,
    )


def _build_batch(files: list[dict]) -> dict[str, tuple[dict, dict]]:
    """Return a delivery's rows by row key, each paired with its source record positions."""
    payments = {
        _get_category_key(row): row for row in build_staged_rows(files, "payments")
    }
    statements = {
        _get_installment_key(row): row for row in build_staged_rows(files, "statements")
    }
    batch = {}
    for base in build_staged_rows(files, "installments"):
        pay, ext = payments.get(_get_category_key(base), {}), statements.get(
            _get_installment_key(base), {}
        )
        amounts = (
            base["original_amount"],
            base["balance_amount"],
            ext.get("statement_net"),
        )
        original_allocated, balance_allocated, statement_allocated = (
            round_half_up(
                round_half_up((amount or 0) * (base["rate"] or 0), 6) / 100, 2
            )
            for amount in amounts
        )
        row = base | {
            "original_allocated": original_allocated,
            "balance_allocated": balance_allocated,
            "settled_amount": pay.get("net_amount", statement_allocated),
            "net_amount": pay.get("net_amount", statement_allocated),
            "settled_date": pay.get("settled_date") or ext.get("statement_date"),
            "addition_amount": pay.get("addition_amount", round_half_up(0, 2)),
            "discount_amount": pay.get("discount_amount", round_half_up(0, 2)),
            "account_number": pay.get("account_number"),
        }
        for name in ext.keys() - {"company_name", "cost_center_id", "cost_center_name"}:
            if row.get(name) is None:
                row[name] = ext[name]
        row = _pick(row, *BUSINESS_COLUMNS)
        row["row_hash"] = _digest(row, BUSINESS_COLUMNS, ("company_id", "settled_date"))
        sources = {
            f"{prefix}_{name}": source.get(name)
            for prefix, source in (("base", base), ("pay", pay), ("ext", ext))
            for name in ("file_id", "record_pos", "entry_pos")
            if (prefix, name) != ("pay", "entry_pos")
        }
        batch[_digest(row, CATEGORY_KEY, INSTALLMENT_KEY)] = row, sources
    return batch


def load_ledger(files: list[dict]) -> list[dict]:
    """Upsert all accepted deliveries and return the ledger rows, without ledger IDs."""
    ledger = {}
    for _, outcome, delivery_files in deliveries(files):
        received_at = max(file["received_at"] for file in delivery_files)
        for key, (row, _) in (
            _build_batch(delivery_files).items() if outcome == "accepted" else []
        ):
            current = ledger.get(
                key, {"row_key": key, "row_hash": None, "inserted_at": received_at}
            )
            if current["row_hash"] != row["row_hash"]:
                ledger[key] = current | row | {"updated_at": received_at}
    return list(ledger.values())


def lineage(files: list[dict]) -> list[dict]:
    """Return the source lineage of each row produced by `load_ledger`."""
    lineage_by_key = {}
    for (run_no, delivery_id), outcome, delivery_files in deliveries(files):
        for key, (row, sources) in (
            _build_batch(delivery_files).items() if outcome == "accepted" else []
        ):
            current = lineage_by_key.setdefault(
                key, {"row_key": key, "row_hash": None, "write_count": 0}
            )
            if current["row_hash"] != row["row_hash"]:
                current |= sources | {"run_no": run_no, "delivery_id": delivery_id}
                current |= {
                    "row_hash": row["row_hash"],
                    "write_count": current["write_count"] + 1,
                }
            current |= {"seen_run_no": run_no, "seen_delivery_id": delivery_id}
    return list(lineage_by_key.values())
