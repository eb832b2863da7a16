"""Decode loosely typed JSON records into typed structs and flag schema violations.

Each feed's schema is declared once below. Decoding never fails: an invalid value becomes null and
sets a bit in the `faults` field of its own struct and of every enclosing struct.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass
from enum import IntFlag, auto
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.columns import evaluate_once
from duebook.functions.variants import (
    is_number,
    try_cast_variant,
    parse_date,
    parse_id,
    parse_decimal,
)
from duebook.schema import CASH, FEEDS, FINE_RATE, MONEY, RATE


class Fault(IntFlag):
    NULL_ELEMENT = auto()
    BAD_NUMBER = auto()
    OVERFLOW = auto()
    BAD_DATE = auto()
    TOO_LONG = auto()


def _flag_fault(condition: Column, fault: Fault) -> Column:
    return F.when(condition, fault.value).otherwise(0)


def _number_fault(text: Column) -> Column:
    return F.when(is_number(text), Fault.OVERFLOW.value).otherwise(
        Fault.BAD_NUMBER.value
    )


@dataclass(frozen=True)
class Field(ABC):
    """Rules for converting one JSON member to the struct field `name` and validating it."""

    name: str
    raw_type = "string"

    @abstractmethod
    def value(self, raw: Column) -> Column:
        """Return the typed value, or null."""

    @abstractmethod
    def faults(self, raw: Column, value: Column) -> Column:
        """Return the fault bitmask, which is never null."""


@dataclass(frozen=True)
class Id(Field):
    def value(self, raw):
        return parse_id(raw)

    def faults(self, raw, value):
        return F.when(value.isNull() & raw.isNotNull(), _number_fault(raw)).otherwise(0)


@dataclass(frozen=True)
class Number(Field):
    """A decimal that is parsed as `type_` and must not overflow when rounded to `stored_as`."""

    type_: str
    stored_as: str
    may_be_empty: bool = False

    def value(self, raw):
        return parse_decimal(raw, self.type_)

    def faults(self, raw, value):
        is_present = raw != "" if self.may_be_empty else raw.isNotNull()
        is_invalid = value.isNull()
        if self.stored_as != self.type_:
            is_invalid |= raw.try_cast(self.stored_as).isNull()
        return F.when(is_present & is_invalid, _number_fault(raw)).otherwise(0)


@dataclass(frozen=True)
class Date(Field):
    may_be_empty: bool = False

    def value(self, raw):
        return parse_date(raw)

    def faults(self, raw, value):
        is_present = raw != "" if self.may_be_empty else raw.isNotNull()
        return _flag_fault(value.isNull() & is_present, Fault.BAD_DATE)


@dataclass(frozen=True)
class Text(Field):
    limit: int | None = 255

    def value(self, raw):
        return raw

    def faults(self, raw, value):
        return (
            _flag_fault(F.length(raw) > self.limit, Fault.TOO_LONG)
            if self.limit
            else F.lit(0)
        )


Shape = list[tuple[str, Field]]


@dataclass(frozen=True)
class Object(Field):
    shape: Shape
    raw_type = "variant"

    def value(self, raw):
        return _decode(raw, self.shape, is_element=False)

    def faults(self, raw, value):
        return value["faults"]


@dataclass(frozen=True)
class ObjectArray(Field):
    """An array of objects. Non-array values are treated as null."""

    shape: Shape
    raw_type = "array<variant>"

    def value(self, raw):
        return F.transform(raw, lambda element: _decode(element, self.shape))

    def faults(self, raw, value):
        merged = F.aggregate(value["faults"], F.lit(0), lambda acc, x: acc.bitwiseOR(x))
        return F.coalesce(merged, F.lit(0))


def _receipt_amount(name: str) -> Number:
    return Number(name, CASH, stored_as=MONEY, may_be_empty=True)


# Feed schemas, as (JSON key, target field) pairs.
_CATEGORY: Shape = [
    ("costCenterId", Id("cost_center_id")),
    ("costCenterName", Text("cost_center_name")),
    ("financialCategoryId", Text("financial_category_id", 32)),
    ("financialCategoryName", Text("financial_category_name")),
]
_BILLED_CATEGORY: Shape = [
    *_CATEGORY,
    ("financialCategoryRate", Number("financial_category_rate", RATE, RATE)),
]
_INSTALLMENT: Shape = [
    ("companyId", Id("company_id")),
    ("companyName", Text("company_name")),
    ("billId", Id("bill_id")),
    ("installmentId", Id("installment_id")),
    ("clientId", Id("client_id")),
    ("clientName", Text("client_name")),
    ("clientDocumentNumber", Text("client_document_number", 32)),
    ("documentNumber", Text("document_number", 64)),
    ("documentIdentificationName", Text("document_identification_name")),
    ("conditionTypeName", Text("condition_type_name")),
    ("issueDate", Date("issue_date")),
    ("dueDate", Date("due_date")),
    ("originalAmount", Number("original_amount", MONEY, MONEY)),
    ("balanceAmount", Number("balance_amount", MONEY, MONEY)),
    ("receiptsCategories", ObjectArray("receipts_categories", _BILLED_CATEGORY)),
]

_PAID_CATEGORY: Shape = [
    *_CATEGORY,
    ("financialCategoryRate", Number("financial_category_rate", FINE_RATE, RATE, True)),
]
_MOVEMENT: Shape = [
    ("financialCategories", ObjectArray("financial_categories", _PAID_CATEGORY))
]
_PAYMENT_RECEIPT: Shape = [
    ("paymentDate", Date("payment_date", may_be_empty=True)),
    ("paymentDate", Text("payment_date_text", limit=None)),
    ("accountNumber", Text("account_number", 64)),
    ("netAmount", _receipt_amount("net_amount")),
    ("additionAmount", _receipt_amount("addition_amount")),
    ("discountAmount", _receipt_amount("discount_amount")),
    ("bankMovements", ObjectArray("bank_movements", _MOVEMENT)),
]
_PAYMENT: Shape = [
    ("companyId", Id("company_id")),
    ("billId", Id("bill_id")),
    ("installmentId", Id("installment_id")),
    ("receipts", ObjectArray("receipts", _PAYMENT_RECEIPT)),
]

_NAMED: Shape = [("id", Id("id")), ("name", Text("name"))]
_STATEMENT_RECEIPT: Shape = [
    ("date", Date("receipt_date", may_be_empty=True)),
    ("netReceipt", _receipt_amount("net_receipt")),
]
_STATEMENT_ENTRY: Shape = [
    ("id", Id("id")),
    ("dueDate", Date("due_date")),
    ("receipts", ObjectArray("receipts", _STATEMENT_RECEIPT)),
]
_STATEMENT: Shape = [
    ("company", Object("company", _NAMED)),
    ("billReceivableId", Id("bill_receivable_id")),
    ("customer", Object("customer", [*_NAMED, ("document", Text("document", 32))])),
    ("document", Text("document_number", 64)),
    ("emissionDate", Date("emission_date")),
    ("costCenter", Object("cost_center", _NAMED)),
    ("installments", ObjectArray("installments", _STATEMENT_ENTRY)),
]

SHAPES = {"installments": _INSTALLMENT, "payments": _PAYMENT, "statements": _STATEMENT}

# Nested statement fields that are flattened into top-level columns of the decoded feed.
_FLATTENED_FIELDS = (
    "company.id",
    "company.name",
    "customer.id",
    "customer.name",
    "customer.document",
)


def _decode(value: Column, shape: Shape, is_element: bool = True) -> Column:
    member_types = {member: field.raw_type for member, field in shape}
    raw_type = f"struct<{', '.join(f'{member}: {type_}' for member, type_ in member_types.items())}>"

    def convert(raw: Column) -> Column:
        fields = [(raw[member], field) for member, field in shape]

        def with_faults(typed: Column) -> Column:
            fault_masks = [
                field.faults(raw_value, typed[field.name])
                for raw_value, field in fields
            ]
            if is_element:
                fault_masks.append(
                    _flag_fault(F.is_variant_null(value), Fault.NULL_ELEMENT)
                )
            return typed.withField(
                "faults", reduce(lambda a, b: a.bitwiseOR(b), fault_masks)
            )

        typed = F.struct(
            *(field.value(raw_value).alias(field.name) for raw_value, field in fields)
        )
        return evaluate_once(typed, with_faults)

    return evaluate_once(try_cast_variant(value, raw_type), convert)


def decode_records(records: DataFrame, feeds: Iterable[str] = FEEDS) -> DataFrame:
    """Replace the variant `record` column with `faults` and one struct column per feed.

    Only the column matching the row's `feed` is populated. Records from feeds outside `feeds`
    have no faults.
    """
    has_record = F.isnotnull("record")
    structs = {
        feed: F.when(
            (F.col("feed") == feed) & has_record, _decode(F.col("record"), SHAPES[feed])
        )
        for feed in feeds
    }
    decoded = F.struct(*(struct.alias(feed) for feed, struct in structs.items()))
    # Use a generator to block predicate pushdown, which would duplicate the decoding expressions.
    return (
        records.select("*", F.inline(F.array(decoded)))
        .withColumn(
            "faults", F.coalesce(*(f"{feed}.faults" for feed in structs), F.lit(0))
        )
        .drop("record")
    )


def feed_records(decoded: DataFrame, feed: str, keep: Iterable[str]) -> DataFrame:
    """Select one feed's records from the output of `decode_records`.

    The result has the `keep` columns followed by the columns of the feed's decoded table.
    """
    nested_paths = _FLATTENED_FIELDS if feed == "statements" else ()
    return decoded.where((F.col("feed") == feed) & F.isnotnull("record_pos")).select(
        *keep,
        f"{feed}.*",
        *(
            F.col(f"{feed}.{path}").alias(path.replace(".", "_"))
            for path in nested_paths
        ),
    )


def fault_names(faults: Column) -> Column:
    """Convert a fault bitmask to an array of lowercase fault names."""
    names = (F.when(faults.bitwiseAND(f.value) != 0, f.name.lower()) for f in Fault)
    return F.array_compact(F.array(*names))
