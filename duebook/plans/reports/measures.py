"""Measures, predicates and default dates shared across reports."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.functions.columns import null_as_false
from duebook.functions.money import null_as_zero, round_to_cents, total

# Default reporting dates: the stored ledger's closing date and the last date covered by the feeds.
LEDGER_DATE = date(2024, 12, 31)
FEED_DATE = date(2025, 4, 30)

AMOUNT_COLUMNS = {
    "billed": "original_allocated",
    "balance": "balance_allocated",
    "settled": "settled_amount",
}
MEASURE_NAMES = ("row_count", *AMOUNT_COLUMNS)


def aggregate_measures() -> list[Column]:
    """Return ledger aggregate expressions for `row_count`, `billed`, `balance` and `settled`."""
    return [
        F.count("*").alias("row_count"),
        *(total(c).alias(n) for n, c in AMOUNT_COLUMNS.items()),
    ]


def finalize_measures() -> list[Column]:
    """Return the four measures cast to their report types, with nulls replaced by 0."""
    return [
        null_as_zero("row_count").alias("row_count"),
        *(round_to_cents(n).alias(n) for n in AMOUNT_COLUMNS),
    ]


def is_open() -> Column:
    return null_as_false(F.col("balance_allocated") > 0)


def is_late() -> Column:
    """Check whether a row is still open or was settled after its due date. Assumes it is due."""
    return is_open() | null_as_false(F.col("settled_date") > F.col("due_date"))
