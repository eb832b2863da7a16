"""Exact decimal arithmetic. Rounding is always half away from zero, and null is treated as 0."""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.functions.columns import ColumnOrName, as_column
from duebook.schema import CASH_TOTAL, MONEY, MONEY_TOTAL

CENT = Decimal("0.01")

# Wide enough for any sum of scale-6 amounts multiplied by scale-8 percentages.
_EXACT_DECIMAL_TYPE = "decimal(37,16)"


def null_as_zero(amount: ColumnOrName) -> Column:
    return F.coalesce(amount, F.lit(0))


def try_to_money(amount: ColumnOrName) -> Column:
    """Round to cents in the ledger's money type, returning null on overflow."""
    return null_as_zero(amount).try_cast(MONEY)


def to_money(amount: ColumnOrName) -> Column:
    """Round to cents in the ledger's money type, failing the job on overflow."""
    overflow_error = F.raise_error(F.lit(f"an amount does not fit {MONEY}"))
    return F.coalesce(try_to_money(amount), overflow_error)


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round to cents in the wider decimal type used for totals."""
    return null_as_zero(amount).cast(MONEY_TOTAL)


def weighted(amount: ColumnOrName, rate: ColumnOrName) -> Column:
    """Return `rate` percent of `amount`, unrounded. Avoids division, which loses precision."""
    return null_as_zero(as_column(amount) * as_column(rate) * F.lit(CENT))


def prorate(
    amount: ColumnOrName,
    rate: ColumnOrName,
    round_func: Callable[[Column], Column] = to_money,
) -> Column:
    """Return a category's share of an amount, rounded to cents. Shares may not sum to `amount`."""
    return round_func(weighted(amount, rate))


def total(amount: ColumnOrName) -> Column:
    """Sum amounts across rows and round to cents, returning 0.00 for empty input."""
    return round_to_cents(F.sum(amount))


def sum_receipts(amount: ColumnOrName) -> Column:
    """Sum receipt amounts across rows without rounding, returning 0 for empty input."""
    return null_as_zero(F.sum(amount)).cast(CASH_TOTAL)


def sum_decimal_array(amounts: ColumnOrName) -> Column:
    """Return the exact sum of a decimal array, or 0 if it is null or empty."""
    zero = F.lit(0).cast(_EXACT_DECIMAL_TYPE)
    return null_as_zero(
        F.aggregate(
            amounts,
            zero,
            lambda acc, x: (acc + null_as_zero(x)).cast(_EXACT_DECIMAL_TYPE),
        )
    )


def binary_to_money(value: ColumnOrName) -> Column:
    """Round a double to cents using its exact binary value, not its string representation.

    The double nearest 1.005 is slightly below it and rounds to 1.00, whereas `round` returns 1.01.
    For any double of at least half a cent, the fractional part scaled by 2**62 is an integer, so
    rounding is done in integer arithmetic.
    """
    scale = 2**62
    int_part = F.floor(F.abs(value))
    fraction = (
        ((F.abs(value) - int_part) * float(scale)).cast("bigint").cast("decimal(19,0)")
    )
    cents = int_part * 100 + integer_divide(fraction * 100 + scale // 2, F.lit(scale))
    return to_money(cents * F.signum(value).cast("int") * F.lit(CENT))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", dividend, divisor)
