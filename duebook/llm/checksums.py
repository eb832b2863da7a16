"""Column expressions that validate the check digits of identifiers stored as strings."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.functions.columns import evaluate_once


def digit_count(text: Column) -> Column:
    return F.length(_only_digits(text))


def passes_luhn(text: Column) -> Column:
    """Validate the Luhn (mod-10) checksum of a card number (ISO/IEC 7812), ignoring separators."""

    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 0, digit)
            .when(digit < 5, digit * 2)
            .otherwise(digit * 2 - 9)
        )

    return _sum_digit_terms(F.reverse(_only_digits(text)), luhn_term) % 10 == 0


def passes_mod_97(text: Column) -> Column:
    """Validate the mod-97 checksum of an IBAN (ISO 13616), ignoring spaces."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(F.replace(text, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def passes_mod_11(text: Column) -> Column:
    """Validate both check digits of a Brazilian tax id (CPF), rejecting all-identical digits."""

    def check_digit_matches(digits: Column, prefix_len: int) -> Column:
        total = _sum_digit_terms(
            F.left(digits, F.lit(prefix_len)),
            lambda digit, i: digit * (prefix_len + 1 - i),
        )
        return total * 10 % 11 % 10 == F.substring(digits, prefix_len + 1, 1).cast(
            "int"
        )

    def is_valid_cpf(digits: Column) -> Column:
        well_formed = (F.length(digits) == 11) & ~digits.rlike(r"^(.)\1*$")
        return (
            well_formed
            & check_digit_matches(digits, 9)
            & check_digit_matches(digits, 10)
        )

    return evaluate_once(_only_digits(text), is_valid_cpf)


def _only_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def _sum_digit_terms(
    digits: Column, term_fn: Callable[[Column, Column], Column]
) -> Column:
    terms = F.transform(
        F.split(digits, ""), lambda digit, i: term_fn(digit.try_cast("int"), i)
    )
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
