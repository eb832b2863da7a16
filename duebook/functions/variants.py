"""Strict JSON parsing into variants, and lenient type conversion of their values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.functions.columns import ColumnOrName, evaluate_once

JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'

_JSON_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_UP_TO_NEXT_NUMBER = (
    rf'\G((?:[^"\d-]++|{JSON_STRING})*+)({_JSON_NUMBER})(?=\s*+(?:[,\]}}]|\z))'
)

_MANTISSA = r"^[+-]?(\d+(\.\d*)?|\.\d+)"
_DATE = r"^(?!0000)\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"


def parse_json_strict(text: ColumnOrName) -> Column:
    """Parse text into a variant, returning null unless Spark reads it as exactly one JSON value.

    Numbers are quoted to preserve precision, since a variant would store many as doubles. Only
    numbers in value position are quoted, so quoting cannot make malformed JSON valid.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array with its own hash as a sentinel second element. Trailing content then either
    makes the array invalid or displaces the sentinel.
    """
    sentinel = F.xxhash64(text)
    quoted = F.regexp_replace(text, _UP_TO_NEXT_NUMBER, '$1"$2"')
    wrapped = F.concat(
        F.lit("["), quoted, F.lit(","), sentinel.cast("string"), F.lit("]")
    )

    def unwrap(pair: Column) -> Column:
        is_valid = (
            F.try_variant_get(pair, "$[1]", "bigint") == sentinel
        ) & F.is_valid_utf8(text)
        return F.when(is_valid, F.try_variant_get(pair, "$[0]", "variant"))

    return evaluate_once(F.try_parse_json(wrapped), unwrap)


def try_cast_variant(value: ColumnOrName, data_type: str) -> Column:
    """Cast a variant to a Spark type, returning null if it is incompatible."""
    return F.try_variant_get(value, "$", data_type)


def is_number(text: Column) -> Column:
    return text.rlike(_MANTISSA + r"([eE][+-]?\d+)?\z")


def parse_decimal(text: Column, data_type: str) -> Column:
    """Parse a decimal, rounding half away from zero. Return null on invalid input or overflow."""
    # Clamp exponents to 9999: larger ones give the same result but are far slower to cast.
    in_range = text.rlike(_MANTISSA + r"([eE][+-]?0*\d{1,4})?\z")
    clamped = F.when(in_range, text).when(
        is_number(text), F.regexp_replace(text, r"\d++\z", "9999")
    )
    return clamped.try_cast(data_type)


def parse_id(text: Column) -> Column:
    """Parse a decimal string and round it to a 64-bit integer."""
    return parse_decimal(text, "decimal(19,0)").try_cast("bigint")


def parse_whole_number(text: Column) -> Column:
    """Like `parse_id`, but return null if the number has a fractional part."""
    parsed = parse_decimal(text, "decimal(38,19)")
    return evaluate_once(
        parsed, lambda number: F.when(number % 1 == 0, number.try_cast("bigint"))
    )


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, dropping an optional THH:mm:ss suffix. Return null if invalid."""
    return F.when(text.rlike(_DATE), F.substring(text, 1, 10).try_cast("date"))
