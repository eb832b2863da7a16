"""Schema enforcement: cast and validate columns against a table's declared types."""

import re
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_varchar_length(declared_type: str) -> int | None:
    """Return the length n of a `varchar(n)`, or None for any other type."""
    match = re.fullmatch(r"varchar\((\d+)\)", declared_type)
    return int(match[1]) if match else None


def to_spark_type(declared_type: str) -> str:
    return "string" if parse_varchar_length(declared_type) else declared_type


def to_spark_schema(schema: Mapping[str, str]) -> str:
    return ", ".join(
        f"{name} {to_spark_type(declared_type)}"
        for name, declared_type in schema.items()
    )


def add_missing_columns(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Add any `schema` columns missing from `df` as typed nulls."""
    existing_cols = set(df.columns)
    return df.withColumns(
        {
            name: F.expr(f"cast(null as {to_spark_type(declared_type)})")
            for name, declared_type in schema.items()
            if name not in existing_cols
        }
    )


def conform_to_schema(
    df: DataFrame,
    schema: Mapping[str, str],
    required: Collection[str] = (),
    allowed: Mapping[str, Collection[str]] | None = None,
) -> DataFrame:
    """Cast columns to their declared types, failing the job on any invalid value.

    Extra decimal places are rounded. Overflow, text over a `varchar` limit, an invalid date, a
    null in a `required` column and a value outside its `allowed` list all fail. Spark evaluates a
    column's checks only when the column is used, so call this just before writing.
    """
    current_types = dict(df.dtypes)

    def cast_and_validate(name: str, declared_type: str) -> Column:
        value = converted = F.col(name)
        violations = {}
        if current_types[name] != to_spark_type(declared_type):
            converted = value.try_cast(to_spark_type(declared_type))
            violations[f"is no {declared_type}"] = (
                value.isNotNull() & converted.isNull()
            )
        if max_length := parse_varchar_length(declared_type):
            violations[f"is longer than {max_length} characters"] = (
                F.length(converted) > max_length
            )
        if name in required:
            violations["is missing"] = value.isNull()
        if allowed and name in allowed:
            violations[f"is none of {', '.join(allowed[name])}"] = ~value.isin(
                *allowed[name]
            )
        for message, condition in violations.items():
            error = F.raise_error(F.lit(f"a value of {name} {message}"))
            converted = F.when(condition, error).otherwise(converted)
        return converted

    return df.withColumns(
        {name: cast_and_validate(name, type_) for name, type_ in schema.items()}
    )
