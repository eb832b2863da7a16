"""Helpers for building column expressions."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where all the given columns are non-null."""
    return reduce(operator.and_, (F.isnotnull(name) for name in columns))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once however often it is referenced.

    Spark does not eliminate common subexpressions inside lambdas and conditional branches, so an
    expensive expression used there would otherwise be recomputed for every reference.
    """
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)
