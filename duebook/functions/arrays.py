"""Per-row grouping and summing of array columns, without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.functions.columns import ColumnOrName, evaluate_once


def flatten_null_safe(arrays: ColumnOrName) -> Column:
    """Flatten an array of arrays, treating a null at either level as an empty array."""
    return F.coalesce(F.flatten(F.array_compact(arrays)), F.array())


def prefix_sums(numbers: Column) -> Column:
    """Compute running totals of a null-free array with an O(n log n) Hillis-Steele scan."""

    def scan_step(sums: Column, step: Column) -> Column:
        offset = F.pow(F.lit(2), step).cast("int")
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - offset)))

    def scan(values: Column) -> Column:
        steps = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
        )
        return F.aggregate(steps, values, scan_step)

    return evaluate_once(numbers, scan)


def group_elements(items: ColumnOrName, key: Callable[[Column], Column]) -> Column:
    """Group an array's elements by `key` into an array of arrays, in O(n log n).

    Groups are ordered by first occurrence, and element order is preserved within each group.
    Null keys form their own group.
    """

    def make_entry(item: Column, index: Column) -> Column:
        return F.struct(key(item).alias("key"), index.alias("at"), item.alias("item"))

    def split_groups(entries: Column) -> Column:
        return evaluate_once(
            _find_group_starts(entries), lambda starts: _cut(entries, starts)
        )

    return evaluate_once(F.sort_array(F.transform(items, make_entry)), split_groups)


def _find_group_starts(entries: Column) -> Column:
    """Return the index of each key's first occurrence in the sorted entries."""

    def index_if_new_key(entry: Column, index: Column) -> Column:
        previous = F.get(entries, index - 1)
        return F.when(
            previous.isNull() | ~entry["key"].eqNullSafe(previous["key"]), index
        )

    return F.array_compact(F.transform(entries, index_if_new_key))


def _cut(entries: Column, starts: Column) -> Column:
    def build_group(start: Column, group_index: Column) -> Column:
        end = F.coalesce(F.get(starts, group_index + 1), F.size(entries))
        # Avoid `slice`: inside a lambda it copies the whole array for every group.
        members = F.transform(
            F.sequence(start, end - 1), lambda i: F.get(entries, i)["item"]
        )
        return F.struct(
            F.get(entries, start)["at"].alias("at"), members.alias("members")
        )

    return F.sort_array(F.transform(starts, build_group))["members"]
