"""Running aggregates over groups of any size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.columns import ColumnOrName
from duebook.sources.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate that can be computed by merging partial results."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    include_own: bool = True


def running_sum(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_count() -> RunningAggregate:
    """Return an aggregate for the 1-based row number within each group."""
    return running_sum(F.lit(1))


def running_min(value: ColumnOrName, include_own: bool = True) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least, include_own)


def running_max(value: ColumnOrName, include_own: bool = True) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest, include_own)


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    **measures: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group without requiring a whole group to fit in one task.

    Rows are range-partitioned by the group and order columns, which splits a large group across
    consecutive partitions (slices). Each slice is aggregated locally, then combined with an offset
    from the preceding slices. The slices are materialized first because range boundaries are
    sampled, and a retried task must see the same boundaries.

    `order_cols` must be unique within a group. Empty `group_cols` treats all rows as one group.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_window = Window.partitionBy("_slice", *group_cols).orderBy(*order_cols)

    def aggregate_locally(measure: RunningAggregate) -> Column:
        frame = slice_window.rowsBetween(
            Window.unboundedPreceding, 0 if measure.include_own else -1
        )
        return measure.aggregate(measure.value).over(frame)

    # Only a slice's first group can start in an earlier slice, so there is at most one row per slice.
    offsets = _compute_slice_offsets(partitioned, group_cols, measures)
    return (
        partitioned.withColumns(
            {f"_local_{name}": aggregate_locally(m) for name, m in measures.items()}
        )
        .join(
            F.broadcast(offsets),
            F.struct("_slice", *group_cols) == F.col("_carried_into"),
            "left",
        )
        .select(
            *df.columns,
            *(
                m.combine(F.col(f"_carried_{name}"), F.col(f"_local_{name}")).alias(
                    name
                )
                for name, m in measures.items()
            ),
        )
    )


def _compute_slice_offsets(
    partitioned: DataFrame,
    group_cols: Sequence[str],
    measures: dict[str, RunningAggregate],
) -> DataFrame:
    """For each slice that continues a group, aggregate that group over its preceding slices."""
    preceding = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partitioned.groupBy("_slice", *group_cols)
        .agg(*(m.aggregate(m.value).alias(name) for name, m in measures.items()))
        .select(
            F.struct("_slice", *group_cols).alias("_carried_into"),
            F.count("*").over(preceding).alias("_earlier_slices"),
            *(
                m.aggregate(n).over(preceding).alias(f"_carried_{n}")
                for n, m in measures.items()
            ),
        )
        .where(F.col("_earlier_slices") > 0)
    )
