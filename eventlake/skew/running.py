"""Skew-resistant running sums, minimums and maximums.

A plain window sorts each group in a single task. Here rows are range-partitioned into roughly equal sizes regardless
of key skew. Each partition computes its own window, then combines it with the group's aggregates from other partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    desc,
    greatest,
    least,
    spark_partition_id,
    struct,
    zeroifnull,
)

from eventlake.storage.scratch import materialize

_RANGE_COLUMN = "_range"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows strictly before, or strictly after, each row of a group."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(
        self, value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Build the window expression. Look-ahead reverses the sort, since an expanding frame needs only one pass."""
        direction = desc if self.looks_ahead else asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Define a running sum over preceding rows; 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def sum_after(value: Column) -> RunningAggregate:
    """Define a running sum over following rows; 0 for the last row."""
    return replace(sum_before(value), looks_ahead=True)


def max_before(value: Column) -> RunningAggregate:
    """Define a running maximum over preceding rows; null for the first row."""
    return RunningAggregate(value, F.max, greatest)


def min_before(value: Column) -> RunningAggregate:
    """Define a running minimum over preceding rows; null for the first row."""
    return RunningAggregate(value, F.min, least)


def min_after(value: Column) -> RunningAggregate:
    """Define a running minimum over following rows; null for the last row."""
    return RunningAggregate(value, F.min, least, looks_ahead=True)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregate ``columns`` within each group of non-null ``keys``, sorted ascending by ``order_by``."""
    # Range boundaries are sampled, so materialize to give every branch below the same partitioning.
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            _RANGE_COLUMN, spark_partition_id()
        )
    )
    range_keys = [*keys, _RANGE_COLUMN]
    carry_cols = {name: f"_carry_{name}" for name in columns}
    carry_values = (
        _filter_boundary_groups(partitioned, keys)
        .groupBy(*range_keys)
        .agg(
            *(
                spec.aggregate(spec.value).alias(carry_cols[name])
                for name, spec in columns.items()
            )
        )
        .withColumns(
            {
                col: columns[name].over(F.col(col), keys, [_RANGE_COLUMN])
                for name, col in carry_cols.items()
            }
        )
    )
    result_exprs = {
        name: spec.combine(
            spec.over(spec.value, range_keys, order_by), F.col(carry_cols[name])
        )
        for name, spec in columns.items()
    }
    # This broadcasts at most two rows per range partition.
    return (
        partitioned.join(broadcast(carry_values), range_keys, "left")
        .withColumns(result_exprs)
        .select(*rows.columns, *columns)
    )


def _filter_boundary_groups(partitioned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows of each range partition's first and last group. Only these groups can span partitions."""
    if not keys:
        return partitioned
    group_key = struct(*keys)
    bounds = partitioned.groupBy(_RANGE_COLUMN).agg(
        F.min(group_key).alias("_first"), F.max(group_key).alias("_last")
    )
    return partitioned.join(broadcast(bounds), _RANGE_COLUMN).filter(
        (group_key == F.col("_first")) | (group_key == F.col("_last"))
    )
