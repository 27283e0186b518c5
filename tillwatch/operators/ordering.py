"""Row numbers and cumulative aggregates over groups of any size.

A window function sends each group to a single task, which fails when the group is a whole table
or a hot account. These operators range-partition the rows by sort key instead, so a large group
spans many partitions. Each partition is processed independently, then combined with the partial
aggregates of the preceding partitions. The partitioned data is checkpointed because the range
boundaries come from sampling and must be the same for the partial aggregates as for the rows.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    struct,
)

from tillwatch.functions.columns import as_column
from tillwatch.operators.joins import broadcast_if_small
from tillwatch.scratch import checkpoint
from tillwatch.session import get_shuffle_partitions

_GROUP, _RANGE, _POSITION = RANGE_COLUMNS = ("_group", "_range", "_position")


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of `value` whose partial results can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column | str) -> MergeableAggregate:
    """Return a mergeable sum of the non-null values."""
    return MergeableAggregate(
        as_column(value), F.sum, lambda a, b: coalesce(a + b, a, b)
    )


def min_aggregate(value: Column | str) -> MergeableAggregate:
    """Return a mergeable minimum of the non-null values."""
    return MergeableAggregate(as_column(value), F.min, least)


def max_aggregate(value: Column | str) -> MergeableAggregate:
    """Return a mergeable maximum of the non-null values."""
    return MergeableAggregate(as_column(value), F.max, greatest)


def sort_into_ranges(
    df: DataFrame, order: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Range-partition and sort each `within` group by `order`, for `with_cumulative_aggregates`.

    `order` must have no ties within a group.
    """
    sort_keys = [*within, *order]
    helper_columns = {
        _GROUP: struct(*within) if within else lit(0),
        _RANGE: spark_partition_id(),
        _POSITION: monotonically_increasing_id(),
    }
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return checkpoint(sorted_df.withColumns(helper_columns))


def with_cumulative_aggregates(
    sorted_df: DataFrame,
    *,
    running: Mapping[str, MergeableAggregate] | None = None,
    prior: Mapping[str, MergeableAggregate] | None = None,
    whole: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add aggregates over each row's group to the result of `sort_into_ranges`.

    `running` aggregates cover the current and preceding rows, `prior` only the preceding rows, and
    `whole` the entire group. The result can be passed to this function again.
    """
    running, prior, whole = running or {}, prior or {}, whole or {}
    aggregates = {**running, **prior, **whole}

    group_window = Window.partitionBy(_GROUP)
    preceding_window = group_window.orderBy(_RANGE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_columns = [
        agg.aggregate(col(name))
        .over(group_window if name in whole else preceding_window)
        .alias(name)
        for name, agg in aggregates.items()
    ]
    # Only a partition's first and last groups can span partitions, so at most two rows per partition remain.
    carry_df = (
        sorted_df.groupBy(_GROUP, _RANGE)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        .withColumns(
            {"_carry": struct(*carry_columns), "_spans": count("*").over(group_window)}
        )
        .filter(col("_spans") > 1)
        .select(_GROUP, _RANGE, "_carry")
    )

    partition_window = Window.partitionBy(_RANGE, _GROUP).orderBy(_POSITION)
    columns = {}
    for name, agg in aggregates.items():
        frame_end = (
            Window.unboundedFollowing if name in whole else -1 if name in prior else 0
        )
        local_value = agg.aggregate(agg.value).over(
            partition_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        carry = col("_carry")[name]
        columns[name] = (
            coalesce(carry, local_value)
            if name in whole
            else agg.merge(carry, local_value)
        )
    return (
        sorted_df.repartitionById(
            get_shuffle_partitions(sorted_df.sparkSession), _RANGE
        )
        .join(broadcast(carry_df), [_GROUP, _RANGE], "left")
        .withColumns(columns)
        .drop("_carry")
    )


def with_row_number(
    df: DataFrame, name: str, order: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number per `within` group, sorted by `order`, which must have no ties.

    The rows are shuffled once, and the output is sorted within partitions.
    """
    sorted_df = sort_into_ranges(df, order, within)
    cumulative_window = Window.partitionBy(_GROUP).orderBy(_RANGE)
    offsets = (
        sorted_df.groupBy(_GROUP, _RANGE)
        .agg(count("*").alias("size"), F.max(_POSITION).alias("last"))
        .select(
            _GROUP,
            _RANGE,
            (F.sum("size").over(cumulative_window) - col("last")).alias("_shift"),
        )
    )
    # Without groups there is only one row per partition, so broadcasting is always safe.
    offsets = broadcast_if_small(checkpoint(offsets)) if within else broadcast(offsets)
    row_number = col(_POSITION) + col("_shift")
    return sorted_df.join(offsets, [_GROUP, _RANGE]).select(
        row_number.alias(name), *df.columns
    )


def with_presorted_row_number(
    df: DataFrame, name: str, order: Sequence[Column | str], within: str
) -> DataFrame:
    """Like `with_row_number`, for checkpointed input with few groups that is range-partitioned by `order`.

    Only the counts per partition and group are shuffled.
    """
    partitioned_df = df.withColumn(_RANGE, spark_partition_id())
    group_window, partition_window = (
        Window.partitionBy(a).orderBy(b)
        for a, b in ((within, _RANGE), (_RANGE, within))
    )
    # monotonically_increasing_id is the partition id shifted left by 33 bits, plus the row's index in the partition.
    last_position = (
        shiftleft(col(_RANGE).cast("long"), 33)
        + F.sum("count").over(partition_window)
        - 1
    )
    offsets = (
        partitioned_df.groupBy(within, _RANGE)
        .count()
        .withColumn("_shift", F.sum("count").over(group_window) - last_position)
    )
    indexed_df = partitioned_df.sortWithinPartitions(within, *order).withColumn(
        _POSITION, monotonically_increasing_id()
    )
    row_number = col(_POSITION) + col("_shift")
    return indexed_df.join(broadcast(offsets), [within, _RANGE]).select(
        row_number.alias(name), *df.columns
    )


def get_top_rows(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """Return the first `n` rows by `order`, numbered as row_no. The window runs on only those `n` rows."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(row_number.alias("row_no"), "*")
