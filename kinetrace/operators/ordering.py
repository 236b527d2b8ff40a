"""Row numbers, cutoff predicates and running aggregates for data too large to sort in one task.

Sampling is used only to partition the work or prune candidates. All results are exact.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from kinetrace.sources.storage import materialize
from kinetrace.sources.tables import create_small_df

RANGE = "_range"

# Each materialized range holds at most 2**RANGE_BITS rows.
RANGE_BITS = 15

# Approximate number of keys sampled per search iteration. The margin is four standard errors of a sample rank.
SAMPLE_KEYS = 20_000
SAMPLE_MARGIN = 500

_STRETCH = "_stretch"


def _sort_with_tiebreaker(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Range-partition and sort, breaking ties by source partition ID so duplicate sort keys spread across tasks."""
    partitioned_df = (
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(*order, "_source")
        .drop("_source")
    )
    return partitioned_df.sortWithinPartitions(*order)


def materialize_range_partitions(
    df: DataFrame, order: Sequence[str | Column]
) -> DataFrame:
    """Materialize ``df`` with an increasing ``RANGE`` ID for each small, contiguous range of ``order``.

    Materializing fixes the range boundaries, which Spark would otherwise resample for every action.
    """
    range_id = shiftright(monotonically_increasing_id(), RANGE_BITS)
    return materialize(
        _sort_with_tiebreaker(df, order).withColumn(RANGE, range_id), "ranges"
    )


def add_row_numbers(
    df: DataFrame, order: Sequence[str | Column], name: str, start: int = 0
) -> DataFrame:
    """Add a global row number column ``name``, ordered by ``order`` and counting from ``start``.

    Rows are numbered within each sorted partition, then offset by the row counts of the preceding partitions.
    """
    id_cols = {"_task": spark_partition_id(), name: monotonically_increasing_id()}
    numbered_df = materialize(
        _sort_with_tiebreaker(df, order).withColumns(id_cols), "numbered"
    )
    offsets = []
    for partition_id, min_id, n_rows in sorted(
        numbered_df.groupBy("_task").agg(F.min(name), count("*")).collect()
    ):
        offsets.append((partition_id, start - min_id))
        start += n_rows
    offsets_df = broadcast(
        create_small_df(df.sparkSession, offsets, "_task int, _shift bigint")
    )
    return (
        numbered_df.join(offsets_df, "_task")
        .withColumn(name, col(name) + col("_shift"))
        .drop("_task", "_shift")
    )


def before_position(keys: DataFrame, position: int, n_keys: int) -> Column:
    """Return a predicate matching the first ``position`` of ``n_keys`` distinct keys, ordered by all their columns.

    The predicate compares against the key at that position, so a table can be split without sorting it.
    That key is found by bracketing it between two sampled keys, which discards about 95% of the
    candidates per iteration (Floyd and Rivest, 1975).
    """
    if not 0 < position < n_keys:
        return lit(position > 0)
    while n_keys > SAMPLE_KEYS:
        expected_rank = position * SAMPLE_KEYS // n_keys
        sample_df = keys.sample(SAMPLE_KEYS / n_keys, seed=n_keys)
        below_lower, below_upper = _build_cutoff_predicates(
            sample_df, expected_rank - SAMPLE_MARGIN, expected_rank + SAMPLE_MARGIN
        )
        n_below_lower, n_below_upper = keys.agg(
            count_if(below_lower), count_if(below_upper)
        ).first()
        if position < n_below_lower:
            keys = keys.filter(below_lower)
            n_keys = n_below_lower
        elif position < n_below_upper:
            keys = keys.filter(~below_lower & below_upper)
            position = position - n_below_lower
            n_keys = n_below_upper - n_below_lower
        else:
            keys = keys.filter(~below_upper)
            position = position - n_below_upper
            n_keys = n_keys - n_below_upper
        if n_keys > SAMPLE_KEYS:
            keys = materialize(keys, "candidates")
    return _build_cutoff_predicates(keys, position)[0]


def _build_cutoff_predicates(small_keys_df: DataFrame, *places: int) -> list[Column]:
    sorted_keys = small_keys_df.toArrow().sort_by(
        [(name, "ascending") for name in small_keys_df.columns]
    )
    cutoff_keys = sorted_keys.take(
        [min(max(index, 0), len(sorted_keys) - 1) for index in places]
    )
    return [_build_less_than_predicate(key) for key in cutoff_keys.to_pylist()]


def _build_less_than_predicate(key: Mapping[str, Any]) -> Column:
    """Build a lexicographic comparison column by column, because struct comparisons are not pushed down to the scan."""
    predicate = lit(False)
    for name, value in reversed(key.items()):
        predicate = (col(name) < value) | ((col(name) == value) & predicate)
    return predicate


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over ``column``, with a function that combines the partial results of two row ranges."""

    column: str
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(column: str) -> RunningAggregate:
    """Define a cumulative sum up to and including the current row."""
    return RunningAggregate(
        column,
        F.sum,
        lambda previous, current: coalesce(previous + current, previous, current),
    )


def running_max(column: str) -> RunningAggregate:
    """Define a cumulative maximum up to and including the current row."""
    return RunningAggregate(column, F.max, greatest)


def add_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str | Column],
    aggregates: Mapping[str, RunningAggregate],
    stretch: Column | None = None,
) -> DataFrame:
    """Add running aggregates within each group, ordered by ``order``.

    Without ``stretch`` this is a plain window aggregation. For groups too large for one task, ``stretch``
    assigns increasing bucket IDs to contiguous ranges of the sort order, and each bucket is combined with
    the totals of the preceding buckets. ``stretch`` and the group columns must not be null.
    """

    def running_window(partition_cols: Sequence[str]) -> WindowSpec:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    if stretch is None:
        return df.withColumns(
            {
                name: agg.aggregate(agg.column).over(running_window(group_cols))
                for name, agg in aggregates.items()
            }
        )

    bucket_key = [*group_cols, _STRETCH]
    bucketed_df = df.withColumn(_STRETCH, stretch)
    totals_df = bucketed_df.groupBy(*bucket_key).agg(
        *[agg.aggregate(agg.column).alias(name) for name, agg in aggregates.items()]
    )
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(_STRETCH)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_totals = [
        agg.aggregate(name).over(preceding_window).alias(f"_before_{name}")
        for name, agg in aggregates.items()
    ]
    running_cols = {
        name: agg.combine(
            col(f"_before_{name}"),
            agg.aggregate(agg.column).over(running_window(bucket_key)),
        )
        for name, agg in aggregates.items()
    }
    new_cols = [name for name in aggregates if name not in df.columns]
    return (
        bucketed_df.join(totals_df.select(*bucket_key, *prefix_totals), bucket_key)
        .withColumns(running_cols)
        .select(*df.columns, *new_cols)
    )
