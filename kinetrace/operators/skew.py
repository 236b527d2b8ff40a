"""Data skew handling: detect hot keys with too many rows for one task and process them separately."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor

from kinetrace.sources.storage import materialize

logger = logging.getLogger(__name__)

GROUP_ROWS_SETTING = "spark.kinetrace.maxGroupRows"
BROADCAST_ROWS_SETTING = "spark.kinetrace.maxBroadcastRows"
MAX_HOT_KEYS = 200_000

Transform = Callable[[DataFrame], DataFrame]


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a single key is split across multiple tasks."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, "50000"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow lookup table."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, "500000"))


def range_bucket_id(rows: DataFrame, sequence_col: str) -> Column:
    """Bucket an integer column into contiguous ranges, each with few enough distinct values for one task."""
    return floor(col(sequence_col) / max_group_rows(rows.sparkSession))


def find_hot_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame | None:
    """Return the hot keys, or None if there are none, using a pre-aggregated pass over the key columns.

    A hot key has more than ``max_group_rows`` rows and more than 1/``MAX_HOT_KEYS`` of all
    rows. There are therefore fewer than ``MAX_HOT_KEYS`` of them, so they can be broadcast.
    """
    return find_hot_keys_from_counts(rows.groupBy(*key).count())


def find_hot_keys_from_counts(key_counts_df: DataFrame) -> DataFrame | None:
    """Like ``find_hot_keys``, but takes a DataFrame of keys with a precomputed ``count`` column."""
    n_rows, max_count = (
        n or 0 for n in key_counts_df.agg(F.sum("count"), F.max("count")).first()
    )
    threshold = max(max_group_rows(key_counts_df.sparkSession), n_rows // MAX_HOT_KEYS)
    if max_count <= threshold:
        return None
    hot_keys_df = key_counts_df.filter(col("count") > threshold).drop("count")
    logger.info(
        "splitting keys of %s that have over %d rows; the largest has %d",
        hot_keys_df.columns,
        threshold,
        max_count,
    )
    return materialize(hot_keys_df, "hot-keys")


def _filter_by_hot_keys(rows: DataFrame, hot_keys_df: DataFrame, how: str) -> DataFrame:
    return rows.join(broadcast(hot_keys_df), hot_keys_df.columns, how).select(
        rows.columns
    )


def apply_with_skew_handling(
    rows: DataFrame, key: Sequence[str], *, ordinary: Transform, hot: Transform
) -> DataFrame:
    """Apply ``hot`` to rows with hot keys and ``ordinary`` to the rest, then union the results.

    Both transforms must be logically equivalent. Only hot keys incur the cost of splitting; if there are
    none, only ``ordinary`` is applied. Hot key detection eagerly triggers a Spark job.
    """
    return route_by_hot_keys(rows, find_hot_keys(rows, key), ordinary=ordinary, hot=hot)


def route_by_hot_keys(
    rows: DataFrame,
    hot_keys_df: DataFrame | None,
    *,
    ordinary: Transform,
    hot: Transform,
) -> DataFrame:
    """Like ``apply_with_skew_handling``, but takes precomputed hot keys."""
    if hot_keys_df is None:
        return ordinary(rows)
    return ordinary(_filter_by_hot_keys(rows, hot_keys_df, "left_anti")).unionByName(
        hot(_filter_by_hot_keys(rows, hot_keys_df, "left_semi"))
    )


def attach(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a narrow lookup table with one row per key. Eagerly counts the lookup to pick a join strategy.

    A small lookup is broadcast. A large one uses a shuffle join, except for rows with hot keys,
    which avoid the shuffle through a broadcast join against only their subset of the lookup.
    """
    join_keys = list(key)
    if lookup.count() <= max_broadcast_rows(rows.sparkSession):
        return rows.join(broadcast(lookup), join_keys, how)
    hot_keys_df = find_hot_keys(rows, key)
    if hot_keys_df is None:
        return rows.join(lookup, join_keys, how)
    hot_joined_df = _filter_by_hot_keys(rows, hot_keys_df, "left_semi").join(
        broadcast(_filter_by_hot_keys(lookup, hot_keys_df, "left_semi")), join_keys, how
    )
    return (
        _filter_by_hot_keys(rows, hot_keys_df, "left_anti")
        .join(lookup, join_keys, how)
        .unionByName(hot_joined_df)
    )
