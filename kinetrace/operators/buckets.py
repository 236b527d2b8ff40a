"""Scratch tables bucketed by track, so that per-track operations need no shuffle."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    count_distinct,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    when,
)

from kinetrace.operators.skew import (
    Transform,
    find_hot_keys_from_counts,
    route_by_hot_keys,
)
from kinetrace.operators.tracks import TRACK_HASH, infer_track_spec
from kinetrace.sources.storage import materialize, materialize_bucketed

# A bucket must be small enough to sort in memory and large enough to justify its own task.
MAX_BUCKET_ROWS = 500_000
MIN_BUCKET_ROWS = 10_000
MAX_BUCKETS = 65_536

# Each task writes one file per bucket it has rows for. Above this average file count, rows are shuffled first.
MAX_FILES_EACH = 4


def choose_bucket_count(spark: SparkSession, n_rows: int) -> int:
    """Choose a power-of-two bucket count, so that the buckets of any two tables nest within each other."""
    parallelism = min(spark.sparkContext.defaultParallelism, n_rows // MIN_BUCKET_ROWS)
    target_buckets = max(ceil(n_rows / MAX_BUCKET_ROWS), parallelism, 1)
    return min(1 << (target_buckets - 1).bit_length(), MAX_BUCKETS)


def gathered(rows: DataFrame, key: Sequence[str], n_buckets: int) -> DataFrame:
    """Add ``TRACK_HASH`` and repartition by it, one partition per bucket. Each track must fit in a single task."""
    return rows.withColumn(TRACK_HASH, F.hash(*key)).repartition(n_buckets, TRACK_HASH)


def left_spread(rows: DataFrame) -> DataFrame:
    """Set ``TRACK_HASH`` to null to mark hot tracks, which must not be shuffled into a single partition."""
    return rows.withColumn(TRACK_HASH, lit(None).cast("int"))


def materialize_by_track(
    rows: DataFrame, name: str, transform: Transform | None = None
) -> DataFrame:
    """Materialize ``rows`` as a scratch table bucketed by ``TRACK_HASH``, optionally applying ``transform``.

    ``transform`` must preserve ``TRACK_HASH``. Rows are shuffled at most once, before ``transform`` adds columns.
    The shuffle is skipped if each partition already spans few buckets, as with files written from such a table.
    """
    key = list(infer_track_spec(rows.columns).key)
    partition_counts = materialize(
        rows.groupBy(*key, spark_partition_id().alias("task")).count(), "track-pieces"
    )
    hot_keys = find_hot_keys_from_counts(
        partition_counts.groupBy(key).agg(F.sum("count").alias("count"))
    )
    n_buckets = choose_bucket_count(
        rows.sparkSession, partition_counts.agg(F.sum("count")).first()[0] or 0
    )
    task_buckets = partition_counts.select(
        "task", pmod(F.hash(F.hash(*key)), n_buckets)
    ).distinct()
    n_files, n_tasks = task_buckets.agg(count("*"), count_distinct("task")).first()

    def write_bucketed(df: DataFrame) -> DataFrame:
        return materialize_bucketed(df, name, TRACK_HASH, n_buckets)

    if n_files <= MAX_FILES_EACH * max(n_buckets, n_tasks):
        tracks = write_bucketed(_with_track_hash(rows, key, hot_keys))
        return write_bucketed(transform(tracks)) if transform else tracks
    tracks = route_by_hot_keys(
        rows,
        hot_keys,
        ordinary=lambda df: gathered(df, key, n_buckets),
        hot=left_spread,
    )
    return write_bucketed(transform(tracks) if transform else tracks)


def _with_track_hash(
    rows: DataFrame, key: list[str], hot: DataFrame | None
) -> DataFrame:
    if hot is None:
        return rows.withColumn(TRACK_HASH, F.hash(*key))
    flagged = rows.join(broadcast(hot.withColumn("_is_hot", lit(True))), key, "left")
    return flagged.select(
        *rows.columns, when(isnull("_is_hot"), F.hash(*key)).alias(TRACK_HASH)
    )
