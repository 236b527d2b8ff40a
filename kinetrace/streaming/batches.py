"""Exactly-once micro-batch writes to Parquet tables.

Spark replays a batch if the query stops before committing it. Every write in this module
is therefore idempotent, regardless of where a previous attempt failed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, shiftright
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kinetrace.sources.storage import (
    exists,
    is_write_complete,
    make_folder,
    scratch_scope,
)
from kinetrace.sources.tables import write_parquet

POLL_SECONDS = 5.0

# Number of batches per bundle. A bundle is compacted into one directory once all its batches are committed.
BUNDLE_BATCHES = 100

# A partition holds up to 1,024 consecutive tracks of up to eight consecutive recordings. IDs increase over
# time, so a batch only affects the latest partitions, even in a very large recording.
TRACK_PARTITION = "tracks"
PARTITION_BITS = {"recording_id": 3, "track_id": 10}
MAX_LISTED_PARTITIONS = 1_000

BatchHandler = Callable[[DataFrame, int], None]


def start_foreach_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    output_path: str,
    interval: float | None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each batch and checkpoints to ``<output_path>/checkpoint``.

    The query triggers every ``interval`` seconds. If None, it processes the available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{output_path}/checkpoint"
    )
    trigger = (
        {"availableNow": True}
        if interval is None
        else {"processingTime": f"{interval} seconds"}
    )
    return writer.trigger(**trigger).start()


def append_batch(df: DataFrame, table_path: str, batch_id: int) -> DataFrame:
    """Append a batch to a table as its own partition and read it back."""
    bundle, index_in_bundle = divmod(batch_id, BUNDLE_BATCHES)
    if bundle and not index_in_bundle:
        _compact_batches(df.sparkSession, df.schema, table_path, bundle - 1, batch_id)
    return write_parquet(df, f"{table_path}/bundle={bundle}/batch={batch_id}")


def _compact_batches(
    spark: SparkSession, schema: StructType, table_path: str, bundle: int, batch_id: int
) -> None:
    bundle_path = f"{table_path}/bundle={bundle}"
    staged_df = _stage_batch(
        read_partitioned(spark, bundle_path, schema).drop("batch"), table_path, batch_id
    )
    if staged_df is not None:
        writer = (
            staged_df.hint("rebalance")
            .withColumn("batch", lit(batch_id - 1))
            .write.partitionBy("batch")
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            bundle_path, mode="overwrite"
        )


def read_batches(spark: SparkSession, table_path: str) -> DataFrame:
    """Read all rows written to a table by ``append_batch``."""
    return spark.read.parquet(table_path).drop("bundle", "batch")


def add_to_totals(
    counts_df: DataFrame, key: Sequence[str], totals_path: str, batch_id: int
) -> DataFrame:
    """Add a batch's counts to the running totals per key and return them. Writes alternate between two directories."""
    if batch_id > 0:
        previous_df = counts_df.sparkSession.read.schema(counts_df.schema).parquet(
            f"{totals_path}/{(batch_id - 1) % 2}"
        )
        counts_df = counts_df.unionByName(previous_df)
    sums = [F.sum(name).alias(name) for name in counts_df.columns if name not in key]
    return write_parquet(
        counts_df.groupBy(*key).agg(*sums), f"{totals_path}/{batch_id % 2}"
    )


def track_partition_id() -> Column:
    """Return the partition key expression for a track table."""
    return concat_ws(
        "_", *(shiftright(*field) for field in PARTITION_BITS.items())
    ).alias(TRACK_PARTITION)


def read_partitioned(
    spark: SparkSession, table_path: str, schema: StructType | str
) -> DataFrame:
    """Read a table maintained by ``replace_partitions``. It is empty before the first batch."""
    make_folder(spark, table_path)
    return spark.read.schema(schema).parquet(table_path)


def read_affected_partitions(
    table_path: str, schema: StructType, df: DataFrame
) -> DataFrame:
    """Read the track table partitions affected by ``df``. If there are few, only their directories are scanned."""
    spark = df.sparkSession
    partitions_df = df.select(track_partition_id()).distinct()
    if exists(spark, table_path):
        partition_dirs = [
            f"{TRACK_PARTITION}={name}/"
            for (name,) in partitions_df.take(MAX_LISTED_PARTITIONS + 1)
        ]
        if len(partition_dirs) > MAX_LISTED_PARTITIONS:
            return read_partitioned(spark, table_path, schema).join(
                partitions_df, TRACK_PARTITION, "left_semi"
            )
        partition_glob = f"{table_path}/{{{','.join(partition_dirs)}}}"
        if partition_dirs and exists(spark, partition_glob):
            return (
                spark.read.schema(schema)
                .option("basePath", table_path)
                .parquet(partition_glob)
            )
    return (
        spark.range(0)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def is_staged(spark: SparkSession, table_path: str, batch_id: int) -> bool:
    """Return whether this batch's changes to the table have been fully staged."""
    return is_write_complete(spark, f"{table_path}-pending") and exists(
        spark, f"{table_path}-pending/batch={batch_id}"
    )


def _stage_batch(df: DataFrame, table_path: str, batch_id: int) -> DataFrame | None:
    """Stage ``df`` in ``<table_path>-pending`` unless already staged. Return the staged rows, or None if empty."""
    spark = df.sparkSession
    staging_path = f"{table_path}-pending"
    if not is_staged(spark, table_path, batch_id):
        writer = df.withColumn("batch", lit(batch_id)).write.partitionBy("batch")
        writer.option("partitionOverwriteMode", "static").parquet(
            staging_path, mode="overwrite"
        )
    batch_path = f"{staging_path}/batch={batch_id}"
    return (
        spark.read.schema(df.schema).parquet(batch_path)
        if exists(spark, batch_path)
        else None
    )


def replace_partitions(
    df: DataFrame, partition_col: str, table_path: str, batch_id: int
) -> None:
    """Overwrite the partitions present in ``df``, which may be derived from the table itself.

    The rows are staged first. If the job fails during the overwrite, the replayed
    batch reuses the staged data, so nothing is lost or merged twice.
    """
    staged_df = _stage_batch(df, table_path, batch_id)
    if staged_df is not None:
        writer = staged_df.hint("rebalance", partition_col).write.partitionBy(
            partition_col
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            table_path, mode="overwrite"
        )
